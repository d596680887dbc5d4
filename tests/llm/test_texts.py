"""Page texts, secrets, quality, toxicity and the pipeline."""

import base64
import gzip
import random
import urllib.parse
import zlib

import pyarrow as pa
import pytest

import corpus_pipeline
from lodestar.llm import html, quality, secrets, toxicity

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<header><p>Site of the year, with news.</p></header><nav><ul><li><a href="/x">Home</a></li><li>News</li></ul></nav>
<!-- <p>hidden</p> --><div class="ad">Buy this now, it is cheap and good.</div>
<article><header><h1>A   title</h1></header><p><b>First &amp; best&nbsp;paragraph, <i>with</i> words.<br><p>Second one;
on two lines, 3 &lt; 4.</p><ul><li>short</li><li>items</li></ul></article>
<div id="reader-comments"><p>I think that this is a very good article, really!</p></div>
<form><p>Your name, please.</p></form><footer>&copy; somebody, all rights.</footer>"""
#: A made-up credential.
LEAK = 'password = "hunter2222"'


def test_main_text_is_the_article():
    assert html.main_text(PAGE) == ("A title\n\nFirst & best paragraph, with words.\n\n"
                                    "Second one; on two lines, 3 < 4.\n\nshort\n\nitems")


def test_long_blocks_win_without_telling_names():
    menu = "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(30))
    body = "".join(f"<p>Sentence {i}, which goes on for a while, as they do. And another one follows it.</p>" for i in range(9))
    found = html.main_text(f"<body><div><ul>{menu}</ul></div><div><div><h2>Heading</h2>{body}</div></div></body>")
    assert "Item" not in found and found.startswith("Heading\n\nSentence 0,") and found.count("\n\n") == 9


@pytest.mark.parametrize("wrapper", [
    'div style="overflow:hidden"', 'div aria-hidden="false"', 'div data-x="hidden id=menu"', 'div class="content with-sidebar"',
    'div class="sidebar-right"', 'form action="/"', "aside"])
@pytest.mark.parametrize("inner", ["article", "main", "div", "section"])
def test_wrappers_do_not_drop_the_article(wrapper, inner):
    body = "".join(f"<p>Sentence {i}, which goes on for a while, as they do. And another one follows it.</p>" for i in range(9))
    aside = '<div class="sidebar"><p>Read this as well, it is new.</p></div><div hidden><p>Not shown, not at all.</p></div>'
    name = wrapper.split()[0]
    found = html.main_text(f"<body><nav>Menu</nav><{wrapper}><{inner}><h1>Title</h1>{body}</{inner}>{aside}</{name}></body>")
    assert found.startswith("Title\n\nSentence 0,") and found.count("\n\n") == 9


@pytest.mark.parametrize("size", [3_000, 20_000, 200_000])
@pytest.mark.parametrize("unit", ["A long quote that goes on, and on. ", "f(x[i], y); "])
def test_one_very_long_block_leaves_the_paragraphs(size, unit):
    body = "".join(f"<p>{i} {'words, which fill a paragraph with text as they do. ' * 5}</p>" for i in range(20))
    menu = "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(30))
    block = f"<blockquote><pre>{unit * (size // len(unit))}</pre></blockquote>"
    found = html.main_text(f"<body><div><ul>{menu}</ul></div><div><div><h2>Heading</h2>{body}{block}<p>End.</p></div></div></body>")
    assert found.startswith("Heading\n\n0 words") and found.endswith("End.") and found.count("\n\n") == 22


@pytest.mark.parametrize("odd", ["<p title=it's>", '<p data-x=5">', "<p title = 'a > b'>", '<p title="5" tall">', "<p =>"])
def test_quotes_in_tags_count_after_an_equals_sign_only(odd):
    body = "".join(f"<p>Sentence {i} of the text, isn't it, with some more words.</p>" for i in range(5))
    found = html.main_text(f"<body><article>{odd}The first paragraph, as it stands.</p>{body}</article></body>")
    assert found.startswith("The first paragraph, as it stands.\n\nSentence 0") and found.count("\n\n") == 5


def test_tables_inside_an_article_stay_whole():
    cells = "".join(f"<tr><td>k{i}</td><td>{i}</td></tr>" for i in range(8))
    body = "<p>A paragraph of the article, long enough to count as text, with commas.</p>" * 4
    found = html.main_text(f"<body><nav><a>Menu</a></nav><article>{body}<table>{cells}</table>{body}</article></body>")
    assert found.split("\n\n")[4:20] == [x for i in range(8) for x in (f"k{i}", str(i))]


def test_very_deep_pages_are_read_in_good_time():
    import time

    began = time.process_time()
    found = html.main_text("".join(f"<div>Sentence {i}, which goes on for a while." for i in range(5_000)))
    assert found.count("Sentence") == 5_000 and time.process_time() - began < 3
    inner = "<div>" * 300 + "Inside, deeply." + "</div>" * 300
    assert html.main_text(f"<article>{inner}<p>After it, a paragraph.</p></article><nav>Menu</nav>") == (
        "Inside, deeply.\n\nAfter it, a paragraph.")


def test_comments_longer_than_the_article_stay_out():
    comment = "<article><p>I think that this is a very good article, really, and I would like to read more.</p></article>"
    page = f"<article><p>Short, but whole.</p></article><div class='comments'>{comment * 20}</div>"
    assert html.main_text(page) == "Short, but whole."


def test_broken_pages_do_not_crash(spark):
    draw = random.Random(1)
    cut = [PAGE[:draw.randrange(len(PAGE))] for _ in range(200)] + ["<", "<p", "</", "<!--", "a < b", "<a href='x", "<script>", "x" * 200_000]
    assert all(isinstance(html.main_text(page), str) for page in cut)
    assert html.main_text("plain words") == "plain words"
    rows = spark.createDataFrame([(1, "u", None, 1), (2, None, "", 2), (3, "u", PAGE, 3), (3, "u", PAGE, 3)],
                                 "page_id bigint, url string, html string, text int")
    found = html.extract_pages(rows).orderBy("page_id").collect()
    assert [(r.page_id, r.n_chars) for r in found] == [(1, 0), (2, 0)] + [(3, len(html.main_text(PAGE)))] * 2
    assert html.extract_pages(rows.limit(0)).count() == 0


@pytest.mark.parametrize("wrap", [
    lambda s: urllib.parse.quote(s, safe=""),
    lambda s: urllib.parse.quote(urllib.parse.quote(s, safe=""), safe=""),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: "".join(f"\\x{ord(c):02x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.urlsafe_b64encode(zlib.compress(s.encode())).decode(),
    lambda s: base64.b64encode(base64.b64encode(gzip.compress(s.encode()))).decode(),
    lambda s: urllib.parse.quote(base64.b64encode(s.encode()).decode(), safe=""),
])
def test_secrets_under_layers_are_mapped_back(wrap):
    hidden = wrap(f"é {LEAK} ok" if "\\x" not in wrap("a") else f"e {LEAK} ok")
    text = f"Ünicode before\nsome {hidden} after\nlast line"
    plain, found = secrets.find_all(text)
    (start, kind, end), = found
    assert plain == [] and kind == 0
    assert text.index(hidden) <= start < end <= text.index(hidden) + len(hidden)
    assert secrets.find_all(secrets.redact(text, found))[1] == []


def test_partly_escaped_secrets_keep_exact_places():
    text = "see https://example.com/?a=1&password%3Dhunter2222 and more"
    _, found = secrets.find_all(text)
    assert [text[a:b] for a, _, b in found] == ["password%3Dhunter2222"]


@pytest.mark.parametrize("pack", [bytes, gzip.compress, lambda b: zlib.compress(gzip.compress(gzip.compress(b))),
                                  lambda b: gzip.compress(b[:50]) + gzip.compress(b[50:])])
@pytest.mark.parametrize("width, end", [(76, "\n"), (64, "\r\n"), (30, "\n  ")])
@pytest.mark.parametrize("around", ["some {} after\nlast line", "-----BEGIN RSA KEY-----\n{}\n-----END RSA KEY-----", "a\nfile\n{}\nfile"])
def test_runs_over_several_lines_are_joined(pack, width, end, around):
    # the key blocks are made up for the test
    draw = random.Random(5)
    noise = lambda n: " ".join(draw.choice(["one", "two", "three", "é"]) for _ in range(n))
    for before in range(12, 30):
        run = base64.b64encode(pack(f"{noise(before)} {LEAK} {noise(40)}".encode())).decode()
        hidden = end.join(run[i:i + width] for i in range(0, len(run), width))
        text = around.format(hidden)
        (start, kind, stop), = secrets.find_all(text)[1]
        assert kind == 0 and text.index(hidden) <= start < stop <= text.index(hidden) + len(hidden)
        assert pack is bytes or text[start:stop] == hidden
        assert secrets.find_all(secrets.redact(text, [(start, kind, stop)]))[1] == []


@pytest.mark.parametrize("hidden", [base64.b64encode(LEAK.encode()).decode(), urllib.parse.quote(LEAK, safe=""),
                                    base64.b64encode(base64.b64encode(LEAK.encode())).decode()])
def test_repeated_layers_are_reported_at_every_place(hidden):
    other = base64.b64encode(f"inside {hidden} too".encode()).decode()
    text = f"{hidden}\nbetween\n{hidden}\nmore {other}\n{hidden}"
    found = secrets.find_all(text)[1]
    assert len(found) == 4
    assert secrets.redact(text, found).count("[secret]") == 4
    assert secrets.find_all(secrets.redact(text, found))[1] == []


@pytest.mark.parametrize("megabytes", [1, 70])
def test_secrets_deep_in_large_layers_are_found(megabytes, monkeypatch):
    if megabytes == 1:
        monkeypatch.setattr(secrets, "HELD", 1 << 18)
        monkeypatch.setattr(secrets, "PIECE", 1 << 17)
    # a made-up credential, in a compressed run at the end of much text that is compressed twice
    packer = zlib.compressobj(1, wbits=31)
    parts = [packer.compress(b"some words, and more.\n" * 46_000) for _ in range(megabytes)]
    inner = base64.b64encode(gzip.compress(LEAK.encode())).decode()
    parts += [packer.compress(f" {inner} at last".encode()), packer.flush()]
    hidden = base64.b64encode(gzip.compress(b"".join(parts))).decode()
    assert secrets.find_all(f"see {hidden} here")[1] == [(4, 0, 4 + len(hidden))]


def test_pieces_hold_every_stretch_of_a_long_text(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE", 1_000)
    monkeypatch.setattr(secrets, "SHARED", 100)
    monkeypatch.setattr(secrets, "HELD", 3_000)
    draw = random.Random(2)
    hidden = base64.b64encode(f"{'word ' * 400}{LEAK}".encode()).decode()
    text = " ".join(draw.choice(["one", "two.", LEAK, hidden, "0a" * 20]) for _ in range(300))
    whole = list(secrets.pieces(text[i:i + 77] for i in range(0, len(text), 77)))
    assert all(text[at:at + len(piece)] == piece for at, piece, _ in whole) and len(whole) > 50
    found = {span[:3] for span in secrets.search_pieces([text], ())}
    monkeypatch.undo()
    assert found == set(secrets.find_all(text)[1])


@pytest.mark.parametrize("coding", ["utf-16-le", "utf-16-be", "utf-16"])
def test_base64_of_wide_text_is_read(coding):
    hidden = base64.b64encode(f"run {LEAK} now".encode(coding)).decode()
    assert secrets.find_all(f"powershell -enc {hidden}")[1] == [(16, 0, 16 + len(hidden))]


@pytest.mark.parametrize("before", ["u/", "path/to/", "key-", "a_b_", "x/y/z/"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_base64_behind_a_path_is_read(before, pack):
    hidden = base64.b64encode(pack(f"run {LEAK} now".encode())).decode()
    (start, kind, end), = secrets.find_all(f"get {before}{hidden}")[1]
    assert kind == 0 and start <= 4 + len(before) and end == 4 + len(before + hidden)


def test_open_secrets_follow_their_patterns():
    # made-up credentials
    found = lambda text: [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.find(text)]
    assert found("API_KEY: abc.def=") == [("assign", "API_KEY: abc.def=")]
    assert found("secret=token:abcdefgh") == []  # the first match uses up both words and is too short
    assert found("AKIA" + "Z" * 15) == [] and found("xAKIA" + "Z" * 16) == [("access", "AKIA" + "Z" * 16)]
    assert found("g" + "0a" * 12) == [("hex", "0a" * 12)] and found("0a" * 11) == []
    assert found("toKen=abcdefgh") == []  # only ASCII letters have two cases


def test_secret_job_takes_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, f"a {LEAK}", 5), (3, f"a {LEAK}", 5), (None, "x " * 60_000, None)],
                                 "doc_id bigint, text string, secrets int")
    found = {r.doc_id: r for r in secrets.scan_documents(rows).collect()}
    assert found[1].redacted is None and found[2].redacted == "" and found[3].redacted == 'a [secret]"'
    assert [tuple(s) for s in found[3].secrets] == [("assign", 2, 2 + len(LEAK) - 1)]
    assert secrets.scan_documents(rows.limit(0)).count() == 0


def corpus(count, seed=3):
    """Good prose, shouted or symbol-ridden lines, and texts with invented insults."""
    draw = random.Random(seed)
    common = [f"{a}{b}{c}" for a in "bdfgk" for b in ("an", "er", "ol") for c in ("", "en", "ti")]
    rows = []
    for i in range(count):
        good, toxic = draw.random() < 0.7, draw.random() < 0.3
        lines = []
        for _ in range(draw.randint(2, 8)):
            words = draw.choices(common, k=draw.randint(8, 40))
            if toxic:
                words.insert(draw.randrange(len(words)), draw.choice(["zorkface", "blimwit", "grubling"]))
            lines.append(" ".join(words).capitalize() + "." if good else "!! ".join(words).upper() + "!!")
        rows.append((i, "\n".join(lines), int(good), int(toxic), f"s{i % 3}"))
    return rows


COLUMNS = "doc_id bigint, text string, good int, toxic int, source string"


def test_quality_on_held_out_documents(spark):
    rows = spark.createDataFrame(corpus(600), COLUMNS)
    labels = rows.where("doc_id < 400").selectExpr("doc_id", "good label").union(spark.sql("select 1L, null"))
    docs = rows.selectExpr("doc_id", "text", "good", "'x' quality_score")
    scored = quality.score_documents(docs, quality.train(docs, labels)).where("doc_id >= 400").collect()
    assert len(scored) == 200 and all(0 <= r.quality_score <= 1 for r in scored)
    assert sum((r.quality_score >= 0.5) == r.good for r in scored) >= 196


def test_labels_of_other_documents_do_not_crowd_out_the_sample(spark):
    docs = spark.createDataFrame(corpus(300), COLUMNS)
    others = spark.range(1_000, 100_000).selectExpr("id", "1", "0")
    labels = docs.selectExpr("doc_id", "good label", "toxic").union(others)
    scored = quality.score_documents(docs, quality.train(docs, labels, sample=300)).collect()
    assert sum((r.quality_score >= 0.5) == r.good for r in scored) >= 290
    chain = toxicity.train(docs, labels, ("toxic",), sample=300)
    assert toxicity.score_documents(docs.drop("toxic"), chain).where("toxic = 1").count() > 50


def test_marginals_match_all_labellings():
    import itertools

    import numpy as np

    draw = np.random.default_rng(4)
    bounds, change = np.array([0, 4, 5, 8]), draw.normal(size=(2, 2))
    scores = draw.normal(size=8)
    good, changes = quality.marginals(scores, change, bounds)
    expected, seen = np.zeros(8), np.zeros((2, 2))
    for a, b in zip(bounds, bounds[1:]):
        paths = list(itertools.product((0, 1), repeat=b - a))
        weight = np.exp([np.dot(p, scores[a:b]) + sum(change[x, y] for x, y in zip(p, p[1:])) for p in paths])
        for path, share in zip(paths, weight / weight.sum()):
            expected[a:b] += share * np.array(path)
            for step in zip(path, path[1:]):
                seen[step] += share
    assert np.allclose(good, expected) and np.allclose(changes, seen)


def test_blocks_of_lines_do_not_change_scores():
    import numpy as np

    draw = np.random.default_rng(6)
    field = quality.LineField(draw.normal(size=1 + 3 * quality.WIDTH), draw.normal(size=(2, 2)), (3.0, -1.5))
    texts = pa.array([text for _, text, *_ in corpus(60)] + ["", "\n\n", "\n".join(text for _, text, *_ in corpus(80))])
    features, sizes, bounds = quality.line_features(texts)
    good = quality.marginals(quality.windows(features, bounds) @ field.emission, field.transition, bounds)[0]
    mean = quality.weighted_mean(good, sizes, bounds)
    for block in (1, 7, 20_000):
        assert np.allclose(field.score(texts, block), 1 / (1 + np.exp(1.5 - 3 * mean)), atol=1e-6)


def test_texts_of_millions_of_lines_are_scored_in_bounded_memory():
    import subprocess
    import sys

    code = """if True:
        import resource, numpy as np, pyarrow as pa
        from lodestar.llm import quality
        field = quality.LineField(np.full(1 + 3 * quality.WIDTH, 0.01), np.eye(2), (1.0, 0.0))
        text = pa.array(["ab c\\n" * 3_000_000])
        before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        assert 0 < field.score(text)[0] < 1
        print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)"""
    grown = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert int(grown.stdout) < 500


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n"), (None, "x " * 60_000), (3, "\n\n")], "doc_id bigint, text string")
    none = quality.train(docs, spark.createDataFrame([], "doc_id bigint, label int"))
    assert [r.quality_score for r in quality.score_documents(docs, none).collect()] == [0.5] * 5
    assert quality.score_documents(docs.limit(0), none).count() == 0
    features, sizes, bounds = quality.line_features(pa.array(["", "a\nb\n"]))
    assert bounds.tolist() == [0, 1, 4] and sizes.tolist() == [0, 1, 1, 0]


def test_toxicity_on_held_out_documents(spark):
    rows = spark.createDataFrame(corpus(900), COLUMNS)
    labels = rows.where("doc_id < 600").selectExpr("doc_id", "1 - good shouting", "toxic")
    docs = rows.selectExpr("doc_id", "text", "toxic was_toxic", "'x' toxic")
    chain = toxicity.train(docs, labels, ("shouting", "toxic"))
    scored = toxicity.score_documents(docs, chain).where("doc_id >= 600").collect()
    assert sum(r.toxic == r.was_toxic for r in scored) >= 294
    assert len(chain.weights[1]) == len(chain.weights[0]) + 1  # the second model also sees the first one's odds


def test_toxicity_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x " * 60_000), (2, "")], "doc_id bigint, text string")
    chain = toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, rude int, toxic int"), ("rude", "toxic"))
    assert [(r.rude, r.toxic) for r in toxicity.score_documents(docs, chain).collect()] == [(0, 0)] * 4
    assert toxicity.score_documents(docs.limit(0), chain).count() == 0


def test_pipeline_stages_take_effect_and_keep_columns(spark, tmp_path):
    rows = spark.createDataFrame(corpus(400), COLUMNS)
    rows.selectExpr("doc_id", "good quality", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    extra = spark.createDataFrame([(1000, f"{corpus(1)[0][1]}\n{LEAK}", 1, 0, "s1"), (1001, None, 1, 0, None)], COLUMNS)
    docs = rows.union(rows.selectExpr("doc_id + 2000", "text", "good", "toxic", "source")).union(extra).selectExpr(
        "doc_id", "text", "'en' lang", "source", "cast(length(text) as bigint) n_chars",
        "good quality_score", "toxic", "'x' redacted", "1 component_id", "2 `row`")
    kept, counts = docs, []
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, kept, str(tmp_path)).write.parquet(path)
        kept = spark.read.parquet(path)
        if name != "packing":
            assert kept.columns == docs.columns
            counts.append(kept.count())
    good = sum(r[2] for r in corpus(400))
    clean = sum(r[2] and not r[3] for r in corpus(400))
    assert abs(counts[0] - 2 * good) <= 20 and abs(counts[1] - 2 * clean) <= 20 and abs(counts[2] - clean) <= 12
    secret = spark.read.parquet(str(tmp_path / "secrets")).where("doc_id = 1000").collect()
    assert all("hunter" not in r.text and r.n_chars == len(r.text) for r in secret)
    assert kept.select("doc_id").distinct().count() == counts[3]


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
