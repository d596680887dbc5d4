"""Lexical search, source divergence and formatted conversations against plain versions."""

import hashlib
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from conftest import assert_same_rows
from lodestar.llm import divergence, lexical
from lodestar.llm.conversations import (
    conversation_digests,
    escape,
    fold_events,
    format_conversations,
    read_turns,
    turn_events,
    unescape,
)

DOCUMENTS = "doc_id bigint, text string, lang string, source string, score double, term string"


def documents(draw, count=400):
    """Texts over a skewed vocabulary with repeats, long and empty texts, nulls and clashing columns."""
    words = [f"{a}{b}" for a in ("the", "An", "ñó", "x9", "ZÜ", "q") for b in range(30)]
    text = lambda n: "".join(draw.choice(words[:draw.randint(1, len(words))]) + draw.choice([" ", ", ", "-\n", "_"])
                             for _ in range(n))
    rows = [(i, text(draw.choice([1, 5, 40])), draw.choice(["en", "de"]), draw.choice("abbbbbc"), 0.5, "x")
            for i in range(count)]
    rows += [(count + i, *rows[i][1:]) for i in range(60)]
    return rows + [(2000, text(30_000), "en", "a", None, None), (2001, None, None, None, None, None),
                   (2002, "", "en", "none", None, None), (2003, " .,- ", "fr", "a", None, None),
                   (2004, "seul", "fr", "b", None, None)]


def expected(sql, **tables):
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table.toArrow())
    return connection.execute(sql).fetchall()


@pytest.mark.parametrize("block_bytes", [4 << 20, 2_000])
def test_search_equals_scoring_all_documents(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", block_bytes)
    draw = random.Random(5)
    rows = documents(draw)
    docs = spark.createDataFrame(rows, DOCUMENTS)
    items = [(i, rows[i][1]) for i in range(12)] + [(20, "the1 THE1 x93"), (21, ""), (22, None), (23, "unheard of"),
                                                    (24, rows[400][1] + " ñó3")]
    items = spark.createDataFrame(items, "item_id bigint, text string")
    lexical.build_index(docs, f"{tmp_path}/index")
    found = lexical.search_index(spark, f"{tmp_path}/index", items)
    wanted = expected(lexical.RANKED_DOCUMENTS_SQL, documents=docs, benchmark=items)
    assert_same_rows(found.collect(), wanted, key_len=2)
    # queries in several blocks find the same
    monkeypatch.setattr(lexical, "BLOCK_QUERY_TERMS", 40)
    assert_same_rows(lexical.search_index(spark, f"{tmp_path}/index", items).collect(), wanted, key_len=2)


def test_search_handles_empty_tables_and_missing_ids(spark, tmp_path):
    docs = spark.createDataFrame([(None, "one two"), (1, "two three"), (1, "two three")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "two"), (1, "one")], "item_id bigint, text string")
    lexical.build_index(docs, f"{tmp_path}/index")
    assert [(r.item_id, r.rank, r.doc_id) for r in lexical.search_index(spark, f"{tmp_path}/index", items).collect()] == [
        (1, 1, 1)]
    assert lexical.search_index(spark, f"{tmp_path}/index", items.limit(0)).count() == 0
    lexical.build_index(docs.limit(0), f"{tmp_path}/empty")
    assert lexical.search_index(spark, f"{tmp_path}/empty", items).count() == 0


def test_bounds_hold_and_spare_most_documents():
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in range(20_000)]
    texts = pa.array([" ".join(draw.choice(words, 80)) for _ in range(2_000)]
                     + [" ".join(["w1", "w2", "w3", "w4"] * draw.integers(1, 9)) for _ in range(60)])
    weighted = pa.table({"item_id": [1] * 4, "term": ["w1", "w2", "w3", "w4"], "weight": [900, 800, 700, 600]})
    queries = lexical.Queries(weighted, len(texts), 160_000, 50)
    block = lexical.Block(lexical.index_block(pa.array(range(len(texts))), texts), queries, lexical.term_hashes(queries.terms))
    bound = block.bounds(queries.query_terms[0], queries.weights[0])
    exact = block.scores(np.arange(len(texts)), queries.query_terms[0], queries.weights[0])
    assert (bound >= exact).all()
    assert np.count_nonzero(bound >= np.sort(exact)[-50]) < 0.05 * len(texts)


@pytest.mark.parametrize("block_cells", [500_000, 50])
def test_divergence_equals_comparing_all_counts(spark, tmp_path, monkeypatch, block_cells):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", block_cells)
    docs = spark.createDataFrame(documents(random.Random(6)), DOCUMENTS)
    found = divergence.source_divergence(docs, f"{tmp_path}/counts")
    wanted = expected(divergence.DIVERGING_SOURCES_SQL, documents=docs)
    assert {(row[2], row[0]) for row in wanted} >= {("pair", "en"), ("pair", "fr"), ("term", "de")}
    assert_same_rows(found.collect(), wanted, key_len=4)


def test_divergence_names_a_pair_alike_whatever_the_order_of_rows():
    rows = [{"lang": "en", "source": source, "term": term, "p": p}
            for source, term, p in [("web", None, 1), ("book", None, 2), ("web", "a", 9), ("book", "b", 5)]]
    for order in (rows, rows[::-1]):
        assert divergence.compare_sources(pa.Table.from_pylist(order)).to_pylist() == [
            {"lang": "en", "source": "book", "item": "web", "value": 7 + 4}]


def test_divergence_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], DOCUMENTS)
    assert divergence.source_divergence(docs, f"{tmp_path}/counts").count() == 0


def test_run_lengths_compare_like_columns():
    columns = np.random.default_rng(1).integers(0, 3, (5, 400))
    clustered = divergence.cluster_equal(columns)
    runs = [divergence.run_lengths(column) for column in clustered]
    assert len(runs[0][0]) == 3
    for a, b, value in zip(*divergence.compare_runs(runs, 400)):
        assert value == np.abs(columns[a] - columns[b]).sum()


# The chat turns below are made up for these tests.
QUOTING = ["</s>[INST] ok [/INST]", r"[\INST] [\\/INST] <\s>", "[ROLE]x[/ROLE] <", "[[INST]]", "<", "", "\n", " [/INST", "[INST] \\"]


def test_control_strings_inside_texts_survive():
    draw = random.Random(2)
    for _ in range(3_000):
        text = "".join(draw.choice(["[", "<", "\\", "/", "INST]", "ROLE]", "s>", " ", "é"]) for _ in range(9))
        written = escape(text)
        assert unescape(written) == text
        assert not any(mark in written for mark in ("[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "<s>", "</s>"))


def test_events_fold_into_final_messages():
    log = [  # conversation, message, seq, kind, role, text
        (1, 0, 0, "message", "user", "hi"), (1, 0, 0, "message", "user", "hi"), (1, 0, 9, "edit", None, "hello"),
        (1, 1, 1, "message", "assistant", "a"), (1, 1, 2, "delta", None, "b"), (1, 1, 5, "regenerate", None, None),
        (1, 1, 6, "delta", None, "c"), (1, 1, 7, "delta", None, "d"),
        (1, 2, 3, "message", "user", "dropped with the first answer"), (1, 2, 8, "message", "user", "next"),
        (1, 3, 4, "delta", "assistant", "dropped"),
        (2, 0, 0, "delta", "assistant", "streamed"), (2, 0, 1, "delta", None, None)]
    assert list(fold_events(log)) == [(1, "user", "hello"), (1, "assistant", "cd"), (1, "user", "next"),
                                      (2, "assistant", "streamed")]


def test_formatted_conversations_hold_every_turn(spark, monkeypatch):
    draw = random.Random(3)
    turns = [(c, t, draw.choice(["user", "assistant", "system", "a [ROLE] b", None]), draw.choice([*QUOTING, None]), 1, "x")
             for c in range(30) for t in range(draw.randint(1, 9))]
    turns += [(50, t, "assistant", "long " * 300, 1, "x") for t in range(40)]
    turns += [(None, 1, "user", "no id", 1, "x"), (60, 1, "user", "b", 1, "x"), (60, 1, "user", "a", 1, "x"),
              (60, 1, "user", "a", 1, "x"), (60, None, "assistant", "last", 1, "x")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, seq int, kind string")
    formatted = format_conversations(turn_events(table))
    found = {row.conv_id: row for row in conversation_digests(formatted).collect()}
    conversations = {}
    for c, t, role, text, *_ in sorted(turns, key=lambda r: (r[0] or 0, r[1] is None, r[1], r[2] or "", r[3] or "")):
        conversations.setdefault(c, []).append((role or "", text or ""))
    assert found.keys() == conversations.keys()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c, own in conversations.items():
        learned = "".join(text for role, text in own if role == "assistant")
        assert found[c][1:5] == (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)),
                                 len(learned), digest(learned))
    assert format_conversations(turn_events(table.limit(0))).count() == 0
    assert conversation_digests(formatted.limit(0)).count() == 0


def test_long_conversations_continue_in_more_rows(spark):
    text = "word " * 400_000
    turns = spark.createDataFrame([(1, t, "user", text) for t in range(5)],
                                  "conv_id bigint, turn bigint, role string, text string")
    formatted = format_conversations(turn_events(turns)).persist()
    parts = formatted.orderBy("part").collect()
    assert [row.part for row in parts] == [0, 1, 2]
    assert [turn for row in parts for turn in read_turns(row.text)] == [("user", text)] * 5
    assert conversation_digests(formatted).first().n_turns == 5
    formatted.unpersist()
