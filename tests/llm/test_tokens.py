"""Token ids, token files, packing and byte-level BPE against the tokenizer libraries."""

import hashlib
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from lodestar.llm import bpe, packing, token_files
from lodestar.llm.arrow import tokenizer_file
from lodestar.llm.words import WordTokenizer, word_tokenizer
from lodestar.session import work_path

ODD_TEXTS = ["", "  ", "it's 'S don'T we'll 're.'s", "x\x1cy \x1f z", "é.è é!à  \n\n b\r\n", "ÀÉ İI ſ K Σς ΑΣ",
             "é . ́a ≠ < ̸", "<|endoftext|> a<|endoftext|>b", "日本 語　x 123 4a5", "\x7f a \x00b",
             "a  b   c", "word " * 3000 + "x" * 5000]
DOCS = "doc_id bigint, text string, source string, tokens int"


@pytest.fixture(scope="module")
def texts():
    draw, letters = random.Random(1), " \n\t'.,sdtaABé́日　 1💩-\x1c "
    return ODD_TEXTS + ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(1000)]


@pytest.fixture(scope="module")
def word_ids():
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    library.encode_special_tokens = True
    return lambda text: library.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.fixture(scope="module")
def encoder():
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.TextEncoder(ranks, bpe.learn_merges(ranks))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.prefixes.ranks, special_tokens={})


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(["The", "naïve", "tokens,", "pack", "été!"], k=draw.randint(0, 900))),
             draw.choice(["a", "a", "a", "b", None]), 7) for i in range(60)]
    return spark.createDataFrame(rows + [(60, None, "b", 7), (61, "", "c", 7), (5, rows[5][1], "a", 7), (5, "other", "a", 7)], DOCS)


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_match_the_library(texts, word_ids):
    words = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    assert words.encode(pa.array(texts)).to_pylist() == [word_ids(t) for t in texts]
    assert words.encode(pa.array(texts).slice(3, 40)).to_pylist() == [word_ids(t) for t in texts[3:43]]
    assert words.encode(pa.array([], pa.string())).to_pylist() == []


def test_byte_pairs_match_the_library_and_decode(texts, encoder, library):
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(t) for t in texts]
    assert encoder.decode(ids).to_pylist() == [t.encode() for t in texts]
    assert encoder.decode(ids.slice(2, 9)).to_pylist() == [t.encode() for t in texts[2:11]]


def test_prefix_tables_survive_appends_and_edits(encoder):
    draw, prefixes = random.Random(3), encoder.prefixes
    some = lambda n: bytes(draw.choices(b"thereaning ", k=draw.randint(0, n)))
    for _ in range(300):
        data, more = some(60), some(20)
        table = prefixes.extend(data, [])
        assert prefixes.extend(data + more, list(table)) == prefixes.extend(data + more, [])
        start = draw.randint(0, len(data))
        end = draw.randint(start, len(data))
        text, edited = prefixes.edit(data, table, start, end, more)
        assert text == data[:start] + more + data[end:]
        assert edited == prefixes.extend(text, [])


def test_byte_pair_job_takes_nulls_and_other_columns(docs, library):
    rows = bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), payload="digests").collect()
    known = {(r.doc_id, r.text): r.text or "" for r in docs.collect()}
    expected = []
    for (doc_id, _), text in known.items():
        ids = library.encode_ordinary(text)
        expected.append((doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(text.encode()).hexdigest()))
    # one row is repeated
    assert sorted(set(map(tuple, rows))) == sorted(expected) and len(rows) == len(expected) + 1


def test_a_worker_process_loads_its_tokenizer_once(spark):
    path = tokenizer_file("word_bpe_49k.json")

    def loaded(batches):
        import os

        for batch in batches:
            yield pa.RecordBatch.from_pydict({"pid": [os.getpid()], "at": [id(word_tokenizer(path).tokenizer)]})

    found = spark.range(0, 40, 1, 40).mapInArrow(loaded, "pid bigint, at bigint").collect()
    assert len(found) == 40 and len(set(found)) == len({row.pid for row in found})


def test_token_files_round_trip(spark, docs, word_ids):
    path = work_path(spark, "token_files")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    found = sorted(map(tuple, token_files.token_checksums(spark, path).collect()), key=lambda r: r[1])
    start = 0
    for row, doc in zip(found, sorted(docs.collect(), key=lambda r: (r.doc_id, r.text or "")), strict=True):
        ids = word_ids(doc.text)
        assert row == (doc.doc_id, start, len(ids), checksum(ids))
        start += len(ids)
    one = token_files.read_tokens(spark, path, where="doc_id = 60", columns=("doc_id", "tokens")).collect()
    assert [tuple(r) for r in one] == [(60, [2])]


def test_token_files_have_the_promised_layout(spark, docs, tmp_path):
    path = str(tmp_path / uuid.uuid4().hex)
    token_files.write_tokens(token_files.encode_documents(docs.coalesce(1), tokenizer_file("word_bpe_49k.json")), path)
    file = next(f for f in (tmp_path / path).glob("part-*"))
    group = pq.ParquetFile(file).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert columns["doc_id"].has_offset_index and columns["doc_id"].has_column_index


def check_sequences(pieces, window):
    """Sequences are gapless from 0, full but for power-of-two lengths, and numbered without holes."""
    ends = {}
    for sequence, offset, length in sorted(pieces):
        assert offset == ends.get(sequence, 0) and length > 0
        ends[sequence] = offset + length
    assert sorted(ends) == list(range(len(ends)))
    assert all(end == window or (end < window and end & (end - 1) == 0) for end in ends.values())


def test_schedule_places_every_token_once_and_keeps_proportions():
    draw = random.Random(4)
    for _ in range(100):
        lengths = [draw.choice([0, 1, 5, 100, 4096, 20000]) + draw.randint(0, 50) for _ in range(draw.randint(1, 6))]
        plan = packing.Schedule(tuple(lengths), tuple(draw.choice([1, 7, 1000, 1 << 19]) for _ in lengths), 16, 128)
        cuts = [(q, at, min(97, n - at)) for q, n in enumerate(lengths) for at in range(0, n, 97)]
        if cuts:
            found = plan.segments(*map(np.array, zip(*cuts)))
            assert found["length"].sum() == sum(lengths)
            check_sequences(zip(found["sequence"].tolist(), found["offset"].tolist(), found["length"].tolist()), 128)
    # two queues of 3 to 1: every window of 8 quanta holds 6 and 2, deficits carried over
    plan = packing.Schedule((98304, 32768), (3, 1), 512, 4096)
    found = plan.segments(np.array([0, 1]), np.array([0, 0]), np.array([98304, 32768]))
    held = np.zeros((32, 2), int)
    np.add.at(held, (found["sequence"], found["row"]), found["length"])
    assert (np.abs(np.cumsum(held[:, 1]) - 1024 * np.arange(1, 33)) < 512).all()


@pytest.mark.parametrize("sources", [256, 257, 600, 70_000])
def test_small_sources_are_mixed_as_well(sources):
    wanted = [3.0 if i % 2 else 1.0 for i in range(sources)]
    plan = packing.mixture([1600] * sources, wanted, window=128, quantum=16)
    asked = np.arange(sources) if sources < 1_000 else np.arange(255, sources, 997)
    found = plan.segments(asked, np.zeros(len(asked), np.int64), np.full(len(asked), 1600))
    assert (np.bincount(found["row"], found["length"]) == 1600).all()
    if sources < 1_000:
        check_sequences(zip(found["sequence"].tolist(), found["offset"].tolist(), found["length"].tolist()), 128)
    # after a third of the output, every source is within a quantum for each level of its proportion
    early = found["sequence"] < sources * 1600 // 128 // 3
    held = np.bincount(found["row"][early], found["length"][early], minlength=len(asked))
    target = 1600 / 3 * 2 * np.array(wanted)[asked] / 4
    assert np.abs(held - target).max() <= 16 * (1 + len(plan.levels)) + 0.01 * target.max()


def test_packed_documents_hold_every_id_once(spark, docs, word_ids):
    for payload in ("tokens", "ids_crc32"):
        rows = packing.pack_documents(docs, work_path(spark, "packing"), tokenizer_file("word_bpe_49k.json"),
                                      window=256, quantum=32, payload=payload).collect()
        check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 256)
        texts = {}
        for doc in docs.collect():
            texts.setdefault(doc.doc_id, []).append(word_ids(doc.text))
        for r in rows:
            cut = [ids[r.start:r.start + r.length] for ids in texts[r.doc_id] if len(ids) == r.doc_tokens]
            assert (r.tokens if payload == "tokens" else r.ids_crc32) in (
                cut if payload == "tokens" else list(map(checksum, cut)))
        assert sum(r.length for r in rows) == sum(len(ids) for several in texts.values() for ids in several)


def test_packing_follows_given_shares(spark):
    docs = spark.createDataFrame([(i, "word " * 400, "ab"[i % 2]) for i in range(40)], "doc_id bigint, text string, source string")
    rows = packing.pack_documents(docs, work_path(spark, "packing"), tokenizer_file("word_bpe_49k.json"),
                                  shares={"a": 0.75, "b": 0.25}, window=512, quantum=64).collect()
    early = [r for r in rows if r.sequence_id < 16]
    assert sum(r.length for r in early if r.source == "a") == pytest.approx(0.75 * 16 * 512, abs=64)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    tokenizer = tokenizer_file("word_bpe_49k.json")
    path = work_path(spark, "token_files")
    token_files.write_token_files(none, path, tokenizer)
    assert token_files.token_checksums(spark, path).count() == 0
    assert packing.pack_documents(none, work_path(spark, "packing"), tokenizer).count() == 0
    assert bpe.encode_documents(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
