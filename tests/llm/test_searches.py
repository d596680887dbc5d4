"""Vector searches and near-duplicate components against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lodestar.llm import jobs, simhash
from lodestar.llm.components import connected_components
from lodestar.llm.neighbours import CrossPolytope, fit_index, hadamard, nearest_neighbours
from lodestar.llm.top_products import best_products, segment_statistics, top_products

VECTORS = "vec_id bigint, vector array<double>, score double, rank string"


def vectors(spark, values, ids=None):
    """Rows with clashing column names, and rows that take no part."""
    rows = [(i, v, 0.5, "x") for i, v in zip(ids or range(len(values)), values)]
    odd = [(900, None), (950, []), (901, [float("nan")] * len(values[0])), (902, [None] * len(values[0])),
           (903, [float("inf")] * len(values[0])), (None, values[0]), (850, [1.0])]
    return spark.createDataFrame(rows + [(i, v, None, None) for i, v in odd], VECTORS)


def brute_force(values, queries, k, score):
    found = set()
    for q in queries:
        ranked = sorted((-score(values[q], v), i) for i, v in enumerate(values) if i != q)
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(ranked[:k], 1)}
    return found


def test_top_products_are_exact_with_ties(spark):
    draw = np.random.default_rng(1)
    values = draw.integers(-3, 4, (300, 20)).astype(float).tolist()
    values[7] = values[8] = values[50]
    expected = brute_force(values, range(0, 300, 50), 5, lambda a, b: int(np.dot(a, b)))
    rows = vectors(spark, values)
    for blocks in ({}, {"block_rows": 40, "block_queries": 2}, {"cell_rows": 20, "block_rows": 9, "block_queries": 2}):
        assert {tuple(r) for r in top_products(rows, F.col("vec_id") % 50 == 0, **blocks).collect()} == expected
    # repeated rows count once, and fewer rows than k are all returned
    assert {tuple(r) for r in top_products(rows.union(rows), F.col("vec_id") % 50 == 0).collect()} == expected
    few = vectors(spark, values[:3])
    assert [r.vec_id for r in top_products(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [
        i for _, _, i, _ in sorted(brute_force(values[:3], [0], 5, lambda a, b: int(np.dot(a, b))))]
    assert top_products(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_top_product_job_leaves_out_vectors_that_are_not_finite(spark, tmp_path):
    values = [[float(i), 1.0] for i in range(10)] + [[float("inf"), 1.0], [float("nan"), 9.0], [None, 9.0], None]
    spark.createDataFrame(list(enumerate(values)), "vec_id bigint, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    found = jobs.embedding_top_products(spark, str(tmp_path)).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, i) for i in (1, 2, 3, 4, 5)]


def test_segment_bounds_hold_and_prune():
    draw = np.random.default_rng(2)
    a, b = draw.normal(size=(50, 17)), draw.normal(size=(60, 17))
    bounds = [segment_statistics(a, s) @ segment_statistics(b, s).T for s in (1, 4, 16)]
    assert all((bound >= a @ b.T - 1e-9).all() for bound in bounds)
    far = np.concatenate([np.full((5, 16), 9.0), np.zeros((5000, 16))])
    _, found, score, computed = best_products(np.array([-1]), np.ones((1, 16)), np.arange(len(far)), far, 5)
    assert sorted(found) == [0, 1, 2, 3, 4] and set(score) == {144.0} and computed < 2_100


def test_few_products_are_computed_for_vectors_with_structure(spark):
    draw = np.random.default_rng(5)
    steps = np.repeat(draw.integers(-40, 41, (60, 8)), 4, axis=1)
    values = (steps[draw.integers(0, 60, 12_000)] + draw.integers(-2, 3, (12_000, 32))).astype(float)
    values[:4_000] = steps[0] + draw.integers(-2, 3, (4_000, 32))  # a third of all rows are alike
    computed = spark.sparkContext.accumulator(0)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values.tolist())], "vec_id bigint, vector array<double>")
    found = top_products(rows, F.col("vec_id") % 50 == 0, cell_rows=100, computed=computed).collect()
    products = values[::50] @ values.T
    products[np.arange(240), np.arange(0, 12_000, 50)] = -np.inf
    expected = {(q * 50, rank, int(i), int(row[i])) for q, row in enumerate(products)
                for rank, i in enumerate(np.lexsort((np.arange(12_000), -row))[:5], 1)}
    assert {tuple(r) for r in found} == expected
    assert 0 < computed.value < 0.05 * 240 * 12_000


def test_neighbours_are_found_and_scored_exactly(spark):
    draw = np.random.default_rng(3)
    values = draw.normal(size=(1500, 24))
    values[3] = values[100] * 2  # same direction, so the same cosine as 100 but for rounding
    cosine = lambda a, b: float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))
    expected = {(q, i): s for q, _, i, s in brute_force(values.tolist(), range(0, 1500, 50), 5, cosine)}
    rows = vectors(spark, values.tolist())
    found = nearest_neighbours(rows, F.col("vec_id") % 50 == 0, bucket_rows=30).collect()
    assert len(found) == 150
    hits = [r for r in found if (r.query_id, r.vec_id) in expected]
    assert len(hits) >= 0.9 * len(expected)
    assert all(r.score == pytest.approx(expected[r.query_id, r.vec_id], abs=1e-12) for r in hits)
    assert (100, 3) in {(r.query_id, r.vec_id) for r in found if r["rank"] == 1}
    assert nearest_neighbours(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_neighbours_of_many_equal_vectors_have_the_smallest_ids(spark):
    rows = spark.createDataFrame([(i, [1.0, 2.0, 3.0]) for i in range(200)], "vec_id bigint, vector array<double>")
    found = nearest_neighbours(rows, F.col("vec_id") == 2, bucket_rows=20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 3, 4, 5]


def test_vectors_apart_from_all_others_find_their_neighbours(spark):
    draw = np.random.default_rng(9)
    values = np.concatenate([np.repeat(draw.normal(size=(15, 32)), 40, axis=0) + 0.01 * draw.normal(size=(600, 32)),
                             draw.normal(size=(60, 32))])
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(1000 + i, [float(i), 1.0]) for i in range(4)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    found = {}
    for row in nearest_neighbours(table, F.col("vec_id") >= 600, bucket_rows=100).collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert {q: len(ids) for q, ids in found.items()} == dict.fromkeys(range(600, 660), 5) | dict.fromkeys(range(1000, 1004), 3)


@pytest.mark.parametrize("depth", [1, 2])
def test_fitted_probes_find_close_neighbours(depth):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(200, 16))
    values = np.repeat(centres, 6, axis=0) + 0.2 * draw.normal(size=(1200, 16))
    index = CrossPolytope(16, tables=6, depth=depth)
    probes = index.probes_for(values, 5, 0.95)
    stored, asked = index.nearest(values), index.nearest(values[:120], probes)
    hit = [bool(set(stored[other]) & set(asked[q])) for q in range(120) for other in range(q // 6 * 6, q // 6 * 6 + 6)]
    assert np.mean(hit) > 0.93
    assert all(stored[q, 0] in asked[q] for q in range(120))


def test_large_tables_get_smaller_buckets():
    draw = np.random.default_rng(5)
    sample = np.repeat(draw.normal(size=(300, 16)), 6, axis=0) + 0.1 * draw.normal(size=(1800, 16))
    assert fit_index(draw.normal(size=(1800, 16)), 1_000, 5, 0.95, 6)[0].depth == 1
    assert fit_index(sample, 10**9, 5, 0.95, 6)[0].depth == 2


def test_hadamard_is_an_orthogonal_matrix():
    matrix = hadamard(np.eye(16))
    assert np.allclose(matrix @ matrix.T, np.eye(16)) and np.allclose(np.abs(matrix), 0.25)


def join_close(codes, distance):
    """Smallest place reachable over links of at most ``distance`` bits, by comparing all pairs."""
    root = list(range(len(codes)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= distance:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(codes))]


def near_codes(draw, count, bases, flips):
    return list({draw.choice(bases) ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, flips))})
                 for _ in range(count)})


def test_gray_index_links_what_all_pairs_link():
    draw = random.Random(5)
    for _ in range(60):
        distance = draw.choice([0, 1, 3, 5])
        codes = near_codes(draw, draw.randint(1, 120), [draw.getrandbits(64) for _ in range(4)], 6)
        order, root = simhash.link_close(np.zeros(len(codes), np.int64), np.array(codes, np.uint64), distance)
        assert join_close([codes[i] for i in order], distance) == root.tolist()


def test_large_buckets_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 40)
    draw = random.Random(6)
    codes = near_codes(draw, 300, [draw.getrandbits(63) for _ in range(3)], 5)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = simhash.close_codes(spark.createDataFrame([(c,) for c in signed], "fingerprint bigint"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    groups = {}
    for code, root in zip(signed, join_close(codes, 3)):
        groups.setdefault(root, set()).add(roots.get(code, code))
    assert all(len(found) == 1 for found in groups.values())
    assert len({next(iter(found)) for found in groups.values()}) == len(groups)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(7)
    words = ["Der", "naïve", "STRASSE", "ß x", "a\x1cb", "fox,", "Été", "of"] + [f"w{i}" for i in range(200)]
    texts = [None, "", " \n", "one", "one two", "x " * 70_000]
    for _ in range(12):
        text = draw.choices(words, k=400)
        texts += [" ".join(text)] * 2
        text[draw.randrange(400)] = "changed"
        texts.append("\t".join(text))
    rows = spark.createDataFrame([(i * 3, t, 1, "x") for i, t in enumerate(texts)] + [(9, texts[3], 2, "y")],
                                 "doc_id bigint, text string, fingerprint int, root string")
    codes = [plain_fingerprint(t) for t in texts]
    expected = {(i * 3, code, root * 3) for i, (code, root) in enumerate(zip(codes, join_close(codes, 3)))}
    found = simhash.near_duplicates(rows).collect()
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found} == expected
    assert len(found) == len(texts) + 1  # the repeated row stays
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).selectExpr("id a", "id - 1 b")
    other = spark.createDataFrame([(500, 501), (501, 501), (502, 500)], "a bigint, b bigint")
    found = {r.node: r.root for r in connected_components(chain.union(other)).collect()}
    assert found == {i: 0 for i in range(1, 200)} | {501: 500, 502: 500}


def test_one_text_of_a_repeated_id_stands_for_each_group(spark):
    words = lambda seed: " ".join(map(str, np.random.default_rng(seed).integers(0, 999, 60)))
    rows = spark.createDataFrame([(5, words(1)), (5, words(2)), (3, words(2)), (7, words(1)), (7, words(3)), (7, words(3)),
                                  (None, words(4))], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, rows, "")
    assert sorted(kept.collect(), key=str) == sorted(
        [(3, words(2)), (5, words(1)), (7, words(3)), (None, words(4))], key=str)
