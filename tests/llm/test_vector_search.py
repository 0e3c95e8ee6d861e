import numpy as np
import pytest

from tessera.llm import near_search
from tessera.llm import vectors as blocks
from tessera.llm.exact_search import top_products
from tessera.llm.near_search import nearest_vectors


def brute_force(rows, asked, k):
    """k best (id, score) per query, ties to the smaller id."""
    out = {}
    for q, x in asked:
        scores = [(-float(np.dot(x, v)), i) for i, v in rows if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def result(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("block", [blocks.BLOCK, 64])
def test_exact_search_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(blocks, "BLOCK", block)
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(600, 8)) * rng.choice([1, 30, 900], 600)[:, None]).astype(int)
    data[100:300] = data[100]
    data[5] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(9000, None), (9001, []), (9002, [1, None, *[1] * 6]), (9003, [5])]
    table = spark.createDataFrame(rows + odd, "id bigint, vector array<bigint>")
    got = result(top_products(table, table.filter("id % 50 = 0"), 5))
    assert got == brute_force(rows, rows[::50], 5)


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, -4])], "id bigint, vector array<bigint>")
    for search in (top_products, nearest_vectors):
        assert result(search(table, table, 5)) == {1: [(2, -5)], 2: [(1, -5)]}
        assert search(table.limit(0), table.limit(0), 5).count() == 0


@pytest.mark.parametrize("full", [near_search.FULL, 100])
def test_learnt_partitions_find_most_neighbours(spark, monkeypatch, full):
    monkeypatch.setattr(near_search, "FULL", full)
    rng = np.random.default_rng(3)
    data = rng.normal(size=(4000, 24)) + 1.5 * rng.normal(size=(20, 24))[rng.integers(0, 20, 4000)]
    data = (data / np.linalg.norm(data, axis=1, keepdims=True)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [float("inf")] * 24)]
    table = spark.createDataFrame(rows + odd, "id bigint, vector array<float>")
    got = result(nearest_vectors(table, table.filter("id % 20 = 0"), 20))
    want = brute_force(rows, rows[::20], 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    found = np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want])
    assert found >= 0.9
    for q, near in got.items():
        for i, score in near:
            assert score == pytest.approx(float(np.dot(data[q].astype(float), data[i].astype(float))), abs=1e-12)


def test_equal_rows_count_once(spark):
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.integers(-50, 50, (60, 6)))]
    for search, kind in ((top_products, "bigint"), (nearest_vectors, "double")):
        table = spark.createDataFrame(rows, "id bigint, vector array<bigint>").selectExpr(
            "id", f"cast(vector as array<{kind}>) vector")
        twice = table.union(table)
        assert result(search(twice, twice.filter("id % 10 = 0"), 5)) == brute_force(rows, rows[::10], 5)
