import numpy as np
from comparison import data

from fundlake.llm.neighbours import search


def brute(rows, k):
    """Nearest others of every tenth id: by score, then id. ``rows`` are distinct by id."""
    want = {}
    for q, x in rows:
        if q % 10 == 0:
            scored = sorted((-float(np.dot(x, v)), i) for i, v in rows if i != q)
            want[q] = [(i, round(-s, 9)) for s, i in scored[:k]]
    return want


def found(result):
    got = {}
    for r in result.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r.rank == len(got[r.query_id])
    return got


def test_small_tables_are_exact_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4)]) for i in range(60)]
    rows = [(i, v if any(v) else [1.0, 0.0, 0.0, 0.0]) for i, v in rows]
    rows += [(i, [2.0, 2.0, 2.0, 2.0]) for i in range(60, 95)]  # many equal vectors
    odd = [(100, None), (110, [0.0] * 4), (120, [1.0, None, 1.0, 1.0]), (130, [float("nan"), 1.0, 1.0, 1.0]),
           (140, [float("inf"), 1.0, 1.0, 1.0]), (150, [1.0]), (None, [1.0] * 4), rows[0], rows[0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, score string")
    assert found(search(table, table.where("vec_id % 10 = 0"), k=5)) == brute(rows, 5)


def test_vectors_are_compared_with_those_of_their_length(spark):
    rng = np.random.default_rng(8)
    parts = [[(i, rng.standard_normal(n).tolist()) for i in range(first, 90, 3)] for first, n in ((0, 4), (1, 6), (2, 5))]
    table = spark.createDataFrame(sum(parts, []) + [(100, [1.0] * 9)], "vec_id long, embedding array<double>")
    want = {q: near for part in parts for q, near in brute(part, 5).items()}
    assert found(search(table, table.where("vec_id % 10 = 0"), k=5)) == want
    assert search(table.where("size(embedding) > 4"), table.where("size(embedding) = 4"), k=5).count() == 0


def test_fewer_candidates_than_asked_and_empty(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    assert found(search(table, table.where("vec_id = 0"), k=20)) == {0: [(1, 4.0)]}
    assert search(table.limit(0), table.limit(0)).count() == 0


def test_rare_vectors_beside_large_clusters_get_whole_lists(spark):
    rows = [(i, [10.0 * (i % 7 == j) for j in range(7)] + [0.0]) for i in range(700)]
    rows += [(i, [1.0] * 7 + [1000.0 + i]) for i in range(700, 703)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = found(search(table, table.where("vec_id % 50 = 0 or vec_id >= 700"), k=20))
    assert {q: len(near) for q, near in got.items()} == dict.fromkeys([*range(0, 701, 50), 701, 702], 20)
    assert [i for i, _ in got[700][:2]] == [702, 701]


def test_recall_against_brute_force(spark):
    table = spark.read.parquet(data("sf0.1") + "/embeddings.parquet")
    got = found(search(table, table.where("vec_id % 10 = 0"), k=20))
    want = brute([(r.vec_id, np.array(r.embedding, float)) for r in table.collect()], 20)
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
