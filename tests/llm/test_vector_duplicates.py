"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from fundlake.llm import vector_duplicates


def by_all_pairs(rows, cosine):
    """Links and smallest reachable id of each row."""
    ok = {}
    for i, (_, v) in enumerate(rows):
        if v is not None and None not in v and np.isfinite(v).all() and any(v):
            ok[i] = np.array(v) / np.linalg.norm(v)
    near = {i: [j for j in ok if j != i and len(ok[j]) == len(ok[i]) and ok[i] @ ok[j] >= cosine] for i in ok}
    out = []
    for i, (vec_id, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(near.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        out.append((vec_id, len(near.get(i, [])), least := min(rows[j][0] for j in seen), vec_id == least))
    return sorted(out)


@pytest.mark.parametrize("block", [8 << 20, 64])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    rng = np.random.default_rng(1)
    rows = []
    for dim, n in ((16, 200), (48, 150), (1, 4)):
        base = rng.standard_normal((n, dim))
        for v in base:
            rows += [v, *(v + rng.standard_normal(dim) * rng.choice([0.1, 0.3, 0.5]) for _ in range(rng.integers(0, 3)))]
    rows += [rows[0], rows[0] * 3, rows[0] * 1e200, rows[0] * 1e-200, -rows[0]]
    rows = [v.tolist() for v in rows] + [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16]
    ids = rng.permutation(len(rows)).tolist()
    rows = list(zip(ids, rows))
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, node int")
    found = sorted(map(tuple, vector_duplicates.near_duplicates(frame).collect()))
    want = by_all_pairs([(i, None if v is None or not v else (np.array(v) / max(map(abs, v))).tolist() if None not in v and np.isfinite(v).all() and any(v) else v)
                         for i, v in rows], 0.9)
    assert found == want and sum(r[1] for r in want) > 100


def test_codes_leave_few_pairs_and_estimate_without_bias():
    rng = np.random.default_rng(2)
    x = rng.standard_normal((4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    codes, factors = vector_duplicates.encode(x)
    signs = (np.unpackbits(codes, axis=1).astype(float) * 2 - 1) / 8
    products = signs @ (x @ vector_duplicates.rotation(64)).T
    apart = ~np.eye(len(x), dtype=bool)
    assert np.allclose(np.diag(products), factors)
    assert abs((products / factors[:, None] - x @ x.T)[apart].mean()) < 1e-3
    assert (products >= vector_duplicates.least_products(factors, 64, 0.9)[:, None])[apart].mean() < 1e-3


def test_no_rows_give_no_rows(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_duplicates.near_duplicates(frame).count() == 0
