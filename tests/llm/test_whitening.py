"""Whitened embeddings against numpy, on invented vectors."""

import numpy as np
import pytest

from carepulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def expected(x, weights):
    """Sums, squared distances and whitened vectors, in plain numpy."""
    n, sums = int(weights.sum()), (x * weights[:, None]).sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ (centred * weights[:, None]) / n)
    order = np.argsort(-values)[:4]
    return (n, [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x],
            np.abs(centred @ axes[:, order] / np.sqrt(values[order])), values[order] / values.sum())


@pytest.mark.parametrize("weighted", [False, True])
def test_equals_numpy_with_many_copies(spark, weighted):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 1]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), None) for i in range(400)]  # one vector in most rows
    rows += [(5000, None, None), (5001, [1.0, None] * 3, None), (5002, [float("nan")] * 6, None),
             (5003, [float("inf")] * 6, None)]
    found = whitening.whiten(whitening.quantised(spark.createDataFrame(rows, SCHEMA)),
                             weighted=weighted).collect()
    assert len(found) == 700
    x = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(np.int64)
    weights = np.where(np.arange(300) == 0, 401 if weighted else 1, 1)
    n, distances, whitened, explained = expected(x, weights)
    for row in found:
        at = row.vec_id if row.vec_id < 1000 else 0
        assert (row.n, row.deviation) == (n, distances[at])
        assert np.allclose(np.abs(row.whitened), whitened[at], atol=1e-9)
        assert np.allclose(row.explained, explained) and row.identity_error < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0, 5.0], None), (1, [0.0, 0.0, 5.0], None), (None, [2.0], None),
            (3, [], None), (4, [1e30, 0.0, 0.0], None)]
    few = spark.createDataFrame(rows[:2], SCHEMA)
    found = whitening.whiten(whitening.quantised(few)).collect()
    assert [r.whitened[1:] for r in found] == [[None, None]] * 2
    assert sorted(round(r.whitened[0], 9) for r in found) == [-1, 1]
    assert whitening.whiten(whitening.quantised(spark.createDataFrame(rows[:4], SCHEMA))).count() == 4
    huge = whitening.whiten(whitening.quantised(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(huge) == 5 and all(r.identity_error < 1e-6 for r in huge)
    assert whitening.whiten(whitening.quantised(few.limit(0))).count() == 0
    same = whitening.whiten(whitening.quantised(few.where("embedding[0] = 1"))).first()
    assert same.whitened == [None] * 3 and same.explained == [0.0] * 3 and same.deviation == 0
