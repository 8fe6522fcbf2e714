"""Matrix parsing, products on shapes, skew salting and spectral results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyframe.operators.spectral import largest_singular_values


def entries(spark, lines, pair=1):
    rows = [(pair, i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "pair_id long, line_no long, value string")


def dense_lines(tag, m):
    return [f"{tag},{i},{j},{v}" for i, row in enumerate(m) for j, v in enumerate(row)]


def as_dict(m):
    return {(i, k): v for i, row in enumerate(m) for k, v in enumerate(row)}


A2, B2 = [[1, 2], [3, 4]], [[5, 6], [7, 8]]


def test_distributed_lanczos(spark):
    rng = np.random.default_rng(3)
    rows, want = [], {}
    for p in range(2):
        m = rng.random((5, 4))
        m[0, 0] += 8.0
        want[p] = np.linalg.norm(m, 2)
        rows += [(p, i, j, float(m[i, j])) for i in range(5) for j in range(4)]
    # Close top singular values, where a plain power iteration crawls.
    q1, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    q2, _ = np.linalg.qr(rng.standard_normal((10, 10)))
    close = q1[:, :10] @ np.diag([10.0, 9.999, 9.99, 5, 4, 3, 2, 1, 0.5, 0.1]) @ q2.T
    want[2] = np.linalg.norm(close, 2)
    rows += [(2, i, j, float(close[i, j])) for i in range(12) for j in range(10)]
    cells = spark.createDataFrame(rows, "pair_id long, row_idx long, col_idx long, value double")
    got = {r["pair_id"]: r["sigma"]
           for r in largest_singular_values(spark, cells, local_max_nnz=0).collect()}
    for p, w in want.items():
        assert abs(got[p] - w) <= 1e-9 * w


@pytest.mark.parametrize("most", [0, 100])
def test_singular_values_of_odd_matrices(spark, most):
    rows = [(1, 0, 0, float("nan")), (1, 0, 1, float("inf")), (2, 0, 0, float("-inf")), (2, 1, 1, 1.0), (3, 0, 0, -4.0)]
    cells = spark.createDataFrame(rows, "pair_id long, row_idx long, col_idx long, value double")
    got = {r["pair_id"]: r["sigma"] for r in largest_singular_values(spark, cells, local_max_nnz=most).collect()}
    assert np.isnan(got[1]) and got[2] == float("inf") and abs(got[3] - 4.0) < 1e-12


def test_unsettled_singular_value_is_an_error(spark):
    rng = np.random.default_rng(5)
    rows = [(1, i, j, float(v)) for (i, j), v in np.ndenumerate(rng.random((9, 9)))]
    cells = spark.createDataFrame(rows, "pair_id long, row_idx long, col_idx long, value double")
    with pytest.raises(RuntimeError, match="no settled"):
        largest_singular_values(spark, cells, local_max_nnz=0, max_iter=2)


def test_local_solver_paths_match_numpy():
    import pandas as pd

    from tallyframe.operators.spectral import problem_sigma

    rng = np.random.default_rng(21)
    # Above the dense size bound, so the sparse Lanczos path runs.
    q1, _ = np.linalg.qr(rng.standard_normal((420, 420)))
    q2, _ = np.linalg.qr(rng.standard_normal((350, 350)))
    s = np.linspace(20.0, 1.0, 350)
    s[1] = 19.9995
    m = q1[:, :350] @ np.diag(s) @ q2.T
    i, j = np.nonzero(m)
    pdf = pd.DataFrame({"pair_id": 9, "row_idx": i + 5, "col_idx": j * 2, "value": m[i, j]})
    got = problem_sigma(pdf)["sigma"].iloc[0]
    assert abs(got - np.linalg.norm(m, 2)) <= 1e-9 * np.linalg.norm(m, 2)
    zeros = pd.DataFrame({"pair_id": [1, 1], "row_idx": [0, 3], "col_idx": [0, 1], "value": [0.0, 0.0]})
    assert problem_sigma(zeros)["sigma"].iloc[0] == 0.0
