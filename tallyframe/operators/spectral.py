"""Largest singular value of each problem's sparse matrix.

Problems up to ``local_max_nnz`` entries are solved exactly, one problem per
``applyInPandas`` group: the size check bounds what any group holds.  The
matrix is compacted to the rows and columns it uses and the largest
eigenvalue of its smaller Gram matrix is taken (a dense symmetric
eigensolver for moderate sizes, a sparse Lanczos iteration beyond that).
Larger problems are solved by a distributed Lanczos iteration on
A-transpose-A: each step is two sparse matrix-vector products written as
joins and sums, every problem still active advances together, and a problem
stops once its largest Ritz value settles.  At any size a matrix with a NaN
has NaN, one with an infinite cell infinity, and a value that doesn't settle
is an error.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import checkpointed, fresh_dir, ship_by_value

ship_by_value(sys.modules[__name__])

KEY = "pair_id"
DENSE_MAX_DIM = 300


def _top_ritz_value(alphas: list, betas: list) -> float:
    """Largest eigenvalue of the Lanczos tridiagonal matrix."""
    k = len(alphas)
    t = np.diag(np.asarray(alphas, dtype=float))
    if k > 1:
        off = np.asarray(betas[: k - 1], dtype=float)
        t += np.diag(off, 1) + np.diag(off, -1)
    return float(np.linalg.eigvalsh(t)[-1])


def _sigma_dense(rows, cols, vals, n_rows, n_cols) -> float:
    a = np.zeros((n_rows, n_cols))
    np.add.at(a, (rows, cols), vals)
    gram = a @ a.T if n_rows <= n_cols else a.T @ a
    top = np.linalg.eigvalsh(gram)[-1]
    return float(np.sqrt(max(top, 0.0)))


def _sigma_lanczos(rows, cols, vals, n_rows, n_cols, tol=1e-14, max_iter=3000) -> float:
    """Largest singular value by Lanczos on A-transpose-A with sparse products."""
    rng = np.random.default_rng(12345)
    v = rng.random(n_cols) + 0.5
    v /= np.linalg.norm(v)
    v_prev = np.zeros(n_cols)
    alphas, betas = [], []
    beta, theta_prev = 0.0, None
    for _ in range(max_iter):
        y = np.bincount(rows, weights=vals * v[cols], minlength=n_rows)
        w = np.bincount(cols, weights=vals * y[rows], minlength=n_cols) - beta * v_prev
        alpha = float(w @ v)
        w -= alpha * v
        beta = float(np.linalg.norm(w))
        alphas.append(alpha)
        betas.append(beta)
        theta = _top_ritz_value(alphas, betas)
        if beta <= 1e-12 * max(abs(theta), 1e-300) or (
                theta_prev is not None and abs(theta - theta_prev) <= tol * abs(theta)):
            break
        theta_prev = theta
        v_prev, v = v, w / beta
    else:
        raise RuntimeError(f"no settled singular value after {max_iter} steps")
    return float(np.sqrt(max(theta, 0.0)))


def problem_sigma(pdf: pd.DataFrame) -> pd.DataFrame:
    """Largest singular value of one problem's finite cells (``row_idx, col_idx, value``)."""
    key = int(pdf[KEY].iloc[0])
    vals = pdf["value"].to_numpy(dtype=float)
    _, rows = np.unique(pdf["row_idx"].to_numpy(), return_inverse=True)
    _, cols = np.unique(pdf["col_idx"].to_numpy(), return_inverse=True)
    n_rows, n_cols = int(rows.max()) + 1, int(cols.max()) + 1
    if min(n_rows, n_cols) <= DENSE_MAX_DIM and n_rows * n_cols <= 40_000_000:
        sigma = _sigma_dense(rows, cols, vals, n_rows, n_cols)
    else:
        sigma = _sigma_lanczos(rows, cols, vals, n_rows, n_cols)
    return pd.DataFrame({KEY: [key], "sigma": [sigma]})


def _cut(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` and read it back: a fresh plan for the next iteration."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _distributed_sigma(spark: SparkSession, cells: DataFrame, tol: float,
                       max_iter: int) -> DataFrame:
    """Lanczos iteration on A-transpose-A over many problems at once.

    Each step applies A and then A-transpose as joins and sums, and one
    aggregate per problem yields the step's two Lanczos coefficients; the
    small tridiagonal eigenproblem is solved on the driver, one per active
    problem.  The largest Ritz value converges far faster than a power
    iteration when the top singular values are close, and it never exceeds
    the true value.  The vectors are written to the scratch folder every
    step, so plans stay small however many steps run.
    """
    work = fresh_dir(spark, "lanczos")
    a = _cut(cells.select(KEY, F.col("row_idx").alias("i"), F.col("col_idx").alias("j"),
                          F.col("value").alias("a")), f"{work}/a0")
    # A positive start vector with per-index variation, so it is not
    # orthogonal to the top singular vector.
    start = F.lit(1.0) + (F.abs(F.xxhash64(KEY, "j")) % 1000) / F.lit(1000.0)
    v = a.select(KEY, "j").distinct().withColumn("v", start)
    v = _cut(v.join(v.groupBy(KEY).agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("_n")), KEY).select(
        KEY, "j", (F.col("v") / F.col("_n")).alias("v"), F.lit(0.0).alias("vp")), f"{work}/v0")
    alphas: dict = {}
    betas: dict = {}
    estimate: dict = {}
    done: dict = {}
    for step_no in range(1, max_iter + 1):
        av = a.join(v.select(KEY, "j", "v"), [KEY, "j"]).groupBy(KEY, "i").agg(
            F.sum(F.col("a") * F.col("v")).alias("y"))
        u = a.join(av, [KEY, "i"]).groupBy(KEY, "j").agg(F.sum(F.col("a") * F.col("y")).alias("u"))
        prev_beta = spark.createDataFrame(
            [(k, (betas[k][-1] if betas.get(k) else 0.0)) for k in estimate or
             [r[KEY] for r in v.select(KEY).distinct().collect()]],
            f"{KEY} BIGINT, _bp DOUBLE")
        w = (v.join(u, [KEY, "j"], "left").join(F.broadcast(prev_beta), KEY)
             .select(KEY, "j", "v", (F.coalesce(F.col("u"), F.lit(0.0))
                                     - F.col("_bp") * F.col("vp")).alias("w")))
        w = _cut(w, f"{work}/w{step_no}")
        sums = w.groupBy(KEY).agg(F.sum(F.col("w") * F.col("v")).alias("alpha"),
                                  F.sum(F.col("w") * F.col("w")).alias("ww")).collect()
        active = []
        for row in sums:
            key, alpha = row[KEY], float(row["alpha"])
            beta = float(np.sqrt(max(float(row["ww"]) - alpha * alpha, 0.0)))
            alphas.setdefault(key, []).append(alpha)
            betas.setdefault(key, []).append(beta)
            theta = _top_ritz_value(alphas[key], betas[key])
            scale = max(abs(theta), 1e-300)
            settled = key in estimate and abs(theta - estimate[key]) <= tol * scale
            estimate[key] = theta
            if settled or beta <= 1e-12 * max(abs(theta), 1e-300):
                done[key] = float(np.sqrt(max(theta, 0.0)))
            else:
                active.append((key, alpha, beta))
        for key in list(estimate):
            if key not in done and key not in {k for k, _, _ in active}:
                done[key] = float(np.sqrt(max(estimate[key], 0.0)))
        if not active:
            break
        coeffs = spark.createDataFrame(active, f"{KEY} BIGINT, _alpha DOUBLE, _beta DOUBLE")
        v = _cut(w.join(F.broadcast(coeffs), KEY).select(
            KEY, "j", ((F.col("w") - F.col("_alpha") * F.col("v")) / F.col("_beta")).alias("v"),
            F.col("v").alias("vp")), f"{work}/v{step_no}")
        a = a.join(F.broadcast(coeffs.select(KEY)), KEY, "left_semi")
        estimate = {k: estimate[k] for k, _, _ in active}
    else:
        raise RuntimeError(f"no settled singular value for {len(active)} problems after {max_iter} steps")
    return spark.createDataFrame(sorted(done.items()), f"{KEY} BIGINT, sigma DOUBLE")


def largest_singular_values(spark: SparkSession, cells: DataFrame, local_max_nnz: int = 2_000_000,
                            tol: float = 1e-12, max_iter: int = 300) -> DataFrame:
    """``(pair_id, sigma)`` for every problem in ``cells (pair_id, row_idx, col_idx, value)``."""
    # Spark orders NaN above infinity.
    sizes = cells.groupBy(KEY).agg(F.count(F.lit(1)).alias("_nnz"), F.max(F.abs("value")).alias("sigma"))
    finite = F.col("sigma") < float("inf")
    small_keys = sizes.where(finite & (F.col("_nnz") <= local_max_nnz)).select(KEY)
    big_keys = sizes.where(finite & (F.col("_nnz") > local_max_nnz)).select(KEY).transform(checkpointed)
    small = cells.join(small_keys, KEY, "left_semi").groupBy(KEY).applyInPandas(
        problem_sigma, f"{KEY} BIGINT, sigma DOUBLE").unionByName(sizes.where(~finite).select(KEY, "sigma"))
    if big_keys.limit(1).count() == 0:
        return small
    big = cells.join(big_keys, KEY, "left_semi")
    return small.unionByName(_distributed_sigma(spark, big, tol, max_iter))
