"""Ordinary least squares from one aggregation pass.

X'X and X'y are sums of products over the rows, so they are computed by one
global aggregate with map-side partial sums: every task ships one row of
(p + 1)^2 numbers whatever its input size.  The small normal system is
solved on the driver with the pseudo-inverse, which gives the minimum-norm
solution when the design is rank-deficient.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normal_equations(df: DataFrame, features: Sequence[str], target: str) -> tuple[np.ndarray, np.ndarray, int]:
    """(X'X, X'y, rows) with an intercept column first."""
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"_xx_{i}_{j}"))
        aggs.append(F.sum(cols[i] * y).alias(f"_xy_{i}"))
    row = df.agg(*aggs).first()
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"_xx_{i}_{j}"] or 0.0
        xty[i] = row[f"_xy_{i}"] or 0.0
    return xtx, xty, int(row["_n"])


def least_squares(df: DataFrame, features: Sequence[str], target: str) -> tuple[np.ndarray, int]:
    """Coefficients [intercept, *features] minimising squared error (minimum norm if not unique), and rows used."""
    xtx, xty, n = normal_equations(df, features, target)
    if n == 0:
        return np.full(len(features) + 1, np.nan), 0
    return np.linalg.pinv(xtx, rcond=1e-12, hermitian=True) @ xty, n
