"""Top-1 and top-n per key.

All three use ``row_number`` over a key window followed by a rank filter.
Catalyst turns that shape into a partial ``WindowGroupLimit`` before the
shuffle, so each map task forwards at most ``n`` rows per key: a key holding a
third of the data still ships only ``n`` rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column], n: int, rank_col: str | None = None
) -> DataFrame:
    """Keep the first ``n`` rows of each key in ``order_by`` order; optionally expose the 1-based rank."""
    w = Window.partitionBy(*_as_cols(keys)).orderBy(*order_by)
    ranked = df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) <= n)
    if rank_col:
        return ranked.withColumnRenamed(_RANK, rank_col)
    return ranked.drop(_RANK)


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """Keep the last row of each key, where ``order_by`` lists the sort keys already in descending form."""
    return top_n_per_group(df, keys, order_by, 1)


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column], where: Column | None = None
) -> DataFrame:
    """Filter with ``where`` first, then keep the first eligible row of each key."""
    eligible = df if where is None else df.where(where)
    return top_n_per_group(eligible, keys, order_by, 1)
