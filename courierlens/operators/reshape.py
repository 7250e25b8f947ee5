"""Reshaping: flag unpivots and schema-conforming unions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_flags(
    df: DataFrame, keep: Sequence[Column], branches: Sequence[tuple[str, Column]], label_col: str
) -> DataFrame:
    """Emit one row per branch whose condition holds, labelled with the branch label.

    Every branch reads the same scan: the labels are gathered into one array
    and exploded, instead of one filtered scan per branch.  NULL elements are
    removed after the explode, which keeps the generator inside codegen.
    """
    labels = F.array(*[F.when(cond, F.lit(label)) for label, cond in branches])
    return (
        df.select(*keep, F.explode(labels).alias(label_col))
        .where(F.col(label_col).isNotNull())
    )


def conform(df: DataFrame, columns: Sequence[tuple[str, Column, str]]) -> DataFrame:
    """Project ``df`` onto a target schema given as (name, expression, type) triples."""
    return df.select(*[expr.cast(dtype).alias(name) for name, expr, dtype in columns])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames that share column names, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def different_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of the distinct rows of ``df``: rows that differ elsewhere only each stay.

    A digest stands in for the other columns, so long texts are read but not shuffled.
    """
    whole = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns]))
    return df.select(*columns, F.unhex(F.sha2(whole, 256)).alias("_row")).distinct().drop("_row")
