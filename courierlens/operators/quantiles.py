"""Exact nearest-rank percentiles that stay parallel inside a hot group.

``percentile_disc`` and a window ordered within each group both hold a whole
group in one task.  Here equal values are counted first, and each group is cut
into slices by a fixed function of the value.  A running sum over the slices'
sizes tells which slice holds a wanted position; only the distinct values of
that slice are then put in order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, probs: Mapping[str, float], slice_width: float = 1.0
) -> DataFrame:
    """Per group of ``keys``: for each named p, the value at position ceil(p * n) in ascending order.

    ``n`` counts the non-NULL values of the group; a group without values is
    absent.  p = 0.5 gives the lower median.  ``slice_width``, in units of the value,
    only balances the work.  Output: ``keys`` plus one double column per entry of ``probs``.
    """
    keys = list(keys)
    counted = (
        df.select(*keys, value.cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count("*").alias("_same"))
        .withColumn("_slice", F.floor(F.col("_v") / slice_width))
    )
    slices = counted.groupBy(*keys, "_slice").agg(F.sum("_same").alias("_size"))
    upto = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.select(
        *keys, "_slice", "_size", F.sum("_size").over(upto).alias("_upto"), F.sum("_size").over(Window.partitionBy(*keys)).alias("_n")
    )
    # Wanted positions per group: ceil(p * n) in exact integer arithmetic, clamped to 1..n.
    wanted = []
    for name, p in probs.items():
        share = Fraction(p).limit_denominator(1_000_000)
        position = F.expr(f"(_n * {share.numerator} + {share.denominator - 1}) div {share.denominator}")
        wanted.append(F.struct(F.lit(name).alias("_name"), F.greatest(F.lit(1), F.least("_n", position)).cast("bigint").alias("_pos")))
    holding = (
        slices.select(*keys, "_slice", (F.col("_upto") - F.col("_size")).alias("_before"), "_upto", F.explode(F.array(*wanted)).alias("_w"))
        .where((F.col("_w._pos") > F.col("_before")) & (F.col("_w._pos") <= F.col("_upto")))
        .select(*[F.col(k).alias(f"_h_{k}") for k in keys], F.col("_slice").alias("_h_slice"), "_before", "_w._name", "_w._pos")
    )
    same_slice = counted["_slice"] == holding["_h_slice"]
    for k in keys:
        same_slice = same_slice & counted[k].eqNullSafe(holding[f"_h_{k}"])
    in_slice = Window.partitionBy(*keys, "_name").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.join(holding, same_slice).withColumn("_last", F.col("_before") + F.sum("_same").over(in_slice))
    picked = ranked.where((F.col("_last") >= F.col("_pos")) & (F.col("_last") - F.col("_same") < F.col("_pos")))
    return picked.groupBy(*keys).pivot("_name", list(probs)).agg(F.first("_v"))


def nearest_rank_position(n: int, p: float) -> int:
    """Position ceil(p * n), clamped to 1..n, in exact arithmetic."""
    return max(1, min(n, math.ceil(Fraction(p).limit_denominator(1_000_000) * n)))
