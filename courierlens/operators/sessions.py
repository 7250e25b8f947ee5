"""Gap-based sessionisation that stays parallel when one key holds a large share of the rows.

A plain ``lag`` over a window partitioned by the key would sort every row of
a hot key in one task.  Here the rows are first cut into (key, time bucket)
slices; each slice is ordered on its own, and only one summary row per slice
(first time, last time, last session start) crosses slices through a small
window over the summaries.  A session may span any number of slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlens.functions import hour_start


def sessionize(df: DataFrame, key: str, ts: str, max_gap_seconds: int, bucket: Column | None = None) -> DataFrame:
    """Add ``session_start`` to every row with a non-NULL key and time.

    A session starts at a key's first row and wherever the gap to the previous
    row's time exceeds ``max_gap_seconds`` (a gap of exactly that much continues
    it).  ``bucket`` picks the slice of a row and must not decrease with time;
    by default it is the clock hour.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn(
        "_slice", bucket if bucket is not None else hour_start(F.col(ts))
    )
    slice_w = Window.partitionBy(key, "_slice").orderBy(ts)
    with_prev = rows.withColumn("_prev", F.lag(ts).over(slice_w))

    # Last time of the previous non-empty slice of the same key, from one summary row per slice.
    slices = rows.groupBy(key, "_slice").agg(F.max(ts).alias("_slice_last"))
    key_w = Window.partitionBy(key).orderBy("_slice")
    slices = slices.withColumn("_prev_slice_last", F.lag("_slice_last").over(key_w)).drop("_slice_last")

    gap_ok = F.timestamp_diff("MICROSECOND", F.col("_prev_any"), F.col(ts)) <= F.lit(max_gap_seconds * 1_000_000)
    flagged = (
        with_prev.join(slices, [key, "_slice"], "left")
        .withColumn("_prev_any", F.coalesce(F.col("_prev"), F.col("_prev_slice_last")))
        .withColumn("_starts", F.col("_prev_any").isNull() | ~gap_ok)
        .drop("_prev", "_prev_slice_last", "_prev_any")
    )

    # Latest session start within the slice up to each row; rows before the slice's first start
    # belong to the last start carried over from earlier slices.
    running = slice_w.rangeBetween(Window.unboundedPreceding, Window.currentRow)  # peers at one time share a start
    flagged = flagged.withColumn("_local_start", F.max(F.when(F.col("_starts"), F.col(ts))).over(running))
    carried = (
        flagged.groupBy(key, "_slice")
        .agg(F.max(F.when(F.col("_starts"), F.col(ts))).alias("_slice_start"))
        .withColumn(
            "_carried_start",
            F.last("_slice_start", ignorenulls=True).over(key_w.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .drop("_slice_start")
    )
    return (
        flagged.join(carried, [key, "_slice"], "left")
        .withColumn("session_start", F.coalesce(F.col("_local_start"), F.col("_carried_start")))
        .drop("_slice", "_starts", "_local_start", "_carried_start")
    )
