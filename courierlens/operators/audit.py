"""Table audits: time range and row count of a table, and the keys it should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_freshness(df: DataFrame, name: str, time_col: str) -> DataFrame:
    """One row: table name, earliest and latest non-NULL time, and all rows (an empty table gives NULL, NULL, 0)."""
    return df.agg(
        F.min(time_col).alias("data_started_from"),
        F.max(time_col).alias("last_update_at"),
        F.count(F.lit(1)).alias("numbers_of_row"),
    ).select(
        F.lit(name).alias("table_name"),
        F.col("data_started_from").cast("timestamp_ntz").alias("data_started_from"),
        F.col("last_update_at").cast("timestamp_ntz").alias("last_update_at"),
        F.col("numbers_of_row").cast("bigint").alias("numbers_of_row"),
    )


def compare_keys(expected: DataFrame, stored: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row: distinct keys in ``expected`` and ``stored``, those only in one of them, and 'ok' or 'differs'.

    NULL is a key value like any other.
    """
    yes, no = F.lit(1), F.lit(0)
    sides = expected.select(*keys, yes.alias("_e"), no.alias("_s")).unionByName(stored.select(*keys, no.alias("_e"), yes.alias("_s")))
    found = sides.groupBy(*keys).agg(F.max("_e").alias("_e"), F.max("_s").alias("_s"))
    counts = found.agg(
        F.count(F.when(F.col("_e") == 1, 1)).alias("expected_keys"),
        F.count(F.when(F.col("_s") == 1, 1)).alias("stored_keys"),
        F.count(F.when(F.col("_s") == 0, 1)).alias("missing_keys"),
        F.count(F.when(F.col("_e") == 0, 1)).alias("unexpected_keys"),
    )
    same = (F.col("missing_keys") == 0) & (F.col("unexpected_keys") == 0)
    return counts.select(F.lit(name).alias("table_name"), "*", F.when(same, "ok").otherwise("differs").alias("status"))
