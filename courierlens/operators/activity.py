"""Activity summaries: first and last event, distinct active days and distinct events per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def activity_summary(df: DataFrame, keys: Sequence[str], ts: str, event_id: str) -> DataFrame:
    """Per key: ``first_seen``, ``last_seen``, ``active_days`` (distinct dates) and ``events`` (distinct ids).

    Both distinct counts are exact.  Spark plans them with an expand and a
    first aggregation keyed by (key, distinct value), so a key holding a large
    share of the events is spread over many tasks before its final merge.
    """
    return df.groupBy(*keys).agg(
        F.min(ts).alias("first_seen"),
        F.max(ts).alias("last_seen"),
        F.count_distinct(F.to_date(ts)).alias("active_days"),
        F.count_distinct(event_id).alias("events"),
    )
