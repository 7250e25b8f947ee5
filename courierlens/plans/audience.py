"""Active helpdesk customers over trailing weeks, from distinct-count sketches that are stored day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.session import tables_dir
from courierlens.sources import read_source, read_table

# 2**14 registers: a standard error below 1 %, in at most 16 KB a day.
SKETCH_BITS = 14
SHORT_DAYS, LONG_DAYS = 7, 28


def contact_sketches(email: DataFrame) -> DataFrame:
    """``day, contacts``: a sketch of the different customers who opened a ticket on each day; NULL and '' are none."""
    contact = F.nullif(F.col("contact_id"), F.lit(""))
    return email.groupBy(F.to_date("created_time").alias("day")).agg(F.hll_sketch_agg(contact, SKETCH_BITS).alias("contacts"))


def store_contacts(email: DataFrame, path: str, day: str | None = None) -> None:
    """Add the sketch of one ``day`` (ISO date) to the stored ones, reading only its tickets; without a day, store all anew.

    Sketches of one day are merged when read, and merging a customer twice
    changes nothing: a day may be added again, be it to retry or for late tickets.
    """
    if day is None:
        contact_sketches(email).write.mode("overwrite").parquet(path)
        return
    start = F.lit(day).cast("date")
    written = F.col("created_time")
    of_day = email.where((written >= start.cast("timestamp_ntz")) & (written < F.date_add(start, 1).cast("timestamp_ntz")))
    contact_sketches(of_day).write.mode("append").parquet(path)


def active_contacts(sketches: DataFrame) -> DataFrame:
    """Estimated number of different customers in the 7 and the 28 days that end with each day, days without tickets included.

    Each day's sketch is handed to the 28 days whose windows hold it and merged
    there, so the work depends on the number of days, not on that of tickets.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(LONG_DAYS - 1))).alias("ahead")
    merged = (
        sketches.select("day", "contacts", ahead)
        .groupBy(F.expr("date_add(day, ahead)").alias("day"))
        .agg(
            F.hll_union_agg(F.when(F.col("ahead") < SHORT_DAYS, F.col("contacts"))).alias("short"),
            F.hll_union_agg("contacts").alias("long"),
        )
    )
    days = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    estimate = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")
    return days.join(merged, "day", "left").select("day", estimate("short").alias("active_7d"), estimate("long").alias("active_28d"))


def build_active_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Store the sketches of all tickets and report from them; :func:`store_contacts` then adds each new day."""
    path = f"{tables_dir(spark, root)}/contact_sketches"
    store_contacts(read_source(spark, root, "email"), path)
    return active_contacts(read_table(spark, path))
