"""Small helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.rules import DEFAULT_AS_OF
from courierlens.session import tables_dir
from courierlens.sources import read_table, replace_table


def as_of_literal(as_of: str | None) -> Column:
    """The report clock as a ``timestamp_ntz`` literal; ``None`` reads the session clock once per query."""
    if as_of is None:
        return F.localtimestamp()
    return F.lit(as_of).cast("timestamp_ntz")


def resolve_as_of(spark, as_of: str | None) -> str:
    """A fixed clock for a whole run: ``as_of`` itself, or the session's local time read once now."""
    if as_of is not None:
        return as_of
    now = spark.range(1).select(F.localtimestamp().alias("now")).first()["now"]
    return now.strftime("%Y-%m-%d %H:%M:%S.%f")


def sql_as_of(as_of: str = DEFAULT_AS_OF) -> str:
    """The report clock as a DuckDB timestamp literal."""
    return f"TIMESTAMP '{as_of}'"


def _sql_sunday(ts: str) -> str:
    return f"(CAST({ts} AS DATE) - CAST(dayofweek(CAST({ts} AS DATE)) AS INTEGER))"


def sql_calendar_week(ts: str) -> str:
    """DuckDB form of the calendar-year Sunday week label ('2024-53'); %U on the Sunday is its week number."""
    return f"(strftime(CAST({ts} AS DATE), '%Y') || '-' || strftime({_sql_sunday(ts)}, '%U'))"


def sql_week_year(ts: str) -> str:
    """DuckDB form of the week-year Sunday week label ('2023W53')."""
    return f"strftime({_sql_sunday(ts)}, '%YW%U')"


def publish(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace reporting table ``name`` of the sources below ``root`` in full, and return the stored table."""
    path = f"{tables_dir(df.sparkSession, root)}/{name}"
    replace_table(df, path)
    return read_table(df.sparkSession, path)
