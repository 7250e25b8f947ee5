"""Reading sources with their declared schema and replacing reporting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.sources.schemas import SOURCE_NAMES, schema_of

# Partition column of tables that are stored by day; it is not part of their rows.
STORED_DAY = "stored_day"


def source_path(root: str, name: str) -> str:
    """Location of source ``name`` below ``root``: ``<root>/<name>.parquet`` (a file or a folder of parts)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source with its declared schema, so that a drifted file fails loudly instead of silently."""
    return spark.read.schema(schema_of(name)).parquet(source_path(root, name))


def read_sources(spark: SparkSession, root: str, names: tuple[str, ...] = SOURCE_NAMES) -> dict[str, DataFrame]:
    """Lazily read several sources; nothing is scanned until a job runs."""
    return {name: read_source(spark, root, name) for name in names}


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` in full, schema included, whether or not it existed."""
    df.write.mode("overwrite").parquet(path)


def merge_by_day(df: DataFrame, path: str, time_column: str) -> None:
    """Make the table at ``path`` hold the rows of ``df``, rewriting only the days whose rows differ.

    Days are compared by row count and a sum of row hashes, in one aggregation
    over both tables.  A table that is absent, is not stored by day, has other
    columns or holds days that ``df`` lacks is replaced in full.
    """
    spark = df.sparkSession
    rows = df.withColumn(STORED_DAY, F.to_date(time_column))
    writer = lambda kept: kept.hint("rebalance", F.col(STORED_DAY)).write.mode("overwrite").partitionBy(STORED_DAY)
    stored = spark.read.parquet(path) if table_exists(spark, path) else None
    if stored is not None and stored.dtypes == rows.dtypes:
        values = [value for c in df.columns for value in (F.col(c).isNull(), F.col(c))]
        hashed = lambda table, sign: table.select(STORED_DAY, F.lit(sign).alias("sign"), F.xxhash64(*values).cast("decimal(38,0)").alias("hash"))
        differing = (
            hashed(rows, 1).unionByName(hashed(stored, -1)).groupBy(STORED_DAY)
            .agg(F.sum("sign").alias("more"), F.sum(F.col("sign") * F.col("hash")).alias("digest"), F.max("sign").alias("newest"))
            .where("more <> 0 OR digest <> 0").select(STORED_DAY, "newest").collect()
        )
        if all(day["newest"] == 1 for day in differing):
            if differing:
                days = [day[STORED_DAY] for day in differing]
                changed = F.col(STORED_DAY).isin([day for day in days if day is not None])
                kept = rows.where(changed | F.col(STORED_DAY).isNull() if None in days else changed)
                writer(kept).option("partitionOverwriteMode", "dynamic").parquet(path)
            return
    writer(rows).option("partitionOverwriteMode", "static").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` in full."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(marker)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read back a table written by :func:`replace_table` or :func:`merge_by_day`."""
    return spark.read.parquet(path).drop(STORED_DAY)
