"""Change logs: keyed tables written as a log of changed rows, one folder per batch.

Plain Parquet has no MERGE.  A writer (a micro-batch of a stream, or one run
of a batch upsert) appends only the keys it changed to a folder named by its
batch number (``<path>/b=<batch>``), written in overwrite mode: replaying a
batch rewrites the same folder, and readers only see folders with a commit
marker.  A read resolves every key to its rows in its newest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _hadoop_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` that hold a commit marker."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


class ChangeLog:
    """A keyed table kept as a log of changed rows, one folder per micro-batch.

    A stateful streaming aggregate emits, per micro-batch, only the keys whose
    value changed, already holding their new value; each batch is written to
    its own folder (overwritten on replay, so a replayed batch changes
    nothing).  Writes therefore cost the size of the change, not of the table.
    The table is read as the rows of each key's newest batch: a grouped max and
    a join, with no window over a key.
    """

    def __init__(self, path: str, schema: StructType, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        changes.select(*self.schema.fieldNames()).withColumn("_batch", F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).parquet(f"{self.path}/b={batch_id:012d}")

    def _folders(self, spark: SparkSession, before: int | None) -> list[str]:
        """The newest snapshot below ``before`` (if any) and every batch after it and below ``before``."""
        below = (lambda f: before is None or int(f[2:]) < before)
        snapshots = [f for f in _hadoop_dirs(spark, self.path, "s=") if below(f)]
        start = int(snapshots[-1][2:]) if snapshots else -1
        batches = [f for f in _hadoop_dirs(spark, self.path, "b=") if below(f) and int(f[2:]) > start]
        return snapshots[-1:] + batches

    def log(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The logged changes (with ``_batch``) since the newest snapshot, optionally only batches below ``before``."""
        folders = self._folders(spark, before)
        with_batch = StructType(self.schema.fields + [StructField("_batch", LongType())])
        if not folders:
            return spark.createDataFrame([], with_batch)
        return spark.read.schema(with_batch).parquet(*[f"{self.path}/{f}" for f in folders])

    def compact(self, spark: SparkSession, min_batches: int = 32) -> bool:
        """Write the resolved table as a snapshot once ``min_batches`` batches follow the last one.

        Reads then start at the snapshot, so their cost stays bounded however
        long the log grows.  Nothing is deleted; older folders are simply no
        longer read.  Returns whether a snapshot was written.
        """
        folders = self._folders(spark, None)
        batches = [f for f in folders if f.startswith("b=")]
        if len(batches) < min_batches:
            return False
        last = int(batches[-1][2:])
        table = self.read(spark).withColumn("_batch", F.lit(last).cast("long"))
        table.write.mode("overwrite").parquet(f"{self.path}/s={last:012d}")
        return True

    def next_batch(self, spark: SparkSession) -> int:
        """The number after the newest committed batch or snapshot (0 for an empty log)."""
        numbers = [int(f[2:]) for f in _hadoop_dirs(spark, self.path, "b=") + _hadoop_dirs(spark, self.path, "s=")]
        return max(numbers) + 1 if numbers else 0

    def is_empty(self, spark: SparkSession) -> bool:
        return not self._folders(spark, None)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table: each key's rows from its newest logged batch (below ``before`` when given)."""
        log = self.log(spark, before)
        if len(self._folders(spark, before)) <= 1:
            return log.select(*self.schema.fieldNames())  # one batch or snapshot: every row is the newest
        newest = log.groupBy(*self.keys).agg(F.max("_batch").alias("_newest"))
        cond = log["_batch"] == newest["_newest"]
        for k in self.keys:
            cond = cond & log[k].eqNullSafe(newest[k])
        return log.join(newest, cond, "left_semi").select(*self.schema.fieldNames())


class AppendLog(ChangeLog):
    """An append-only table, one folder per micro-batch (overwritten on replay); reads return every row."""

    def __init__(self, path: str, schema: StructType):
        super().__init__(path, schema, [])

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return self.log(spark, before).select(*self.schema.fieldNames())
