"""Stream sources and the exactly-once runner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierlens.sources import schema_of
from courierlens.sources.logs import AppendLog, ChangeLog

__all__ = ["AppendLog", "ChangeLog", "stream_source", "run_to_end"]


def stream_source(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read source ``name`` below ``root`` as a stream of its files, in file order.

    The pattern matches ``<name>.parquet`` whether it is one file or a folder of
    part files; new part files dropped into the folder are picked up by later
    micro-batches, and the checkpoint records which files were processed.
    """
    reader = spark.readStream.schema(schema_of(name)).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source limits ask for, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
