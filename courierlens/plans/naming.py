"""Suggestions for misspelled hub names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.plans.issues import build_unmatched_hubs
from courierlens.sources import read_source

MAX_DISTANCE = 4


def near_names(names: DataFrame, known: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``name, suggestion, distance``: all pairs of ``names(name)`` and ``known(suggestion)`` at most ``max_distance`` edits apart, case ignored.

    Each known name is cut into one piece more than edits are allowed, so a name that near holds at least one piece
    unchanged, shifted by no more places than edits.  Names meet on such pieces, and the edit distance decides.
    """
    pieces = max_distance + 1
    cut = f"transform(sequence(0, {max_distance}), i -> struct(size, i AS piece, substring(low, i * size div {pieces} + 1, (i + 1) * size div {pieces} - i * size div {pieces}) AS part))"
    cuts = known.where("suggestion IS NOT NULL").distinct().selectExpr("suggestion", "lower(suggestion) AS _low", "length(lower(suggestion)) AS size", "lower(suggestion) AS low")
    cuts = cuts.select("suggestion", "_low", F.explode(F.expr(cut)).alias("at")).select("suggestion", "_low", "at.*")
    tries = (
        names.where("name IS NOT NULL").distinct().selectExpr("name", "lower(name) AS low")
        .selectExpr("name", "low", f"explode(sequence(greatest(0, length(low) - {max_distance}), length(low) + {max_distance})) AS size")
        .selectExpr("name", "low", "size", f"explode(sequence(0, {max_distance})) AS piece")
        .selectExpr("name", "low", "size", "piece", f"explode(sequence(-{max_distance}, {max_distance})) AS shift")
        .selectExpr("name", "low", "size", "piece", f"piece * size div {pieces} + shift AS start", f"(piece + 1) * size div {pieces} - piece * size div {pieces} AS length")
        .where("start >= 0 AND start + length <= length(low)")
        .selectExpr("name", "low", "CAST(size AS INT) AS size", "piece", "substring(low, CAST(start + 1 AS INT), CAST(length AS INT)) AS part")
        .distinct()
    )
    met = tries.join(cuts, ["size", "piece", "part"]).select("name", "suggestion", F.levenshtein("low", "_low").alias("distance"))
    return met.where(F.col("distance") <= max_distance).distinct()


def build_hub_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Known hubs that each hub name missing from the zone lookup may be a misspelling of."""
    unknown = build_unmatched_hubs(spark, root).select(F.col("hub").alias("name"))
    known = read_source(spark, root, "zone_info").select(F.col("hub_name").alias("suggestion"))
    return near_names(unknown, known).withColumnRenamed("name", "hub")
