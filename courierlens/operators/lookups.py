"""Joins to lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup_join(fact: DataFrame, dim: DataFrame, on: Column, how: str = "left") -> DataFrame:
    """Join ``fact`` to a lookup ``dim``.

    No hint is given: adaptive execution measures the lookup at run time and
    broadcasts it while it stays below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return fact.join(dim, on, how)


def join_on_numeric_text(left: DataFrame, right: DataFrame, id_col: str, text_col: str, how: str = "left") -> DataFrame:
    """Join a numeric id to a free-text key, using only text that is all ASCII digits and fits 64 bits.

    '7' and '007' both match 7; other text (signs, letters, white space, too many digits) never matches.
    """
    key = F.when(F.col(text_col).rlike(r"^[0-9]+\z"), F.col(text_col).try_cast("bigint"))
    keyed = right.withColumn("_numeric_key", key)
    return left.join(keyed, left[id_col] == keyed["_numeric_key"], how).drop("_numeric_key")
