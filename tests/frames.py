"""Build small source frames from a few hand-written values; unlisted columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from courierlens.sources import schema_of


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, source: str, rows: list[dict]):
    schema = schema_of(source)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


__all__ = ["frame", "ts", "Decimal"]
