"""Helpers for stream tests: split a source table into several part files so streams see many micro-batches."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from tests.conftest import data_dir


def split_sources(names: list[str], parts: int, scale: str = "sf0.001") -> str:
    """A fresh folder holding each named source as ``<name>.parquet/part-NNNNN.parquet``, in row order."""
    root = tempfile.mkdtemp(prefix="courierlens-streams-", dir="/tmp")
    for name in names:
        table = pq.read_table(f"{data_dir(scale)}/{name}.parquet")
        folder = f"{root}/{name}.parquet"
        os.makedirs(folder)
        step = max(1, -(-table.num_rows // parts))
        for i, start in enumerate(range(0, table.num_rows, step)):
            pq.write_table(table.slice(start, step), f"{folder}/part-{i:05d}.parquet")
    return root


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
