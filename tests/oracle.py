"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _exact_part(row: tuple) -> tuple:
    return tuple(None if isinstance(v, float) else v for v in row)


def _match_approximately(left: list[tuple], right: list[tuple]) -> bool:
    """Pair rows equal in their non-float values and close in their float values."""
    pool: dict[tuple, list[tuple]] = {}
    for row in right:
        pool.setdefault(_exact_part(row), []).append(row)
    for row in left:
        candidates = pool.get(_exact_part(row), [])
        for i, other in enumerate(candidates):
            if _close(row, other):
                del candidates[i]
                break
        else:
            return False
    return True


def diff(left: list[tuple], right: list[tuple], ordered: bool = False, limit: int = 5) -> str:
    """Empty when equal as bags (or as sequences when ``ordered``), floats compared with a tolerance."""
    if ordered:
        if len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right)):
            return ""
        return f"sequences differ: first rows {left[:limit]} vs {right[:limit]}"
    a, b = Counter(left), Counter(right)
    if a == b or (len(left) == len(right) and _match_approximately(left, right)):
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"{len(left)} vs {len(right)} rows; only in spark {only_a}; only in duckdb {only_b}"
