"""Reusable operators against brute force, including a hot key spread over many partitions."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from courierlens.operators import different_rows
from courierlens.operators.quantiles import nearest_rank_percentiles, nearest_rank_position
from courierlens.operators.sessions import sessionize


def test_nearest_rank_percentiles_with_hot_and_null_groups(spark):
    rnd = random.Random(1)
    rows = []
    for group, n in [("hot", 4000), ("a", 1), ("b", 2), ("c", 3), (None, 7)]:
        rows += [(group, float(rnd.randint(0, 50)) if rnd.random() > 0.05 else None) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["p50"], r["p90"]) for r in nearest_rank_percentiles(df, ["g"], F.col("v"), {"p50": 0.5, "p90": 0.9}, slice_width=3).collect()}
    values = defaultdict(list)
    for g, v in rows:
        if v is not None:
            values[g].append(v)
    want = {}
    for g, vs in values.items():
        vs.sort()
        want[g] = (vs[nearest_rank_position(len(vs), 0.5) - 1], vs[nearest_rank_position(len(vs), 0.9) - 1])
    assert got == want


def test_sessions_span_slices(spark):
    rnd = random.Random(2)
    rows = []
    for agent in ("A", "B"):
        t = 0
        for _ in range(300):
            t += rnd.choice([60, 600, 1200, 1800, 1801, 5000])
            rows.append((agent, t))
    df = spark.createDataFrame(rows, "agent string, s long").select(
        "agent", F.timestamp_seconds(F.col("s") + F.lit(1_700_000_000)).cast("timestamp_ntz").alias("t")
    )
    # Ten-minute slices force sessions to cross many slice borders.
    bucket = F.floor(F.unix_seconds(F.col("t").cast("timestamp")) / 600)
    got = sorted((r["agent"], r["session_start"]) for r in sessionize(df, "agent", "t", 1800, bucket).select("agent", "session_start").distinct().collect())
    want = []
    for agent in ("A", "B"):
        times = sorted(s for a, s in rows if a == agent)
        prev = None
        for s in times:
            if prev is None or s - prev > 1800:
                want.append((agent, s))
            prev = s
    got_s = sorted((a, int(t.timestamp()) - 1_700_000_000) for a, t in got)
    assert got_s == sorted(want)


def test_rows_that_differ_in_another_column_stay(spark):
    rows = [(1, "x", None, "2024-05-01 00:00:00.000001"), (1, "x", "", "2024-05-01 00:00:00.000001"), (1, "x", "", "2024-05-01 00:00:00.000002"), (2, None, "a", None)]
    df = spark.createDataFrame(rows + rows[:2], "a int, b string, remarks string, at string").withColumn("at", F.col("at").cast("timestamp_ntz"))
    found = different_rows(df, ["a", "b"])
    assert sorted(map(tuple, found.collect())) == [(1, "x"), (1, "x"), (1, "x"), (2, None)]
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "HashAggregate" in line]
    assert shuffles and not any("remarks" in line for line in shuffles)
