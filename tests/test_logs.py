"""Change logs: newest batch per key, replays, and compaction into snapshots."""

from __future__ import annotations

import tempfile

from courierlens.sources.logs import AppendLog, ChangeLog


def test_change_log_resolves_newest_batch_and_compacts(spark):
    log = ChangeLog(tempfile.mkdtemp(prefix="courierlens-log-", dir="/tmp"), spark.createDataFrame([], "k string, v long").schema, ["k"])
    log.write(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v long"), 0)
    log.write(spark.createDataFrame([("a", 2), ("a", 3)], "k string, v long"), 1)
    log.write(spark.createDataFrame([("b", 5)], "k string, v long"), 2)
    log.write(spark.createDataFrame([("b", 6)], "k string, v long"), 2)  # a replayed batch replaces its folder
    want = {("a", 2), ("a", 3), ("b", 6), (None, 1)}
    assert {tuple(r) for r in log.read(spark).collect()} == want
    assert {tuple(r) for r in log.read(spark, before=1).collect()} == {("a", 1), ("b", 1), (None, 1)}
    assert log.compact(spark, min_batches=2)
    log.write(spark.createDataFrame([("c", 7)], "k string, v long"), log.next_batch(spark))
    assert {tuple(r) for r in log.read(spark).collect()} == want | {("c", 7)}


def test_append_log_keeps_every_row(spark):
    log = AppendLog(tempfile.mkdtemp(prefix="courierlens-log-", dir="/tmp"), spark.createDataFrame([], "v long").schema)
    log.write(spark.createDataFrame([(1,), (1,)], "v long"), 0)
    log.write(spark.createDataFrame([(2,)], "v long"), 1)
    assert sorted(r[0] for r in log.read(spark).collect()) == [1, 1, 2]
