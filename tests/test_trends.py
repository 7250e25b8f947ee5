"""Hand-worked and brute-force checks of the status flow, volume shifts and tickets without a wrap-up."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from courierlens.plans import flow, trends
from courierlens.streaming import jobs
from tests.streams import rows, split_sources


def test_chances_and_hours_to_the_end(spark):
    start = datetime(2024, 5, 1)
    # One letter for each status, an hour between two updates; c: closed, r: rejected, x leads nowhere.
    names = {"o": "Open", "p": None, "c": "CLOSED", "r": "rejected", "x": "lost", "q": "queued"}
    paths = ["ooc", "opc", "opr", "oc", "co", "qx", "qc", "opc"]
    history = [(i, start + timedelta(hours=h), names[s]) for i, path in enumerate(paths) for h, s in enumerate(path)]
    issues = spark.createDataFrame([*history, history[0]], "issue_id bigint, last_status_updated_at timestamp_ntz, issue_status string")
    found = {(r.from_status, r.final_status): tuple(r)[2:] for r in flow.issue_status_flow(issues).collect()}
    assert set(found) == {(s, f) for s in ("open", None, "lost", "queued") for f in ("closed", "rejected")}
    # From open: 1 of 6 moves stays, 2 close, 3 go on to NULL, where 2 of 3 close.  t = 1 + t/6 + 1/2.
    assert found["open", "closed"] == pytest.approx((6, 0.8, 1.8))
    assert found["open", "rejected"] == pytest.approx((6, 0.2, 1.8))
    assert found[None, "closed"] == pytest.approx((3, 2 / 3, 1))
    assert found["lost", "closed"] == (0, 0, None)
    assert found["queued", "closed"] == (2, 0.5, None)
    assert flow.issue_status_flow(issues.limit(0)).count() == 0


def test_absorption_equals_many_steps():
    rng = np.random.default_rng(5)
    moves = rng.integers(0, 4, (7, 7)).astype(float)
    moves[:5, 5] += 1
    final, hours = np.arange(7) >= 5, rng.random(7) * 50
    chance, expected = flow.absorption(moves, hours, final)
    shares = np.where(final[:, None], np.eye(7), moves / moves.sum(axis=1, keepdims=True))
    state, spent = np.eye(7), np.zeros(7)
    for _ in range(3000):
        spent += state @ np.where(final, 0, hours / moves.sum(axis=1))
        state = state @ shares
    assert chance[:5, 5:] == pytest.approx(state[:5, 5:])
    assert expected[:5] == pytest.approx(spent[:5])


def test_lasting_changes_and_single_odd_days(spark):
    first = date(2024, 1, 1)
    # 10 rows a day with one odd day, 4 from day 50 on, and nothing from day 100 on.
    counts = [10] * 50 + [4] * 50
    counts[35] = 40
    times = [(datetime(2024, 1, 1, 12) + timedelta(days=d),) for d, n in enumerate(counts) for _ in range(n)]
    source = spark.createDataFrame([*times, (None,)], "at timestamp_ntz")
    empty = source.limit(0)
    found = trends.source_volume_shifts({"a": (source, "at"), "none": (empty, "at")}, "2024-05-01 12:00:00")
    assert {tuple(r) for r in found.collect()} == {
        ("a", first + timedelta(days=50), first + timedelta(days=52), "down", 10.0),
        ("a", first + timedelta(days=100), first + timedelta(days=102), "down", 4.0),
    }


def test_tickets_without_wrapup_over_many_batches_and_a_restart(spark, tmp_path):
    root = split_sources(["email", "wrapup"], 4)
    once = rows(jobs.stream_tickets_without_wrapup(spark, root, str(tmp_path / "once")))
    for _ in range(2):
        assert rows(jobs.stream_tickets_without_wrapup(spark, root, str(tmp_path / "many"), max_files_per_trigger=1)) == once
    assert once
