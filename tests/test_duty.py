"""Hand-worked and brute-force checks of the staffing, resolution, naming and complaint reports."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from courierlens.plans import complaints, duty, naming, resolution

LOGINS = "agent_id string, agent_name string, login_date date, first_login_time timestamp_ntz, last_logout_time timestamp_ntz"


def at(hour, minute=0, day=3):
    return datetime(2024, 5, day, hour, minute)


def logins(spark, rows):
    return spark.createDataFrame([(a, None, None, s, e) for a, s, e in rows], LOGINS)


def test_overlapping_logins_count_once(spark):
    rows = [("a", at(9), at(10, 30)), ("a", at(10), at(11)), ("a", at(9), at(10, 30)), ("b", at(10, 45), at(11, 15)), ("c", at(11), at(11, 30)), ("d", at(23, 30), None), ("e", None, at(5)), ("f", at(8), at(8))]
    found = {r.hour_start: (r.peak_agents, r.agent_hours) for r in duty.agents_on_duty(logins(spark, rows)).collect()}
    assert found == {at(9): (1, 1.0), at(10): (2, 1.25), at(11): (2, 0.75), at(23): (1, 0.5)}


def test_calls_outside_every_span(spark):
    report = logins(spark, [("a", at(9), at(10)), ("a", at(9, 30), at(11)), ("b", at(22), at(2, day=4)), ("d", None, None)])
    calls = [("a", "1", at(9)), ("a", "2", at(11)), ("a", "2", at(11)), ("b", "3", at(1, day=4)), ("b", None, at(2, day=4)), ("c", "4", at(9)), ("d", "5", at(9)), (None, "6", at(9)), ("a", "7", None)]
    found = duty.calls_outside_login(spark.createDataFrame(calls, "agent_id string, call_id string, call_started_at timestamp_ntz"), report)
    assert {tuple(r) for r in found.collect()} == {("a", "2", at(11), True), ("b", None, at(2, day=4), True), ("c", "4", at(9), False), ("d", "5", at(9), True)}


def test_calls_are_dealt_out_before_repeats_are_dropped(spark):
    calls = spark.createDataFrame([("a", "1", at(9))], "agent_id string, call_id string, call_started_at timestamp_ntz")
    plan = duty.calls_outside_login(calls, logins(spark, []))._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "Scan" in line and "call_id" in line)
    assert "Exchange" in next(line for line in reversed(plan[:scan]) if "Exchange" in line or "Aggregate" in line)


def test_open_issues_are_unfinished_not_ignored(spark):
    # Ages in days: solved 1, solved 2, open 2.5, solved 3.
    rows = [(1, "g", "Solved", at(0, day=1), at(0, day=2)), (2, "g", "Solved", at(0, day=1), at(0, day=3)), (3, "g", "Pending", at(12, day=1), None), (4, "g", "Solved", at(0, day=1), at(0, day=4))]
    issues = spark.createDataFrame([*rows, rows[0]], "issue_id bigint, final_group string, custom_issue_status string, issue_created_at timestamp_ntz, resolution_date timestamp_ntz")
    found = sorted(map(tuple, resolution.resolution_curve(issues, as_of="2024-05-04 00:00:00").collect()))
    assert [r[1:4] for r in found] == [(0, 4, 0), (1, 4, 1), (2, 3, 2), (3, 1, 3)]
    assert [r[4] for r in found] == pytest.approx([1, 3 / 4, 3 / 4 * 2 / 3, 0])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_every_name_within_reach_is_found(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abé হ") for _ in range(rng.randint(0, 14)))
    names, known = {word() for _ in range(60)}, {word().upper() for _ in range(60)} | {"", "a"}
    frame = lambda rows, column: spark.createDataFrame([(r,) for r in [*rows, None]], f"{column} string")
    for limit in (1, 4):
        found = {tuple(r) for r in naming.near_names(frame(names, "name"), frame(known, "suggestion"), limit).collect()}
        pairs = {(a, b, edits(a.lower(), b.lower())) for a in names for b in known}
        assert found == {p for p in pairs if p[2] <= limit}


def test_sets_of_complaints(spark):
    rows = [(1, 1, 1, 0), (1, 1, 1, 0), (2, 1, 1, 0), (3, 1, None, 2), (4, 0, 0, 1), (5, None, None, None)]
    found = complaints.flag_combinations(spark.createDataFrame(rows, "id int, a int, b int, c int"), ["a", "b", "c"])
    assert {tuple(r) for r in found.collect()} == {("a", 1, 3, 1), ("b", 1, 2, 0), ("a,b", 2, 2, 2), ("c", 1, 1, 1)}
