"""Active customers: windows of stored daily sketches against exact counts."""

from __future__ import annotations

import datetime as dt
import tempfile

from courierlens.plans.audience import active_contacts, build_active_contacts, contact_sketches, store_contacts
from tests.conftest import data_dir
from tests.frames import frame, ts
from tests.oracle import duck_connection


def tickets(spark, rows):
    return frame(spark, "email", [{"ticket_id": i, "created_time": ts(at), "contact_id": who} for i, (at, who) in enumerate(rows)])


def test_windows_of_a_few_tickets(spark):
    # Made-up contacts: one returns, one ticket is stored twice, two name nobody.
    rows = [
        ("2024-03-01 09:00", "a"), ("2024-03-01 09:00", "a"), ("2024-03-01 23:59", "b"), ("2024-03-02 10:00", None),
        ("2024-03-07 10:00", "a"), ("2024-03-08 10:00", "A"), ("2024-03-29 00:00", ""),
    ]
    found = {row.day.isoformat()[5:]: (row.active_7d, row.active_28d) for row in active_contacts(contact_sketches(tickets(spark, rows))).collect()}
    assert len(found) == 29
    assert found["03-01"] == found["03-02"] == found["03-07"] == (2, 2)
    assert found["03-08"] == (2, 3) and found["03-14"] == (1, 3) and found["03-15"] == (0, 3)
    assert found["03-28"] == (0, 3) and found["03-29"] == (0, 2)
    assert active_contacts(contact_sketches(tickets(spark, rows[:0]))).count() == 0


def test_added_day_equals_a_full_run(spark):
    rows = [(f"2024-03-{day:02d} 12:00", f"c{day * n % 50}") for day in range(1, 11) for n in range(40)]
    path = f"{tempfile.mkdtemp(prefix='courierlens-contacts-', dir='/tmp')}/sketches"
    store_contacts(tickets(spark, rows[:-40]), path)
    everything = tickets(spark, rows)
    for _ in range(2):  # a retried day changes nothing
        store_contacts(everything, path, "2024-03-10")
    as_rows = lambda sketches: sorted(map(tuple, active_contacts(sketches).collect()))
    assert as_rows(spark.read.parquet(path)) == as_rows(contact_sketches(everything))


def test_estimates_are_near_exact_counts(spark):
    root = data_dir("sf0.01")
    exact = """
        SELECT d.day, count(DISTINCT contact_id) FILTER (CAST(created_time AS DATE) > d.day - 7), count(DISTINCT contact_id)
        FROM (SELECT DISTINCT CAST(created_time AS DATE) AS day FROM email) d
        JOIN email ON CAST(created_time AS DATE) BETWEEN d.day - 27 AND d.day AND contact_id <> '' GROUP BY d.day
    """
    found = {row.day: (row.active_7d, row.active_28d) for row in build_active_contacts(spark, root).collect()}
    days = sorted(found)
    assert days[-1] - days[0] == dt.timedelta(len(days) - 1)
    for day, *counts in duck_connection(root).execute(exact).fetchall():
        assert all(abs(estimate - count) <= 0.05 * count for estimate, count in zip(found[day], counts, strict=True)), day
