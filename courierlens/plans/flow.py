"""Where issues end up: the path of statuses as a chain with final statuses."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlens.functions import seconds_between
from courierlens.sources import read_source

FINAL_STATUSES = ("closed", "rejected")
# More different statuses than this are no vocabulary; the model would not say anything about them.
MAX_STATUSES = 2_000


def status_moves(issues: DataFrame) -> DataFrame:
    """``status, after, moves, hours``: how often a status was followed by another, and the hours until then.

    ``after`` is a struct, as the next status may be NULL; it is NULL itself for the last status of an issue.
    """
    updates = issues.select("issue_id", "last_status_updated_at", F.lower("issue_status").alias("status")).distinct()
    per_issue = Window.partitionBy("issue_id").orderBy("last_status_updated_at", F.col("status").asc_nulls_first())
    following = F.lead(F.struct("status", "last_status_updated_at")).over(per_issue)
    hours = seconds_between(F.col("last_status_updated_at"), F.col("next.last_status_updated_at")) / 3600.0
    after = F.when(F.col("next").isNotNull(), F.struct("next.status")).alias("after")
    return updates.withColumn("next", following).groupBy("status", after).agg(F.count(F.lit(1)).alias("moves"), F.sum(hours).alias("hours"))


def absorption(moves: np.ndarray, hours: np.ndarray, final: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each state to end in each final one, and the expected hours until then (NaN if it may never end).

    ``moves[i, j]`` counts moves from state i to j and ``hours[i]`` adds up the time before them.
    """
    moves = np.where(final[:, None], 0.0, moves)
    made = np.maximum(moves.sum(axis=1), 1)
    shares, stay = moves / made[:, None], hours / made

    def leading_to(goal: np.ndarray) -> np.ndarray:
        while True:
            wider = goal | (shares[:, goal].sum(axis=1) > 0)
            if (wider == goal).all():
                return goal
            goal = wider

    ending = leading_to(final)
    chance, expected = np.zeros(moves.shape), np.full(len(moves), np.nan)
    some, sure = ending & ~final, ~final & ~leading_to(~ending)
    inner = lambda states: np.eye(states.sum()) - shares[np.ix_(states, states)]
    chance[np.ix_(some, final)] = np.linalg.solve(inner(some), shares[np.ix_(some, final)])
    expected[sure] = np.linalg.solve(inner(sure), stay[sure])
    return chance, expected


def issue_status_flow(issues: DataFrame) -> DataFrame:
    """Chance of each final status and expected hours to the end, from every status that is not final.

    The next status is drawn by how often it followed the present one, whatever
    came before.  ``expected_hours`` is NULL where an issue may get stuck in a
    status that leads to no final one.  Spark counts the moves; only these
    counts, one for each pair of statuses, are solved on the driver.
    """
    found = status_moves(issues).limit(MAX_STATUSES**2 + 1).collect()
    names = sorted({r["status"] for r in found}, key=lambda s: (s is not None, s))
    if len(names) > MAX_STATUSES:
        raise ValueError(f"issues have {len(names)} different statuses; at most {MAX_STATUSES} can be modelled")
    place = {name: i for i, name in enumerate(names)}
    moves, hours = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in found:
        if r["after"] is not None:
            moves[place[r["status"]], place[r["after"]["status"]]] += r["moves"]
            hours[place[r["status"]]] += r["hours"]
    final = np.array([name in FINAL_STATUSES for name in names], bool)
    chance, expected = absorption(moves, hours, final)
    rows = [
        (names[i], names[j], int(moves[i].sum()), float(chance[i, j]), None if np.isnan(expected[i]) else float(expected[i]))
        for i in np.flatnonzero(~final) for j in np.flatnonzero(final)
    ]
    return issues.sparkSession.createDataFrame(rows, "from_status string, final_status string, moves bigint, chance double, expected_hours double")


def build_issue_status_flow(spark: SparkSession, root: str) -> DataFrame:
    return issue_status_flow(read_source(spark, root, "issues"))
