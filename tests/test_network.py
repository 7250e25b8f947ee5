"""Hub network reports against exact small computations."""

from __future__ import annotations

import numpy as np
import pandas as pd

from courierlens.plans.network import hub_hop_distances, hub_transfer_components, hub_transfer_rank
from courierlens.sources import read_source
from tests.conftest import data_dir


def exact_pagerank(pairs: pd.DataFrame, damping: float = 0.85) -> dict[str, float]:
    """Solve the PageRank equations directly for a small graph."""
    nodes = sorted(set(pairs["source_hub"].dropna()) | set(pairs["destination_hub"].dropna()))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in zip(pairs["source_hub"], pairs["destination_hub"]):
        if a is not None and b is not None and a == a and b == b and a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    p = np.zeros((n, n))
    for i in range(n):
        p[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    # r = (1 - d)/n + d * P^T r  with dangling rows spread uniformly
    r = np.linalg.solve(np.eye(n) - damping * p.T, np.full(n, (1 - damping) / n))
    return {node: r[idx[node]] for node in nodes}


def test_pagerank_matches_exact_solution(spark):
    # Made-up transfers: a cycle, a dangling hub, an isolated hub and a repeated edge.
    rows = [("A", "B"), ("B", "C"), ("C", "A"), ("A", "C"), ("A", "C"), ("C", "D"), ("E", None), ("F", "F")]
    pdf = pd.DataFrame(rows, columns=["source_hub", "destination_hub"])
    df = spark.createDataFrame(rows, "source_hub string, destination_hub string")
    got = {r["hub"]: r["rank"] for r in hub_transfer_rank(df).collect()}
    want = exact_pagerank(pdf)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for hub in want:
        assert abs(got[hub] - want[hub]) < 1e-9


def test_pagerank_on_issue_table(spark):
    issues = read_source(spark, data_dir("sf0.001"), "issues")
    pdf = issues.select("source_hub", "destination_hub").toPandas()
    got = {r["hub"]: (r["rank"], r["out_weight"]) for r in hub_transfer_rank(issues).collect()}
    want = exact_pagerank(pdf)
    assert set(got) == set(want)
    for hub, rank in want.items():
        assert abs(got[hub][0] - rank) < 1e-9


def test_components_and_hops_on_tiny_graph(spark):
    # Made-up transfers: two components, one of them a chain.
    rows = [("A", "B"), ("B", "C"), ("X", "Y"), ("Z", None)]
    df = spark.createDataFrame(rows, "source_hub string, destination_hub string")
    comps = {r["hub"]: (r["component"], r["component_size"], r["degree"]) for r in hub_transfer_components(df).collect()}
    assert comps == {
        "A": ("A", 3, 1), "B": ("A", 3, 2), "C": ("A", 3, 1), "X": ("X", 2, 1), "Y": ("X", 2, 1), "Z": ("Z", 1, 0)
    }
    hops = {(r["from_hub"], r["to_hub"]): r["hops"] for r in hub_hop_distances(df).collect()}
    assert hops == {("A", "B"): 1, ("B", "C"): 1, ("A", "C"): 2, ("X", "Y"): 1}
