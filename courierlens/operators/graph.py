"""Iterative graph algorithms over edge DataFrames.

Each algorithm repeats a join and an aggregation until a fixed point.  The
state is checkpointed to the shared checkpoint folder at intervals, so the
lineage stays short and a lost executor recomputes at most one interval.
Only scalars (a change count, a dangling-rank sum) reach the driver.
"""

from __future__ import annotations

from math import ceil, log, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def graph_nodes(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct non-NULL names found in either end column, as ``node``."""
    return (
        pairs.select(F.col(src).alias("node"))
        .unionByName(pairs.select(F.col(dst).alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )


def directed_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Edges ``a -> b`` weighted by the rows that carry them; NULL ends and self-loops are dropped."""
    return (
        pairs.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .groupBy(F.col(src).alias("a"), F.col(dst).alias("b"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected components by minimum-label propagation: ``node, component``.

    Each round every node takes the smallest label among itself and its
    neighbours; the loop ends when no label changes, after at most as many
    rounds as the longest shortest path has steps.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = _checkpoint(both)
    labels = _checkpoint(nodes.select("node", F.col("node").alias("label")))
    changed = -1
    while changed:
        offered = both.join(labels, both["a"] == labels["node"]).select(F.col("b").alias("node"), F.col("label").alias("offer"))
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"), F.col("label").alias("_old")
        )
        updated = _checkpoint(updated)
        changed = updated.where(F.col("label") != F.col("_old")).count()
        labels = updated.drop("_old")
    return labels.withColumnRenamed("label", "component")


def _mat_vec(m: DataFrame, x: DataFrame) -> DataFrame:
    """Sparse product M x with M as (i, j, v) entries and x as (i, v)."""
    return (
        m.join(x.select(F.col("i").alias("j"), F.col("v").alias("_x")), "j")
        .groupBy("i")
        .agg(F.sum(F.col("v") * F.col("_x")).alias("_mx"))
    )


def _affine(v: DataFrame, m: DataFrame, x: DataFrame) -> DataFrame:
    """v + M x over the rows of v (every node)."""
    return v.join(_mat_vec(m, x), "i", "left").select("i", (F.col("v") + F.coalesce(F.col("_mx"), F.lit(0.0))).alias("v"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-13) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread over all nodes: ``node, rank, out_weight``.

    r(b) = (1 - d) / N + d * (sum_a r(a) w(a,b) / W(a) + D / N), D the rank held by
    nodes without out-edges.  The dangling term is the same for every node, so
    r is proportional to the fixed point x of x = c + M x with c = (1 - d) / N and
    M = d P^T; one final sum normalises x to r.

    The fixed point is the series c + M c + M^2 c + ...  From its first k terms
    and M^k the first 2k follow, so the terms double each round.  What is left out
    after k terms is below d^k, which gives the number of rounds for any graph
    (8 for the defaults).  M^k has an entry for each pair of nodes joined by a path
    of k steps, so this suits graphs of places, not of customers.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"), F.lit(None).cast("bigint").alias("out_weight"))
    out_w = edges.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("out_weight"))
    m = _checkpoint(
        edges.join(out_w, edges["a"] == out_w["node"]).select(
            F.col("b").alias("i"), F.col("a").alias("j"), (F.lit(damping) * F.col("w") / F.col("out_weight")).alias("v")
        )
    )
    c = _checkpoint(nodes.select(F.col("node").alias("i"), F.lit((1.0 - damping) / n).alias("v")))
    rounds = ceil(log2(log(tol) / log(damping)))
    for left_over in range(rounds - 1, -1, -1):
        c = _checkpoint(_affine(c, m, c))
        if left_over:
            left = m.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("_l"))
            right = m.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("_r"))
            m = _checkpoint(left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("_l") * F.col("_r")).alias("v")))
    x = c
    total = x.agg(F.sum("v")).first()[0]
    return (
        nodes.join(out_w, "node", "left")
        .join(x, nodes["node"] == x["i"])
        .select(
            "node",
            (F.col("v") / F.lit(total)).alias("rank"),
            F.coalesce(F.col("out_weight"), F.lit(0)).cast("bigint").alias("out_weight"),
        )
    )


def shortest_hops(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest directed hops between every ordered pair of distinct nodes with a path: ``src, dst, hops``.

    A breadth-first search from all sources at once: each round extends the
    newest frontier by one edge and keeps only pairs not reached before, until
    there are none.  Each round stores its new pairs only.
    """
    arcs = edges.select("a", "b").distinct()
    arcs = _checkpoint(arcs)
    frontier = _checkpoint(arcs.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1).alias("hops")))
    reached = frontier
    while not frontier.isEmpty():
        step = frontier.join(arcs, frontier["dst"] == arcs["a"]).select(
            "src", F.col("b").alias("dst"), (F.col("hops") + 1).alias("hops")
        )
        step = step.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.min("hops").alias("hops"))
        fresh = step.join(reached.select("src", "dst"), ["src", "dst"], "left_anti")
        frontier = _checkpoint(fresh)
        reached = reached.unionByName(frontier)
    return reached.where(F.col("src") != F.col("dst"))
