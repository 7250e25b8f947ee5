"""The hub transfer network: hubs linked by parcels moving from a source hub to a destination hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.operators.graph import connected_components, directed_edges, graph_nodes, pagerank, shortest_hops
from courierlens.sources import read_source


def _graph(issues: DataFrame) -> tuple[DataFrame, DataFrame]:
    pairs = issues.select("source_hub", "destination_hub")
    return graph_nodes(pairs, "source_hub", "destination_hub"), directed_edges(pairs, "source_hub", "destination_hub")


def hub_transfer_components(issues: DataFrame) -> DataFrame:
    """Each hub with its connected component (smallest hub name in it), the component's size and its degree."""
    nodes, edges = _graph(issues)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    undirected = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = undirected.groupBy(F.col("a").alias("node")).agg(F.count_distinct("b").alias("degree"))
    return (
        labels.join(sizes, "component")
        .join(degree, "node", "left")
        .select(
            F.col("node").alias("hub"),
            "component",
            F.col("component_size").cast("bigint").alias("component_size"),
            F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("degree"),
        )
    )


def build_hub_transfer_components(spark: SparkSession, root: str) -> DataFrame:
    return hub_transfer_components(read_source(spark, root, "issues"))


_SQL_GRAPH = """
nodes AS (SELECT source_hub AS node FROM issues WHERE source_hub IS NOT NULL
          UNION SELECT destination_hub FROM issues WHERE destination_hub IS NOT NULL),
arcs AS (SELECT DISTINCT source_hub AS a, destination_hub AS b FROM issues
         WHERE source_hub IS NOT NULL AND destination_hub IS NOT NULL AND source_hub <> destination_hub)"""

HUB_TRANSFER_COMPONENTS_SQL = f"""
WITH RECURSIVE {_SQL_GRAPH},
und AS (SELECT a, b FROM arcs UNION SELECT b, a FROM arcs),
reach(a, b) AS (SELECT node, node FROM nodes UNION SELECT reach.a, und.b FROM reach JOIN und ON reach.b = und.a),
comp AS (SELECT a AS hub, min(b) AS component FROM reach GROUP BY a),
size AS (SELECT component, count(*) AS component_size FROM comp GROUP BY 1),
deg AS (SELECT a AS hub, count(DISTINCT b) AS degree FROM und GROUP BY 1)
SELECT comp.hub, comp.component, size.component_size, COALESCE(deg.degree, 0) AS degree
FROM comp JOIN size USING (component) LEFT JOIN deg USING (hub)
"""


def hub_transfer_rank(issues: DataFrame) -> DataFrame:
    """PageRank of each hub over transfer counts, with its total outgoing transfers."""
    nodes, edges = _graph(issues)
    return pagerank(nodes, edges).select(F.col("node").alias("hub"), "rank", "out_weight")


def build_hub_transfer_rank(spark: SparkSession, root: str) -> DataFrame:
    return hub_transfer_rank(read_source(spark, root, "issues"))


def hub_hop_distances(issues: DataFrame) -> DataFrame:
    """Fewest directed transfer hops from each hub to every other hub it can reach."""
    nodes, edges = _graph(issues)
    return shortest_hops(nodes, edges).select(
        F.col("src").alias("from_hub"), F.col("dst").alias("to_hub"), F.col("hops").cast("int").alias("hops")
    )


def build_hub_hop_distances(spark: SparkSession, root: str) -> DataFrame:
    return hub_hop_distances(read_source(spark, root, "issues"))


HUB_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {_SQL_GRAPH},
bfs(src, dst, hops) AS (
    SELECT a, b, 1 FROM arcs
    UNION
    SELECT bfs.src, arcs.b, bfs.hops + 1 FROM bfs JOIN arcs ON bfs.dst = arcs.a
    WHERE bfs.hops < (SELECT count(*) FROM nodes)
      AND NOT EXISTS (SELECT 1 FROM bfs AS seen WHERE seen.src = bfs.src AND seen.dst = arcs.b)
)
SELECT src AS from_hub, dst AS to_hub, CAST(min(hops) AS INTEGER) AS hops FROM bfs WHERE src <> dst GROUP BY 1, 2
"""
