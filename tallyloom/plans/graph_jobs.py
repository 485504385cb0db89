"""Jobs over the ``road_edges`` table: degrees, dead ends and path counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import graph, routes
from tallyloom.sources import tables


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.road_edges(spark, data_dir).select("src", "dst")


def read_edges_skip_comments(spark: SparkSession, data_dir: str, comment: str = "#") -> DataFrame:
    """The edge list without rows whose src starts with the comment mark: src, dst."""
    return graph.skip_comments(_edges(spark, data_dir), comment)


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source id, null sources as one group of degree 0: node, degree."""
    return graph.out_degree(_edges(spark, data_dir))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many source nodes have each out-degree: degree, n_nodes."""
    return graph.degree_histogram(_edges(spark, data_dir))


def average_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean out-degree over the source groups: avg_degree."""
    return graph.average_degree(_edges(spark, data_dir))


def top_degree_nodes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest source nodes, ties by id: rank, node, degree."""
    return graph.top_degree_nodes(_edges(spark, data_dir), k)


def edge_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge with every edge leaving its target, null-padded: src, dst, next_src, next_dst."""
    return graph.edge_successors(_edges(spark, data_dir))


def dead_end_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges into a node with no outgoing edge, repeats kept: src, dst."""
    return graph.dead_end_edges(_edges(spark, data_dir))


def dead_end_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct targets that never occur as a source: node."""
    return graph.dead_end_nodes(_edges(spark, data_dir))


def dead_end_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct nodes that are dead ends: dead, total, pct."""
    return graph.dead_end_percentage(_edges(spark, data_dir))


def dead_end_pct_join_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-end rows over all rows of the successor join: dead, total, pct."""
    return graph.dead_end_pct_join_rows(_edges(spark, data_dir))


def dead_end_pct_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy figure whose dead count is always 0, kept for comparison: dead, total, pct."""
    return graph.dead_end_pct_literal(_edges(spark, data_dir))


def two_hop_path_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-edge paths starting at each source node: node, paths."""
    return graph.two_hop_path_count(_edges(spark, data_dir))


def road_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each node's neighbours are connected: node, neighbours, triangles, clustering."""
    return graph.neighbour_clustering(_edges(spark, data_dir))


def road_trap_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes from which every route ends in a dead end, by the round that removes them: node, round."""
    return routes.removal_rounds(_edges(spark, data_dir))


def road_round_trip_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas within which every node can be reached from every other: node, area."""
    return routes.round_trip_areas(_edges(spark, data_dir))


def road_critical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roads whose closure cuts the network in two: node_a, node_b, cut_off."""
    return routes.critical_links(_edges(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges, nodes, sources, dead ends and degree figures in one row."""
    return graph.graph_summary(_edges(spark, data_dir))


def two_hop_paths_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path of two edges from the busiest source node: hub, via, dst."""
    return graph.two_hop_paths_from_hub(_edges(spark, data_dir))


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate pieces of the road network, named by their smallest node: node, component."""
    return routes.components(_edges(spark, data_dir))


def road_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest road segments from the busiest source node to each node it reaches: node, hops."""
    edges = _edges(spark, data_dir)
    return routes.hop_distances(edges, graph.hub(edges)).select("node", "hops")


def road_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an endless random traveller visits each node: node, rank."""
    return routes.visit_shares(_edges(spark, data_dir))


# DuckDB SQL stating the results over a view ``road_edges``.
READ_EDGES_SKIP_COMMENTS_SQL = "SELECT src, dst FROM road_edges WHERE src IS NULL OR NOT starts_with(src, '#')"

OUT_DEGREE_SQL = "SELECT src AS node, count(src) AS degree FROM road_edges GROUP BY src"

DEGREE_HISTOGRAM_SQL = """
SELECT degree, count(*) AS n_nodes
FROM (SELECT src, count(src) AS degree FROM road_edges GROUP BY src) GROUP BY degree"""

AVERAGE_DEGREE_SQL = """
SELECT avg(CAST(degree AS DOUBLE)) AS avg_degree
FROM (SELECT src, count(src) AS degree FROM road_edges GROUP BY src)"""

TOP_DEGREE_NODES_SQL = """
WITH d AS (SELECT src AS node, count(*) AS degree FROM road_edges WHERE src IS NOT NULL GROUP BY src)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, node) AS INT) AS rank, node, degree
FROM d ORDER BY degree DESC, node LIMIT 10"""

EDGE_SUCCESSORS_SQL = """
SELECT e.src, e.dst, f.src AS next_src, f.dst AS next_dst
FROM road_edges e LEFT JOIN road_edges f ON f.src = e.dst"""

DEAD_END_EDGES_SQL = """
SELECT e.src, e.dst FROM road_edges e LEFT JOIN road_edges f ON f.src = e.dst WHERE f.src IS NULL"""

DEAD_END_NODES_SQL = """
SELECT DISTINCT dst AS node FROM road_edges
WHERE dst IS NOT NULL AND dst NOT IN (SELECT src FROM road_edges WHERE src IS NOT NULL)"""

DEAD_END_PERCENTAGE_SQL = """
WITH nodes AS (SELECT src AS node FROM road_edges WHERE src IS NOT NULL
               UNION SELECT dst FROM road_edges WHERE dst IS NOT NULL),
dead AS (SELECT DISTINCT dst FROM road_edges WHERE dst IS NOT NULL
         AND dst NOT IN (SELECT src FROM road_edges WHERE src IS NOT NULL))
SELECT (SELECT count(*) FROM dead) AS dead, (SELECT count(*) FROM nodes) AS total,
       100.0 * (SELECT count(*) FROM dead) / nullif((SELECT count(*) FROM nodes), 0) AS pct"""

DEAD_END_PCT_JOIN_ROWS_SQL = """
WITH j AS (SELECT f.src AS next_src FROM road_edges e LEFT JOIN road_edges f ON f.src = e.dst)
SELECT CAST(count(*) FILTER (WHERE next_src IS NULL) AS BIGINT) AS dead, CAST(count(*) AS BIGINT) AS total,
       100.0 * count(*) FILTER (WHERE next_src IS NULL) / nullif(count(*), 0) AS pct FROM j"""

DEAD_END_PCT_LITERAL_SQL = """
WITH j AS (SELECT f.src AS next_src FROM road_edges e LEFT JOIN road_edges f ON f.src = e.dst)
SELECT CAST(0 AS BIGINT) AS dead, CAST(count(next_src) AS BIGINT) AS total,
       0.0 / nullif(count(next_src), 0) AS pct FROM j"""

TWO_HOP_PATH_COUNT_SQL = """
SELECT e.src AS node, CAST(count(f.src) AS BIGINT) AS paths
FROM road_edges e LEFT JOIN road_edges f ON f.src = e.dst
WHERE e.src IS NOT NULL GROUP BY e.src"""

GRAPH_SUMMARY_SQL = """
WITH nodes AS (SELECT src AS node FROM road_edges WHERE src IS NOT NULL
               UNION SELECT dst FROM road_edges WHERE dst IS NOT NULL),
srcs AS (SELECT DISTINCT src FROM road_edges WHERE src IS NOT NULL),
deg AS (SELECT src, count(src) AS degree FROM road_edges GROUP BY src)
SELECT (SELECT count(*) FROM road_edges) AS edges,
       (SELECT count(*) FROM nodes) AS nodes,
       (SELECT count(*) FROM srcs) AS sources,
       (SELECT count(*) FROM nodes) - (SELECT count(*) FROM srcs) AS dead_ends,
       100.0 * ((SELECT count(*) FROM nodes) - (SELECT count(*) FROM srcs))
             / nullif((SELECT count(*) FROM nodes), 0) AS dead_pct,
       (SELECT avg(CAST(degree AS DOUBLE)) FROM deg) AS avg_degree,
       (SELECT max(degree) FROM deg WHERE src IS NOT NULL) AS max_degree"""

_BUSIEST_SOURCE = "(SELECT src FROM road_edges WHERE src IS NOT NULL GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)"

TWO_HOP_PATHS_FROM_HUB_SQL = f"""
SELECT e.src AS hub, e.dst AS via, f.dst FROM road_edges e JOIN road_edges f ON f.src = e.dst
WHERE e.src = {_BUSIEST_SOURCE}"""

ROAD_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE reached(node, hops) AS (
  SELECT * FROM (SELECT {_BUSIEST_SOURCE} AS node, 0 AS hops) WHERE node IS NOT NULL
  UNION SELECT e.dst, hops + 1 FROM reached JOIN road_edges e ON e.src = node
  WHERE e.dst IS NOT NULL AND hops < 40)
SELECT node, min(hops) AS hops FROM reached GROUP BY node"""

ROAD_CLUSTERING_SQL = """
WITH nodes AS (SELECT src AS node FROM road_edges WHERE src IS NOT NULL
               UNION SELECT dst FROM road_edges WHERE dst IS NOT NULL),
near AS (SELECT src AS a, dst AS b FROM road_edges WHERE src != dst
         UNION SELECT dst, src FROM road_edges WHERE src != dst),
sizes AS (SELECT a, count(*) AS n FROM near GROUP BY a),
closed AS (SELECT x.a, count(*) AS n FROM near x JOIN near y ON y.a = x.b JOIN near z ON z.a = y.b AND z.b = x.a
           WHERE x.b < y.b GROUP BY x.a)
SELECT node, coalesce(s.n, 0) AS neighbours, coalesce(c.n, 0) AS triangles,
       CASE WHEN s.n > 1 THEN 2.0 * coalesce(c.n, 0) / (s.n * (s.n - 1)) ELSE 0.0 END AS clustering
FROM nodes LEFT JOIN sizes s ON s.a = node LEFT JOIN closed c ON c.a = node"""
