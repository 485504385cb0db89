"""Statistics of a directed multigraph given as an edge list (src, dst).

Node ids are exact strings: '007' and '7' differ and spaces matter. Repeated edges
and self-loops count. A node's degree is its out-degree; all rows with a null src
form one group of degree 0, and nodes that are only targets have no degree.

Joins between edges and per-node tables are keyed on the target node. A junction
that very many edges point to would put all those edges in one join task, so the
edges are first aggregated per target (or per (src, dst) pair) and only then joined,
and adaptive execution splits what skew remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import salted_join
from tallyloom.operators.ranking import top_k
from tallyloom.session import saved


def skip_comments(edges: DataFrame, comment: str | None = "#") -> DataFrame:
    """Drop rows whose src starts with ``comment``; keep every other row unchanged."""
    if not comment:
        return edges.select("src", "dst")
    return edges.where(F.col("src").isNull() | ~F.col("src").startswith(comment)).select("src", "dst")


def out_degree(edges: DataFrame) -> DataFrame:
    """Rows per src: node, degree. The null-src rows form one row (null, 0)."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count("src").alias("degree"))


def degree_histogram(edges: DataFrame) -> DataFrame:
    """Source nodes per degree value: degree, n_nodes."""
    return out_degree(edges).groupBy("degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def average_degree(edges: DataFrame) -> DataFrame:
    """Mean degree over the degree groups (the null-src group counts as 0)."""
    return out_degree(edges).agg(F.avg(F.col("degree").cast("double")).alias("avg_degree"))


def top_degree_nodes(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k non-null nodes of highest degree: rank, node, degree."""
    degrees = out_degree(edges).where(F.col("node").isNotNull())
    return top_k(degrees, k, [F.desc("degree"), F.asc("node")])


def _source_degrees(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("src").isNotNull())
        .groupBy(F.col("src").alias("node"))
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def edge_successors(edges: DataFrame) -> DataFrame:
    """Each edge with every edge leaving its target, null-padded when there is none.

    Columns src, dst, next_src, next_dst. The result has in-degree times out-degree
    rows per node by definition. Matches come from an inner join, of which adaptive
    execution can split either side, so neither a heavily targeted node nor a hub
    with many outgoing edges stays in one task; dead ends are added to them.
    """
    nxt = edges.where(F.col("src").isNotNull()).select(
        F.col("src").alias("next_src"), F.col("dst").alias("next_dst")
    )
    matched = edges.select("src", "dst").join(nxt, F.col("dst") == F.col("next_src"))
    none = F.lit(None).cast("string")
    return matched.unionByName(dead_end_edges(edges).select("src", "dst", none.alias("next_src"), none.alias("next_dst")))


def dead_end_edges(edges: DataFrame) -> DataFrame:
    """Edges whose target is null or has no outgoing edge: src, dst (repeats kept).

    Sources are made distinct in each task first, so a hub costs one row per task, and
    the edges into a busy target are spread over several tasks.
    """
    sources = edges.where(F.col("src").isNotNull()).select(F.col("src").alias("dst")).distinct()
    return salted_join(edges.select("src", "dst"), sources, ["dst"], "left_anti").select("src", "dst")


def node_roles(edges: DataFrame) -> DataFrame:
    """One row per distinct non-null node: node, out_edges (rows with it as src)."""
    as_src = edges.where(F.col("src").isNotNull()).select(
        F.col("src").alias("node"), F.lit(1).alias("is_src")
    )
    as_dst = edges.where(F.col("dst").isNotNull()).select(
        F.col("dst").alias("node"), F.lit(0).alias("is_src")
    )
    return as_src.unionByName(as_dst).groupBy("node").agg(F.sum("is_src").alias("out_edges"))


def dead_end_nodes(edges: DataFrame) -> DataFrame:
    """Distinct non-null targets that never occur as a source: node."""
    return node_roles(edges).where(F.col("out_edges") == 0).select("node")


def _pct(dead: str, total: str) -> F.Column:
    return F.try_divide(F.col(dead).cast("double") * F.lit(100.0), F.col(total).cast("double"))


def dead_end_percentage(edges: DataFrame) -> DataFrame:
    """Share of nodes that are dead ends: dead, total, pct (null for no nodes)."""
    agg = node_roles(edges).agg(
        F.count_if(F.col("out_edges") == 0).alias("dead"), F.count(F.lit(1)).alias("total")
    )
    return agg.select("dead", "total", _pct("dead", "total").alias("pct"))


def _successor_rows(edges: DataFrame) -> DataFrame:
    """Per target: edges into it and its out-degree (null if none), without joining edges.

    Sums over this table give the row counts of :func:`edge_successors` and
    :func:`dead_end_edges` without building the successor join.
    """
    into = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("in_rows"))
    return into.join(_source_degrees(edges), F.col("dst") == F.col("node"), "left")


def dead_end_pct_join_rows(edges: DataFrame) -> DataFrame:
    """Dead-end join rows over all successor-join rows: dead, total, pct."""
    agg = _successor_rows(edges).agg(
        F.sum(F.when(F.col("degree").isNull(), F.col("in_rows")).otherwise(0)).alias("dead"),
        F.sum(F.col("in_rows") * F.coalesce(F.col("degree"), F.lit(1))).alias("total"),
    )
    agg = agg.select(
        F.coalesce("dead", F.lit(0)).cast("bigint").alias("dead"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
    )
    return agg.select("dead", "total", _pct("dead", "total").alias("pct"))


def dead_end_pct_literal(edges: DataFrame) -> DataFrame:
    """The legacy percentage, whose dead count is always 0.

    The legacy formula counts a column that is null on every dead-end row, so its
    numerator is 0; its denominator counts only the matched successor rows.
    """
    agg = _successor_rows(edges).agg(
        F.sum(F.col("in_rows") * F.col("degree")).alias("total"),
    )
    agg = agg.select(
        F.lit(0).cast("bigint").alias("dead"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
    )
    return agg.select("dead", "total", _pct("dead", "total").alias("pct"))


def dead_end_pct(edges: DataFrame, basis: str = "nodes") -> DataFrame:
    """Dead-end percentage on a chosen basis: dead, total, pct.

    'nodes' counts distinct nodes (the intended measure), 'join_rows' counts rows of
    the successor join, and 'literal' reproduces the legacy figure, which is always zero.
    """
    chosen = {"nodes": dead_end_percentage, "join_rows": dead_end_pct_join_rows, "literal": dead_end_pct_literal}
    if basis not in chosen:
        raise ValueError(f"basis must be one of {sorted(chosen)}, got {basis!r}")
    return chosen[basis](edges)


def two_hop_path_count(edges: DataFrame, salts: int = 16) -> DataFrame:
    """Two-edge paths starting at each non-null source: node, paths.

    Edges are collapsed to (src, dst, multiplicity) first, so repeated edges cost one
    join row. A target's edges are spread over ``salts`` keys, and its degree is
    repeated for each, so that a junction many nodes point to is not one task.
    """
    pairs = (
        edges.where(F.col("src").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("mult"))
    )
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("src"), F.lit(salts)).cast("int"))
    degrees = _source_degrees(edges).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    same = (pairs["dst"] == degrees["node"]) & (pairs["salt"] == degrees["salt"])
    joined = pairs.join(degrees, same, "left")
    return joined.groupBy(F.col("src").alias("node")).agg(
        F.coalesce(F.sum(F.col("mult") * F.col("degree")), F.lit(0)).cast("bigint").alias("paths")
    )


def neighbour_clustering(edges: DataFrame) -> DataFrame:
    """How closely each node's neighbours are connected: node, neighbours, triangles, clustering.

    Direction, repeats and self-loops do not matter. Every pair of neighbours is kept at
    the end with fewer neighbours. No node then has more than the square root of twice
    all pairs, so that a hub does not pair up its neighbours, and every triangle is
    found once, at its corner with the fewest neighbours.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    nodes = ends.where("node is not null").distinct()
    apart = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    pairs = saved(apart.distinct(), "neighbours")
    size = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n")), "degrees")

    def placed(df: DataFrame, end: str) -> DataFrame:
        """``df`` with the node ``end`` and its degree in one column, which orders nodes."""
        order = size.select(F.col("node").alias(end), F.struct("n", "node").alias(f"{end}_place"))
        return df.join(order, end).drop(end)

    ordered = placed(placed(pairs, "a"), "b").select(
        F.least("a_place", "b_place").alias("low"), F.greatest("a_place", "b_place").alias("high")
    )
    links = saved(ordered.select("low.node", F.col("high.node").alias("to"), F.col("high").alias("place")), "links")
    other = links.select("node", F.col("to").alias("far"), F.col("place").alias("far_place"))
    wedges = links.join(other, "node").where("place < far_place").select(F.col("node").alias("corner"), F.col("to").alias("node"), F.col("far").alias("to"))
    closed = wedges.join(links.select("node", "to"), ["node", "to"])
    triangles = closed.select(F.explode(F.array("corner", "node", "to")).alias("node")).groupBy("node").agg(F.count("*").alias("triangles"))
    found = nodes.join(size, "node", "left").join(triangles, "node", "left").select(
        "node", F.coalesce("n", F.lit(0)).alias("neighbours"), F.coalesce("triangles", F.lit(0)).alias("triangles")
    )
    possible = F.col("neighbours") * (F.col("neighbours") - 1)
    return found.withColumn("clustering", F.when(possible > 0, 2 * F.col("triangles") / possible).otherwise(0.0))


def hub(edges: DataFrame) -> DataFrame:
    """The node with the most outgoing edges, the smallest of equals: node. No row for no edges."""
    return top_degree_nodes(edges, 1).select("node")


def two_hop_paths_from_hub(edges: DataFrame) -> DataFrame:
    """Every path of two edges that starts at the hub: hub, via, dst. Repeated edges multiply."""
    first = edges.join(F.broadcast(hub(edges)), F.col("src") == F.col("node"))
    first = first.select(F.col("src").alias("hub"), F.col("dst").alias("via"))
    return first.join(edges, F.col("via") == F.col("src")).select("hub", "via", "dst")


def graph_summary(edges: DataFrame) -> DataFrame:
    """Size, dead ends and degrees in one row, from one aggregation over node roles.

    Columns edges, nodes, sources, dead_ends, dead_pct, avg_degree, max_degree.
    """
    as_src = edges.select(F.col("src").alias("node"), F.lit(1).alias("is_src"))
    as_dst = edges.where(F.col("dst").isNotNull()).select(
        F.col("dst").alias("node"), F.lit(0).alias("is_src")
    )
    roles = as_src.unionByName(as_dst).groupBy("node").agg(F.sum("is_src").alias("rows_as_src"))
    known = F.col("node").isNotNull()
    degree = F.when(known, F.col("rows_as_src")).otherwise(F.lit(0))
    agg = roles.agg(
        F.coalesce(F.sum("rows_as_src"), F.lit(0)).cast("bigint").alias("edges"),
        F.count_if(known).alias("nodes"),
        F.count_if(known & (F.col("rows_as_src") > 0)).alias("sources"),
        F.count_if(known & (F.col("rows_as_src") == 0)).alias("dead_ends"),
        F.avg(F.when(F.col("rows_as_src") > 0, degree.cast("double"))).alias("avg_degree"),
        F.max(F.when(known & (F.col("rows_as_src") > 0), F.col("rows_as_src"))).cast("bigint").alias("max_degree"),
    )
    return agg.select(
        "edges", "nodes", "sources", "dead_ends",
        _pct("dead_ends", "nodes").alias("dead_pct"), "avg_degree", "max_degree",
    )
