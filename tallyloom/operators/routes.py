"""Questions about a directed graph that take rounds: components, areas, distances, traps, visit shares.

Each round is a join and an aggregation whose result is saved in the shared folder, so
neither the plan nor the work after a lost executor grows with the number of rounds.
Joins with a value per node read both sides from saved tables, so that adaptive execution
can spread a hub's rows over several tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import checkpointed, saved

HELD = 8  # saved tables that one growing set may consist of


def connected(links: DataFrame) -> DataFrame:
    """Components of a graph of links ``a, b``: every linked node with the smallest node of its own.

    Alternating star contraction: larger neighbours move to the smallest neighbour,
    then smaller ones do, until nothing changes. Rounds grow with the logarithm of
    the longest chain. The smallest node itself is not listed.
    """

    def to_least(edges: DataFrame, own: bool) -> DataFrame:
        """Neighbours of each node tied to its smallest: the larger ones, or with ``own`` all and itself."""
        least = saved(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "least")
        tied = edges.join(least, "a")
        if not own:
            tied = tied.where("b > a")
        tied = tied.select(F.col("b").alias("a"), F.col("to").alias("b"))
        if own:
            tied = tied.unionByName(least.select("a", F.col("to").alias("b")))
        return tied

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(ordered.distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = saved(to_least(both, own=False).where("a > b").distinct(), "links")
        small = to_least(large, own=True).where("a > b").distinct()
        edges = saved(small, "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node connected to each node, whatever the direction: node, component.

    Rows with a null end connect nothing; a node without connections is its own component.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    nodes = ends.where("node is not null").distinct()
    links = edges.where("src is not null and dst is not null").select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return nodes.join(connected(links), "node", "left").select("node", F.coalesce("root", "node").alias("component"))


def hop_distances(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Fewest edges from each origin to every node it reaches: origin, node, hops.

    ``origins`` has one column; an origin reaches itself in 0 hops. Edges are followed
    from src to dst; rows with a null end are ignored. There are as many rounds as the
    farthest node has hops; every few of them the nodes found are put into one table.
    """
    places = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = edges.where("src is not null and dst is not null and src != dst").select("src", "dst").repartition(places, "src")
    links = checkpointed(links.distinct().sortWithinPartitions("src"))  # stays in place in every round
    start = F.col(f"`{origins.columns[0]}`")
    last = saved(origins.select(start.alias("origin"), start.alias("node"), F.lit(0).alias("hops")).distinct(), "hops")
    found = [last]
    while not last.isEmpty():
        ahead = last.join(links, last.node == links.src).select("origin", F.col("dst").alias("node"), F.col("hops") + 1)
        known = reduce(DataFrame.unionByName, found)
        if len(found) == HELD:
            known = saved(known, "hops")
            found = [known]
        last = saved(ahead.toDF("origin", "node", "hops").distinct().join(known, ["origin", "node"], "left_anti"), "hops")
        found.append(last)
    return reduce(DataFrame.unionByName, found)


def critical_links(edges: DataFrame) -> DataFrame:
    """Links whose loss cuts a component in two: node_a, node_b, cut_off (nodes of the smaller part).

    A link joins two different nodes that share a row, in either direction. Shortest
    routes from one node of each component form a tree. Every link outside the tree
    closes a circuit; it leaves a random mark at both ends. Over the nodes below a tree
    link all marks cancel out exactly if no circuit uses that link. (Marks have 128 bits,
    so a wrong zero is not to be expected in any graph.) Sums over the nodes below take
    rounds in the logarithm of the tree's depth.
    """
    ends = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    links = saved(ends.distinct(), "links")
    both = saved(links.toDF("src", "dst").unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst"))), "links")
    origins = connected(links).select("root").distinct()
    places = saved(hop_distances(both, origins), "places")
    above = places.select(F.col("node").alias("src"), (F.col("hops") + 1).alias("hops"))
    steps = both.join(places.select(F.col("node").alias("dst"), "hops"), "dst")
    parents = steps.join(above, ["src", "hops"]).groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("up"))
    tree = saved(places.join(parents, "node", "left").select("node", "up", F.col("origin").alias("component")), "tree")

    in_tree = tree.where("up is not null").select(F.least("node", "up").alias("a"), F.greatest("node", "up").alias("b"))
    circuits = links.join(in_tree, ["a", "b"], "left_anti")
    marks = circuits.select(F.explode(F.array("a", "b")).alias("node"), F.xxhash64("a", "b").alias("m"), F.xxhash64("b", F.lit(1), "a").alias("w"))
    marks = marks.groupBy("node").agg(F.bit_xor("m").alias("m"), F.bit_xor("w").alias("w"))
    none = F.lit(0).cast("bigint")
    state = tree.join(marks, "node", "left").select(
        "node", "up", F.lit(1).cast("bigint").alias("size"), F.coalesce("m", none).alias("m"), F.coalesce("w", none).alias("w"))
    state = saved(state, "below")
    while not state.where("up is not null").isEmpty():
        # ``up`` is 2^k links above; sums so far reach less than 2^k links down.
        lower = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(
            F.sum("size").alias("more"), F.bit_xor("m").alias("m2"), F.bit_xor("w").alias("w2"))
        higher = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        state = saved(state.join(higher, "up", "left").join(lower, "node", "left").select(
            "node", F.col("next").alias("up"), (F.col("size") + F.coalesce("more", none)).alias("size"),
            F.col("m").bitwiseXOR(F.coalesce("m2", none)).alias("m"), F.col("w").bitwiseXOR(F.coalesce("w2", none)).alias("w")), "below")

    whole = tree.where("up is null").join(state, "node").select("component", F.col("size").alias("whole"))
    cut = tree.where("up is not null").join(state.where("m = 0 and w = 0").select("node", "size"), "node")
    return cut.join(whole, "component").select(
        F.least("node", "up").alias("node_a"), F.greatest("node", "up").alias("node_b"),
        F.least("size", F.col("whole") - F.col("size")).alias("cut_off"))


def removal_rounds(edges: DataFrame) -> DataFrame:
    """When each node falls if dead ends are removed round by round: node, round.

    A round removes every node whose exits all lead to nodes removed before, and a node
    without exits at once. ``round`` is null for nodes that stay: those from which some
    route never ends, or leads to an unknown (null) place.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    exits = saved(edges.where("src is not null").select("src", "dst").distinct(), "exits")
    leaving = exits.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("open"))
    nodes = ends.where("node is not null").distinct().join(leaving, "node", "left")
    open_exits = F.coalesce("open", F.lit(0))
    state = saved(nodes.select("node", open_exits.alias("open"), F.when(open_exits == 0, 1).alias("round")), "removal")
    number = 1
    while not state.where(F.col("round") == number).isEmpty():
        gone = state.where(F.col("round") == number).select(F.col("node").alias("dst"))
        closed = exits.join(gone, "dst").groupBy(F.col("src").alias("node")).agg(F.count("*").alias("closed"))
        number += 1
        rest = F.col("open") - F.coalesce("closed", F.lit(0))
        falls = F.when(F.col("round").isNull() & (rest == 0), number)
        state = saved(state.join(closed, "node", "left").select("node", rest.alias("open"), F.coalesce("round", falls).alias("round")), "removal")
    return state.select("node", "round")


def _least_upstream(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The smallest label among those of a node and of all nodes that lead to it: node, label.

    Nulls are no labels. In each round only nodes with a new label pass it on.
    """
    state = saved(labels.select("node", "label", F.col("label").isNotNull().alias("new")), "labels")
    while not state.where("new").isEmpty():
        passed = links.join(state.where("new").select(F.col("node").alias("src"), "label"), "src")
        offers = passed.groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
        better = F.coalesce(F.col("offer") < F.col("label"), F.col("offer").isNotNull())
        state = saved(state.join(offers, "node", "left").select("node", F.least("label", "offer").alias("label"), better.alias("new")), "labels")
    return state.select("node", "label")


def _reversed(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _area_of_busiest(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The area of one busy node, and the links that round trips elsewhere can use.

    The area (node, label) is what the node reaches and is reached from. Every other round
    trip stays among nodes that are alike in both respects.
    """
    ways = links.select(F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("leaving"), F.lit(0).alias("coming")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("leaving"), F.lit(1).alias("coming")))))
    both = F.least(F.sum("leaving"), F.sum("coming"))
    busiest = saved(ways.groupBy("node").agg(both.alias("both")).orderBy(F.desc("both"), "node").limit(1).select("node"), "busiest")
    ahead = hop_distances(links, busiest).select("node", F.lit(1).alias("side"))
    behind = hop_distances(_reversed(links), busiest).select("node", F.lit(2).alias("side"))
    sides = saved(ahead.unionByName(behind).groupBy("node").agg(F.sum("side").alias("side")), "sides")
    area = sides.where("side = 3")
    least = area.agg(F.min("node").alias("label"))
    of_src, of_dst = (sides.select(F.col("node").alias(end), F.col("side").alias(f"{end}_side")) for end in ("src", "dst"))
    placed = links.join(of_src, "src", "left").join(of_dst, "dst", "left")
    rest = placed.where("src_side <=> dst_side and not src_side <=> 3").select("src", "dst")
    return saved(area.select("node").crossJoin(F.broadcast(least)), "area"), saved(rest, "links")


def round_trip_areas(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's area, in which every node can reach every other: node, area.

    Often one area holds most nodes. So the area of a busy node is found first, by
    following links from it both ways. In what is left, nodes on no round trip are peeled
    off from both sides. All others take the smallest node that leads to them as a colour.
    The nodes of a colour that lead back to the node it is named after are its area. What
    is left goes through the same again, without links between colours, which no round
    trip can use.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    largest, links = _area_of_busiest(saved(edges.where("src != dst").select("src", "dst").distinct(), "links"))
    areas = [largest]

    def among(df: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
        """Links of which both ends are (``left_semi``) or are not (``left_anti``) in ``nodes``."""
        for end in ("src", "dst"):
            df = df.join(nodes.select(F.col("node").alias(end)), end, how)
        return df.select("src", "dst")

    while True:
        for _ in range(2):
            links = saved(_reversed(among(links, removal_rounds(links).where("round is null"), "left_semi")), "links")
        if links.isEmpty():
            break
        nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        colours = _least_upstream(links, nodes.select("node", F.col("node").alias("label")))
        of_src, of_dst = (colours.select(F.col("node").alias(end), F.col("label").alias(f"{end}_colour")) for end in ("src", "dst"))
        inner = saved(links.join(of_src, "src").join(of_dst, "dst").where("src_colour = dst_colour").select("src", "dst"), "links")
        roots = colours.select("node", F.when(F.col("node") == F.col("label"), F.col("node")).alias("label"))
        areas.append(_least_upstream(_reversed(inner), roots).where("label is not null"))
        links = among(inner, areas[-1], "left_anti")
    nodes = ends.where("node is not null").distinct()
    return nodes.join(reduce(DataFrame.unionByName, areas), "node", "left").select("node", F.coalesce("label", "node").alias("area"))


def visit_shares(edges: DataFrame, follow: float = 0.85, precision: float = 2e-5, stride: int = 8) -> DataFrame:
    """Long-run share of steps that an endless random traveller spends at each node: node, rank.

    A step follows a link of the node with probability ``follow``, every row being
    equally likely, and otherwise jumps to any node; without links it always jumps.
    Jumps reach all nodes alike, so shares are proportional to the visits expected
    between two jumps. Each round lets them follow one more link. What is still missing
    shrinks by ``follow`` a round; rounds end when it is no more than would follow a last
    gain of ``precision`` at any node. Every ``stride`` rounds are saved.

    Links stay where their source's visits arrive, so a round moves one number for each
    link and nothing else. Nodes go by numbers meanwhile.
    """
    linked = F.col("src").isNotNull() & F.col("dst").isNotNull()
    one, none = linked.cast("int"), F.lit(0)
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("node"), one.alias("leaving"), none.alias("coming")),
        F.struct(F.col("dst").alias("node"), none.alias("leaving"), one.alias("coming")))))
    nodes = ends.where("node is not null").groupBy("node").agg(F.sum("leaving").alias("leaving"), F.sum("coming").alias("coming"))
    nodes = saved(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")
    sources = nodes.where("leaving > 0").select(F.col("node").alias("src"), F.col("id").alias("from"), (follow / F.col("leaving")).alias("share"))
    links = edges.where(linked).join(sources, "src").join(nodes.select(F.col("node").alias("dst"), F.col("id").alias("to")), "dst")
    # Nodes that no link reaches keep a row, as every node has the visit that a jump brings.
    unreached = nodes.where("coming = 0").select(F.col("id").alias("from"), F.col("id").alias("to"), F.lit(0.0).alias("share"))
    places = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = links.select("from", "to", "share").unionByName(unreached).repartition(places, "from")
    steps = checkpointed(steps.groupBy("from", "to").agg(F.sum("share").alias("share")).sortWithinPartitions("from"))

    left = follow**stride
    visits = saved(nodes.select("id", F.lit(1.0).alias("visits")), "visits")
    while True:
        before = visits.select("id", F.col("visits").alias("before"))
        for _ in range(stride):
            arriving = steps.join(visits.select(F.col("id").alias("from"), "visits"), "from").groupBy(F.col("to").alias("id"))
            visits = arriving.agg((1 + F.sum(F.col("share") * F.col("visits"))).alias("visits"))
        visits = saved(visits.join(before, "id"), "visits")
        gain, everything = visits.agg(F.max(1 - F.col("before") / F.col("visits")), F.sum("visits")).first()
        if (gain or 0) * left / (1 - left) <= precision * follow / (1 - follow):
            return nodes.join(visits, "id").select("node", (F.col("visits") / F.lit(everything or 1.0)).alias("rank"))
