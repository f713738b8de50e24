"""Graph algorithms implemented as joins and aggregations over edge tables with ``src`` and ``dst`` columns.

Adjacency lists are never collected, so a high-degree node costs no more than its edges. Each iteration is
materialized to shared storage, which keeps query plans short and limits an executor failure to the running step.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tellerlake.operators.joins import lookup_join
from tellerlake.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
    write_with_metrics,
)

# Approximate number of edges that one task can comfortably process.
EDGES_PER_SHARD = 1_000_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)))


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, leaving unmatched nodes unchanged."""
    # Use a sort-merge join: all iterations' labels share one plan, so their broadcasts would be in memory at once.
    replacements = labels.select(
        col("node").alias(column), col("component").alias("_label")
    ).hint("merge")
    return (
        lookup_join(rows, replacements, [column])
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""

    def sort_key(column: str) -> Column:
        return struct(
            xxhash64(column, lit(seed)).alias("draw"), col(column).alias("node")
        )

    representative = F.min(least(sort_key("src"), sort_key("dst")))["node"]
    return (
        _symmetrize_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(representative.alias("component"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges``. A component's ID is one of its member nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges neighbourhoods
    and shrinks the graph by a constant factor, so even a path graph needs only O(log n) iterations.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    contractions = []
    while True:
        labels = materialize(_pick_representatives(edges, seed=len(contractions)))
        contractions.append(labels)
        contracted = _relabel(_relabel(edges, "src", labels), "dst", labels).filter(
            col("src") != col("dst")
        )
        normalized = contracted.select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        edges, metrics = materialize_with_metrics(normalized.distinct())
        if not metrics["rows"]:
            break
    components = contractions.pop()
    for labels in reversed(contractions):
        components = _relabel(labels, "component", components)
    return components


def _breadth_first_search(
    edges: DataFrame,
    frontier: DataFrame,
    traverse: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Propagate messages breadth-first from ``frontier`` (``node``, ``offer``) and return each with its ``hops``.

    ``traverse`` takes the remaining edges and the frontier and adds an ``offer`` column: the message an edge sends
    to its ``node`` if traversed in this hop, otherwise null. Traversed edges are removed, so each hop reads only
    the remaining ones. The minimum message per node forms the next frontier.
    """
    spark = edges.sparkSession
    scratch_dir = scratch_folder(edges.sparkSession, "search")
    is_traversed = col("offer").isNotNull()
    for hops in count(1):
        hop_edges = traverse(
            edges, frontier.groupBy("node").agg(F.min("offer").alias("offer"))
        )
        if not write_with_metrics(
            hop_edges, f"{scratch_dir}/hops={hops}", crossed=F.count("offer")
        )["crossed"]:
            all_hops = spark.read.schema(
                hop_edges.withColumn("hops", lit(0)).schema
            ).parquet(scratch_dir)
            return all_hops.filter(is_traversed).select("node", "offer", "hops")
        materialized = spark.read.schema(hop_edges.schema).parquet(
            f"{scratch_dir}/hops={hops}"
        )
        edges = materialized.filter(~is_traversed).drop("offer")
        frontier = materialized.filter(is_traversed)


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``source`` for every node reachable from ``sources`` (``node``).

    Nodes are one hop apart if they share a group in ``memberships`` (``circle``, ``node``). The search traverses
    the bipartite graph of nodes and groups, which avoids a pairwise join of group members. Ties are broken by
    the smallest source.
    """

    def traverse(remaining_edges: DataFrame, frontier: DataFrame) -> DataFrame:
        joined = lookup_join(remaining_edges, frontier, ["node"])
        reached_groups = (
            joined.filter(col("offer").isNotNull())
            .groupBy("circle")
            .agg(F.min("offer").alias("offer"))
        )
        return lookup_join(
            joined.filter(col("offer").isNull()).drop("offer"),
            reached_groups,
            ["circle"],
        )

    initial_frontier = materialize(
        sources.select("node", col("node").alias("offer"), lit(0).alias("hops"))
    )
    messages = _breadth_first_search(
        memberships.select("circle", "node").distinct(), initial_frontier, traverse
    )
    return (
        initial_frontier.union(messages)
        .groupBy("node", "hops")
        .agg(F.min("offer").alias("source"))
    )


def find_earliest_arrivals(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the earliest ``arrival`` at every ``node`` reachable from ``starts`` (``node``, ``arrival``).

    An edge can be traversed only if its ``time`` is strictly after the arrival at its ``src``. Its arrival time is
    always that ``time``, so an earlier arrival at a node only needs to check the edges not yet traversed.
    """

    def traverse(remaining_edges: DataFrame, frontier: DataFrame) -> DataFrame:
        joined = lookup_join(remaining_edges, frontier.toDF("src", "arrival"), ["src"])
        return joined.withColumn(
            "offer", when(col("time") > col("arrival"), col("time"))
        ).drop("arrival")

    initial_frontier = starts.select("node", col("arrival").alias("offer"))
    messages = _breadth_first_search(
        edges.select("src", col("dst").alias("node"), "time"),
        initial_frontier,
        traverse,
    )
    return (
        initial_frontier.union(messages.drop("hops"))
        .groupBy("node")
        .agg(F.min("offer").alias("arrival"))
    )


def find_directed_triangles(edges: DataFrame, scope: str) -> DataFrame:
    """Return all cycles ``a -> b -> c -> a`` within each value of ``scope``, in all three rotations.

    ``edges`` must be distinct and have no self-loops. Each cycle is enumerated only from its lowest-degree node,
    which has O(sqrt(E)) higher-degree neighbours for E edges. This avoids a cross product of a hub's incoming
    and outgoing edges.
    """
    degrees = (
        edges.select(scope, explode(array("src", "dst")).alias("node"))
        .groupBy(scope, "node")
        .count()
    )
    with_degrees = edges
    for endpoint in ("src", "dst"):
        with_degrees = lookup_join(
            with_degrees,
            degrees.toDF(scope, endpoint, f"{endpoint}_degree"),
            [scope, endpoint],
            "inner",
        )
    is_ascending = (col("src_degree") < col("dst_degree")) | (
        (col("src_degree") == col("dst_degree")) & (col("src") < col("dst"))
    )
    out_edges = (
        with_degrees.filter(is_ascending)
        .select(scope, "src", "dst")
        .toDF(scope, "a", "b")
    )
    in_edges = (
        with_degrees.filter(~is_ascending)
        .select(scope, "src", "dst")
        .toDF(scope, "c", "a")
    )
    wedges = lookup_join(out_edges, in_edges, [scope, "a"], "inner")
    closing_edges = edges.select(scope, "src", "dst").toDF(scope, "b", "c")
    cycles = lookup_join(wedges, closing_edges, [scope, "b", "c"], "left_semi")
    rotations = [
        struct(*[col(node).alias(position) for node, position in zip(order, "abc")])
        for order in ("abc", "bca", "cab")
    ]
    return cycles.select(scope, inline(array(*rotations)))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``node`` and ``rank`` after ``iterations`` of PageRank over distinct edges with a positive ``weight``.

    The rank of dangling nodes (no outgoing edges) is redistributed evenly over all nodes, so ranks always sum to 1.
    """
    edges = materialize(edges.select("src", "dst", col("weight").cast("double")))
    endpoints = edges.select(col("src").alias("node"), "weight").unionByName(
        edges.select(col("dst").alias("node")), allowMissingColumns=True
    )
    num_shards = (floor(F.count("weight") / EDGES_PER_SHARD) + 1).cast("int")
    nodes, node_metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("sent"), num_shards.alias("shards")
        )
    )
    node_count = max(node_metrics["rows"], 1)
    # Partition and cache the edges once, so that each iteration shuffles only the ranks.
    links = (
        _build_sharded_edges(edges, nodes)
        .repartition("node", "shard")
        .sortWithinPartitions("node", "shard")
    )
    links.persist()
    try:
        contributions, base_rank = (
            nodes.select("node", "shards", lit(0.0).alias("received")),
            1 / node_count,
        )
        for _ in range(iterations):
            ranks = contributions.select(
                "node",
                explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
                (col("received") + base_rank).alias("rank"),
            )
            next_contributions = (
                links.join(ranks, ["node", "shard"])
                .groupBy(col("dst").alias("node"), col("dst_shards").alias("shards"))
                .agg((F.sum(col("rank") * col("share")) * damping).alias("received"))
            )
            contributions, rank_metrics = materialize_with_metrics(
                next_contributions, total=F.sum("received")
            )
            base_rank = (1 - (rank_metrics["total"] or 0.0)) / node_count
    finally:
        links.unpersist()
    return contributions.select("node", (col("received") + base_rank).alias("rank"))


def _build_sharded_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Normalize edge weights per source ``node`` and distribute each high-degree node's edges across its shards.

    Every node also gets a zero-weight self-loop, so that nodes with no incoming edges stay in the result.
    """
    edges_with_totals = lookup_join(
        edges.withColumnRenamed("src", "node"), nodes, ["node"], "inner"
    )
    dst_nodes = nodes.select(
        col("node").alias("dst"), col("shards").alias("dst_shards")
    )
    links = lookup_join(edges_with_totals, dst_nodes, ["dst"], "inner").select(
        "node",
        pmod(F.hash("dst"), "shards").alias("shard"),
        "dst",
        "dst_shards",
        (col("weight") / col("sent")).alias("share"),
    )
    return links.union(nodes.select("node", lit(0), "node", "shards", lit(0.0)))
