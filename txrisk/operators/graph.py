"""Graph algorithms built from joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
)

from txrisk.operators.skew import join_lookup
from txrisk.sources.tables import materialize

EDGES_PER_SHARD = 50_000

_STEPS_PER_WRITE = 5


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list; ``root`` is the component's minimum node.

    Roots have no row of their own. Uses the alternating large-star/small-star algorithm of Kiveris
    et al. (2014), which takes a polylogarithmic number of iterations even for a long chain.
    """
    edges = materialize(_orient_edges(pairs), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges


def smooth_over_neighbours(
    nodes: DataFrame,
    edges: DataFrame,
    steps: int,
    own_weight: float,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Iterate a weighted average of each node's ``own_value`` and its neighbours' mean ``value``.

    The graph is bipartite. ``nodes`` has ``(side, node, degree, own_value)`` with a boolean side.
    ``edges`` has ``(side, node, neighbour)``, one row per direction. To avoid join skew, the edges
    of a high-degree node are salted across shards and its value is replicated to each shard.
    """
    num_shards = ceil(col("degree") / edges_per_shard).cast("int")
    hubs = nodes.where(num_shards > 1).select(
        "side", "node", num_shards.alias("shards")
    )
    shard = pmod(F.hash("neighbour"), coalesce("shards", lit(1)))
    sharded_edges = (
        join_lookup(edges, hubs, ["side", "node"])
        .withColumn("shard", shard)
        .drop("shards")
    )
    sharded_edges = materialize(sharded_edges, "edges")

    exploded_shard = explode(sequence(lit(0), num_shards - 1)).alias("shard")
    message_cols = [
        (~col("side")).alias("side"),
        col("neighbour").alias("node"),
        col("value"),
    ]
    agg_exprs = [
        F.max("degree").alias("degree"),
        F.max("own_value").alias("own_value"),
        (own_weight * F.max("own_value") + (1 - own_weight) * avg("value")).alias(
            "value"
        ),
    ]
    smoothed_df = nodes.withColumn("value", col("own_value"))
    for step in range(steps):
        if step and step % _STEPS_PER_WRITE == 0:
            smoothed_df = materialize(smoothed_df, "smoothing")
        replicated_df = smoothed_df.select("side", "node", "value", exploded_shard)
        messages = sharded_edges.join(replicated_df, ["node", "side", "shard"]).select(
            *message_cols
        )
        nodes_and_messages = nodes.unionByName(messages, allowMissingColumns=True)
        smoothed_df = nodes_and_messages.groupBy("side", "node").agg(*agg_exprs)
    return smoothed_df


def _orient_edges(pairs: DataFrame) -> DataFrame:
    endpoint_cols = pairs.columns
    edges = pairs.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    return edges.where(col("node") != col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    root_minimums = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, root_minimums, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    edges_with_min = join_lookup(edges, _min_neighbours(edges), ["node"])
    return _orient_edges(
        edges_with_min.select(explode(array("node", "root")).alias("end"), "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end_no", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.min("end_no").alias("role"), count("*").alias("edges")
    )
    return node_stats.where("role = 0 AND edges > 1").isEmpty()
