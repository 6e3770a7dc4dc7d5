"""Iterative graph algorithms: PageRank over movie transitions and connected components of session-linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    nullif,
)

from matinee.functions import measures
from matinee.functions.measures import is_event_type
from matinee.operators.skew import salted_join, with_group_aggregate
from matinee.operators.timelines import Timelines
from matinee.runtime import cached, checkpoint, iteration_session, materialize
from matinee.schemas import STARTED

DAMPING = 0.85

_STEPS_PER_CHECKPOINT = 6
_EDGES_PER_CHUNK = 100_000


def movie_flows(events: DataFrame) -> DataFrame:
    """Build edges whose ``weight`` counts how often a user started ``target`` directly after ``source``.

    ``source`` is null for a user's first start and for a consecutive start of the same movie.
    """
    order_cols = ["event_time", "event_id", "movie_id"]
    starts = events.filter(is_event_type(STARTED)).select("user_id", *order_cols)
    source = nullif(col("previous.movie_id"), col("movie_id"))
    return (
        Timelines(starts, ["user_id"], order_cols)
        .distinct()
        .groupBy(source.alias("source"), col("movie_id").alias("target"))
        .agg(count("*").alias("weight"))
    )


def movie_flow_rank(events: DataFrame) -> DataFrame:
    """Compute each started movie's incoming weight, outgoing weight and PageRank ``score`` in the flow graph."""
    return page_rank(materialize(movie_flows(events))).withColumnRenamed(
        "node", "movie_id"
    )


def page_rank(
    graph: DataFrame, tolerance: float = 1e-9, edges_per_piece: int = _EDGES_PER_CHUNK
) -> DataFrame:
    """Compute the weighted PageRank of each ``node``, normalized to sum to 1.

    ``graph`` must be a materialized edge list of ``source``, ``target`` and ``weight``; a row with a null source
    only declares a node. Iteration stops when the L1 change in scores over one step is within ``tolerance``.
    Edges are partitioned once. A high-degree node's edges are split into chunks, each with a copy of its score.
    """
    session = iteration_session(graph.sparkSession, graph.count())
    endpoints = graph.selectExpr(
        "stack(2, target, if(source IS NULL, 0L, weight), 0L, 0, source, 0L, weight, 1)"
        " AS (node, in_weight, out_weight, edges)"
    )
    num_chunks = greatest(ceil(F.sum("edges") / edges_per_piece), lit(1))
    nodes = checkpoint(
        endpoints.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            *measures.sum_columns("in_weight", "out_weight"), num_chunks.alias("pieces")
        )
    )
    node_count, dangling_count = nodes.agg(
        count("*"), count_if(col("out_weight") == 0)
    ).first()
    if not node_count:
        return nodes.drop("pieces").withColumn("score", lit(0.0))

    transitions = salted_join(
        graph.withColumnRenamed("source", "node"), nodes, ["node"]
    ).selectExpr(
        "node",
        "pmod(xxhash64(target), pieces) AS piece",
        "target",
        f"{DAMPING}D * weight / out_weight AS share",
    )
    # Zero-weight self-loops carry each node's attributes through every step, which avoids a join.
    self_loops = nodes.selectExpr(
        "node", "0L AS piece", "node AS target", "0D AS share", "pieces", "out_weight"
    )
    edges = materialize(
        transitions.unionByName(self_loops, allowMissingColumns=True), session
    )
    scores = edges.filter("pieces > 0").select(
        "node", "pieces", lit(1 / node_count).alias("score")
    )
    total_mass = 1.0
    dangling_mass = dangling_count / node_count
    residual = 1.0
    with cached(edges.repartition("node", "piece")) as edges:
        while residual > tolerance:
            # Rescale the scores so the teleport term is always 1, letting all steps reuse the same compiled code.
            teleport = (1 - DAMPING + DAMPING * dangling_mass / total_mass) / node_count
            scores = scores.withColumn("score", col("score") / (total_mass * teleport))
            for _ in range(_STEPS_PER_CHECKPOINT):
                scores = _page_rank_step(edges, scores)
            scores = checkpoint(scores)
            total_mass, dangling_mass, l1_delta = scores.selectExpr(
                "sum(score)",
                "sum(if(out_weight = 0, score, 0))",
                "sum(abs(score - before))",
            ).first()
            residual = l1_delta * teleport + abs(total_mass * teleport - 1)
    return nodes.drop("pieces").join(
        scores.select("node", (col("score") / total_mass).alias("score")), "node"
    )


def _page_rank_step(edges: DataFrame, scores: DataFrame) -> DataFrame:
    replicated_scores = scores.selectExpr(
        "node", "score", "explode(sequence(0L, pieces - 1)) AS piece"
    )
    return (
        edges.join(replicated_scores.hint("shuffle_hash"), ["node", "piece"])
        .groupBy("target")
        .agg(
            expr("sum(score * share) AS score"),
            expr("max(if(pieces > 0, score, NULL)) AS before"),
            expr("max(pieces) AS pieces"),
            expr("max(out_weight) AS out_weight"),
        )
        .selectExpr(
            "target AS node", "score + 1 AS score", "before", "pieces", "out_weight"
        )
    )


def linked_accounts(events: DataFrame) -> DataFrame:
    """Group users connected by shared sessions, returning every user with their group's smallest id and size."""
    session_users = materialize(events.select("session_id", "user_id").distinct())
    groups = group_by_shared_values(
        session_users.filter("session_id != ''"), "user_id", "session_id"
    )
    return (
        session_users.select("user_id")
        .distinct()
        .join(
            with_group_aggregate(
                groups, "group_id", "group_size", F.sum, lit(1), "user_id"
            ),
            "user_id",
            "left",
        )
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def group_by_shared_values(pairs: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Group ids transitively connected by a shared ``key_col`` value, using the smallest as ``group_id``.
    Ids that share no value are omitted. ``pairs`` must be materialized and deduplicated.
    """
    hubs = (
        pairs.groupBy(key_col)
        .agg(F.min(id_col).alias("low"), count("*").alias("members"))
        .filter("members > 1")
    )
    edges = salted_join(pairs, hubs.drop("members"), [key_col]).selectExpr(
        f"{id_col} AS high", "low"
    )
    components = connected_components(edges.filter("high > low"))
    return components.union(
        components.selectExpr("low AS high", "low").distinct()
    ).toDF(id_col, "group_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``high`` to a smaller ``low`` node to one edge from each node to its component's minimum.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a path of length n takes about
    log n iterations.
    """
    edges = materialize(edges.distinct())
    session = iteration_session(edges.sparkSession, edges.count())
    while not _is_star_forest(edges):
        # Large star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        edges = (
            with_group_aggregate(
                adjacency, "node", "least", F.min, least("node", "other"), "other"
            )
            .filter("other > node")
            .selectExpr("other AS high", "least AS low")
            .distinct()
        )
        # Small star: connect each node and its smaller neighbours to their minimum.
        labeled = with_group_aggregate(edges, "high", "least", F.min, col("low"), "low")
        edges = materialize(
            labeled.selectExpr(
                "if(low = least, high, low) AS high", "least AS low"
            ).distinct(),
            session,
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        bool_or("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter("is_high AND links > 1").isEmpty()
