"""Shortest paths over an edge table, using breadth-first search (BFS) implemented with joins."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.operators.distribution import estimate_size_bytes
from tillhouse.workspace import materialize, make_scratch_path

SMALL_LINKS_BYTES = 10 << 20
JOINS_PER_SMALL_STEP = 6
LONG_WALK_HOPS = 24
MAX_LINK_GROWTH = 16
ALWAYS_AFFORDABLE_LINKS = 1_000_000


def reachable(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from an ``origin`` via ``source`` to ``target`` edges, with the minimum ``hops``.

    Depth is unlimited. Cycles and duplicate edges add no rows, and an origin never reaches itself. Each iteration
    expands the frontier and writes only newly visited nodes to a shared scratch directory. For small edge tables,
    the overhead of an iteration exceeds the cost of a join, so each iteration runs several joins.

    Deep traversals use path doubling: a self-join doubles the hops covered per iteration. The size of that join is
    computed first, and doubling stops if it would be too large, as happens around high-degree nodes.
    """
    scratch_dir = make_scratch_path(edges.sparkSession, "reachable")
    single_hops = edges.filter("source != target").selectExpr(
        "source", "target", "1 AS length"
    )
    edges = materialize(single_hops.distinct(), "links")
    frontier = origins.selectExpr("origin", "origin AS node", "0 AS hops")
    reader = edges.sparkSession.read.schema(frontier.schema).option(
        "recursiveFileLookup", True
    )
    visited = frontier.limit(0)
    paths = edges
    stride = 1
    distance = 0
    can_double = True

    for step in count():
        if distance >= LONG_WALK_HOPS and can_double:
            can_double = _is_doubling_affordable(paths, stride, edges)
            if can_double:
                paths = materialize(_doubled(paths, stride), "paths")
                stride *= 2
        for join_index in range(
            JOINS_PER_SMALL_STEP
            if estimate_size_bytes(paths) <= SMALL_LINKS_BYTES
            else 1
        ):
            frontier = _expand_frontier(
                frontier, paths, distance, "left" if join_index else "inner"
            )
            distance += stride
        new_nodes = frontier.filter("node != origin").join(
            visited, ["origin", "node"], "left_anti"
        )
        observation = Observation()
        new_nodes.observe(observation, F.max("hops").alias("farthest")).write.parquet(
            f"{scratch_dir}/step-{step}"
        )
        visited = reader.parquet(scratch_dir)
        if observation.get["farthest"] != distance:
            return visited
        frontier = reader.parquet(f"{scratch_dir}/step-{step}").filter(
            col("hops") == distance
        )


def _expand_frontier(
    reached: DataFrame, paths: DataFrame, distance: int, how: str
) -> DataFrame:
    """Extend ``reached`` by following one path from each node that is ``distance`` hops from its origin.

    An inner join drops rows with no outgoing path, which is safe once they have been written, and lets Spark split
    skewed partitions on either side.
    """
    endpoints = (
        "array(struct(node, hops), struct(target AS node, hops + length AS hops))"
    )
    return (
        reached.join(paths, expr(f"hops = {distance} AND node = source"), how)
        .selectExpr("origin", f"inline({endpoints})")
        .filter("node IS NOT NULL")
        .groupBy("origin", "node")
        .agg(F.min("hops").alias("hops"))
    )


def _is_doubling_affordable(paths: DataFrame, stride: int, edges: DataFrame) -> bool:
    incoming = paths.filter(col("length") == stride).selectExpr(
        "target AS node", "1 AS arriving", "0 AS leaving"
    )
    degrees = (
        incoming.union(paths.selectExpr("source", "0", "1"))
        .groupBy("node")
        .sum("arriving", "leaving")
    )
    path_count = (
        degrees.toDF("node", "arriving", "leaving")
        .selectExpr("sum((arriving + 1D) * leaving)")
        .first()[0]
    )
    return path_count <= max(ALWAYS_AFFORDABLE_LINKS, MAX_LINK_GROWTH * edges.count())


def _doubled(paths: DataFrame, stride: int) -> DataFrame:
    """Extend the shortest paths of up to ``stride`` hops to those of up to ``2 * stride`` hops."""
    prefixes = paths.filter(col("length") == stride).selectExpr(
        "source", "target AS via"
    )
    suffixes = paths.selectExpr(
        "source AS via", "target", f"length + {stride} AS length"
    )
    extended_paths = (
        prefixes.join(suffixes, "via").drop("via").filter("source != target")
    )
    return (
        paths.unionByName(extended_paths)
        .groupBy("source", "target")
        .agg(F.min("length").alias("length"))
    )
