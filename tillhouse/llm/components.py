"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from tillhouse.workspace import materialize

NATURAL_ORDER_ROUNDS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given edges between distinct nodes ``left`` and ``right``.

    Each round relabels every node with the minimum of itself and its neighbours, then drops self-loops. The first
    rounds use the natural node order, which contracts a star centred on its smallest node in one step. Later rounds
    each use a new pseudorandom order, so even a chain shrinks by a constant fraction. Every round is materialized.

    A component's label is one of its nodes, but not necessarily the smallest.
    """
    edges = materialize(edges.select("left", "right").distinct(), "links")
    label_maps = []
    while not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(4, left, left, left, right, right, left, right, right) AS (node, near)"
        )
        order = (
            col("near")
            if len(label_maps) < NATURAL_ORDER_ROUNDS
            else xxhash64(lit(len(label_maps)), "near")
        )
        labels = materialize(
            adjacency.groupBy("node").agg(min_by("near", order).alias("component")),
            "names",
        )
        label_maps.append(labels)
        for side in ("left", "right"):
            edges = (
                edges.join(labels.toDF(side, "name"), side)
                .drop(side)
                .withColumnRenamed("name", side)
            )
        edges = edges.filter("left != right").selectExpr(
            "least(left, right) AS left", "greatest(left, right) AS right"
        )
        edges = materialize(edges.distinct(), "links")

    components = label_maps.pop() if label_maps else edges.toDF("node", "component")
    for labels in reversed(label_maps):
        joined = labels.join(components.toDF("component", "later"), "component", "left")
        components = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return materialize(components, "components") if label_maps else components
