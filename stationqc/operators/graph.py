"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from stationqc.sources.scratch import materialize


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from ``high`` to ``low``."""
    # Materializing this side gives a plain shuffle join, so Spark can split the skewed partition of a large star.
    parents = materialize(
        edges.groupBy(col("high").alias("low")).agg(F.min("low").alias("least")),
        "parents",
    )
    relinked = edges.join(parents, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )
    parents = relinked.groupBy("high").agg(F.min("low").alias("least"))
    child = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        relinked.join(parents, "high")
        .select(child.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(points) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by the component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The edge count never grows, and even long chains take only a
    logarithmic number of iterations in practice.
    """
    directed = edge_list.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(directed.filter("high != low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_contract_stars(edges), "edges")
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()
