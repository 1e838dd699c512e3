"""Connected components of an undirected graph, for graphs of any size and shape.

Large-star/small-star alternation: every step re-links nodes to the smallest
node they can see, until each component is a star around its smallest node.
Each step is one aggregation and one join, so a hub is never gathered in one
task: its smallest neighbour is found with partial aggregation, and the join
sides are stored tables, which adaptive execution may split.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.workspace import new_run


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Count and order-free hash sum of the links, to see when a step changed nothing."""
    row = links.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()
    return row[0], row[1] or 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return ``(node, component)`` for every node with an edge to another node.

    ``component`` is the smallest node reachable. Self-loops, repeated edges,
    edge direction and edges with a null end have no effect; an isolated node
    has no row.
    """
    spark: SparkSession = edges.sparkSession
    run = new_run(spark, "components")
    a, b = F.col(src), F.col(dst)
    links = _stored(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        run.path("links-0"),
    )
    before = _fingerprint(links)
    for step in itertools.count(1):
        if not before[0]:
            break
        # Large star: each larger neighbour of a node moves to the smallest node around it.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _stored(
            both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")), run.path(f"large-low-{step}")
        )
        links = _stored(
            both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
            run.path(f"large-{step}"),
        )
        # Small star: a node and its smaller neighbours move to the smallest of them.
        low = _stored(links.groupBy("a").agg(F.min("b").alias("low")), run.path(f"small-low-{step}"))
        moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links = _stored(
            moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), run.path(f"links-{step}")
        )
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
