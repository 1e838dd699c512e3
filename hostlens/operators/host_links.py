"""Links between web hosts, from links between the vertices that stand for them."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.operators.graph import edge_pairs


def host_links(edges: DataFrame, hosts: DataFrame) -> DataFrame:
    """Vertex pairs ``(src, dst, lines)`` whose ends belong to two different hosts, with both hosts."""
    mapped = hosts.where("host is not null")
    sources = mapped.select(F.col("id").alias("src"), F.col("host").alias("from_host"))
    targets = mapped.select(F.col("id").alias("dst"), F.col("host").alias("to_host"))
    return edge_pairs(edges).join(sources, "src").join(targets, "dst").where("from_host <> to_host")


def _seeded_digest(host: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), host)


def reciprocal_link_ratio(
    edges: DataFrame, hosts: DataFrame, digest: Callable[[Column, int], Column] = _seeded_digest
) -> DataFrame:
    """Per host: links to other hosts, how many of them the target host returns, and the share.

    Links carry a digest of each host, which is shorter than its name. Another seed is
    taken when two hosts share a digest; ``digest(host, seed)`` must differ by seed.
    """
    named = hosts.where("host is not null")
    for seed in itertools.count():
        key = digest(F.col("host"), seed)
        every = named.groupBy(key.alias("key")).agg(F.min("host").alias("host"), F.max("host").alias("last"))
        if every.where("host <> last").isEmpty():
            break
    forward = F.col("from_host") < F.col("to_host")
    both = host_links(edges, named.select("id", key.alias("host"))).groupBy(
        F.least("from_host", "to_host").alias("a"), F.greatest("from_host", "to_host").alias("b")
    ).agg(
        F.coalesce(F.sum(F.when(forward, F.col("lines"))), F.lit(0)).alias("ab"),
        F.coalesce(F.sum(F.when(~forward, F.col("lines"))), F.lit(0)).alias("ba"),
    )
    sides = F.array(
        F.struct(F.col("a").alias("key"), F.col("ab").alias("links"), F.col("ba").alias("back")),
        F.struct(F.col("b").alias("key"), F.col("ba").alias("links"), F.col("ab").alias("back")),
    )
    linked = both.select(F.inline(sides)).where("links > 0").groupBy("key").agg(
        F.sum("links").alias("out_links"),
        F.sum(F.when(F.col("back") > 0, F.col("links")).otherwise(0)).alias("returned_links"),
    )
    ratio = F.when(F.col("out_links") > 0, F.col("returned_links") / F.col("out_links"))
    return every.join(linked, "key", "left").na.fill(0).select("host", "out_links", "returned_links", ratio.alias("ratio"))


def backlinks(edges: DataFrame, hosts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per pair of hosts: links from one to the other, and the rank they pass on without damping."""
    passed = ranks.join(edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree")), "id").select(
        F.col("id").alias("src"), (F.col("rank") / F.col("degree")).alias("passed")
    )
    return host_links(edges, hosts).join(passed, "src").groupBy(F.col("to_host").alias("host"), "from_host").agg(
        F.sum("lines").alias("links"), F.sum(F.col("lines") * F.col("passed")).alias("rank_passed")
    )
