"""Strongly connected components of a directed graph of any size and shape.

Three steps shrink the graph until no edge is left:

* Trim: a vertex without in-edges or without out-edges is a component of its own.
* Shorten: in a chain ``u -> v1 -> ... -> vk -> w`` whose inner vertices have one edge in
  and one out, these belong to the component of u and w if the two share one, and
  are alone otherwise. So the chain becomes the edge ``u -> w``. Chains are found as
  connected components, so long ones take few steps; together with trimming this
  takes away whole trees and long cycles.
* Reach: every vertex learns the first vertex (in a random order) that reaches it and the
  first that it reaches. Where the two are the same, they share a component. Edges
  between vertices that learn different ones join different components and are dropped.

Each step is a handful of joins and aggregations over edges. A hub is never
gathered in one task.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.operators.components import connected_components
from hostlens.workspace import RunDir, new_run

#: Trimming and shortening go on while they take away at least this share of the edges.
WORTHWHILE = 0.02


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _vertex_kinds(edges: DataFrame) -> DataFrame:
    """``(id, kind)``: 'end' without edges in or out, 'link' with one of each, else 'core'."""
    ends = edges.selectExpr("inline(array(named_struct('id', src, 'out', 1, 'into', 0), named_struct('id', dst, 'out', 0, 'into', 1)))")
    counts = ends.groupBy("id").agg(F.sum("out").alias("out"), F.sum("into").alias("into"))
    one = (F.col("out") == 1) & (F.col("into") == 1)
    none = (F.col("out") == 0) | (F.col("into") == 0)
    return counts.select("id", F.when(none, "end").when(one, "link").otherwise("core").alias("kind"))


def _trim_and_shorten(edges: DataFrame, run: RunDir, step: int) -> tuple[DataFrame, DataFrame]:
    """Fewer edges with the same components, and the chains ``(id, chain, entry, exit)`` taken out of them."""
    kinds = _stored(_vertex_kinds(edges), run.path(f"kinds-{step}"))
    for end in ("src", "dst"):
        edges = edges.join(kinds.select(F.col("id").alias(end), F.col("kind").alias(f"{end}_kind")), end)
    edges = _stored(edges, run.path(f"marked-{step}"))
    links = kinds.where("kind = 'link'").select("id")
    joined = connected_components(edges.where("src_kind = 'link' and dst_kind = 'link'"))
    members = links.join(joined.withColumnRenamed("node", "id"), "id", "left")
    members = _stored(members.select("id", F.coalesce("component", "id").alias("chain")), run.path(f"members-{step}"))

    entries = edges.where("src_kind <> 'link' and dst_kind = 'link'").select(F.col("dst").alias("id"), F.col("src").alias("entry"))
    exits = edges.where("src_kind = 'link' and dst_kind <> 'link'").select(F.col("src").alias("id"), F.col("dst").alias("exit"))
    borders = members.join(entries, "id", "left").join(exits, "id", "left")
    # A chain that nothing enters is a cycle: its vertices are one component.
    borders = borders.groupBy("chain").agg(F.max("entry").alias("entry"), F.max("exit").alias("exit"))
    chains = _stored(members.join(borders, "chain"), run.path(f"chains-{step}"))

    core = edges.where("src_kind = 'core' and dst_kind = 'core'").select("src", "dst")
    ends = kinds.where("kind = 'end'")
    bridges = chains.where("id = chain and entry <> exit").select(F.col("entry").alias("src"), F.col("exit").alias("dst"))
    for end in ("src", "dst"):
        bridges = bridges.join(ends.select(F.col("id").alias(end)), end, "left_anti")
    return _stored(core.unionByName(bridges.select("src", "dst")).distinct(), run.path(f"edges-{step}")), chains


def _reach(edges: DataFrame, run: RunDir, step: int) -> tuple[DataFrame, DataFrame]:
    """Components ``(id, component)`` that were found, and the edges that may lie in others."""
    # Another order for each step, so that no long row of components is solved one by one.
    place = F.struct(F.xxhash64(F.lit(step), "id").alias("order"), "id")
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    state = _stored(ids.select("id", place.alias("before"), place.alias("after")), run.path(f"reach-{step}-0"))
    for round_ in itertools.count(1):
        told = edges.join(state.select(F.col("id").alias("src"), F.col("before")), "src").select(F.col("dst").alias("id"), "before", F.lit(None).alias("after"))
        heard = edges.join(state.select(F.col("id").alias("dst"), F.col("after")), "dst").select(F.col("src").alias("id"), F.lit(None).alias("before"), "after")
        own = state.select("id", "before", "after", F.struct("before", "after").alias("last"))
        news = told.unionByName(heard).withColumn("last", F.lit(None))
        new = own.unionByName(news).groupBy("id").agg(F.min("before").alias("before"), F.min("after").alias("after"), F.max("last").alias("last"))
        new = new.select("id", "before", "after", (F.struct("before", "after") != F.col("last")).alias("changed"))
        state = _stored(new, run.path(f"reach-{step}-{round_}"))
        if state.where("changed").isEmpty():
            break
    found = state.where("before = after").select("id", F.col("before.id").alias("component"))
    learned = state.select("id", F.struct("before", "after").alias("learned"), (F.col("before") == F.col("after")).alias("done"))
    source = learned.select(F.col("id").alias("src"), F.col("learned").alias("src_learned"), "done")
    target = learned.select(F.col("id").alias("dst"), F.col("learned").alias("dst_learned"))
    left = edges.join(source, "src").join(target, "dst").where("not done and src_learned = dst_learned")
    return found, _stored(left.select("src", "dst"), run.path(f"left-{step}"))


def strong_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every vertex of ``edges (src, dst)``; component is its smallest vertex.

    Two vertices share a component when each reaches the other. Repeated edges and self-loops change nothing;
    an edge with a null end is ignored.
    """
    run = new_run(edges.sparkSession, "strong-components")
    known = edges.where("src is not null and dst is not null")
    left = _stored(known.where("src <> dst").select("src", "dst").distinct(), run.path("edges"))
    count = left.count()
    found: DataFrame = left.select(F.col("src").alias("id"), F.col("src").alias("component")).limit(0)
    chains: list[DataFrame] = []
    for step in itertools.count(1):
        if not count:
            break
        before = count
        left, taken = _trim_and_shorten(left, run, step)
        chains.append(taken)
        count = left.count()
        if count and count > (1 - WORTHWHILE) * before:
            solved, left = _reach(left, run, step)
            found = found.unionByName(solved)
            count = left.count()

    # The chains taken out last are put back first.
    found = _stored(found, run.path("found"))
    for number, taken in reversed([*enumerate(chains)]):
        for end in ("entry", "exit"):
            at = found.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component"))
            taken = taken.join(at, end, "left").withColumn(f"{end}_component", F.coalesce(f"{end}_component", end))
        inside = F.when(F.col("entry").isNull(), F.col("chain")).when(F.col("entry_component") == F.col("exit_component"), F.col("entry_component"))
        put_back = taken.select("id", inside.alias("component")).where("component is not null")
        # An entry that had been alone may be the first vertex of a new component, which is then named after it.
        found = _stored(found.unionByName(put_back), run.path(f"found-{number}"))

    ids = known.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    named = _stored(ids.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component")), run.path("named"))
    smallest = named.groupBy("component").agg(F.min("id").alias("smallest"))
    return named.join(smallest, "component").select(F.col("id").alias("node"), F.col("smallest").alias("component"))
