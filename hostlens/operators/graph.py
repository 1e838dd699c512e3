"""Link-graph structure: vertices, adjacency, degrees and profiles.

Input is an edge table ``(src, dst)`` as produced by
``hostlens.sources.edges.read_edge_list``; ids may be numeric or text and
keep their type. Every operator first collapses parallel lines into
``(src, dst, lines)`` pairs, with partial aggregation before the shuffle,
so a hub that receives a large share of all edges costs one row per map
partition rather than one row per edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs with the number of ``lines`` giving each."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("lines"))


def vertices(edges: DataFrame) -> DataFrame:
    """Every id seen as source or target, once: ``(id)``."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def degree_table(edges: DataFrame) -> DataFrame:
    """Per vertex: ``out_lines, out_distinct, in_lines, in_distinct, self_loop``.

    Every pair gives one row for each of its ends, grouped by vertex, so the edges
    are read once and every vertex appears, with zeros where it has no edge that way.
    """
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def end(vertex: str, out_lines: Column, out: Column, in_lines: Column, into: Column, loop: Column) -> Column:
        return F.struct(
            F.col(vertex).alias("id"),
            out_lines.alias("out_lines"),
            out.alias("out_distinct"),
            in_lines.alias("in_lines"),
            into.alias("in_distinct"),
            loop.alias("self_loop"),
        )

    lines, loop = F.col("lines"), (F.col("src") == F.col("dst")).cast("long")
    ends = F.array(end("src", lines, one, none, none, loop), end("dst", none, none, lines, one, none))
    sums = ["out_lines", "out_distinct", "in_lines", "in_distinct", "self_loop"]
    return edge_pairs(edges).select(F.inline(ends)).groupBy("id").agg(*[F.sum(c).alias(c) for c in sums])


def adjacency(edges: DataFrame, distinct: bool = False) -> DataFrame:
    """``(id, targets)`` for every vertex; targets sorted, empty when dangling.

    ``distinct=False`` keeps one entry per line (parallel edges repeat);
    ``distinct=True`` keeps each target once. Self-loops stay in both.
    The array of one vertex lives in one row, so it must fit in memory;
    the PageRank operators never build it and work on flat pairs instead.
    """
    pairs = edge_pairs(edges)
    if distinct:
        flat = pairs.select(F.col("src").alias("id"), F.col("dst").alias("target"))
    else:
        flat = pairs.select(
            F.col("src").alias("id"),
            F.explode(F.array_repeat(F.col("dst"), F.col("lines").cast("int"))).alias("target"),
        )
    targets_type = edges.schema["dst"].dataType
    ends = pairs.select(F.col("dst").alias("id"), F.lit(None).cast(targets_type).alias("target"))
    return (
        flat.unionByName(ends)
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("target")).alias("targets"))
    )


def dangling_vertices(degrees: DataFrame) -> DataFrame:
    """Vertices with no out-edge (a self-loop counts as an out-edge)."""
    return degrees.where(F.col("out_lines") == 0).select("id")


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: vertices, edges, distinct edges, self-loops, dangling, no in-edges, max degrees."""
    d = degree_table(edges)
    return d.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.coalesce(F.sum("out_lines"), F.lit(0)).cast("long").alias("edges"),
        F.coalesce(F.sum("out_distinct"), F.lit(0)).cast("long").alias("distinct_edges"),
        F.coalesce(F.sum("self_loop"), F.lit(0)).cast("long").alias("self_loops"),
        F.count_if(F.col("out_lines") == 0).alias("dangling"),
        F.count_if(F.col("in_lines") == 0).alias("no_in_edges"),
        F.coalesce(F.max("out_distinct"), F.lit(0)).cast("long").alias("max_out_degree"),
        F.coalesce(F.max("in_distinct"), F.lit(0)).cast("long").alias("max_in_degree"),
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """``(direction, degree, vertices)`` histogram of distinct out- and in-degrees."""
    both = degrees.select(
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("out_distinct").alias("degree")),
                F.struct(F.lit("in").alias("direction"), F.col("in_distinct").alias("degree")),
            )
        ).alias("d")
    ).select("d.direction", "d.degree")
    return both.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("vertices"))


def id_spellings(valid_lines: DataFrame) -> DataFrame:
    """Numeric ids written in two or more ways: ``(id, spelling, uses)``.

    ``valid_lines`` holds ``src_text`` and ``dst_text`` of valid lines.
    """
    fields = valid_lines.select(
        F.explode(F.array(F.col("src_text"), F.col("dst_text"))).alias("spelling")
    )
    uses = fields.groupBy("spelling").agg(F.count(F.lit(1)).alias("uses")).withColumn(
        "id", F.col("spelling").cast("long")
    )
    return (
        uses.withColumn("_forms", F.count(F.lit(1)).over(Window.partitionBy("id")))
        .where(F.col("_forms") >= 2)
        .select("id", "spelling", "uses")
    )


def edge_list_audit(classified: DataFrame) -> DataFrame:
    """Per file: line classes, extra fields, zero-padded ids and self-loops."""
    valid = F.col("kind") == "valid"

    def padded(c: str) -> F.Column:
        return (F.length(c) > 1) & F.col(c).startswith("0")

    def n(cond: F.Column) -> F.Column:
        return F.count_if(cond)

    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        n(F.col("kind") == "comment").alias("comments"),
        n(F.col("kind") == "blank").alias("blank"),
        n(valid).alias("valid"),
        n(F.col("kind") == "malformed").alias("malformed"),
        n(valid & (F.col("n_fields") > 2)).alias("extra_fields"),
        n(valid & (padded("src_text") | padded("dst_text"))).alias("padded_ids"),
        n(valid & (F.col("src_text").cast("long") == F.col("dst_text").cast("long"))).alias("self_loops"),
    )
