import gzip
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from hostlens.operators import graph as g
from hostlens.operators.ordering import top_n, with_position
from hostlens.plans.link_rank import write_ranking, write_ranking_tuples
from hostlens.sources.edges import edge_line_rejects, read_edge_files, read_edge_list
from tests.test_graph import GOLDEN_GRAPH


def read_lines(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(folder, p), encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    return parts, lines


def test_edge_text_files_plain_and_gzip(spark, scratch):
    os.makedirs(f"{scratch}/links")
    half = len(GOLDEN_GRAPH) // 2
    with open(f"{scratch}/links/a.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(GOLDEN_GRAPH[:half]) + "\n")
    with gzip.open(f"{scratch}/links/b.txt.gz", "wt", encoding="utf-8") as fh:
        # made-up malformed line next to real-looking edges
        fh.write("\n".join(GOLDEN_GRAPH[half:] + ["7 8"]) + "\n")
    lines = read_edge_files(spark, f"{scratch}/links/*", partitions=3)
    assert {r["file_name"] for r in lines.select("file_name").distinct().collect()} == {"a.txt", "b.txt.gz"}
    adjacency = {r["id"]: r["targets"] for r in g.adjacency(read_edge_list(lines).select("src", "dst")).collect()}
    assert adjacency == {1: [2, 2, 3], 2: [3], 3: [1, 3, 4], 4: [], 5: [1, 6], 6: []}
    assert [r["line"] for r in edge_line_rejects(lines).collect()] == ["7 8"]


def test_ranking_files(spark, scratch):
    ranks = spark.createDataFrame(
        [("b", 0.5), ("a", 0.5), ("c", 2.5e-7), ("d", 0.25)], "id string, rank double"
    ).repartition(3)
    parts, lines = read_lines(write_ranking(ranks, f"{scratch}/tsv"))
    assert len(parts) == 1
    assert lines == ["a\t0.5", "b\t0.5", "d\t0.25", "c\t2.5E-7"]
    _, tuples = read_lines(write_ranking_tuples(ranks, f"{scratch}/tuples"))
    assert tuples == ["(0.5,a)", "(0.5,b)", "(0.25,d)", "(2.5E-7,c)"]


def test_positions_match_a_single_window(spark, scratch):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g")
    ).repartition(7)
    order = [F.col("g").desc(), F.col("k").asc()]
    placed = with_position(df, order, "pos", f"{scratch}/pos")
    expected = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert sorted(placed.select("k", "g", "pos").collect()) == sorted(expected.select("k", "g", "pos").collect())
    head = top_n(df, order, 10, "pos")
    assert sorted(head.collect()) == sorted(expected.where("pos <= 10").collect())
