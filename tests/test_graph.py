import pytest

from hostlens.operators import graph as g
from hostlens.plans import link_graph as lg
from hostlens.sources.edges import edge_line_rejects, read_edge_list
from tests.compare import assert_matches_sql, rows_of

# Made-up edge-list lines: a parallel edge, a self-loop, dangling 4 and 6, 5 without in-edges.
GOLDEN_GRAPH = ["# from\tto", "1\t2", "1\t2", "1\t3", "2\t3", "3\t1", "3\t3", "3\t4", "5\t1", "5\t6"]


def lines_frame(spark, lines, name="g.txt"):
    return spark.createDataFrame(
        [(name, i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
    )


def golden_edges(spark, id_type="long"):
    return read_edge_list(lines_frame(spark, GOLDEN_GRAPH), id_type).select("src", "dst")


def test_adjacency_keeps_or_collapses_parallel_edges(spark):
    multi = {r["id"]: r["targets"] for r in g.adjacency(golden_edges(spark)).collect()}
    assert multi == {1: [2, 2, 3], 2: [3], 3: [1, 3, 4], 4: [], 5: [1, 6], 6: []}
    single = {r["id"]: r["targets"] for r in g.adjacency(golden_edges(spark), distinct=True).collect()}
    assert single == {1: [2, 3], 2: [3], 3: [1, 3, 4], 4: [], 5: [1, 6], 6: []}


def test_text_ids_keep_spellings_apart(spark):
    lines = lines_frame(spark, ["007\t7", "7\t8"])
    text = {r["id"] for r in g.vertices(read_edge_list(lines, "string")).collect()}
    numeric = {r["id"] for r in g.vertices(read_edge_list(lines, "long")).collect()}
    assert text == {"007", "7", "8"} and numeric == {7, 8}


def test_an_id_with_a_line_break_is_malformed(spark):
    lines = lines_frame(spark, ["1\t2\r", "1\t2", "1\n\t2"])
    assert [r["line_no"] for r in edge_line_rejects(lines).collect()] == [1, 3]


def test_line_classes(spark):
    # Made-up malformed and odd lines.
    lines = [
        "",
        "# c",
        "1\t2",
        "1\t2\textra",
        "0042\t42",
        "1 2",
        "1,2",
        "x\t2",
        "3\t",
        "\t3",
        "9223372036854775807\t1",
        "9223372036854775808\t1",
        "+5\t1",
        " 5\t1",
        "5",
    ]
    df = lines_frame(spark, lines)
    valid = sorted(r["line_no"] for r in read_edge_list(df).collect())
    rejected = sorted(r["line_no"] for r in edge_line_rejects(df).collect())
    assert valid == [3, 4, 5, 11]
    assert rejected == [6, 7, 8, 9, 10, 12, 13, 14, 15]


def test_degrees_and_summary(spark):
    d = {r["id"]: tuple(r)[1:] for r in g.degree_table(golden_edges(spark)).collect()}
    assert d[1] == (3, 2, 2, 2, 0)
    assert d[3] == (3, 3, 3, 3, 1)
    assert d[5] == (2, 2, 0, 0, 0)
    summary = rows_of(g.graph_summary(golden_edges(spark)))
    assert summary == [(6, 9, 8, 1, 2, 1, 3, 3)]


GRAPH_JOBS = [
    (lg.read_edge_list_job, lg.READ_EDGE_LIST_SQL),
    (lg.edge_line_rejects_job, lg.EDGE_LINE_REJECTS_SQL),
    (lg.edge_list_audit, lg.EDGE_LIST_AUDIT_SQL),
    (lg.graph_id_spellings, lg.GRAPH_ID_SPELLINGS_SQL),
    (lg.graph_summary, lg.GRAPH_SUMMARY_SQL),
    (lg.graph_vertices, lg.GRAPH_VERTICES_SQL),
    (lg.adjacency_distinct, lg.ADJACENCY_DISTINCT_SQL),
    (lg.out_degrees, lg.OUT_DEGREES_SQL),
    (lg.in_degrees, lg.IN_DEGREES_SQL),
    (lg.dangling_vertices, lg.DANGLING_VERTICES_SQL),
    (lg.degree_distribution, lg.DEGREE_DISTRIBUTION_SQL),
    (lg.top_hubs_by_in_degree, lg.TOP_HUBS_BY_IN_DEGREE_SQL),
]


@pytest.mark.parametrize("job,sql", GRAPH_JOBS, ids=[j.__name__ for j, _ in GRAPH_JOBS])
def test_graph_jobs_match_sql_on_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_degrees_read_the_edges_once(spark, sf0001):
    plan = lg.in_degrees(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1
