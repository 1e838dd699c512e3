"""Link-graph jobs: parse edge lists, audit them, profile the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import graph as g
from hostlens.operators.ordering import top_n
from hostlens.sources.edges import VALID, classify_edge_lines, edge_line_rejects, read_edge_list
from hostlens.workspace import read_table


def edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_lines")


def edges(spark: SparkSession, tables_dir: str, id_type: str = "long") -> DataFrame:
    """Valid edges ``(src, dst)`` of all edge-list files."""
    return read_edge_list(edge_lines(spark, tables_dir), id_type).select("src", "dst")


def read_edge_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines as typed 64-bit edges with their file and line number."""
    return read_edge_list(edge_lines(spark, tables_dir), "long")


def edge_line_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed edge-list lines, raw, with file and line number."""
    return edge_line_rejects(edge_lines(spark, tables_dir))


def edge_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: comments, blanks, valid and malformed lines, extra fields, padded ids, self-loops."""
    return g.edge_list_audit(classify_edge_lines(edge_lines(spark, tables_dir)))


def graph_id_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric ids that occur under two or more spellings, with their uses."""
    valid = classify_edge_lines(edge_lines(spark, tables_dir)).where(F.col("kind") == VALID)
    return g.id_spellings(valid)


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the numeric-id graph."""
    return g.graph_summary(edges(spark, tables_dir))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex id seen as source or target."""
    return g.vertices(edges(spark, tables_dir))


def adjacency_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct out-neighbours of every vertex; empty when dangling."""
    return g.adjacency(edges(spark, tables_dir), distinct=True)


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree per vertex, by lines and by distinct targets."""
    return g.degree_table(edges(spark, tables_dir)).select("id", "out_lines", "out_distinct")


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degree per vertex, by lines and by distinct sources."""
    return g.degree_table(edges(spark, tables_dir)).select("id", "in_lines", "in_distinct")


def dangling_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices with no out-edge."""
    return g.dangling_vertices(g.degree_table(edges(spark, tables_dir)))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of distinct in- and out-degrees."""
    return g.degree_distribution(g.degree_table(edges(spark, tables_dir)))


def vertex_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, host)`` from the host map; host may be null."""
    return read_table(spark, tables_dir, "host_vertices").select(F.col("vertex_id").alias("id"), "host")


def top_hubs_by_in_degree(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n most linked-to vertices (distinct sources), with their host."""
    degrees = g.degree_table(edges(spark, tables_dir)).select("id", "in_distinct")
    head = top_n(degrees, [F.col("in_distinct").desc(), F.col("id").asc()], n, "pos")
    return head.join(vertex_hosts(spark, tables_dir), "id", "left").select("pos", "id", "in_distinct", "host")


# ------------------------------- DuckDB SQL stating the expected results

# Valid edge lines with numeric ids, over a view named edge_lines.
VALID_EDGES_SQL = """
WITH f AS (
  SELECT file_name, line_no, line, string_split(line, chr(9)) AS parts FROM edge_lines
), c AS (
  SELECT file_name, line_no, line, parts,
         CASE WHEN line = '' THEN 'blank'
              WHEN starts_with(line, '#') THEN 'comment'
              WHEN len(parts) >= 2
                   AND regexp_matches(parts[1], '^[0-9]+$') AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL
                   AND regexp_matches(parts[2], '^[0-9]+$') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
              THEN 'valid' ELSE 'malformed' END AS kind
  FROM f
)
SELECT file_name, line_no, line, kind, parts[1] AS src_text, parts[2] AS dst_text, len(parts) AS n_fields,
       CASE WHEN kind = 'valid' THEN CAST(parts[1] AS BIGINT) END AS src,
       CASE WHEN kind = 'valid' THEN CAST(parts[2] AS BIGINT) END AS dst
FROM c
"""

READ_EDGE_LIST_SQL = f"SELECT file_name, line_no, src, dst FROM ({VALID_EDGES_SQL}) WHERE kind = 'valid'"

EDGE_LINE_REJECTS_SQL = f"SELECT file_name, line_no, line FROM ({VALID_EDGES_SQL}) WHERE kind = 'malformed'"

EDGE_LIST_AUDIT_SQL = f"""
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind = 'valid') AS valid,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed,
       count(*) FILTER (WHERE kind = 'valid' AND n_fields > 2) AS extra_fields,
       count(*) FILTER (WHERE kind = 'valid' AND ((length(src_text) > 1 AND starts_with(src_text, '0'))
                                               OR (length(dst_text) > 1 AND starts_with(dst_text, '0')))) AS padded_ids,
       count(*) FILTER (WHERE kind = 'valid' AND src = dst) AS self_loops
FROM ({VALID_EDGES_SQL}) GROUP BY file_name
"""

GRAPH_ID_SPELLINGS_SQL = f"""
WITH s AS (
  SELECT spelling, count(*) AS uses FROM (
    SELECT src_text AS spelling FROM ({VALID_EDGES_SQL}) WHERE kind = 'valid'
    UNION ALL SELECT dst_text FROM ({VALID_EDGES_SQL}) WHERE kind = 'valid')
  GROUP BY spelling)
SELECT CAST(spelling AS BIGINT) AS id, spelling, uses FROM s
QUALIFY count(*) OVER (PARTITION BY CAST(spelling AS BIGINT)) >= 2
"""

_EDGES = f"(SELECT src, dst FROM ({VALID_EDGES_SQL}) WHERE kind = 'valid')"

GRAPH_VERTICES_SQL = f"SELECT src AS id FROM {_EDGES} UNION SELECT dst FROM {_EDGES}"

DEGREES_SQL = f"""
WITH e AS {_EDGES}, v AS ({GRAPH_VERTICES_SQL}),
o AS (SELECT src AS id, count(*) AS out_lines, count(DISTINCT dst) AS out_distinct FROM e GROUP BY src),
i AS (SELECT dst AS id, count(*) AS in_lines, count(DISTINCT src) AS in_distinct FROM e GROUP BY dst)
SELECT v.id, coalesce(out_lines, 0) AS out_lines, coalesce(out_distinct, 0) AS out_distinct,
       coalesce(in_lines, 0) AS in_lines, coalesce(in_distinct, 0) AS in_distinct
FROM v LEFT JOIN o ON o.id = v.id LEFT JOIN i ON i.id = v.id
"""

OUT_DEGREES_SQL = f"SELECT id, out_lines, out_distinct FROM ({DEGREES_SQL})"
IN_DEGREES_SQL = f"SELECT id, in_lines, in_distinct FROM ({DEGREES_SQL})"
DANGLING_VERTICES_SQL = f"SELECT id FROM ({DEGREES_SQL}) WHERE out_lines = 0"

GRAPH_SUMMARY_SQL = f"""
WITH d AS ({DEGREES_SQL}), p AS (SELECT DISTINCT src, dst FROM {_EDGES})
SELECT (SELECT count(*) FROM d) AS vertices,
       (SELECT count(*) FROM {_EDGES}) AS edges,
       (SELECT count(*) FROM p) AS distinct_edges,
       (SELECT count(*) FROM p WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM d WHERE out_lines = 0) AS dangling,
       (SELECT count(*) FROM d WHERE in_lines = 0) AS no_in_edges,
       (SELECT max(out_distinct) FROM d) AS max_out_degree,
       (SELECT max(in_distinct) FROM d) AS max_in_degree
"""

DEGREE_DISTRIBUTION_SQL = f"""
SELECT 'out' AS direction, out_distinct AS degree, count(*) AS vertices FROM ({DEGREES_SQL}) GROUP BY out_distinct
UNION ALL
SELECT 'in', in_distinct, count(*) FROM ({DEGREES_SQL}) GROUP BY in_distinct
"""

ADJACENCY_DISTINCT_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}), p AS (SELECT DISTINCT src, dst FROM {_EDGES})
SELECT v.id, coalesce(list_sort(list(p.dst) FILTER (WHERE p.dst IS NOT NULL)), []::BIGINT[]) AS targets
FROM v LEFT JOIN p ON p.src = v.id GROUP BY v.id
"""

TOP_HUBS_BY_IN_DEGREE_SQL = f"""
SELECT row_number() OVER (ORDER BY in_distinct DESC, d.id) AS pos, d.id, in_distinct, h.host
FROM ({DEGREES_SQL}) d LEFT JOIN host_vertices h ON h.vertex_id = d.id
ORDER BY in_distinct DESC, d.id LIMIT 100
"""
