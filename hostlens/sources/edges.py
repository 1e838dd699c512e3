"""Edge-list readers: raw lines to typed edges, with malformed lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions.lines import (
    BLANK,
    COMMENT,
    MALFORMED,
    VALID,
    edge_field,
    edge_line_class,
    edge_line_fields,
)

__all__ = [
    "BLANK",
    "COMMENT",
    "MALFORMED",
    "VALID",
    "classify_edge_lines",
    "read_edge_list",
    "edge_line_rejects",
    "read_edge_files",
]


def classify_edge_lines(edge_lines: DataFrame) -> DataFrame:
    """Adds ``kind`` (comment/blank/valid/malformed) and the raw id fields.

    Input columns: ``file_name, line_no, line``. Output adds ``kind``,
    ``src_text``, ``dst_text`` (the exact field texts, null when absent)
    and ``n_fields``.
    """
    fields = edge_line_fields(F.col("line"))
    return edge_lines.select(
        "file_name",
        "line_no",
        "line",
        edge_line_class(F.col("line")).alias("kind"),
        edge_field(fields, 0).alias("src_text"),
        edge_field(fields, 1).alias("dst_text"),
        F.size(fields).alias("n_fields"),
    )


def read_edge_list(edge_lines: DataFrame, id_type: str = "long") -> DataFrame:
    """Valid edges ``(file_name, line_no, src, dst)``.

    Comment and blank lines are skipped and malformed lines are left out
    (``edge_line_rejects`` returns them). With ``id_type="long"`` ids are
    numeric, so '007' and '7' are one vertex; with ``id_type="string"`` an
    id is the exact text of its field, so they are two vertices. Fields
    after the second are ignored. Parallel lines and self-loops are kept.
    """
    classified = classify_edge_lines(edge_lines).where(F.col("kind") == VALID)
    if id_type == "string":
        src, dst = F.col("src_text"), F.col("dst_text")
    elif id_type == "long":
        src, dst = F.col("src_text").cast("long"), F.col("dst_text").cast("long")
    else:
        raise ValueError(f"id_type must be 'long' or 'string', not {id_type!r}")
    return classified.select("file_name", "line_no", src.alias("src"), dst.alias("dst"))


def edge_line_rejects(edge_lines: DataFrame) -> DataFrame:
    """Malformed lines ``(file_name, line_no, line)``, raw and untrimmed."""
    return (
        classify_edge_lines(edge_lines)
        .where(F.col("kind") == MALFORMED)
        .select("file_name", "line_no", "line")
    )


def read_edge_files(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Raw edge-list text files (plain or gzip) as ``(file_name, line_no, line)``.

    Text splits carry no line numbers, so ``line_no`` is null here; the
    classification and the graph do not depend on it. ``partitions``
    spreads lines of unsplittable gzip files over more tasks.
    """
    raw = spark.read.text(path).select(
        F.substring_index(F.col("_metadata.file_path"), "/", -1).alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
    return raw.repartition(partitions) if partitions else raw
