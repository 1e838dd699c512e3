"""Click-log readers and the stored click-counts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions.lines import split_click_line

CLICK_COLUMNS = ["log_day", "file_name", "query", "url", "click_time"]
COUNT_COLUMNS = ["host", "query", "clicks"]


def read_click_log(click_log: DataFrame) -> DataFrame:
    """Typed click rows from the raw click-log table.

    Input columns: ``log_day, file_name, line, click_time``. Output: one row
    per input row (repeats kept) with ``query`` and ``url`` split at the
    first tab; a line without a tab has an empty URL.
    """
    query, url = split_click_line(F.col("line"))
    return click_log.select(
        "log_day",
        "file_name",
        query.alias("query"),
        url.alias("url"),
        "click_time",
    )


def read_click_files(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Typed click rows from raw text files (plain or gzip) in dated folders.

    ``path`` may be a folder or a glob such as ``logs/*/part-*.gz``. The
    folder day comes from the parent folder name (``YYYY.MM.DD`` or
    ``YYYY-MM-DD``); it is null for other folders. Text files carry no click time, so it is null.
    A gzip file cannot be split, so ``partitions`` optionally spreads the
    lines over more tasks right after the scan.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path")
    )
    if partitions:
        raw = raw.repartition(partitions)
    folder = F.regexp_extract("_path", r"([0-9]{4})[.-]([0-9]{2})[.-]([0-9]{2})/[^/]*$", 0)
    day = F.try_to_date(F.regexp_replace(F.substring_index(folder, "/", 1), r"\.", "-"), "yyyy-MM-dd")
    table = raw.select(
        day.alias("log_day"),
        F.substring_index("_path", "/", -1).alias("file_name"),
        "line",
        F.lit(None).cast("timestamp_ntz").alias("click_time"),
    )
    return read_click_log(table)


def save_click_counts(counts: DataFrame, path: str, overwrite: bool = False) -> str:
    """Store a (host, query, clicks) table so later thresholds can reuse it."""
    counts.select(*COUNT_COLUMNS).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return path


def load_click_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored (host, query, clicks) table back unchanged."""
    return spark.read.parquet(path).select(*COUNT_COLUMNS)
