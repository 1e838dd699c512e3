"""Global order without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one
task. ``with_position`` instead range-sorts in parallel, tags each row
with its sorted partition and its index inside it, stores that once, and
adds per-partition offsets (one small row per partition) to get the
global 1-based position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART, _MID, _OFFSET = "_part", "_mid", "_offset"


def with_position(df: DataFrame, order: list[Column], pos: str, scratch_path: str) -> DataFrame:
    """``df`` plus a global 1-based ``pos`` in ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    positions are deterministic. The sorted, tagged rows are written once to
    ``scratch_path``, which cuts lineage and keeps the tags consistent.
    """
    spark = df.sparkSession
    cols = df.columns
    (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MID))
        .write.parquet(scratch_path)
    )
    stored = spark.read.parquet(scratch_path)
    counts = stored.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per sorted partition, so this window is tiny.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    index_in_part = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return stored.join(F.broadcast(offsets), _PART).select(
        *cols, (F.col(_OFFSET) + index_in_part + 1).alias(pos)
    )


def top_n(df: DataFrame, order: list[Column], n: int, pos: str) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``pos``.

    Spark keeps a running top-n per partition and merges only those, so no
    more than n rows per partition ever move.
    """
    head = df.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one partition is cheap.
    return head.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("long"))


def write_single_text_file(
    df: DataFrame, text: Column, order: list[Column], path: str, overwrite: bool = False
) -> str:
    """Write ``text`` of every row as the lines of exactly one file, in ``order``.

    The file is written by one task, which sorts the rows as they come in and spills what
    doesn't fit in memory. So the order holds, whatever was lost and computed again before. Fails when ``path``
    exists unless ``overwrite`` is set.
    """
    lines = df.repartition(1).sortWithinPartitions(*order).select(text.alias("value"))
    lines.write.mode("overwrite" if overwrite else "errorifexists").text(path)
    return path


def expand_counts(df: DataFrame, count: str, chunk: int = 1 << 16) -> DataFrame:
    """One row per unit of ``count`` (the inverse of counting identical rows).

    A row with a huge count is first cut into chunks of at most ``chunk``
    copies, the chunks are spread over all partitions, and only then
    expanded, so no single task or array ever holds one row's full count.
    """
    cols = [c for c in df.columns if c != count]
    n = F.col(count).cast("long")
    chunks = df.select(
        *cols,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long"))).alias("_chunk"),
    )
    sizes = chunks.select(
        *cols, F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * F.lit(chunk)).alias("_size")
    )
    spread = sizes.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return spread.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("_size").cast("int"))).alias("_one")).drop("_one")
