"""One-pass estimates for very large logs.

* Distinct queries per host: DataSketches HLL (``hll_sketch_agg``), merged
  across partitions by Spark's partial aggregation. Small sets are kept as
  exact coupon lists, so small counts come out exact.
* Heavy queries: DataSketches frequent items (``approx_top_k``), merged the
  same way. A count is never too low, and too high by at most a known share of all rows.
* Quantiles: ``percentile_approx`` with an explicit accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, value: str, out: str, lg_k: int = 12) -> DataFrame:
    """Estimated number of distinct ``value`` per ``group``: ``(<group>, <out>)``.

    The sketch skips empty strings, so every value gets a fixed prefix: the
    mapping stays one-to-one and an empty value is counted like any other.
    """
    tagged = F.concat(F.lit("v:"), F.col(value))
    est = F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_k)).cast("double")
    return df.groupBy(group).agg(est.alias(out))


def heavy_hitters(df: DataFrame, item: str, support: float, tracked: int | None = None) -> DataFrame:
    """Items with at least ``support`` of all rows: ``(item, clicks_est)``.

    With ``tracked`` items in the sketch, an estimate lies between the true count and
    that plus 3.5 / ``tracked`` of all rows. So every item at ``support`` is found, and none below
    ``support - 3.5 / tracked`` is. By default that error is at most a tenth of ``support``.
    """
    tracked = tracked or int(35 / support)
    most = min(tracked, int(2 / support))  # more items can't reach the reported share
    top = F.call_function("approx_top_k", F.col(item), F.lit(most), F.lit(tracked))
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("rows")).select("rows", F.inline("top").alias(item, "n"))
    return found.where(F.col("n") >= F.col("rows") * support).select(item, F.col("n").cast("double").alias("clicks_est"))


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], accuracy: int = 100_000) -> DataFrame:
    """``(q, value)`` rows; position error at most N / accuracy."""
    qs = list(qs)
    pct = F.percentile_approx(F.col(value), qs, accuracy)
    arr = df.agg(pct.alias("_v"))
    rows = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return arr.select(F.inline(rows))
