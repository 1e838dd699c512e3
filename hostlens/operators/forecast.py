"""Next-day click forecast per host from its daily click history.

The history of a host is its clicks per folder day over a trailing window of
``window`` days ending at the last folder day of the log; days without
clicks count as zero. Two signals are combined:

* the window's least-squares line, evaluated one day ahead; and
* the mean of the last ``recent`` days.

Days without clicks contribute nothing to the sums of clicks, so the
least-squares fit needs only per-host sums of clicks and day-weighted
clicks; the sums over days have closed forms. No host x day grid is ever
built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_next_day(
    daily: DataFrame, window: int = 14, recent: int = 7, last_day: dt.date | None = None
) -> DataFrame:
    """``(host, next_day, recent_mean, trend, forecast)`` from ``(log_day, host, clicks)``.

    ``forecast`` is the mean of the trend value and the recent mean, never
    below zero. A host without clicks inside the window has a forecast of 0.
    ``last_day`` is the log's last folder day; by default the last one with clicks.
    """
    last_day = last_day or daily.agg(F.max("log_day")).first()[0]
    if last_day is None:
        return daily.sparkSession.createDataFrame(
            [], "host string, next_day date, recent_mean double, trend double, forecast double"
        )
    last = F.lit(last_day)
    # day index t = 0 .. window-1, the last folder day being window-1
    t = F.lit(window - 1) - F.datediff(last, F.col("log_day"))
    inside = F.when(t >= 0, F.col("clicks")).otherwise(F.lit(0))
    n = float(window)
    sum_t = (window - 1) * window / 2.0
    sum_tt = (window - 1) * window * (2 * window - 1) / 6.0
    per_host = daily.groupBy("host").agg(
        F.sum(inside).cast("double").alias("sy"),
        F.sum(t * inside).cast("double").alias("sty"),
        F.sum(F.when(t >= window - recent, F.col("clicks")).otherwise(F.lit(0))).cast("double").alias("recent"),
    )
    slope = (F.lit(n) * F.col("sty") - F.lit(sum_t) * F.col("sy")) / F.lit(n * sum_tt - sum_t * sum_t)
    intercept = (F.col("sy") - slope * F.lit(sum_t)) / F.lit(n)
    trend = intercept + slope * F.lit(float(window))
    recent_mean = F.col("recent") / F.lit(float(recent))
    return per_host.select(
        "host",
        F.date_add(last, 1).alias("next_day"),
        recent_mean.alias("recent_mean"),
        trend.alias("trend"),
        F.greatest(F.lit(0.0), (trend + recent_mean) / F.lit(2.0)).alias("forecast"),
    )
