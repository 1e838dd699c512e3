"""Click counts kept in a folder, one partition for each day of the log.

A day is written as a whole, so adding it again can only replace it, and a job that
stopped halfway is simply repeated. The counts over all days are summed on reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators.clicks import click_hosts, count_clicks
from hostlens.workspace import list_dir

SCHEMA = "host string, query string, clicks long, log_day date"


def write_daily_counts(clicks: DataFrame, path: str, replace_days: bool = False) -> str:
    """Store clicks per (log_day, host, query), partitioned by log_day.

    Fails when ``path`` exists. With ``replace_days`` the write instead
    replaces exactly the day partitions present in ``clicks`` (dynamic
    partition overwrite) and keeps every other day, so one day can be
    reprocessed alone.
    """
    writer = count_clicks(click_hosts(clicks), by=["log_day"]).write.partitionBy("log_day")
    if replace_days:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def counted_days(spark: SparkSession, folder: str) -> list[dt.date]:
    """The days whose clicks are counted in ``folder``."""
    names = (name.partition("log_day=")[2] for name in list_dir(spark, folder))
    return sorted(dt.date.fromisoformat(day) for day in names if day)


def add_click_days(clicks: DataFrame, folder: str) -> None:
    """Count the days of ``clicks`` that ``folder`` doesn't hold yet; rows of other days aren't read again.

    A row without a day can't be told from one counted before, so it is an error.
    """
    known = counted_days(clicks.sparkSession, folder)
    day = F.when(F.col("log_day").isNull(), F.raise_error(F.lit("a click without a log_day"))).otherwise(F.col("log_day"))
    new = clicks.where(~F.col("log_day").isin(known) | F.col("log_day").isNull()) if known else clicks
    write_daily_counts(new.withColumn("log_day", day), folder, replace_days=True)


def stored_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(host, query, clicks, first_day, last_day)`` over all days counted in ``folder``."""
    days = spark.read.schema(SCHEMA).parquet(folder)
    return days.groupBy("host", "query").agg(
        F.sum("clicks").alias("clicks"), F.min("log_day").alias("first_day"), F.max("log_day").alias("last_day")
    )
