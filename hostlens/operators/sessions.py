"""Search sessions of users, and how queries are changed within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP = "30 minutes"


def session_clicks(clicks: DataFrame, gap: str = GAP, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clicks ``(user_id, click_time, query, *keep)`` with their session and the query before them in it.

    Identical clicks become one row with their number in ``clicks``. A click without a user or a
    time takes no part. Clicks at the same time are ordered by query. ``session`` is the time of the session's
    first click.

    Clicks are put in order within each hour of a user, and only one row per hour carries a session
    on, so a very active client is spread over many tasks.
    """
    pause = F.expr(f"interval {gap}")
    hour = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01 00:00:00', click_time)")
    known = clicks.where("user_id is not null and click_time is not null")
    once = known.groupBy("user_id", hour.alias("hour"), "click_time", "query", *keep).agg(F.count("*").alias("clicks"))
    here = Window.partitionBy("user_id", "hour").orderBy("click_time", "query", *keep)
    once = once.withColumn("before", F.lag(F.struct("click_time", "query")).over(here))
    opening = F.when(F.col("click_time") > F.col("before.click_time") + pause, F.col("click_time"))
    once = once.withColumn("opened", F.max(opening).over(here))

    hours = once.groupBy("user_id", "hour").agg(
        F.min("click_time").alias("first"), F.max(F.struct("click_time", "query")).alias("last"), F.max("opened").alias("opened_last")
    )
    order = Window.partitionBy("user_id").orderBy("hour")
    hours = hours.withColumn("before_hour", F.lag("last").over(order))
    goes_on = F.coalesce(F.col("first") <= F.col("before_hour.click_time") + pause, F.lit(False))
    hours = hours.withColumn("own", F.when(~goes_on, F.col("first")))
    latest = F.last(F.coalesce("opened_last", "own"), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("user_id", "hour", "before_hour", F.coalesce("own", latest).alias("entered"))

    before = F.coalesce("before", "before_hour")
    joined = once.join(hours, ["user_id", "hour"]).withColumn("before", before)
    return joined.select(
        "user_id",
        "click_time",
        "query",
        *keep,
        "clicks",
        F.coalesce("opened", "entered").alias("session"),
        F.when(F.col("click_time") <= F.col("before.click_time") + pause, F.col("before.query")).alias("earlier_query"),
    )


def sessions(clicks: DataFrame, gap: str = GAP) -> DataFrame:
    """One row per session: its span, clicks, distinct queries, reformulations and last query."""
    return (
        session_clicks(clicks, gap)
        .groupBy("user_id", "session")
        .agg(
            F.min("click_time").alias("started_at"),
            F.max("click_time").alias("ended_at"),
            F.sum("clicks").alias("clicks"),
            F.countDistinct("query").alias("queries"),
            F.count_if(F.col("query") != F.col("earlier_query")).alias("reformulations"),
            F.max_by("query", F.struct("click_time", "query")).alias("last_query"),
        )
        .drop("session")
    )


def reformulations(clicks: DataFrame, gap: str = GAP) -> DataFrame:
    """``(from_query, to_query, times, users)``: which query follows another in a session."""
    changed = session_clicks(clicks, gap).where(F.col("query") != F.col("earlier_query"))
    return changed.groupBy(F.col("earlier_query").alias("from_query"), F.col("query").alias("to_query")).agg(
        F.count("*").alias("times"), F.countDistinct("user_id").alias("users")
    )


def landing_hosts(clicks: DataFrame, gap: str = GAP) -> DataFrame:
    """``(host, sessions, landings, landing_share)``: how often a session that visits a host ends on it.

    ``clicks`` also has ``host``. Among clicks at the same time, the last is the one with the greatest query, then
    the greatest host.
    """
    place = F.struct("click_time", "query", "host")
    visits = session_clicks(clicks, gap, keep=("host",)).groupBy("user_id", "session", "host").agg(F.max(place).alias("last"))
    ends = visits.withColumn("end", F.max("last").over(Window.partitionBy("user_id", "session")))
    landed = F.count_if(F.col("last") == F.col("end"))
    counts = ends.groupBy("host").agg(F.count("*").alias("sessions"), landed.alias("landings"))
    return counts.withColumn("landing_share", F.col("landings") / F.col("sessions"))
