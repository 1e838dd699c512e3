"""Click-report operators: clean, count, threshold, pick the best query.

Strings are compared exactly (UTF-8 bytes, case-sensitive); nothing is
trimmed, case-folded or Unicode-normalised, so 'A.com', 'a.com' and
'www.a.com' are three hosts and an empty query is an ordinary value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions.urls import url_accepted, url_host


def click_hosts(clicks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted rows with their host: ``(log_day, file_name, host, query, *keep)``.

    Rows whose URL fails the host rule are dropped (``rejected_clicks``
    returns them). Repeated rows are kept.
    """
    return clicks.where(url_accepted("url")).select(
        "log_day", "file_name", url_host("url").alias("host"), "query", *keep
    )


def rejected_clicks(clicks: DataFrame) -> DataFrame:
    """Rows whose URL fails the host rule, raw: ``(log_day, file_name, query, url)``."""
    return clicks.where(~url_accepted("url")).select("log_day", "file_name", "query", "url")


def count_clicks(host_clicks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clicks per ``(*by, host, query)``; every row counts, repeats included."""
    return host_clicks.groupBy(*by, "host", "query").agg(F.count(F.lit(1)).alias("clicks"))


def filter_min_clicks(counts: DataFrame, min_clicks: int = 0) -> DataFrame:
    """Pairs whose own count reaches the (inclusive) threshold."""
    return counts.where(F.col("clicks") >= F.lit(min_clicks))


def _report_order() -> list[Column]:
    return [F.col("clicks").desc(), F.col("query").asc()]


def top_k_queries(counts: DataFrame, k: int, by: Sequence[str] = (), pos: str = "pos") -> DataFrame:
    """The ``k`` most-clicked queries of every ``(*by, host)`` with their rank.

    Ties go to the query smallest by UTF-8 bytes. Spark plans a partial
    per-partition limit before the shuffle, so a host with millions of
    queries still sends at most k rows per partition.
    """
    w = Window.partitionBy(*by, "host").orderBy(*_report_order())
    return counts.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)


def best_query_per_host(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The most-clicked query of every ``(*by, host)``, ties to the smallest query."""
    return top_k_queries(counts, 1, by, pos="_pos").select(*by, "host", "query", "clicks")


def top_queries(clicks: DataFrame, min_clicks: int = 0) -> DataFrame:
    """The whole click report as one lazy plan: clean, count, threshold, best per host."""
    return best_query_per_host(filter_min_clicks(count_clicks(click_hosts(clicks)), min_clicks))


def click_order() -> list[Column]:
    """The report's sort: host ascending, clicks descending, query ascending."""
    return [F.col("host").asc(), F.col("clicks").desc(), F.col("query").asc()]


def order_click_counts(counts: DataFrame) -> DataFrame:
    """All pairs globally sorted as the report presents them."""
    return counts.orderBy(*click_order())


def tied_top_queries(counts: DataFrame) -> DataFrame:
    """Hosts whose best count is reached by two or more queries.

    ``(host, clicks, tied, chosen)``: the tied count, how many queries reach
    it and the one the report picks (smallest by UTF-8 bytes).
    """
    # Grouped by count first, so the tied queries of a host never meet in one task.
    levels = counts.groupBy("host", "clicks").agg(F.count("*").alias("tied"), F.min("query").alias("chosen"))
    best = levels.groupBy("host").agg(F.max(F.struct("clicks", "tied", "chosen")).alias("best"))
    return best.select("host", "best.*").where("tied >= 2")


def host_click_totals(counts: DataFrame) -> DataFrame:
    """Per host: total clicks, distinct queries, best pair's clicks and its share."""
    return counts.groupBy("host").agg(
        F.sum("clicks").alias("clicks"),
        F.count(F.lit(1)).alias("queries"),
        F.max("clicks").alias("top_clicks"),
    ).withColumn("top_share", F.col("top_clicks").cast("double") / F.col("clicks").cast("double"))


def query_host_reach(counts: DataFrame) -> DataFrame:
    """Per query: hosts reached, total clicks, and the host it sends most clicks to."""
    best = F.min(F.struct((-F.col("clicks")).alias("neg_clicks"), F.col("host").alias("host")))
    return counts.groupBy("query").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("clicks").alias("clicks"),
        best["host"].alias("top_host"),
    )


def threshold_sweep(counts: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Report size per threshold: ``(min_clicks, pairs, hosts, clicks)``.

    Two aggregations cover every threshold at once: per host (its best
    count and per-threshold pair and click sums), then over all hosts.
    """
    ts = list(thresholds)
    per_host = counts.groupBy("host").agg(
        F.max("clicks").alias("_best"),
        *[F.count_if(F.col("clicks") >= t).alias(f"_p{i}") for i, t in enumerate(ts)],
        *[F.sum(F.when(F.col("clicks") >= t, F.col("clicks"))).alias(f"_c{i}") for i, t in enumerate(ts)],
    )
    totals = per_host.agg(
        *[F.coalesce(F.sum(f"_p{i}"), F.lit(0)).cast("long").alias(f"_p{i}") for i in range(len(ts))],
        *[F.count_if(F.col("_best") >= t).cast("long").alias(f"_h{i}") for i, t in enumerate(ts)],
        *[F.coalesce(F.sum(f"_c{i}"), F.lit(0)).cast("long").alias(f"_c{i}") for i in range(len(ts))],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(t).cast("long").alias("min_clicks"),
                F.col(f"_p{i}").alias("pairs"),
                F.col(f"_h{i}").alias("hosts"),
                F.col(f"_c{i}").alias("clicks"),
            )
            for i, t in enumerate(ts)
        ]
    )
    return totals.select(F.inline(rows))


def late_click_profile(click_log: DataFrame) -> DataFrame:
    """Rows by whole days between the click and the folder day (null: no time)."""
    lag = F.datediff(F.col("log_day"), F.to_date(F.col("click_time")))
    return click_log.groupBy(lag.cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def click_log_audit(click_log: DataFrame) -> DataFrame:
    """Per (log_day, file_name): total, accepted, rejected, repeated, late, no_time.

    Identical rows are first collapsed with their multiplicity; repeats are
    ``multiplicity - 1``. Lines are told apart by their SHA-256, so texts aren't shuffled.
    """
    from hostlens.functions.lines import split_click_line

    _, url = split_click_line(F.col("line"))
    rows = click_log.select(
        "log_day", "file_name", "click_time", url_accepted(url).alias("_ok"), F.unhex(F.sha2("line", 256)).alias("_line")
    )
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    zero = F.lit(0).cast("long")
    return distinct_rows.groupBy("log_day", "file_name").agg(
        F.sum(n).alias("total_rows"),
        F.sum(F.when(F.col("_ok"), n).otherwise(zero)).alias("accepted"),
        F.sum(F.when(F.col("_ok"), zero).otherwise(n)).alias("rejected"),
        F.sum(n - 1).alias("repeated"),
        F.sum(F.when(F.to_date("click_time") < F.col("log_day"), n).otherwise(zero)).alias("late"),
        F.sum(F.when(F.col("click_time").isNull(), n).otherwise(zero)).alias("no_time"),
    )


def site_of(host: F.Column | str) -> F.Column:
    """The site a host belongs to: lower case, without one leading 'www.'."""
    col = F.col(host) if isinstance(host, str) else host
    return F.regexp_replace(F.lower(col), r"^www\.", "")


def host_alias_report(counts: DataFrame) -> DataFrame:
    """The click report with the case and 'www.' spellings of a host merged.

    ``(site, spellings, clicks, query, query_clicks)``: per site, how many
    host spellings were seen, all their clicks, and the best query over the
    merged counts (ties to the smallest query by UTF-8 bytes).
    """
    by_site = counts.withColumn("site", site_of("host"))
    totals = by_site.groupBy("site").agg(
        F.countDistinct("host").alias("spellings"), F.sum("clicks").alias("clicks")
    )
    merged = by_site.groupBy(F.col("site").alias("host"), "query").agg(F.sum("clicks").alias("clicks"))
    best = best_query_per_host(merged).select(
        F.col("host").alias("site"), "query", F.col("clicks").alias("query_clicks")
    )
    return totals.join(best, "site")


def query_click_trend(clicks: DataFrame) -> DataFrame:
    """Accepted clicks per (query, log_day), beside those of the folder day a week earlier.

    ``week_before`` is 0 when the query had no clicks that day and null when the log has no row for the day.
    """
    daily = click_hosts(clicks).groupBy("query", "log_day").agg(F.count("*").alias("clicks"))
    earlier = daily.select("query", F.date_add("log_day", 7).alias("log_day"), F.col("clicks").alias("before"))
    logged = clicks.select(F.date_add("log_day", 7).alias("log_day")).distinct().withColumn("logged", F.lit(True))
    joined = daily.join(earlier, ["query", "log_day"], "left").join(logged, "log_day", "left")
    week_before = F.when(F.col("logged"), F.coalesce("before", F.lit(0)))
    return joined.select("query", "log_day", "clicks", week_before.alias("week_before"), (F.col("clicks") - week_before).alias("change"))


def keyword_competition(counts: DataFrame) -> DataFrame:
    """Each host's standing among all hosts that a query brings clicks to.

    Places come from the number of hosts per (query, clicks), so a query that reaches very many
    hosts is not ranked host by host in one task.
    """
    levels = counts.groupBy("query", "clicks").agg(F.count("*").alias("hosts"))
    above = Window.partitionBy("query").orderBy(F.col("clicks").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = levels.select("query", "clicks", (F.coalesce(F.sum("hosts").over(above), F.lit(0)) + 1).alias("place"))
    totals = counts.groupBy("query").agg(F.sum("clicks").alias("query_clicks"))
    order = Window.partitionBy("query").orderBy(F.col("clicks").desc(), F.col("host"))
    leaders = counts.withColumn("n", F.row_number().over(order)).where("n <= 2").groupBy("query").agg(
        F.max(F.when(F.col("n") == 1, F.struct("host", "clicks"))).alias("first"),
        F.max(F.when(F.col("n") == 2, F.struct("host", "clicks"))).alias("second"),
    )
    rival = F.when(F.col("host") == F.col("first.host"), F.col("second")).otherwise(F.col("first"))
    return (
        counts.join(places, ["query", "clicks"])
        .join(totals.join(leaders, "query"), "query")
        .withColumn("rival", rival)
        .select(
            "host",
            "query",
            "clicks",
            "query_clicks",
            (F.col("clicks") / F.col("query_clicks")).alias("share"),
            "place",
            F.col("rival.host").alias("rival"),
            F.col("rival.clicks").alias("rival_clicks"),
        )
    )
