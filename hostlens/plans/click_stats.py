"""Click statistics built on the typed click log and the counts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions.lines import split_click_line
from hostlens.functions.urls import url_accepted, url_host
from hostlens.operators import clicks as ops
from hostlens.operators import bursts, sessions, sketches
from hostlens.operators import related_queries as related
from hostlens.plans.click_report import (
    ACCEPTED_CLICKS_SQL,
    CLICK_COUNTS_SQL,
    SWEEP_THRESHOLDS,
    TOP_QUERY_PER_HOST_SQL,
    report_from_counts,
    write_report,
)
from hostlens.sources.click_days import add_click_days, stored_click_counts, write_daily_counts
from hostlens.sources.clicks import read_click_log
from hostlens.workspace import new_run, read_table


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_click_log(read_table(spark, tables_dir, "click_log"))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.count_clicks(ops.click_hosts(_clicks(spark, tables_dir)))


# ------------------------------------------------------------ daily counts


def daily_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per folder day, host and query, stored partitioned by day."""
    path = write_daily_counts(_clicks(spark, tables_dir), new_run(spark, "daily-counts").path("daily"))
    return spark.read.parquet(path).select("log_day", "host", "query", "clicks")


def top_query_per_host_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click report computed separately for every folder day."""
    daily = ops.count_clicks(ops.click_hosts(_clicks(spark, tables_dir)), by=["log_day"])
    return ops.best_query_per_host(daily, by=["log_day"])


# -------------------------------------------------------- per-host views


def host_click_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: clicks, distinct queries, best pair's clicks and its share."""
    return ops.host_click_totals(_counts(spark, tables_dir))


def top_k_queries_per_host(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most-clicked queries of every host with their position."""
    ranked = ops.top_k_queries(_counts(spark, tables_dir), k)
    return ranked.select("host", F.col("pos").cast("int").alias("pos"), "query", "clicks")


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs, hosts and clicks that survive each threshold."""
    return ops.threshold_sweep(_counts(spark, tables_dir), SWEEP_THRESHOLDS)


def query_host_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query: hosts reached, total clicks, most-clicked host."""
    return ops.query_host_reach(_counts(spark, tables_dir))


def tied_top_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts whose best query is decided by the tie-break."""
    return ops.tied_top_queries(_counts(spark, tables_dir))


def late_click_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows by days between click time and folder day."""
    return ops.late_click_profile(read_table(spark, tables_dir, "click_log"))


def click_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder day and file: accepted, rejected, repeated, late and untimed rows."""
    return ops.click_log_audit(read_table(spark, tables_dir, "click_log"))


def clicked_hosts_without_vertex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicked hosts that no vertex of the link graph's host map stands for."""
    host_clicks = ops.click_hosts(_clicks(spark, tables_dir)).groupBy("host").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    mapped = read_table(spark, tables_dir, "host_vertices").where(F.col("host").isNotNull()).select("host")
    return host_clicks.join(mapped, "host", "left_anti")


def host_alias_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click report per site, merging case and 'www.' spellings of a host."""
    return ops.host_alias_report(_counts(spark, tables_dir))


def query_click_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per query and folder day against the same weekday a week earlier."""
    return ops.query_click_trend(_clicks(spark, tables_dir))


def keyword_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and query: share of the query's clicks, place and strongest rival."""
    counts = ops.count_clicks(ops.click_hosts(_clicks(spark, tables_dir)))
    counts.write.parquet(path := new_run(spark, "keyword-competition").path("counts"))  # read several times
    return ops.keyword_competition(spark.read.parquet(path))


def accepted_user_clicks(user_clicks: DataFrame) -> DataFrame:
    """Accepted clicks with their user: ``(user_id, click_time, query, host)``."""
    query, url = split_click_line("line")
    return user_clicks.where(url_accepted(url)).select("user_id", "click_time", query.alias("query"), url_host(url).alias("host"))


def _user_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_user_clicks(read_table(spark, tables_dir, "user_clicks"))


def search_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's search sessions."""
    return sessions.sessions(_user_clicks(spark, tables_dir))


def session_landing_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often search sessions end on each host they visit."""
    return sessions.landing_hosts(_user_clicks(spark, tables_dir))


def query_reformulations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which query people try next after a given one."""
    return sessions.reformulations(_user_clicks(spark, tables_dir))


# ------------------------------------------------------------ estimates


def approx_distinct_queries_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of distinct queries per host, in one pass over the log."""
    return sketches.approx_distinct_per_group(ops.click_hosts(_clicks(spark, tables_dir)), "host", "query", "queries_est")


def approx_heavy_queries(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Queries bringing at least 0.1% of accepted clicks, from one sketch of the log."""
    return sketches.heavy_hitters(ops.click_hosts(_clicks(spark, tables_dir)), "query", support)


# ---------------------------------------------------- counts kept by day


def click_counts_merge_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored counts table after all days of the log were added to it."""
    folder = new_run(spark, "click-days").path("counts")
    add_click_days(_clicks(spark, tables_dir), folder)
    return stored_click_counts(spark, folder)


def update_click_report(clicks: DataFrame, folder: str, report_path: str, min_clicks: int = 0) -> DataFrame:
    """Add new days of clicks to the counts in ``folder`` and write the report over all days as a text file.

    Calling it again with the same days counts nothing twice. ``stored_click_counts`` and ``report_from_counts`` give
    the report at any other threshold from the folder alone.
    """
    add_click_days(clicks, folder)
    report = report_from_counts(stored_click_counts(clicks.sparkSession, folder), min_clicks)
    write_report(report, report_path)
    return report


def later_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click report before and after the newest day, from counts that the two jobs share in a folder."""
    clicks, run = _clicks(spark, tables_dir), new_run(spark, "later-click-report")
    newest = clicks.agg(F.max("log_day")).first()[0]
    first = update_click_report(clicks.where(F.col("log_day") < newest), run.path("counts"), run.path("first-report"))
    # The first report is settled before its folder changes.
    first.write.parquet(run.path("first-rows"))
    earlier = spark.read.parquet(run.path("first-rows")).select("host", F.col("query").alias("earlier_query"), F.col("clicks").alias("earlier_clicks"))
    second = update_click_report(clicks.where(F.col("log_day") == newest), run.path("counts"), run.path("second-report"))
    return second.join(earlier, "host", "left")


# ------------------------------------------------------- query patterns


def related_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of queries that lead people to largely the same hosts."""
    return related.related_queries(ops.click_hosts(_clicks(spark, tables_dir)))


def query_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries that don't bring a host clicks yet but probably could."""
    counts = _counts(spark, tables_dir)
    path = new_run(spark, "query-opportunities").path("counts")
    counts.write.parquet(path)  # read several times
    return related.query_opportunities(spark.read.parquet(path))


def query_click_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a query draws at least three times its usual share of the clicks."""
    return bursts.query_bursts(ops.click_hosts(_clicks(spark, tables_dir)))


# ------------------------------- DuckDB SQL stating the expected results

DAILY_CLICK_COUNTS_SQL = f"""
SELECT log_day, host, query, count(*) AS clicks
FROM ({ACCEPTED_CLICKS_SQL}) WHERE accepted GROUP BY log_day, host, query
"""

TOP_QUERY_PER_HOST_DAILY_SQL = f"""
SELECT log_day, host, query, clicks FROM ({DAILY_CLICK_COUNTS_SQL})
QUALIFY row_number() OVER (PARTITION BY log_day, host ORDER BY clicks DESC, query) = 1
"""

HOST_CLICK_TOTALS_SQL = f"""
SELECT host, sum(clicks) AS clicks, count(*) AS queries, max(clicks) AS top_clicks,
       max(clicks)::DOUBLE / sum(clicks)::DOUBLE AS top_share
FROM ({CLICK_COUNTS_SQL}) GROUP BY host
"""

TOP_K_QUERIES_PER_HOST_SQL = f"""
SELECT host, CAST(pos AS INTEGER) AS pos, query, clicks FROM (
  SELECT host, query, clicks,
         row_number() OVER (PARTITION BY host ORDER BY clicks DESC, query) AS pos
  FROM ({CLICK_COUNTS_SQL})) WHERE pos <= 10
"""

THRESHOLD_SWEEP_SQL = f"""
WITH c AS ({CLICK_COUNTS_SQL}),
t AS (SELECT unnest([0, 1, 2, 5, 10, 100, 1000])::BIGINT AS min_clicks)
SELECT t.min_clicks,
       count(c.host) AS pairs,
       count(DISTINCT c.host) AS hosts,
       coalesce(sum(c.clicks), 0)::BIGINT AS clicks
FROM t LEFT JOIN c ON c.clicks >= t.min_clicks
GROUP BY t.min_clicks
"""

QUERY_HOST_REACH_SQL = f"""
SELECT query, count(*) AS hosts, sum(clicks) AS clicks,
       arg_min(host, (-clicks, host)) AS top_host
FROM ({CLICK_COUNTS_SQL}) GROUP BY query
"""

TIED_TOP_QUERIES_SQL = f"""
WITH c AS ({CLICK_COUNTS_SQL}),
m AS (SELECT host, max(clicks) AS clicks FROM c GROUP BY host)
SELECT c.host, m.clicks, count(*) AS tied, min(c.query) AS chosen
FROM c JOIN m ON c.host = m.host AND c.clicks = m.clicks
GROUP BY c.host, m.clicks HAVING count(*) >= 2
"""

LATE_CLICK_PROFILE_SQL = """
SELECT CAST(log_day - CAST(click_time AS DATE) AS INTEGER) AS lag_days, count(*) AS rows
FROM click_log GROUP BY 1
"""

CLICK_LOG_AUDIT_SQL = f"""
WITH a AS ({ACCEPTED_CLICKS_SQL}),
g AS (SELECT log_day, file_name, count(*) AS total_rows,
             count(*) FILTER (WHERE accepted) AS accepted,
             count(*) FILTER (WHERE NOT accepted) AS rejected,
             count(*) FILTER (WHERE CAST(click_time AS DATE) < log_day) AS late,
             count(*) FILTER (WHERE click_time IS NULL) AS no_time
      FROM a GROUP BY log_day, file_name),
d AS (SELECT log_day, file_name, count(*) AS distinct_rows
      FROM (SELECT DISTINCT log_day, file_name, line, click_time FROM click_log)
      GROUP BY log_day, file_name)
SELECT g.log_day, g.file_name, total_rows, accepted, rejected,
       total_rows - distinct_rows AS repeated, late, no_time
FROM g JOIN d USING (log_day, file_name)
"""

CLICKED_HOSTS_WITHOUT_VERTEX_SQL = f"""
SELECT host, count(*) AS clicks FROM ({ACCEPTED_CLICKS_SQL})
WHERE accepted AND host NOT IN (SELECT host FROM host_vertices WHERE host IS NOT NULL)
GROUP BY host
"""

HOST_ALIAS_REPORT_SQL = f"""
WITH c AS (SELECT regexp_replace(lower(host), '^www\\.', '') AS site, host, query, clicks FROM ({CLICK_COUNTS_SQL})),
t AS (SELECT site, count(DISTINCT host) AS spellings, sum(clicks) AS clicks FROM c GROUP BY site),
m AS (SELECT site, query, sum(clicks) AS query_clicks FROM c GROUP BY site, query
      QUALIFY row_number() OVER (PARTITION BY site ORDER BY sum(clicks) DESC, query) = 1)
SELECT t.site, t.spellings, t.clicks, m.query, m.query_clicks FROM t JOIN m USING (site)
"""

CLICK_COUNTS_MERGE_DAY_SQL = f"""
SELECT host, query, count(*) AS clicks, min(log_day) AS first_day, max(log_day) AS last_day
FROM ({ACCEPTED_CLICKS_SQL}) WHERE accepted GROUP BY host, query
"""

LATER_CLICK_REPORT_SQL = f"""
WITH n AS ({TOP_QUERY_PER_HOST_SQL}),
o AS (SELECT host, query, count(*) AS clicks FROM ({ACCEPTED_CLICKS_SQL})
      WHERE accepted AND log_day < (SELECT max(log_day) FROM click_log) GROUP BY host, query
      QUALIFY row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, query) = 1)
SELECT n.host, n.query, n.clicks, o.query AS earlier_query, o.clicks AS earlier_clicks FROM n LEFT JOIN o USING (host)
"""

RELATED_QUERIES_SQL = f"""
WITH p AS (SELECT DISTINCT query, host FROM ({ACCEPTED_CLICKS_SQL}) WHERE accepted),
k AS (SELECT query, count(*) AS hosts FROM p GROUP BY query),
s AS (SELECT a.query AS query_a, b.query AS query_b, count(*) AS shared_hosts
      FROM p a JOIN p b ON a.host = b.host AND a.query < b.query GROUP BY a.query, b.query HAVING count(*) >= 2)
SELECT query_a, query_b, shared_hosts, shared_hosts / (a.hosts + b.hosts - shared_hosts) AS similarity
FROM s JOIN k a ON a.query = query_a JOIN k b ON b.query = query_b
WHERE 10 * shared_hosts >= 3 * (a.hosts + b.hosts - shared_hosts)
"""

_USER_CLICKS_SQL = ACCEPTED_CLICKS_SQL.replace("FROM click_log", "FROM user_clicks").replace("click_time", "click_time, user_id")

SEARCH_SESSIONS_SQL = f"""
WITH c AS (SELECT user_id, click_time, query FROM ({_USER_CLICKS_SQL})
           WHERE accepted AND user_id IS NOT NULL AND click_time IS NOT NULL),
o AS (SELECT *, coalesce(click_time > lag(click_time) OVER w + INTERVAL 30 MINUTE, true) AS opens, lag(query) OVER w AS earlier
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY click_time, query)),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY click_time, query ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT user_id, min(click_time) AS started_at, max(click_time) AS ended_at, count(*) AS clicks, count(DISTINCT query) AS queries,
       count(*) FILTER (WHERE NOT opens AND query <> earlier) AS reformulations, arg_max(query, (click_time, query)) AS last_query
FROM s GROUP BY user_id, session
"""

SESSION_LANDING_HOSTS_SQL = f"""
WITH c AS (SELECT DISTINCT user_id, click_time, query, host FROM ({_USER_CLICKS_SQL})
           WHERE accepted AND user_id IS NOT NULL AND click_time IS NOT NULL),
o AS (SELECT *, coalesce(click_time > lag(click_time) OVER w + INTERVAL 30 MINUTE, true) AS opens
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY click_time, query, host)),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY click_time, query, host) AS session FROM o),
l AS (SELECT user_id, session, arg_max(host, (click_time, query, host)) AS last_host FROM s GROUP BY user_id, session),
v AS (SELECT DISTINCT user_id, session, host FROM s)
SELECT host, count(*) AS sessions, count(*) FILTER (WHERE host = last_host) AS landings, landings / sessions AS landing_share
FROM v JOIN l USING (user_id, session) GROUP BY host
"""
