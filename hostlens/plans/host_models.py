"""Models over the two analyses: click forecasts and link-spam scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import clicks as ops
from hostlens.operators.forecast import forecast_next_day
from hostlens.operators.graph import edge_pairs
from hostlens.operators.spam import host_features, train_and_score
from hostlens.plans.link_graph import edges, vertex_hosts
from hostlens.plans.link_rank import current_verdicts, textbook_vertex_ranks
from hostlens.sources.clicks import read_click_log
from hostlens.workspace import new_run, read_table


def _host_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = ops.click_hosts(read_click_log(read_table(spark, tables_dir, "click_log")))
    return ops.host_click_totals(ops.count_clicks(accepted)).select("host", "clicks", "queries")


def click_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's expected clicks on the folder day after the log's last one."""
    click_log = read_table(spark, tables_dir, "click_log")
    accepted = ops.click_hosts(read_click_log(click_log))
    daily = accepted.groupBy("log_day", "host").agg(F.count(F.lit(1)).alias("clicks"))
    return forecast_next_day(daily, last_day=click_log.agg(F.max("log_day")).first()[0])


def spam_host_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link and click features of every mapped host."""
    return host_features(
        edge_pairs(edges(spark, tables_dir)),
        textbook_vertex_ranks(spark, tables_dir),
        vertex_hosts(spark, tables_dir),
        _host_clicks(spark, tables_dir),
    )


def host_link_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapped host: link authority, link shape and search traffic in one row."""
    return spam_host_features(spark, tables_dir)


def spam_host_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spam probability for every mapped host, learnt from current verdicts."""
    features = spam_host_features(spark, tables_dir).cache()
    verdicts = current_verdicts(read_table(spark, tables_dir, "host_labels"))
    scored, _ = train_and_score(features, verdicts, new_run(spark, "spam-model").path("model"))
    return scored.select("host", "spam_score", "predicted", "verdict")
