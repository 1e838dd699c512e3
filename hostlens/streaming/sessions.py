"""Search sessions from a stream of user clicks, each delivered once it can no longer change."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions.lines import split_click_line
from hostlens.functions.urls import url_accepted
from hostlens.operators.sessions import GAP, sessions
from hostlens.streaming.common import BatchTable

SESSION_SCHEMA = (
    "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, clicks bigint, queries bigint, "
    "reformulations bigint, last_query string"
)
CLICK_SCHEMA = "user_id bigint, click_time timestamp_ntz, query string"


@dataclass
class SearchSessionsStream:
    """Sessions of each user, from folder days that arrive in ascending order.

    A click may be up to ``allowed_days`` older than its folder day. Older ones are too late and take no part. So once
    a folder day has arrived, sessions that ended before those days can't change any more. Each batch delivers them
    and stores the clicks of all other sessions, which the next batch takes up, after a restart, too.
    """

    root: str
    allowed_days: int = 3

    @property
    def finished(self) -> BatchTable:
        return BatchTable(f"{self.root}/sessions", SESSION_SCHEMA)

    @property
    def waiting(self) -> BatchTable:
        return BatchTable(f"{self.root}/waiting", CLICK_SCHEMA)

    @property
    def late(self) -> BatchTable:
        """Clicks that were too late. It has one row for every batch and is written last, so it also says which are complete."""
        return BatchTable(f"{self.root}/late", "late bigint")

    def start(self, raw_stream: DataFrame, trigger: dict | None = None):
        query, url = split_click_line("line")
        first_day = F.date_sub("log_day", self.allowed_days)
        too_late = F.to_date("click_time") < first_day

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            clicks = batch.where(url_accepted(url)).where("user_id is not null and click_time is not null")
            timely = clicks.where(~too_late).select("user_id", "click_time", query.alias("query"))
            earlier = self.waiting.read(spark).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
            known = earlier.unionByName(timely)
            # No click before this day can still arrive.
            settled = F.lit(batch.agg(F.max(first_day)).first()[0]).cast("timestamp_ntz")
            over = F.col("ended_at") + F.expr(f"interval {GAP}") < settled
            self.finished.write(sessions(known).where(over), batch_id)
            ends = self.finished.read(spark).where(F.col("batch_id") == batch_id).groupBy("user_id").agg(F.max("ended_at").alias("end"))
            left = known.join(ends, "user_id", "left").where("end is null or click_time > end").drop("end")
            self.waiting.write(left, batch_id)
            self.late.write(clicks.agg(F.count_if(too_late).alias("late")), batch_id)

        writer = raw_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{self.root}/_checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def _last_batch(self, spark: SparkSession) -> int:
        return self.late.read(spark).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]

    def open_sessions(self, spark: SparkSession) -> DataFrame:
        """Sessions that later clicks may still change, as they stand now."""
        return sessions(self.waiting.read(spark).where(F.col("batch_id") == self._last_batch(spark)).drop("batch_id"))

    def all_sessions(self, spark: SparkSession) -> DataFrame:
        """Finished and open sessions."""
        return self.finished.read(spark, upto=self._last_batch(spark)).drop("batch_id").unionByName(self.open_sessions(spark))

    def late_clicks(self, spark: SparkSession) -> int:
        """How many clicks were too late to take part."""
        return self.late.read(spark).agg(F.coalesce(F.sum("late"), F.lit(0))).first()[0]
