"""Streaming in-degrees of the link graph from arriving edge-list lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.sources.edges import edge_line_rejects, read_edge_list
from hostlens.streaming.common import BatchTable

PAIR_SCHEMA = "src bigint, dst bigint, lines bigint"
REJECT_SCHEMA = "file_name string, line_no bigint, line string"


@dataclass
class InDegreeStream:
    """Running line counts per (src, dst) pair; malformed lines quarantined.

    Every batch adds the pairs it counted, so nothing is kept in memory between batches.
    In-degrees (by lines and by distinct sources) and the vertex
    set follow from the sums.
    """

    root: str

    @property
    def added(self) -> BatchTable:
        return BatchTable(f"{self.root}/added", PAIR_SCHEMA)

    @property
    def quarantine(self) -> BatchTable:
        return BatchTable(f"{self.root}/rejects", REJECT_SCHEMA)

    def start(self, raw_stream: DataFrame, trigger: dict | None = None):
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            pairs = read_edge_list(batch).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("lines"))
            self.added.write(pairs, batch_id)
            self.quarantine.write(edge_line_rejects(batch), batch_id)

        writer = raw_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{self.root}/_checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def in_degrees(self, spark: SparkSession) -> DataFrame:
        pairs = self.added.read(spark).groupBy("src", "dst").agg(F.sum("lines").alias("lines"))
        zero = F.lit(0).cast("long")
        ends = pairs.select(F.col("src").alias("id"), zero.alias("in_lines"), zero.alias("in_distinct")).unionByName(
            pairs.select(F.col("dst").alias("id"), F.col("lines").alias("in_lines"), F.lit(1).cast("long").alias("in_distinct"))
        )
        return ends.groupBy("id").agg(F.sum("in_lines").alias("in_lines"), F.sum("in_distinct").alias("in_distinct"))

    def rejected_lines(self, spark: SparkSession) -> DataFrame:
        return self.quarantine.read(spark).drop("batch_id")
