"""What the live job leaves behind: progress reports of its micro-batches, and totals read from its checkpoint."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from touchline.operators.players import PLAYER_KEY
from touchline.sources.sinks import TableSink, publish_tables
from touchline.streaming.live import live_tables

PROGRESS = (
    "query string, batch_id long, started timestamp, input_rows long, duration_ms long, "
    "write_ms long, state_rows long, state_updates long, state_bytes long"
)


class ProgressTable(StreamingQueryListener):
    """Appends a row to the table at ``root`` for every micro-batch of the query ``name``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        super().__init__()
        self.spark, self.root, self.name = spark, root, name
        self.followed: set[str] = set()
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.followed.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        found = event.progress
        if str(found.runId) not in self.followed:
            return
        spent, states = found.durationMs, found.stateOperators
        row = (
            found.name, found.batchId, found.timestamp, found.numInputRows, spent.get("triggerExecution"), spent.get("addBatch"),
            sum(s.numRowsTotal for s in states), sum(s.numRowsUpdated for s in states), sum(s.memoryUsedBytes for s in states),
        )
        table = self.spark.createDataFrame([row], PROGRESS.replace("started timestamp", "started string"))
        table.withColumn("started", F.col("started").cast("timestamp")).coalesce(1).write.mode("append").parquet(self.root)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) in self.followed:
            self.ended.set()

    def read(self) -> DataFrame:
        """The rows so far; a query that has ended is complete once ``ended`` is set."""
        return self.spark.read.schema(PROGRESS).parquet(self.root)


def totals_in_checkpoint(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The running player totals as the live job's last finished micro-batch left them.

    The checkpoint is only read, so the job can go on from it.
    """
    totals = ["total_goals", "total_assists", "total_yellow_cards", "total_red_cards", "matches_played"]
    state = spark.read.format("statestore").load(checkpoint)
    # The sums stand in the order of the query; Spark gives them all the same name.
    named = F.col("value").cast("struct<" + ", ".join(f"{c}: bigint" for c in totals) + ">")
    return state.select("key", named.alias("totals")).select(*(F.col(f"key.{c}").alias(c) for c in PLAYER_KEY), "totals.*")


def restore_live_tables(spark: SparkSession, checkpoint: str, sink: TableSink) -> dict[str, int]:
    """Publish the live tables again from the checkpoint alone; returns the rows of each."""
    totals = totals_in_checkpoint(spark, checkpoint).persist()
    try:
        return publish_tables(sink, live_tables(totals))
    finally:
        totals.unpersist()
