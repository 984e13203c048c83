"""Structured Streaming jobs over the message topics.

All jobs checkpoint their offsets (and state, where they keep any) in a
folder the caller names, so a stopped job resumes where it left off without
losing or double counting messages.  Tables are written from
``foreachBatch``:

* replaced tables (the live player statistics and their rollups) are
  overwritten with the complete current result after each micro-batch;
* append-only and updated tables write each micro-batch into its own folder
  ``batch=<id>`` with overwrite, so a micro-batch replayed after a failure
  replaces its own output instead of adding it twice.  Readers of updated
  tables take, per key, the row of the newest micro-batch.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.text import utf8_text
from touchline.operators import matches as MT
from touchline.operators import players as P
from touchline.operators.messages import match_quarantine
from touchline.sources.sinks import TableSink, publish_tables
from touchline.sources.topics import Topic

log = logging.getLogger(__name__)

LIVE_TABLES = ["player_statistics", "live_team_summary", "live_match_summary"]


@dataclass
class Trigger:
    """How often micro-batches run: every ``interval`` or, with ``available_now``, until drained."""

    interval: str = "5 seconds"
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def _run(writer, trigger: Trigger, wait: bool) -> StreamingQuery:
    query = trigger.apply(writer).start()
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream failed: {query.exception()}")
    return query


# --- live player statistics -----------------------------------------------------------------

def live_tables(totals: DataFrame) -> dict[str, DataFrame]:
    """The three live tables derived from the running player totals."""
    return {
        "player_statistics": totals,
        "live_team_summary": P.team_side_rollup(totals),
        "live_match_summary": P.match_rollup(totals),
    }


def publish_live(sink: TableSink):
    """A foreachBatch function publishing the live tables from the complete totals.

    Nothing is published while the totals are empty, so tables from an
    earlier run survive.  The totals are cached for the three writes and
    released afterwards.  A failed write fails the micro-batch, which Spark
    then does not commit.
    """

    def publish(totals: DataFrame, batch_id: int) -> None:
        totals.persist()
        try:
            if totals.isEmpty():
                log.info("micro-batch %d: no totals yet, nothing published", batch_id)
                return
            counts = publish_tables(sink, live_tables(totals))
            log.info("micro-batch %d published %s", batch_id, counts)
        finally:
            totals.unpersist()

    return publish


def live_player_stats(
    spark: SparkSession,
    topic: Topic,
    sink: TableSink,
    checkpoint: str,
    trigger: Trigger | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Stream player events from the earliest offset and keep running player totals.

    The totals are a streaming aggregate in complete mode whose state lives
    in the checkpoint and never expires (events carry no time to expire it
    by).  After each micro-batch the three live tables are published.
    """
    events = P.decode_events(topic.stream(spark, starting="earliest", fail_on_data_loss=False))
    totals = P.player_totals(events)
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish_live(sink))
        .option("checkpointLocation", checkpoint)
        .queryName("live_player_stats")
    )
    return _run(writer, trigger or Trigger("5 seconds"), wait)


# --- per-batch folders for appended and updated tables -------------------------------------

def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``<root>/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{root.rstrip('/')}/batch={batch_id:012d}")


def read_appended(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """All rows appended under ``root`` (the batch column dropped)."""
    return spark.read.format(fmt).option("basePath", root).load(root).drop("batch")


def read_updated(spark: SparkSession, root: str, key: list[str], fmt: str = "parquet") -> DataFrame:
    """Per key, the row written by the newest micro-batch under ``root``.

    A max over a struct led by the batch id keeps the whole newest row per
    key in one aggregation (no join back), and null keys stay matched.
    """
    rows = spark.read.format(fmt).option("basePath", root).load(root)
    others = [c for c in rows.columns if c not in key and c != "batch"]
    best = rows.groupBy(*key).agg(F.max(F.struct("batch", *others)).alias("_v"))
    return best.select(*key, *[F.col(f"_v.{c}").alias(c) for c in others])


# --- tail of a debug topic -----------------------------------------------------------------

def decoded_text(messages: DataFrame) -> DataFrame:
    """key and value as UTF-8 text, invalid bytes replaced; null stays null."""
    return messages.select(utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def tail_topic(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    table_root: str | None = None,
    max_per_trigger: int = 100,
    trigger: Trigger | None = None,
    show: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Show each new message as text, starting from the latest offsets.

    Each micro-batch takes at most ``max_per_trigger`` messages (files for a
    file topic).  Whole values are printed where they are read, in the logs of
    the executors, so no message passes through the driver; with
    ``table_root`` each micro-batch is also appended to a table there.
    """
    stream = decoded_text(topic.stream(spark, starting="latest", max_per_trigger=max_per_trigger))

    def emit(batch: DataFrame, batch_id: int) -> None:
        if show:
            batch.foreachPartition(print_rows)
        if table_root is not None:
            write_batch(batch, table_root, batch_id)

    writer = stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    return _run(writer, trigger or Trigger("2 seconds"), wait)


def print_rows(rows: Iterator[Row]) -> None:
    for row in rows:
        print(row, flush=True)


# --- windowed and distinct counts ------------------------------------------------------------

SEEN_KEY = ["match_id", "team", "player"]


def events_per_window(events: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Messages and goals per fixed window of message time, aligned to the epoch."""
    return events.groupBy(F.window("timestamp", width).getField("start").alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("goals"), F.lit(0)).cast("long").alias("goals"),
    )


def stream_updates(
    aggregated: DataFrame, root: str, checkpoint: str, trigger: Trigger | None = None, wait: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate in update mode, writing each micro-batch's changed rows under ``root``.

    Late rows update their group whenever they arrive: no watermark drops
    them, so the state keeps every group.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, root, bid))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, trigger or Trigger("5 seconds"), wait)


def windowed_event_counts(spark, topic: Topic, root: str, checkpoint: str, trigger=None, wait=True) -> StreamingQuery:
    events = P.decode_events(topic.stream(spark, starting="earliest"))
    return stream_updates(events_per_window(events), root, checkpoint, trigger, wait)


def distinct_players(spark, topic: Topic, root: str, checkpoint: str, trigger=None, wait=True) -> StreamingQuery:
    """Keep a table of the players seen in each match, with the number of their events.

    One streaming aggregate holds both the distinct (team, player) pairs and
    the events, so each message is decoded once, and a player's events are
    summed before the shuffle.  ``read_distinct_players`` counts per match.
    """
    events = P.decode_events(topic.stream(spark, starting="earliest"))
    seen = events.groupBy(*SEEN_KEY).agg(F.count(F.lit(1)).alias("events"))
    return stream_updates(seen, f"{root.rstrip('/')}/seen", f"{checkpoint.rstrip('/')}/seen", trigger, wait)


def read_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Per match: distinct players whose name and team are known, and all events."""
    seen = read_updated(spark, f"{root.rstrip('/')}/seen", SEEN_KEY)
    return seen.groupBy("match_id").agg(F.expr("count(team, player)").alias("players"), F.sum("events").alias("events"))


# --- decoded topics into append-only tables ---------------------------------------------------

MATCH_TABLE_FIELDS = ["Home", "Away", "League", "Date", "Time", "Round", "WIN", "H_Score", "A_Score"]


def matches_to_table(spark, topic: Topic, root: str, quarantine_root: str, checkpoint: str, trigger=None, wait=True):
    """Append every decoded match once; messages giving no match go to a quarantine table."""
    stream = topic.stream(spark, starting="earliest", fail_on_data_loss=False)

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            decoded = MT.decode_matches(batch, MATCH_TABLE_FIELDS).select(
                "partition", "offset", "position", *MATCH_TABLE_FIELDS
            )
            write_batch(decoded, root, batch_id)
            write_batch(match_quarantine(batch), quarantine_root, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    return _run(writer, trigger or Trigger("5 seconds"), wait)


def events_to_table(spark, topic: Topic, root: str, checkpoint: str, trigger=None, wait=True):
    """Append every player-event message once, decoded, with its partition, offset and time."""
    events = P.decode_events(topic.stream(spark, starting="earliest", fail_on_data_loss=False))
    writer = events.writeStream.foreachBatch(lambda df, bid: write_batch(df, root, bid)).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, trigger or Trigger("5 seconds"), wait)

