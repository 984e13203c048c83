"""Publishing all summary tables as one snapshot, replay checks and the topic relay.

* ``publish_summaries`` writes the batch summaries of the processed-matches
  topic and the player tables of the live topic (recomputed in one batch)
  as one committed snapshot, so readers never see a missing table or tables
  of different snapshots.
* ``compare_tables`` / ``replay_report`` recompute the live player totals in
  one batch and compare them, row by row, with what the live job published.
* ``relay_matches`` turns raw match messages into the processed-topic shape
  the batch job reads: one JSON array of match objects per message.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import matches as MT
from touchline.operators import players as P
from touchline.plans.batch import SUMMARY_FIELDS, summary_tables
from touchline.session import cut_lineage
from touchline.sources.sinks import SnapshotPublisher
from touchline.sources.topics import Topic

LIVE_KEYS = {
    "player_statistics": P.PLAYER_KEY,
    "live_team_summary": ["team", "home_away"],
    "live_match_summary": ["match_id"],
}


def batch_live_tables(events_topic: Topic, spark: SparkSession) -> dict[str, DataFrame]:
    """The three live tables computed in one batch over the whole event topic."""
    from touchline.streaming.live import live_tables

    totals = cut_lineage(P.player_totals(P.decode_events(events_topic.read(spark))))
    return live_tables(totals)


def publish_summaries(
    spark: SparkSession, matches_topic: Topic, events_topic: Topic, publisher: SnapshotPublisher
) -> DataFrame:
    """Publish the six summary tables as one snapshot; report what readers now see.

    Returns snapshot, table_name and row_count, counted by reading each
    table back through the publisher (the committed snapshot).
    """
    matches = cut_lineage(MT.decode_matches(matches_topic.read(spark), SUMMARY_FIELDS))
    tables = {**summary_tables(matches), **batch_live_tables(events_topic, spark)}
    publisher.publish(tables)
    snapshot = publisher.current()["snapshot"]
    counted = [
        publisher.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(snapshot).alias("snapshot"), F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    return reduce(DataFrame.unionByName, counted)


def compare_tables(name: str, published: DataFrame, expected: DataFrame, key: list[str]) -> DataFrame:
    """One row: rows on each side, rows missing from either side and rows whose values differ.

    Keys are matched null-safely (a null key is a group of its own).
    """
    measures = [c for c in expected.columns if c not in key]
    a = published.select(*key, *measures, F.lit(True).alias("_in_a")).alias("a")
    b = expected.select(*key, *measures, F.lit(True).alias("_in_b")).alias("b")
    joined = a.join(b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key], "full_outer")
    same = reduce(lambda x, y: x & y, [F.col(f"a.{m}").eqNullSafe(F.col(f"b.{m}")) for m in measures], F.lit(True))
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    return joined.agg(
        F.count("_in_a").alias("published_rows"),
        F.count("_in_b").alias("recomputed_rows"),
        F.count(F.when(F.col("_in_b").isNull(), 1)).alias("only_published"),
        F.count(F.when(F.col("_in_a").isNull(), 1)).alias("only_recomputed"),
        F.count(F.when(both & ~same, 1)).alias("differing"),
    ).select(F.lit(name).alias("table_name"), "*")


def replay_report(published: dict[str, DataFrame], recomputed: dict[str, DataFrame]) -> DataFrame:
    """compare_tables over the three live tables, with an ``equal`` flag per table."""
    parts = [compare_tables(n, published[n], recomputed[n], LIVE_KEYS[n]) for n in LIVE_KEYS]
    report = reduce(DataFrame.unionByName, parts)
    equal = (
        (F.col("published_rows") == F.col("recomputed_rows"))
        & (F.col("only_published") == 0) & (F.col("only_recomputed") == 0) & (F.col("differing") == 0)
    )
    return report.withColumn("equal", equal)


def relay_matches(messages: DataFrame) -> DataFrame:
    """Raw match messages re-encoded as processed-topic messages.

    Each message that carries at least one match becomes one message with
    the same key and position: its value is a JSON array of match objects
    with every field present (nulls written out), keyed by the file headers,
    numbers as numbers and incidents as objects (a ``null`` element stays, as
    the batch job counts it as an all-null match).  Messages without a match
    are left out (the quarantine report lists them).  Work is one projection
    per message: no shuffle.
    """
    arrays = MT.match_arrays(messages, None, keep=["key", "topic", "partition", "offset", "timestamp"])
    kept = arrays.where(F.col("matches").isNotNull() & (F.size("matches") > 0))
    value = F.to_json("matches", {"ignoreNullFields": "false"})
    return kept.select(
        "key", F.encode(value, "UTF-8").alias("value"), "topic", "partition", "offset", "timestamp",
        F.lit(0).alias("timestampType"),
    )
