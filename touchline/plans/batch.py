"""The batch job: one snapshot of the processed-matches topic, three summary tables.

The topic is read once.  Only the fields the three summaries need are
decoded, and the decoded matches are cut from their lineage into the shared
checkpoint folder, so all three tables describe the same snapshot (a topic
re-read could see newer offsets) and no table re-reads the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import match_reports as R
from touchline.operators import matches as MT
from touchline.session import cut_lineage, write_and_reload
from touchline.sources.sinks import SnapshotPublisher, TableSink, publish_tables
from touchline.sources.topics import Topic

SUMMARY_FIELDS = sorted(
    set(MT.MATCH_SUMMARY_FIELDS) | set(MT.SIDE_FIELDS) | set(MT.INCIDENT_SUMMARY_FIELDS)
)


def snapshot_matches(spark: SparkSession, topic: Topic, fields: list[str]) -> DataFrame:
    """The topic's matches as of now, decoded and materialised once."""
    return cut_lineage(MT.decode_matches(topic.read(spark), fields))


def summary_tables(matches: DataFrame) -> dict[str, DataFrame]:
    return {
        "match_summary": MT.match_summary(matches),
        "team_summary": MT.team_summary(matches),
        "incident_summary": MT.incident_summary(matches),
    }


def run_batch_reports(spark: SparkSession, topic: Topic, sink: TableSink) -> dict[str, int]:
    """Publish match_summary, team_summary and incident_summary; return rows written per table.

    Every table is attempted; if any write failed the job raises afterwards.
    """
    matches = snapshot_matches(spark, topic, SUMMARY_FIELDS)
    return publish_tables(sink, summary_tables(matches))


def upsert_latest(spark: SparkSession, topic: Topic, serving: SnapshotPublisher, table: str = "match_latest") -> DataFrame:
    """Merge the latest version of each match key into the serving table ``table``.

    Only the parts of the table that hold incoming matches are read and written
    anew; readers switch to them when they are complete, and a failed run leaves
    the old ones in place.  The merge keeps later versions only, so rerunning it
    over the same messages changes no row.
    """
    part = serving.part_of(*MT.MATCH_KEY)
    latest = R.latest_versions(MT.decode_matches(topic.read(spark), R.UPSERT_FIELDS)).withColumn("part", part)
    incoming, _ = write_and_reload(latest, "incoming-matches")
    touched = [r["part"] for r in incoming.select("part").distinct().collect()]
    current = serving.read_parts(table, touched)
    merged = R.merge_latest(current.withColumn("part", part) if current is not None else None, incoming)
    serving.replace_parts({table: merged})
    rows = serving.read_parts(table)
    return (incoming if rows is None else rows).select(
        "Home", "Away", "Date", "Time", "League", "Round", "H_Score", "A_Score", "WIN",
        "total_match_goals", "source_partition", "source_offset",
    )
