"""Match, team and history tables kept up to date from new messages only.

A stream's checkpoint remembers which messages were taken.  Each micro-batch
brings new versions of some matches; only these touch the team table, where
the share of the version they replace is taken back.  Both tables are kept in
parts by key: an update reads and writes only the parts that it touches.  They
are published as one snapshot, so a failed run leaves the old pair readable and
a repeated one finds nothing newer to add.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.classes import team_class
from touchline.operators import matches as MT
from touchline.schemas import MATCH_FIELD_NAMES
from touchline.session import write_and_reload
from touchline.sources.sinks import SnapshotPublisher
from touchline.sources.topics import Topic
from touchline.streaming.live import Trigger, _run

FIELDS = sorted({*MT.MATCH_KEY, *MT.SIDE_FIELDS})
_MEASURED = [f for f in MT.SIDE_FIELDS if f not in MT.MATCH_KEY]


def current_versions(matches: DataFrame) -> DataFrame:
    """The latest version of each match: its key and ``version``, which sorts by age."""
    version = F.struct("timestamp", "partition", "offset", "position", *_MEASURED)
    return matches.dropna(subset=MT.MATCH_KEY).groupBy(*MT.MATCH_KEY).agg(F.max(version).alias("version"))


def _shares(changed: DataFrame, version: str, sign: int) -> DataFrame:
    """What versions of matches add to (or take from) their teams: sides, and a sum and count for each measure."""
    played = changed.where(F.col(version).isNotNull()).select("Home", "Away", *(F.col(f"{version}.{m}").alias(m) for m in _MEASURED))
    sides = MT.team_sides(played)
    sums = [(F.coalesce(m, F.lit(0.0)) * sign).alias(m) for m in MT.SIDE_MEASURES]
    counts = [(F.col(m).isNotNull().cast("long") * sign).alias(f"n_{m}") for m in MT.SIDE_MEASURES]
    return sides.select("team", F.lit(sign).cast("long").alias("sides"), *sums, *counts)


def _touched(rows: DataFrame) -> list[int]:
    """The parts that some rows belong to; a table has a fixed number of them."""
    return [r["part"] for r in rows.select("part").distinct().collect()]


def update_tables(tables: SnapshotPublisher, messages: DataFrame) -> None:
    """Bring the tables ``matches`` and ``teams`` up to date with ``messages``."""
    versions = current_versions(MT.decode_matches(messages, FIELDS)).withColumn("part", tables.part_of(*MT.MATCH_KEY))
    incoming, _ = write_and_reload(versions, "incoming-matches")
    matches = tables.read_parts("matches", _touched(incoming))
    if matches is None:
        newer = incoming.withColumn("replaced", F.lit(None).cast(incoming.schema["version"].dataType))
    else:
        known = matches.withColumnRenamed("version", "replaced")
        newer = incoming.join(known, MT.MATCH_KEY, "left").where("replaced is null or version > replaced")
    changed, seen = write_and_reload(newer, "changed-matches", [F.count(F.lit(1)).alias("n")])
    if not seen["n"]:
        return
    latest = changed.drop("replaced")
    if matches is not None and (kept := tables.read_parts("matches", _touched(changed))) is not None:
        kept = kept.join(changed, MT.MATCH_KEY, "left_anti").withColumn("part", tables.part_of(*MT.MATCH_KEY))
        latest = latest.unionByName(kept)

    new = _shares(changed, "version", 1).unionByName(_shares(changed, "replaced", -1)).withColumn("part", tables.part_of("team"))
    shares, _ = write_and_reload(new, "changed-teams")
    if (teams := tables.read_parts("teams", _touched(shares))) is not None:
        shares = shares.unionByName(teams.withColumn("part", tables.part_of("team")))
    summed = shares.groupBy("part", "team").agg(*(F.sum(c).alias(c) for c in shares.columns if c not in ("part", "team")))
    tables.replace_parts({"matches": latest, "teams": summed})


#: What orders the versions of a match, oldest first.
SENT = ["timestamp", "partition", "offset", "topic", "position"]
_SHOWN = ["League", "Round", "H_Score", "A_Score", "WIN"]


def update_history(tables: SnapshotPublisher, messages: DataFrame) -> None:
    """Add all versions of matches in ``messages`` to the table ``deliveries``; those that it has aren't added again.

    Repeats are kept, as a version that arrives late may part two equal ones.
    """
    matches = MT.decode_matches(messages).dropna(subset=MT.MATCH_KEY)
    content = F.sha2(F.to_json(F.struct(*(F.col(f"`{n}`") for n in MATCH_FIELD_NAMES)), {"ignoreNullFields": "false"}), 256)
    incidents = F.when(F.col("INC").isNotNull(), F.size("INC")).alias("incidents")
    sent = matches.select(*MT.MATCH_KEY, *SENT, *_SHOWN, incidents, content.alias("content"), tables.part_of(*MT.MATCH_KEY).alias("part"))
    incoming, _ = write_and_reload(sent.dropDuplicates([*MT.MATCH_KEY, *SENT]), "incoming-versions")
    if not (touched := _touched(incoming)):
        return
    if (known := tables.read_parts("deliveries", touched)) is not None:
        new, seen = write_and_reload(incoming.join(known, [*MT.MATCH_KEY, *SENT], "left_anti"), "new-versions", [F.count(F.lit(1)).alias("n")])
        if not seen["n"]:
            return
        incoming = new.unionByName(known.withColumn("part", tables.part_of(*MT.MATCH_KEY)))
    tables.replace_parts({"deliveries": incoming})


def version_history(tables: SnapshotPublisher) -> DataFrame:
    """Each version of every match, numbered from 1, and from when to when it was the current one.

    A version equal to the one before it in all fields isn't listed.
    """
    of_match = Window.partitionBy(*MT.MATCH_KEY).orderBy(*SENT)
    sent = tables.read_parts("deliveries").withColumn("before", F.lag("content").over(of_match))
    changed = sent.where("before is null or before <> content")
    return changed.select(
        *MT.MATCH_KEY, F.row_number().over(of_match).alias("version"), *_SHOWN, "incidents",
        F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(of_match).alias("valid_to"),
    )


def update_from_topic(
    spark: SparkSession, topic: Topic, tables: SnapshotPublisher, checkpoint: str,
    update: Callable[[SnapshotPublisher, DataFrame], None] = update_tables,
) -> None:
    """Take all messages that no earlier run with this ``checkpoint`` took."""
    stream = topic.stream(spark, starting="earliest")
    writer = stream.writeStream.foreachBatch(lambda batch, _: update(tables, batch))
    _run(writer.option("checkpointLocation", checkpoint), Trigger(available_now=True), wait=True)


def team_totals(tables: SnapshotPublisher) -> DataFrame:
    """Each team's sides and totals over the current versions of its matches, with its class."""

    def total(measure: str) -> Column:
        return F.when(F.col(f"n_{measure}") > 0, F.col(measure)).alias(f"total_{measure}")

    totals = tables.read_parts("teams").select("team", "sides", *map(total, MT.SIDE_MEASURES))
    return totals.withColumn("team_class", team_class(F.col("total_goals")))
