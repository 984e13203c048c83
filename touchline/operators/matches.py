"""Decoded matches from the processed-matches topic and the batch summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.classes import team_class, time_importance, total_match_goals
from touchline.functions.json import match_array
from touchline.schemas import match_struct

MATCH_KEY = ["Home", "Away", "Date", "Time"]
SIDE_MEASURES = ["goals", "shots_on_goal", "fouls", "corners"]


def decode_matches(messages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per match carried by the messages.

    Columns: topic, partition, offset, timestamp, position (from 1 within
    the message), then the requested match fields (all 62 when None).  Only
    the requested fields are decoded, so the JSON reader skips the rest.
    """
    struct = match_struct(fields)
    arrays = match_arrays(messages, fields, keep=["topic", "partition", "offset", "timestamp"])
    return arrays.select(
        "topic", "partition", "offset", "timestamp", F.posexplode_outer("matches").alias("pos", "m")
    ).where(F.col("pos").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("m").getField(n).alias(n) for n in struct.fieldNames()],
    )


def match_arrays(messages: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Each message's matches as one array column ``matches`` (null when it carries none)."""
    return messages.select(*(keep or []), match_array(F.col("value"), match_struct(fields)).alias("matches"))


MATCH_SUMMARY_FIELDS = ["Home", "Away", "League", "Date", "Time", "Round", "H_Score", "A_Score", "WIN"]


def match_summary(matches: DataFrame) -> DataFrame:
    """Teams, scores, result and total goals of each decoded match."""
    return matches.select(
        F.col("Home").alias("home_team"),
        F.col("Away").alias("away_team"),
        "League",
        "Date",
        "Time",
        "Round",
        "H_Score",
        "A_Score",
        "WIN",
        total_match_goals(F.col("H_Score"), F.col("A_Score")).alias("total_match_goals"),
    )


SIDE_FIELDS = [
    "Home", "Away", "H_Score", "A_Score", "H_Shots_on_Goal", "A_Shots_on_Goal",
    "H_Fouls", "A_Fouls", "H_Corner_Kicks", "A_Corner_Kicks",
]


def team_sides(matches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Two rows per match, home then away: team, goals, shots_on_goal, fouls, corners.

    Both sides come from one pass over the matches (an inline of a two-element
    array) rather than a union that would read the input twice.  ``keep``
    names match columns carried along on both rows.
    """
    keep = keep or []

    def side(team: str, p: str):
        return F.struct(
            *[F.col(k) for k in keep],
            F.col(team).alias("team"),
            F.col(f"{p}_Score").alias("goals"),
            F.col(f"{p}_Shots_on_Goal").alias("shots_on_goal"),
            F.col(f"{p}_Fouls").alias("fouls"),
            F.col(f"{p}_Corner_Kicks").alias("corners"),
        )

    return matches.select(F.inline(F.array(side("Home", "H"), side("Away", "A"))))


def team_summary(matches: DataFrame) -> DataFrame:
    """Per exact team text: summed goals, shots on goal, fouls, corners and a class."""
    totals = team_sides(matches).groupBy("team").agg(
        F.sum("goals").alias("total_goals"),
        F.sum("shots_on_goal").alias("total_shots_on_goal"),
        F.sum("fouls").alias("total_fouls"),
        F.sum("corners").alias("total_corners"),
    )
    return totals.withColumn("team_class", team_class(F.col("total_goals")))


INCIDENT_SUMMARY_FIELDS = MATCH_KEY + ["INC"]


def incident_summary(matches: DataFrame, count_all: bool = False) -> DataFrame:
    """Per (Home, Away, Date, Time): unparsed incidents and an importance class.

    Only matches listing at least one incident take part.  Incidents are
    counted inside each match's array, so no row per incident is built before
    the aggregation.  ``count_all`` counts parsed incidents as well.
    """
    inc = F.col("INC")
    if count_all:
        counted = F.size(inc)
    else:
        counted = F.size(F.filter(inc, lambda x: x.getField("raw").isNotNull()))
    per_match = matches.where(inc.isNotNull() & (F.size(inc) > 0)).select(
        *MATCH_KEY, counted.cast("long").alias("n")
    )
    return (
        per_match.groupBy(*MATCH_KEY)
        .agg(F.sum("n").alias("num_incidents"))
        .withColumn("time_importance", time_importance(F.col("num_incidents")))
    )
