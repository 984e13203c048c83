"""Player events from the live topic: running totals and their rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.json import player_event
from touchline.functions.text import utf8_text
from touchline.schemas import COUNTERS, PLAYER_FIELDS

PLAYER_KEY = ["player", "team", "home_away", "match_id"]


def decode_events(messages: DataFrame) -> DataFrame:
    """One event per message: partition, offset, timestamp and the eight event fields.

    A value that is not a JSON object yields an event whose fields are all null.
    """
    texts = messages.select("partition", "offset", "timestamp", "value", utf8_text("value").alias("_text"))
    ev = player_event(F.col("value"), F.col("_text"))
    return texts.select(
        "partition", "offset", "timestamp", ev.alias("e")
    ).select("partition", "offset", "timestamp", *[F.col("e").getField(n).alias(n) for n in PLAYER_FIELDS])


def player_totals(events: DataFrame) -> DataFrame:
    """Per (player, team, home_away, match_id): summed counters and events seen.

    ``matches_played`` counts the group's events, as the live report always has.
    The same expression serves a batch and a streaming input.
    """
    return events.groupBy(*PLAYER_KEY).agg(
        F.sum("goals").alias("total_goals"),
        F.sum("assists").alias("total_assists"),
        F.sum("yellow_cards").alias("total_yellow_cards"),
        F.sum("red_cards").alias("total_red_cards"),
        F.count(F.lit(1)).alias("matches_played"),
    )


def team_side_rollup(totals: DataFrame) -> DataFrame:
    """Per (team, home_away): the player totals summed."""
    return totals.groupBy("team", "home_away").agg(
        F.sum("total_goals").alias("team_goals"),
        F.sum("total_assists").alias("team_assists"),
        F.sum("total_yellow_cards").alias("team_yellows"),
        F.sum("total_red_cards").alias("team_reds"),
    )


def match_rollup(totals: DataFrame) -> DataFrame:
    """Per match_id: the player totals summed."""
    return totals.groupBy("match_id").agg(
        F.sum("total_goals").alias("goals_in_match"),
        F.sum("total_assists").alias("assists_in_match"),
        F.sum("total_yellow_cards").alias("yellows_in_match"),
        F.sum("total_red_cards").alias("reds_in_match"),
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in the given total order, numbered from 1 in ``rank_col``.

    Planned as a take-ordered (each task keeps its own k best, the driver
    merges them), so only k rows per task move.  The numbering runs over
    those k rows alone.
    """
    from pyspark.sql import Window

    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def leaderboard(totals: DataFrame, k: int = 20) -> DataFrame:
    """Leading player rows by goals, then assists; ties broken on the key."""
    order = [
        F.col("total_goals").desc_nulls_last(),
        F.col("total_assists").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in PLAYER_KEY],
    ]
    return top_k(totals, order, k)


def team_side_top(rollup: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("team_goals").desc_nulls_last(), F.col("team").asc_nulls_first(), F.col("home_away").asc_nulls_first()]
    return top_k(rollup, order, k)


def match_goals_top(rollup: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("goals_in_match").desc_nulls_last(), F.col("match_id").asc_nulls_first()]
    return top_k(rollup, order, k)


def goal_share(events: DataFrame) -> DataFrame:
    """Each player's goals per (team, home_away) and their share of that side's goals."""
    from pyspark.sql import Window

    per_player = events.groupBy("team", "home_away", "player").agg(F.sum("goals").alias("goals"))
    side = Window.partitionBy("team", "home_away")
    return per_player.withColumn("team_goals", F.sum("goals").over(side)).withColumn(
        "share",
        F.when(F.col("team_goals") != 0, F.col("goals") / F.col("team_goals")),
    )


def discipline(events: DataFrame) -> DataFrame:
    """Per match_id: events, distinct non-null players, yellow and red cards."""
    return events.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("player").alias("players"),
        F.coalesce(F.sum("yellow_cards"), F.lit(0)).cast("long").alias("yellows"),
        F.coalesce(F.sum("red_cards"), F.lit(0)).cast("long").alias("reds"),
    )


def career_totals(events: DataFrame) -> DataFrame:
    """Per (team, player), null players left out: counters, events and distinct matches."""
    named = events.where(F.col("player").isNotNull())
    return named.groupBy("team", "player").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS],
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("match_id").alias("matches"),
    )
