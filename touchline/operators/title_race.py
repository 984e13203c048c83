"""Chances of winning the league, found by playing all its matches many times over by the bookmaker's odds.

Every match gives its two teams their points in each imagined season.  A task
adds these up for the teams it meets, so what is shuffled grows with the
number of teams and not of matches.  Seasons are dealt in slices: to find who
is first, all teams of a league meet slice by slice, as sums and maxima that
are formed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.match_reports import KEY, current_versions, has_odds
from touchline.session import write_and_reload

TITLE_FIELDS = ["League", "Home", "Away", "Date", "Time", "H_Score", "A_Score", "H_BET", "X_BET", "A_BET"]
#: Imagined seasons: a chance is off by 0.008 at most in two cases of three.
SEASONS = 1 << 12
#: Seasons that a row holds together.
SLICE = 64
#: Teams that a task sums up before it passes them on.
HELD_TEAMS = 1_024


def _imagined_points(played: DataFrame) -> DataFrame:
    """League, team, slice and points: a team's points in each season of the slice.

    A match's results follow from its key, so a task that runs again after
    the loss of an executor finds the same.
    """

    def rows(points: dict[tuple[str, str], np.ndarray]) -> pa.RecordBatch:
        slices = SEASONS // SLICE
        of_team = np.repeat(np.arange(len(points)), slices)
        leagues, teams = (pa.array(names, pa.string()).take(pa.array(of_team)) for names in zip(*points))
        ends = pa.array(np.arange(0, len(points) * SEASONS + 1, SLICE, dtype=np.int32))
        values = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(list(points.values()))))
        number = pa.array(np.tile(np.arange(slices, dtype=np.int32), len(points)))
        return pa.RecordBatch.from_arrays([leagues, teams, number, values], ["League", "team", "slice", "points"])

    def play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            for league, home, away, home_win, draw, seed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                chance = np.random.default_rng(seed).random(SEASONS, np.float32)
                won, not_lost = chance < home_win, chance < home_win + draw
                drawn = not_lost & ~won
                for team, wins in ((home, won), (away, ~not_lost)):
                    total = points.setdefault((league, team), np.zeros(SEASONS, np.int32))
                    total += 3 * wins.astype(np.int32) + drawn
                if len(points) >= HELD_TEAMS:
                    yield rows(points)
                    points = {}
        if points:
            yield rows(points)

    seed = F.xxhash64(*KEY).bitwiseAND(F.lit((1 << 63) - 1))
    return played.select("League", "Home", "Away", "home_win", "draw", seed.alias("seed")).mapInArrow(
        play, "League string, team string, slice int, points array<int>"
    )


def _each_season(combine, of: str) -> Column:
    """An aggregate of the values that arrays have for the same season, as an array."""
    return F.array(*(combine(F.get(of, F.lit(i))).cast("int") for i in range(SLICE)))


def title_chances(matches: DataFrame) -> DataFrame:
    """League, team, played, points, expected_points and title_chance of every team.

    Current versions of matches with both scores and all odds count.  Teams
    level at the top share the title equally.
    """
    fair = 1 / F.col("H_BET") + 1 / F.col("X_BET") + 1 / F.col("A_BET")
    current = current_versions(matches, ["League", "H_Score", "A_Score", "H_BET", "X_BET", "A_BET"]).select(*KEY, "v.*")
    played, _ = write_and_reload(
        current.where(
            has_odds() & F.col("League").isNotNull() & (F.col("Home") != F.col("Away"))
            & F.col("H_Score").isNotNull() & F.col("A_Score").isNotNull()
        ).select(
            "League", *KEY, "H_Score", "A_Score",
            *((1 / F.col(odds) / fair).alias(name) for odds, name in (("H_BET", "home_win"), ("X_BET", "draw"), ("A_BET", "away_win"))),
        ),
        "matches-with-odds",
    )

    def side(team: str, own: str, other: str, win: str) -> Column:
        points = F.when(F.col(own) > F.col(other), 3).when(F.col(own) == F.col(other), 1).otherwise(0)
        return F.struct("League", F.col(team).alias("team"), points.alias("points"), (3 * F.col(win) + F.col("draw")).alias("expected"))

    sides = F.array(side("Home", "H_Score", "A_Score", "home_win"), side("Away", "A_Score", "H_Score", "away_win"))
    record = played.select(F.inline(sides)).groupBy("League", "team").agg(
        F.count(F.lit(1)).alias("played"), F.sum("points").alias("points"), F.sum("expected").alias("expected_points")
    )

    seasons, _ = write_and_reload(
        _imagined_points(played).groupBy("League", "team", "slice").agg(_each_season(F.sum, "points").alias("points")), "imagined-seasons"
    )
    most = seasons.groupBy("League", "slice").agg(_each_season(F.max, "points").alias("most"))
    first = F.filter(F.sequence(F.lit(0), F.lit(SLICE - 1)), lambda i: F.get("points", i) == F.get("most", i))
    champions = seasons.join(most, ["League", "slice"]).select("League", "team", "slice", F.explode(first).alias("season"))
    level = F.count(F.lit(1)).over(Window.partitionBy("League", "slice", "season"))
    titles = champions.withColumn("share", 1 / level).groupBy("League", "team").agg((F.sum("share") / SEASONS).alias("title_chance"))
    return record.join(titles, ["League", "team"], "left").withColumn("title_chance", F.coalesce("title_chance", F.lit(0.0)))
