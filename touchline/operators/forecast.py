"""Expected goals of a match from how often its teams score and concede.

A team's attack and defence multiply the usual goals of its league, with an
average of their own for home and away sides.  Each attack is fitted to the
goals scored against the opponents' defences and each defence to the attacks
it met, in turns (iterative scaling).  Matches are first summed up by pair of
teams, so a turn reads each pair once, however often the teams have met.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.match_reports import match_date
from touchline.session import write_and_reload

log = logging.getLogger(__name__)

#: Turns of the fit; later ones hardly move the strengths.
TURNS = 3
#: Goals, as expected, that every team is taken to have scored and conceded before: few matches say little.
PRIOR = 10.0
FITS = {"all": "", "training": "test_"}


def _usable(matches: DataFrame) -> DataFrame:
    """Matches of two teams of a league with both scores, and whether they are held out: the latest days, up to a fifth."""
    known = reduce(lambda a, b: a & b, [(F.col(c) >= 0) & (F.col(c) < float("inf")) for c in ("H_Score", "A_Score")])
    rows = matches.select("League", "Home", "Away", "H_Score", "A_Score", match_date(F.col("Date")).alias("day")).where(
        known & F.col("League").isNotNull() & (F.col("Home") != F.col("Away")) & F.col("day").isNotNull()
    )
    rows, _ = write_and_reload(rows, "scored-matches")
    # One row a day, so the window holds a calendar and no matches.
    days = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    late = days.select("day", F.sum("n").over(Window.orderBy(F.desc("day"))).alias("since"), F.sum("n").over(Window.partitionBy()).alias("total"))
    first = late.where(F.col("since") * 5 <= F.col("total")).agg(F.min("day")).first()[0]
    return rows.withColumn("held_out", F.coalesce(F.col("day") >= F.lit(first).cast("date"), F.lit(False)))


def _strengths(sides: DataFrame) -> DataFrame:
    """fit, League, team, attack and defence; 1 is usual, more means more goals."""
    group = ["fit", "League"]

    def fitted(team: str, other: str, name: str, met: DataFrame | None) -> DataFrame:
        rows = sides.withColumn("met", F.lit(1.0)) if met is None else sides.join(met.toDF(*group, other, "met"), [*group, other])
        rate = (F.sum("goals") + PRIOR) / (F.sum(F.col("usual") * F.col("met")) + PRIOR)
        return rows.groupBy(*group, F.col(team).alias("team")).agg(rate.alias(name))

    defence = None
    for _ in range(TURNS):
        attack = fitted("scorer", "opponent", "attack", defence)
        defence = fitted("opponent", "scorer", "defence", attack)
    return attack.join(defence, [*group, "team"])


def goals_forecast(matches: DataFrame) -> tuple[DataFrame, dict[str, float | None]]:
    """Goals expected when two teams that have met meet next, and how far such forecasts are off.

    ``matches`` has one row per match.  Each League and ordered pair of teams
    gets home_goals and away_goals, learned from all matches, and
    test_home_goals and test_away_goals, learned without the latest days.
    The second result has the mean squared errors on those days of the
    forecasts and of the league averages (None when no day is held out).
    A league without earlier matches takes the averages of all leagues.
    """
    played = _usable(matches)
    fits = F.explode(F.when(F.col("held_out"), F.array(F.lit("all"))).otherwise(F.array(*map(F.lit, FITS))))
    pairs, _ = write_and_reload(
        played.withColumn("fit", fits).groupBy("fit", "League", "Home", "Away")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("H_Score").alias("home_goals"), F.sum("A_Score").alias("away_goals")),
        "pairs-of-teams",
    )
    mean = [(F.sum(f"{place}_goals") / F.sum("n")).alias(f"{place}_mean") for place in ("home", "away")]
    averages = pairs.groupBy("fit", "League").agg(*mean)
    overall = pairs.where("fit = 'training'").agg(*mean).first()
    side = lambda scorer, opponent, place: F.struct(
        F.col(scorer).alias("scorer"), F.col(opponent).alias("opponent"), F.col(f"{place}_goals").alias("goals"),
        (F.col("n") * F.col(f"{place}_mean")).alias("usual"),
    )
    sides = pairs.join(averages, ["fit", "League"]).select("fit", "League", F.inline(F.array(side("Home", "Away", "home"), side("Away", "Home", "away"))))
    strengths, _ = write_and_reload(_strengths(sides), "team-strengths")

    def by_fit(table: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
        """One row per key, with each value once for every fit."""
        return table.groupBy(*keys).agg(*(F.max(F.when(F.col("fit") == fit, F.col(v))).alias(f"{p}{v}") for fit, p in FITS.items() for v in values))

    teams, usual = by_fit(strengths, ["League", "team"], ["attack", "defence"]), by_fit(averages, ["League"], ["home_mean", "away_mean"])
    usual = usual.withColumns({f"test_{c}": F.coalesce(f"test_{c}", F.lit(overall[c]).cast("double")) for c in ("home_mean", "away_mean")})
    met = pairs.select("League", F.inline(F.array(*(F.struct(F.col(a).alias("home"), F.col(b).alias("away")) for a, b in (("Home", "Away"), ("Away", "Home"))))))
    rows = met.distinct().join(usual, "League")
    for place in ("home", "away"):
        strength = [F.coalesce(c, F.lit(1.0)).alias(f"{place}_{c}") for c in teams.columns[2:]]
        rows = rows.join(teams.select("League", F.col("team").alias(place), *strength), ["League", place])
    expected = [
        (F.col(f"{p}{own}_mean") * F.col(f"{own}_{p}attack") * F.col(f"{other}_{p}defence")).alias(f"{p}{own}_goals")
        for p in FITS.values() for own, other in (("home", "away"), ("away", "home"))
    ]
    forecasts, _ = write_and_reload(rows.select("League", "home", "away", *expected, "test_home_mean", "test_away_mean"), "goals-forecast")

    def off(kind: str) -> Column:
        return F.avg((F.pow(F.col("H_Score") - F.col(f"test_home_{kind}"), 2) + F.pow(F.col("A_Score") - F.col(f"test_away_{kind}"), 2)) / 2)

    tested = played.where("held_out").join(forecasts, ["League", "home", "away"])
    errors = tested.agg(off("goals").alias("forecast"), off("mean").alias("average")).first().asDict()
    log.info("Mean squared error on the latest matches: %s", errors)
    return forecasts.drop("test_home_mean", "test_away_mean"), errors
