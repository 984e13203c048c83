"""The form that both teams bring into a match: what they did in their latest earlier matches.

A club's matches are first summed up by kick-off, of which a span of time has
only so many, however often the club plays.  Running sums and the latest five
matches are then carried from kick-off to kick-off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.grouping import top_n_per_group
from touchline.operators.match_reports import match_date

LATEST = 5


def _kick_off() -> Column:
    """Minutes since 1970 of a valid Date and Time; null for others."""
    hour, minute = F.substring("Time", 1, 2).try_cast("int"), F.substring("Time", 4, 2).try_cast("int")
    day = F.unix_date(match_date(F.col("Date"))).cast("long")
    return F.when(F.col("Time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"), day * 1440 + hour * 60 + minute)


def _sides(matches: DataFrame) -> DataFrame:
    """Both sides of every match: club, kick_off, whether the side counts as played, and what it brought the club."""
    known = F.col("H_Score").isNotNull() & F.col("A_Score").isNotNull()

    def side(club: str, own: str, other: str, counts: Column) -> Column:
        points = F.when(F.col(own) > F.col(other), 3).when(F.col(own) == F.col(other), 1).otherwise(0)
        return F.struct(
            F.col(club).alias("club"), "kick_off", "Home", "Away", counts.alias("played"),
            points.cast("long").alias("points"), F.col(own).alias("goals_for"), F.col(other).alias("goals_against"),
        )

    # A club that meets itself has played once, as home.
    home, away = side("home_club", "H_Score", "A_Score", known), side("away_club", "A_Score", "H_Score", known & (F.col("Home") != F.col("Away")))
    return matches.select(F.inline(F.array(home, away)))


def _club_form(sides: DataFrame) -> DataFrame:
    """For every club and kick-off: matches played before, and points, goals and the last kick-off of the latest ones."""
    at = ["club", "kick_off"]
    order = [F.desc("Home"), F.desc("Away")]
    best = top_n_per_group(sides.where("played"), at, order, LATEST, salt_of=["Home", "Away"])
    match = F.struct("kick_off", "Home", "Away", "points", "goals_for", "goals_against")
    latest = best.groupBy(*at).agg(F.collect_list(match).alias("latest"))
    moments = sides.groupBy(*at).agg(F.count_if("played").alias("n")).join(latest, at, "left")

    so_far = Window.partitionBy("club").orderBy("kick_off").rowsBetween(Window.unboundedPreceding, -1)
    # Each moment with matches has a number of its own; the five before it hold the latest five matches.
    number = F.coalesce(F.count_if(F.col("n") > 0).over(so_far), F.lit(0)) + 1
    before = Window.partitionBy("club").orderBy("number").rangeBetween(-LATEST, -1)
    recent = F.slice(F.sort_array(F.flatten(F.collect_list("latest").over(before)), asc=False), 1, LATEST)
    carried = (
        moments.withColumn("played", F.coalesce(F.sum("n").over(so_far), F.lit(0))).withColumn("number", number).withColumn("recent", recent)
    )

    def total(name: str, zero: Column) -> Column:
        added = F.aggregate(F.col(f"recent.{name}"), zero, lambda a, x: a + x)
        return F.when(F.col("played") > 0, added).alias(name)

    return carried.select(
        *at, "played", total("points", F.lit(0).cast("long")), total("goals_for", F.lit(0.0)), total("goals_against", F.lit(0.0)),
        F.get("recent.kick_off", 0).alias("last_kick_off"),
    )


def pre_match_form(matches: DataFrame) -> DataFrame:
    """Each match of ``matches`` (one row per Home, Away, Date and Time) with both clubs' form before it.

    A club is a team of one league.  Only matches with a valid Date and Time
    take part, and only those with both scores count as played.
    """
    club = lambda team: F.to_json(F.array("League", team))
    timed = matches.withColumn("kick_off", _kick_off()).where("kick_off is not null")
    timed = timed.withColumn("home_club", club("Home")).withColumn("away_club", club("Away"))
    form = _club_form(_sides(timed))
    found = timed
    for side in ("home", "away"):
        own = form.select(
            F.col("club").alias(f"{side}_club"), "kick_off",
            *(F.col(c).alias(f"{side}_{c}") for c in ("played", "points", "goals_for", "goals_against", "last_kick_off")),
        )
        found = found.join(own, [f"{side}_club", "kick_off"])
    day = lambda minutes: F.floor(F.col(minutes) / 1440)
    rest = {side: (day("kick_off") - day(f"{side}_last_kick_off")).cast("int").alias(f"{side}_rest_days") for side in ("home", "away")}
    columns = [[f"{side}_{c}" for c in ("played", "points", "goals_for", "goals_against")] + [rest[side]] for side in ("home", "away")]
    return found.select("Home", "Away", "Date", "Time", "League", *columns[0], *columns[1])
