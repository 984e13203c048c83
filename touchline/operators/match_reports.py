"""Reports over decoded matches: records, tables, odds, incidents and checks.

Every function takes the decoded matches (see ``decode_matches``) holding at
least the fields it names in its ``*_FIELDS`` constant, so callers decode only
those fields.  Team-level reports unpivot the two sides of a match in one
pass (an inline of a two-element array) instead of a union that would scan
the input twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.classes import total_match_goals
from touchline.functions.text import WS
from touchline.operators.matches import team_sides

def _scored() -> Column:
    """Both final scores are known."""
    return F.col("H_Score").isNotNull() & F.col("A_Score").isNotNull()


def _result(gf: Column, ga: Column) -> Column:
    return F.when(gf > ga, "W").when(gf == ga, "D").otherwise("L")


def _team_rows(matches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Two rows per scored match: team, opponent, goals_for, goals_against (+ kept columns)."""
    keep = keep or []

    def side(team: str, opp: str, gf: str, ga: str) -> Column:
        return F.struct(
            *[F.col(k) for k in keep],
            F.col(team).alias("team"),
            F.col(opp).alias("opponent"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
        )

    return matches.where(_scored()).select(
        F.inline(F.array(side("Home", "Away", "H_Score", "A_Score"), side("Away", "Home", "A_Score", "H_Score")))
    )


RECORD_FIELDS = ["Home", "Away", "H_Score", "A_Score"]


def team_results_record(matches: DataFrame) -> DataFrame:
    rows = _team_rows(matches).where(F.col("team").isNotNull())
    return rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("goals_for") > F.col("goals_against"), 1)).alias("wins"),
        F.count(F.when(F.col("goals_for") == F.col("goals_against"), 1)).alias("draws"),
        F.count(F.when(F.col("goals_for") < F.col("goals_against"), 1)).alias("losses"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )


STANDINGS_FIELDS = ["League", "Home", "Away", "H_Score", "A_Score"]


def league_standings(matches: DataFrame) -> DataFrame:
    """Points table per league; positions are unique within a league.

    The ranking window partitions by league over the already aggregated
    (league, team) rows, which number at most the teams of that league.
    """
    valid = matches.where(F.col("League").isNotNull() & F.col("Home").isNotNull() & F.col("Away").isNotNull())
    rows = _team_rows(valid, keep=["League"])
    table = rows.groupBy("League", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("goals_for") > F.col("goals_against"), 1)).alias("won"),
        F.count(F.when(F.col("goals_for") == F.col("goals_against"), 1)).alias("drawn"),
        F.count(F.when(F.col("goals_for") < F.col("goals_against"), 1)).alias("lost"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )
    table = table.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", (F.col("won") * 3 + F.col("drawn")).cast("long")
    )
    order = Window.partitionBy("League").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(), F.col("team").asc()
    )
    return table.withColumn("position", F.row_number().over(order).cast("int")).select(
        "League", "team", "position", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_diff", "points",
    )


H2H_FIELDS = ["Home", "Away", "H_Score", "A_Score"]


def head_to_head(matches: DataFrame) -> DataFrame:
    valid = matches.where(
        _scored() & F.col("Home").isNotNull() & F.col("Away").isNotNull() & (F.col("Home") != F.col("Away"))
    )
    home_is_a = F.col("Home") < F.col("Away")
    a_goals = F.when(home_is_a, F.col("H_Score")).otherwise(F.col("A_Score"))
    b_goals = F.when(home_is_a, F.col("A_Score")).otherwise(F.col("H_Score"))
    pairs = valid.select(
        F.least("Home", "Away").alias("team_a"),
        F.greatest("Home", "Away").alias("team_b"),
        a_goals.alias("ag"),
        b_goals.alias("bg"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count(F.when(F.col("ag") > F.col("bg"), 1)).alias("a_wins"),
        F.count(F.when(F.col("ag") < F.col("bg"), 1)).alias("b_wins"),
        F.count(F.when(F.col("ag") == F.col("bg"), 1)).alias("draws"),
        F.sum("ag").alias("a_goals"),
        F.sum("bg").alias("b_goals"),
    )


FORM_FIELDS = ["Home", "Away", "H_Score", "A_Score", "Date", "Time"]


def match_date(date_text: Column) -> Column:
    """A ``dd.mm.yyyy`` text as a date; anything else (or an invalid day) gives null."""
    shaped = date_text.rlike(r"^\d{2}\.\d{2}\.\d{4}\z")
    return F.when(shaped, F.try_to_date(date_text, "dd.MM.yyyy"))


def team_form_last5(matches: DataFrame, n: int = 5) -> DataFrame:
    """Newest-first form string of each team's last ``n`` results.

    Each team keeps only its best ``n`` results per slice before the final
    ranking (see ``top_n_per_group``), so a team with very many matches is
    not ranked in one task.
    """
    from touchline.operators.grouping import top_n_per_group

    dated = matches.withColumn("_date", match_date(F.col("Date"))).where(
        F.col("_date").isNotNull() & F.col("Home").isNotNull() & F.col("Away").isNotNull()
    )
    rows = _team_rows(dated, keep=["_date", "Time", "partition", "offset", "position"]).withColumn(
        "_res", _result(F.col("goals_for"), F.col("goals_against"))
    )
    order = [
        F.col("_date").desc(), F.col("Time").desc_nulls_last(), F.col("opponent").asc(),
        F.col("partition").desc(), F.col("offset").desc(), F.col("position").desc(),
    ]
    stats = rows.groupBy("team").agg(F.count(F.lit(1)).alias("matches"), F.max("_date").alias("last_date"))
    best = top_n_per_group(rows, ["team"], order, n, salt_of=["partition", "offset", "position"])
    form = best.groupBy("team").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "_res"))), lambda s: s.getField("_res")), ""
        ).alias("form")
    )
    return form.join(stats, "team").select("team", "form", "matches", "last_date")


SCORE_FIELDS = ["H_Score", "A_Score"]


def scoreline_distribution(matches: DataFrame) -> DataFrame:
    counts = matches.where(_scored()).groupBy("H_Score", "A_Score").agg(F.count(F.lit(1)).alias("matches"))
    total = F.sum("matches").over(Window.partitionBy())
    return counts.withColumn("share", F.col("matches") / total)


HALFTIME_FIELDS = ["League", "H_Score", "A_Score", "HT_H_Score", "HT_A_Score"]


def halftime_comebacks(matches: DataFrame) -> DataFrame:
    m = matches.where(_scored() & F.col("HT_H_Score").isNotNull() & F.col("HT_A_Score").isNotNull())
    lead = F.col("HT_H_Score") != F.col("HT_A_Score")
    home_led = F.col("HT_H_Score") > F.col("HT_A_Score")
    leader_won = F.when(home_led, F.col("H_Score") > F.col("A_Score")).otherwise(F.col("A_Score") > F.col("H_Score"))
    out = m.groupBy("League").agg(
        F.count(F.when(lead, 1)).alias("ht_leads"),
        F.count(F.when(lead & ~leader_won, 1)).alias("comebacks"),
    )
    return out.withColumn(
        "comeback_rate", F.when(F.col("ht_leads") > 0, F.col("comebacks") / F.col("ht_leads"))
    )


HOME_ADV_FIELDS = ["League", "H_Score", "A_Score"]


def home_advantage_by_league(matches: DataFrame) -> DataFrame:
    m = matches.where(_scored())
    n = F.count(F.lit(1))
    return m.groupBy("League").agg(
        n.alias("matches"),
        (F.count(F.when(F.col("H_Score") > F.col("A_Score"), 1)) / n).alias("home_win_rate"),
        (F.count(F.when(F.col("H_Score") == F.col("A_Score"), 1)) / n).alias("draw_rate"),
        (F.count(F.when(F.col("H_Score") < F.col("A_Score"), 1)) / n).alias("away_win_rate"),
        F.avg(F.col("H_Score") - F.col("A_Score")).alias("avg_goal_diff"),
    )


ROUND_FIELDS = ["League", "Round", "H_Score", "A_Score"]


def goals_by_round(matches: DataFrame) -> DataFrame:
    return matches.groupBy("League", "Round").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(total_match_goals(F.col("H_Score"), F.col("A_Score"))).alias("goals"),
    )


LEAGUE_TEAM_FIELDS = ["League", "Home", "Away", "H_Score", "A_Score", "H_Shots_on_Goal", "A_Shots_on_Goal",
                      "H_Fouls", "A_Fouls", "H_Corner_Kicks", "A_Corner_Kicks"]


def league_team_totals(matches: DataFrame) -> DataFrame:
    sides = team_sides(matches, keep=["League"])
    return sides.groupBy("League", "team").agg(
        F.count(F.lit(1)).alias("sides"),
        F.sum("goals").alias("total_goals"),
        F.sum("shots_on_goal").alias("total_shots_on_goal"),
        F.sum("fouls").alias("total_fouls"),
        F.sum("corners").alias("total_corners"),
    )


def attack_efficiency(matches: DataFrame) -> DataFrame:
    sides = team_sides(matches)
    counted = F.col("goals").isNotNull() & F.col("shots_on_goal").isNotNull()
    out = sides.groupBy("team").agg(
        F.count(F.when(counted, 1)).alias("sides"),
        F.sum(F.when(counted, F.col("goals"))).alias("goals"),
        F.sum(F.when(counted, F.col("shots_on_goal"))).alias("shots_on_goal"),
    )
    return out.withColumn(
        "conversion",
        F.when(F.col("shots_on_goal") != 0, F.col("goals") / F.col("shots_on_goal")),
    )


INCIDENT_FIELDS = ["Home", "Away", "INC"]


def _incidents(matches: DataFrame) -> DataFrame:
    """One row per non-null incident element: Home, Away and the incident fields."""
    return matches.select("Home", "Away", F.explode_outer("INC").alias("i")).where(F.col("i").isNotNull()).select(
        "Home", "Away", *[F.col("i").getField(n).alias(n) for n in ("minute", "type", "team", "player", "reason", "raw")]
    )


def goals_by_minute_bucket(matches: DataFrame) -> DataFrame:
    inc = _incidents(matches).where((F.col("type") == "Goal") & F.col("minute").rlike(r"^\d"))
    # a digit run too long for a long is past 90 all the same
    base = F.coalesce(F.regexp_extract("minute", r"^(\d+)", 1).try_cast("long"), F.lit(1 << 62))
    bucket = F.when(base <= 0, 1).when(base > 90, 76).otherwise(((base - 1) / 15).cast("long") * 15 + 1)
    return inc.select(bucket.cast("int").alias("bucket_start"), F.col("minute").contains("+").alias("_st")).groupBy(
        "bucket_start"
    ).agg(F.count(F.lit(1)).alias("goals"), F.count(F.when(F.col("_st"), 1)).alias("stoppage_goals"))


def _side_team() -> Column:
    return F.when(F.col("team") == "Home", F.col("Home")).when(F.col("team") == "Away", F.col("Away"))


def top_scorers(matches: DataFrame) -> DataFrame:
    inc = _incidents(matches).where((F.col("type") == "Goal") & F.col("team").isin("Home", "Away"))
    scored = inc.select(_side_team().alias("scorer_team"), "player").where(F.col("scorer_team").isNotNull())
    return scored.groupBy(F.col("scorer_team").alias("team"), "player").agg(F.count(F.lit(1)).alias("goals"))


def cards_per_team(matches: DataFrame) -> DataFrame:
    inc = _incidents(matches).where(F.col("type").isin("Yellow", "Red") & F.col("team").isin("Home", "Away"))
    booked = inc.select(_side_team().alias("booked"), "type").where(F.col("booked").isNotNull())
    return booked.groupBy(F.col("booked").alias("team")).agg(
        F.count(F.when(F.col("type") == "Yellow", 1)).alias("yellows"),
        F.count(F.when(F.col("type") == "Red", 1)).alias("reds"),
    )


def incident_type_counts(matches: DataFrame) -> DataFrame:
    inc = _incidents(matches)
    is_raw = F.col("raw").isNotNull()
    return inc.select(
        F.when(~is_raw, F.col("type")).alias("type"), F.when(~is_raw, F.col("team")).alias("team")
    ).groupBy("type", "team").agg(F.count(F.lit(1)).alias("incidents"))


#: A minute of play: digits, then stoppage time if there is any.
MINUTE = r"^([0-9]+)\+?([0-9]*)\z"


def minute_parse_errors(matches: DataFrame) -> DataFrame:
    """Incidents whose minute text is no number of minutes, per pattern of that text.

    In a pattern a run of digits is written 9 and a run of letters a.  A raw
    incident's minute text is what stands before its first white space.
    """
    errors = _incidents(matches).select(
        "raw", F.coalesce("raw", "minute").alias("text"),
        F.coalesce(F.regexp_replace("raw", r"(?Us)" + WS + r".*\z", ""), F.col("minute")).alias("minute"),
    ).where(F.col("minute").isNotNull() & ~F.col("minute").rlike(MINUTE))
    pattern = F.regexp_replace(F.regexp_replace("minute", "[0-9]+", "9"), r"\p{L}+", "a")
    return errors.groupBy(pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count("raw").alias("raw_incidents"), F.min("text").alias("example")
    )


TIMELINE_FIELDS = ["INC", "H_Score", "A_Score"]


def ordered_goals(incidents: str) -> Column:
    """The goals of a match's incidents in order of play: played, added, place, minute, side and player."""
    number = lambda text: text.try_cast("decimal(38,0)")
    placed = F.transform(incidents, lambda x, i: F.struct(
        number(F.regexp_extract(x["minute"], MINUTE, 1)).alias("played"),
        F.coalesce(number(F.regexp_extract(x["minute"], MINUTE, 2)), F.lit(0)).alias("added"),
        i.alias("place"), x["minute"].alias("minute"), x["team"].alias("side"), x["player"].alias("player"),
        ((x["type"] == "Goal") & x["team"].isin("Home", "Away") & x["minute"].rlike(MINUTE)).alias("is_goal"),
    ))
    return F.array_sort(F.filter(placed, lambda x: x["is_goal"]))


def score_timelines(matches: DataFrame) -> DataFrame:
    """One row per goal of every match, in order of play, with the score after it.

    ``complete`` tells whether the goals lead to the recorded final score.
    Goals are ordered inside each match's array, so no rows are shuffled.
    """
    goals = matches.select(
        "topic", "partition", "offset", "position", "H_Score", "A_Score",
        ordered_goals("INC").alias("goals"),
    )
    scored = lambda side, goals: F.size(F.filter(goals, lambda x: x["side"] == side)).cast("long")
    complete = (scored("Home", F.col("goals")) == F.col("H_Score")) & (scored("Away", F.col("goals")) == F.col("A_Score"))
    known = F.col("H_Score").isNotNull() & F.col("A_Score").isNotNull()
    listed = goals.withColumn("complete", F.when(known, complete)).select("*", F.posexplode_outer("goals").alias("n", "goal"))
    so_far = F.slice("goals", F.lit(1), F.col("n") + 1)
    return listed.where(F.col("n").isNotNull()).select(
        "topic", "partition", "offset", "position", (F.col("n") + 1).alias("goal_no"),
        "goal.minute", "goal.side", "goal.player",
        scored("Home", so_far).alias("home_goals"), scored("Away", so_far).alias("away_goals"), "complete",
    )


IN_PLAY_FIELDS = ["Home", "Away", "Date", "Time", "INC", "H_Score", "A_Score"]
#: Minutes of play that a match can be looked at, from 0.
LAST_MINUTE = 89


def in_play_outcomes(matches: DataFrame) -> DataFrame:
    """How matches ended that stood at a goal difference in a minute, for each minute and difference.

    Only current versions whose goals lead to the final score count.  A match
    adds a row where a goal difference begins or ends, not one for each minute;
    the minutes between are filled in once the rows are summed up.
    """
    goals = F.transform(ordered_goals("INC"), lambda g: F.struct(
        g["played"].alias("minute"), F.when(g["side"] == "Home", 1).otherwise(-1).alias("lead")
    ))
    listed = matches.withColumn("goals", F.coalesce(goals, F.array()))
    scored = lambda lead: F.size(F.filter("goals", lambda g: g["lead"] == lead))
    whole = current_versions(listed, ["H_Score", "A_Score", "goals"]).select("v.*").where(
        (scored(1) == F.col("H_Score")) & (scored(-1) == F.col("A_Score"))
    )
    lead_after = lambda n: F.aggregate(F.slice("goals", F.lit(1), n), F.lit(0), lambda total, g: total + g["lead"])
    change = lambda minute, lead, n: F.struct(minute.cast("decimal(38,0)").alias("minute"), lead.alias("goal_diff"), F.lit(n).alias("n"))
    changes = F.flatten(F.transform("goals", lambda g, i: F.array(
        change(g["minute"], lead_after(i), -1), change(g["minute"], lead_after(i + 1), 1)
    )))
    kick_off = F.array(change(F.lit(0), F.lit(0), 1))
    stood = whole.select("H_Score", "A_Score", F.inline(F.concat(kick_off, changes)))
    ended = {
        "matches": F.lit(True), "home_wins": F.col("H_Score") > F.col("A_Score"),
        "draws": F.col("H_Score") == F.col("A_Score"), "away_wins": F.col("H_Score") < F.col("A_Score"),
    }
    summed = stood.where(F.col("minute") <= LAST_MINUTE).groupBy(F.col("minute").cast("int").alias("since"), "goal_diff").agg(
        *(F.sum(F.when(so, F.col("n")).otherwise(0)).alias(name) for name, so in ended.items())
    )
    minutes = summed.withColumn("minute", F.explode(F.sequence("since", F.lit(LAST_MINUTE))))
    return minutes.groupBy("minute", "goal_diff").agg(*(F.sum(c).alias(c) for c in ended)).where("matches > 0")


ODDS_FIELDS = ["Home", "Away", "Date", "Time", "H_BET", "X_BET", "A_BET"]


def has_odds() -> Column:
    return (F.col("H_BET") > 0) & (F.col("X_BET") > 0) & (F.col("A_BET") > 0)


def odds_implied_probabilities(matches: DataFrame) -> DataFrame:
    valid = matches.where(has_odds())
    s = 1 / F.col("H_BET") + 1 / F.col("X_BET") + 1 / F.col("A_BET")
    return valid.select(
        F.col("Home").alias("home_team"), F.col("Away").alias("away_team"), "Date", "Time",
        ((1 / F.col("H_BET")) / s).alias("p_home"),
        ((1 / F.col("X_BET")) / s).alias("p_draw"),
        ((1 / F.col("A_BET")) / s).alias("p_away"),
        (s - 1).alias("overround"),
    )


FAVOURITE_FIELDS = ["League", "WIN", "H_BET", "X_BET", "A_BET"]


def favourite(h: Column, x: Column, a: Column) -> Column:
    """'1', 'X' or '2': the outcome with the lowest odds, ties preferring '1' then 'X'."""
    return F.when((h <= x) & (h <= a), "1").when(x <= a, "X").otherwise("2")


def favourite_win_rate(matches: DataFrame) -> DataFrame:
    valid = matches.where(
        F.col("H_BET").isNotNull() & F.col("X_BET").isNotNull() & F.col("A_BET").isNotNull()
        & F.col("WIN").isin("1", "X", "2")
    )
    fav = favourite(F.col("H_BET"), F.col("X_BET"), F.col("A_BET"))
    out = valid.groupBy("League").agg(
        F.count(F.lit(1)).alias("matches"), F.count(F.when(F.col("WIN") == fav, 1)).alias("favourite_wins")
    )
    return out.withColumn("rate", F.col("favourite_wins") / F.col("matches"))


POSSESSION_FIELDS = ["WIN", "H_Ball_Possession"]


def possession_vs_result(matches: DataFrame) -> DataFrame:
    valid = matches.where(F.col("WIN").isin("1", "X", "2") & F.col("H_Ball_Possession").rlike(r"^[0-9]+%\z"))
    pct = F.regexp_extract("H_Ball_Possession", r"^([0-9]+)%", 1).cast("double")
    return valid.groupBy("WIN").agg(F.count(F.lit(1)).alias("matches"), F.avg(pct).alias("avg_home_possession"))


CONSISTENCY_FIELDS = ["H_Score", "A_Score", "WIN", "OVER_2.5", "OVER_3.5"]


def match_consistency_checks(matches: DataFrame) -> DataFrame:
    """Per rule: matches checked, failed and unknown (a score or the field null)."""
    total = F.col("H_Score") + F.col("A_Score")
    expected_win = F.when(F.col("H_Score") > F.col("A_Score"), "1").when(
        F.col("H_Score") == F.col("A_Score"), "X"
    ).otherwise("2")
    rules = [
        ("WIN", F.col("WIN"), expected_win),
        ("OVER_2.5", F.col("`OVER_2.5`"), total > 2.5),
        ("OVER_3.5", F.col("`OVER_3.5`"), total > 3.5),
    ]
    aggs = []
    for name, field, expect in rules:
        known = _scored() & field.isNotNull()
        key = name.replace(".", "_")
        aggs += [
            F.count(F.when(known, 1)).alias(f"c_{key}"),
            F.count(F.when(known & (field != expect), 1)).alias(f"f_{key}"),
            F.count(F.when(~known, 1)).alias(f"u_{key}"),
        ]
    row = matches.agg(*aggs)
    stack = F.array(*[
        F.struct(
            F.lit(name).alias("rule"),
            F.col(f"c_{name.replace('.', '_')}").alias("checked"),
            F.col(f"f_{name.replace('.', '_')}").alias("failed"),
            F.col(f"u_{name.replace('.', '_')}").alias("unknown"),
        )
        for name, _, _ in rules
    ])
    return row.select(F.inline(stack))


DUPLICATE_FIELDS = ["Home", "Away", "Date", "Time", "H_Score", "A_Score"]
KEY = ["Home", "Away", "Date", "Time"]


def match_duplicates(matches: DataFrame) -> DataFrame:
    scores = F.when(_scored(), F.struct("H_Score", "A_Score"))
    out = matches.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition", "offset").alias("messages"),
        F.count_distinct(scores).alias("distinct_scores"),
    )
    return out.where(F.col("copies") > 1)


UPSERT_FIELDS = ["Home", "Away", "Date", "Time", "League", "Round", "H_Score", "A_Score", "WIN"]


def current_versions(matches: DataFrame, fields: list[str]) -> DataFrame:
    """One row per match key: ``v``, the version with the greatest (timestamp, partition, offset, position).

    A max over a struct whose leading fields are the ordering takes partial
    maxima before the shuffle, so a hot key costs no more than a cold one.
    """
    keyed = matches.where(F.col("Home").isNotNull() & F.col("Away").isNotNull()
                          & F.col("Date").isNotNull() & F.col("Time").isNotNull())
    version = F.struct("timestamp", "partition", "offset", "position", *fields)
    return keyed.groupBy(*KEY).agg(F.max(version).alias("v"))


def latest_versions(matches: DataFrame) -> DataFrame:
    """The current version of each match with its place in the topic, as the serving table keeps it."""
    return current_versions(matches, ["League", "Round", "H_Score", "A_Score", "WIN"]).select(
        *KEY,
        F.col("v.League").alias("League"),
        F.col("v.Round").alias("Round"),
        F.col("v.H_Score").alias("H_Score"),
        F.col("v.A_Score").alias("A_Score"),
        F.col("v.WIN").alias("WIN"),
        total_match_goals(F.col("v.H_Score"), F.col("v.A_Score")).alias("total_match_goals"),
        F.col("v.partition").alias("source_partition"),
        F.col("v.offset").alias("source_offset"),
        F.col("v.timestamp").alias("source_timestamp"),
        F.col("v.position").alias("source_position"),
    )


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new latest versions into a serving table keyed by match.

    New keys are inserted, a kept version is replaced only by a later one
    (same ordering as ``latest_versions``) and no key is ever removed, so
    merging the same messages again changes nothing.
    """
    if current is None:
        return incoming
    order = F.struct("source_timestamp", "source_partition", "source_offset", "source_position")
    both = current.unionByName(incoming)
    w = Window.partitionBy(*KEY).orderBy(order.desc())
    return both.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


QUANTILE_FIELDS = ["League", "H_Score", "A_Score"]


def goal_quantiles_by_league(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of total goals per league (mergeable sketches)."""
    g = total_match_goals(F.col("H_Score"), F.col("A_Score"))
    q = F.percentile_approx(g, [0.5, 0.9], accuracy)
    return matches.groupBy("League").agg(F.count(F.lit(1)).alias("matches"), q.alias("_q")).select(
        "League", "matches", F.col("_q")[0].alias("median_goals"), F.col("_q")[1].alias("p90_goals")
    )
