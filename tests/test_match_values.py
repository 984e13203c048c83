"""Match, incident and player reports compared with results worked out by hand on a few made-up matches."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from touchline.operators import match_reports as R
from touchline.operators import matches as MT
from touchline.operators import messages as M
from touchline.operators import players as P
from touchline.schemas import MESSAGE


def goal(minute, side, player):
    return {"minute": minute, "team": side, "type": "Goal", "player": player}


AYR_BEX = {
    "League": "L1", "Home": "Ayr", "Away": "Bex", "Date": "01.08.2026", "Time": "15:00", "Round": "R1", "WIN": "1",
    "H_Score": 2.0, "A_Score": 1.0, "HT_H_Score": 0.0, "HT_A_Score": 1.0, "OVER_2.5": True, "OVER_3.5": False,
    "H_BET": 2.0, "X_BET": 4.0, "A_BET": 4.0, "H_Shots_on_Goal": 4.0, "A_Shots_on_Goal": 2.0, "H_Fouls": 3.0,
    "H_Corner_Kicks": 5.0, "A_Corner_Kicks": 1.0, "H_Ball_Possession": "54%",
    "INC": [
        goal("88", "Home", "Al"), goal("45+2", "Home", "Al"), goal("10", "Away", "Bo"),
        {"minute": "30", "team": "Home", "type": "Yellow", "player": "Cy"}, {"raw": "Half time"},
    ],
}
BEX_AYR = {
    "League": "L1", "Home": "Bex", "Away": "Ayr", "Date": "08.08.2026", "Time": "18:00", "Round": "R2", "WIN": "X",
    "H_Score": 0.0, "A_Score": 0.0, "HT_H_Score": 0.0, "HT_A_Score": 0.0, "OVER_2.5": False,
    "H_BET": 3.0, "X_BET": 3.0, "A_BET": 2.0, "H_Shots_on_Goal": 0.0, "A_Shots_on_Goal": 1.0, "H_Fouls": 1.0, "A_Fouls": 1.0,
    "H_Corner_Kicks": 2.0, "A_Corner_Kicks": 2.0, "H_Ball_Possession": "46%", "INC": [],
}
# Its result label is wrong on purpose.
COD_AYR = {
    "League": "L2", "Home": "Cod", "Away": "Ayr", "Date": "09.08.2026", "Time": "15:00", "Round": "R1", "WIN": "2",
    "H_Score": 3.0, "A_Score": 1.0, "HT_H_Score": 1.0, "HT_A_Score": 0.0, "OVER_2.5": True, "OVER_3.5": True,
    "H_Shots_on_Goal": 6.0, "A_Shots_on_Goal": 3.0, "H_Ball_Possession": "half",
    "INC": [{"raw": "51' Goal_Away-Di(Header)"}, {"raw": "45+2 Sub"}, {"raw": "Drinks break"}],
}
BEX_COD = {"League": "L2", "Home": "Bex", "Away": "Cod", "Date": "10.08.2026", "Time": "15:00", "Round": "R1"}


def messages(spark, values):
    at = datetime(2026, 8, 1)
    return spark.createDataFrame(
        [(None, None if v is None else bytearray(v.encode()), "t", 0, i, at, 0) for i, v in enumerate(values)], MESSAGE
    )


@pytest.fixture(scope="module")
def matches(spark):
    values = [json.dumps([AYR_BEX, BEX_AYR]), json.dumps(COD_AYR), "[]", None, "{bad", json.dumps([BEX_COD])]
    return MT.decode_matches(messages(spark, values)).cache()


REPORTS = {
    MT.match_summary: {
        ("Ayr", "Bex", "L1", "01.08.2026", "15:00", "R1", 2.0, 1.0, "1", 3.0),
        ("Bex", "Ayr", "L1", "08.08.2026", "18:00", "R2", 0.0, 0.0, "X", 0.0),
        ("Cod", "Ayr", "L2", "09.08.2026", "15:00", "R1", 3.0, 1.0, "2", 4.0),
        ("Bex", "Cod", "L2", "10.08.2026", "15:00", "R1", None, None, None, 0.0),
    },
    MT.team_summary: {
        ("Ayr", 3.0, 8.0, 4.0, 7.0, "average team"), ("Bex", 1.0, 2.0, 1.0, 3.0, "average team"),
        ("Cod", 3.0, 6.0, None, None, "average team"),
    },
    MT.incident_summary: {
        ("Ayr", "Bex", "01.08.2026", "15:00", 1, "low importance"), ("Cod", "Ayr", "09.08.2026", "15:00", 3, "medium importance"),
    },
    R.league_standings: {
        ("L1", "Ayr", 1, 2, 1, 1, 0, 2.0, 1.0, 1.0, 4), ("L1", "Bex", 2, 2, 0, 1, 1, 1.0, 2.0, -1.0, 1),
        ("L2", "Cod", 1, 1, 1, 0, 0, 3.0, 1.0, 2.0, 3), ("L2", "Ayr", 2, 1, 0, 0, 1, 1.0, 3.0, -2.0, 0),
    },
    R.head_to_head: {("Ayr", "Bex", 2, 1, 0, 1, 2.0, 1.0), ("Ayr", "Cod", 1, 0, 1, 0, 1.0, 3.0)},
    R.team_form_last5: {("Ayr", "LDW", 3, date(2026, 8, 9)), ("Bex", "DL", 2, date(2026, 8, 8)), ("Cod", "W", 1, date(2026, 8, 9))},
    R.scoreline_distribution: {(2.0, 1.0, 1, 1 / 3), (0.0, 0.0, 1, 1 / 3), (3.0, 1.0, 1, 1 / 3)},
    R.halftime_comebacks: {("L1", 1, 1, 1.0), ("L2", 1, 0, 0.0)},
    R.home_advantage_by_league: {("L1", 2, 0.5, 0.5, 0.0, 0.5), ("L2", 1, 1.0, 0.0, 0.0, 2.0)},
    R.goals_by_round: {("L1", "R1", 1, 3.0), ("L1", "R2", 1, 0.0), ("L2", "R1", 2, 4.0)},
    R.league_team_totals: {
        ("L1", "Ayr", 2, 2.0, 5.0, 4.0, 7.0), ("L1", "Bex", 2, 1.0, 2.0, 1.0, 3.0), ("L2", "Cod", 2, 3.0, 6.0, None, None),
        ("L2", "Ayr", 1, 1.0, 3.0, None, None), ("L2", "Bex", 1, None, None, None, None),
    },
    R.attack_efficiency: {("Ayr", 3, 3.0, 8.0, 0.375), ("Bex", 2, 1.0, 2.0, 0.5), ("Cod", 1, 3.0, 6.0, 0.5)},
    R.goals_by_minute_bucket: {(1, 1, 0), (31, 1, 1), (76, 1, 0)},
    R.top_scorers: {("Bex", "Bo", 1), ("Ayr", "Al", 2)},
    R.cards_per_team: {("Ayr", 1, 0)},
    R.incident_type_counts: {("Goal", "Away", 1), ("Goal", "Home", 2), ("Yellow", "Home", 1), (None, None, 4)},
    R.minute_parse_errors: {("a", 2, 2, "Drinks break"), ("9'", 1, 1, "51' Goal_Away-Di(Header)")},
    R.score_timelines: {
        ("t", 0, 0, 1, 1, "10", "Away", "Bo", 0, 1, True), ("t", 0, 0, 1, 2, "45+2", "Home", "Al", 1, 1, True),
        ("t", 0, 0, 1, 3, "88", "Home", "Al", 2, 1, True),
    },
    R.odds_implied_probabilities: {
        ("Ayr", "Bex", "01.08.2026", "15:00", 0.5, 0.25, 0.25, 0.0), ("Bex", "Ayr", "08.08.2026", "18:00", 2 / 7, 2 / 7, 3 / 7, 1 / 6),
    },
    R.favourite_win_rate: {("L1", 2, 1, 0.5)},
    R.possession_vs_result: {("1", 1, 54.0), ("X", 1, 46.0)},
    R.match_consistency_checks: {("WIN", 3, 1, 1), ("OVER_2.5", 3, 0, 1), ("OVER_3.5", 2, 0, 2)},
}


def values(frame):
    """The rows in a fixed order, their numbers rounded."""
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in (frame.collect() if hasattr(frame, "collect") else frame)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_match_report(matches, report):
    assert values(report(matches)) == values(REPORTS[report])


def test_match_duplicates_count_messages_and_scores(matches):
    again = matches.where("Home = 'Ayr'").withColumn("offset", F.col("offset") + 100)
    other = again.withColumn("H_Score", F.lit(5.0))
    found = R.match_duplicates(matches.unionByName(again).unionByName(other))
    assert values(found) == [("Ayr", "Bex", "01.08.2026", "15:00", 3, 2, 2)]


@pytest.fixture(scope="module")
def events(spark):
    made = [
        dict(match_id=1, team="Ayr", player="Al", home_away="home", goals=2, assists=1, yellow_cards=1),
        dict(match_id=1, team="Ayr", player="Al", home_away="home", goals=1, red_cards=1),
        dict(match_id=1, team="Bex", player="Bo", home_away="away", goals=3, assists=0),
        dict(match_id=2, team="Ayr", player="Al", home_away="home", goals=1),
        dict(match_id=2, team="Ayr", player="Cy", home_away="home", assists=2),
    ]
    return P.decode_events(messages(spark, [*map(json.dumps, made), "{bad"])).cache()


def test_player_reports(events):
    totals = P.player_totals(events)
    nobody = (None,) * 4
    assert values(totals) == values([
        ("Al", "Ayr", "home", 1, 3, 1, 1, 1, 2), ("Bo", "Bex", "away", 1, 3, 0, None, None, 1),
        ("Al", "Ayr", "home", 2, 1, None, None, None, 1), ("Cy", "Ayr", "home", 2, None, 2, None, None, 1), (*nobody, *nobody, 1),
    ])
    assert [(r["rank"], r.player, r.match_id) for r in P.leaderboard(totals, 3).collect()] == [(1, "Al", 1), (2, "Bo", 1), (3, "Al", 2)]
    assert [tuple(r)[:5] for r in P.team_side_top(P.team_side_rollup(totals), 2).collect()] == [(1, "Ayr", "home", 4, 3), (2, "Bex", "away", 3, 0)]
    assert [tuple(r)[:4] for r in P.match_goals_top(P.match_rollup(totals), 2).collect()] == [(1, 1, 6, 1), (2, 2, 1, 2)]
    shares = {(r.team, r.player): r.share for r in P.goal_share(events).collect()}
    assert shares == {("Ayr", "Al"): 1.0, ("Ayr", "Cy"): None, ("Bex", "Bo"): 1.0, (None, None): None}
    assert values(P.discipline(events)) == values([(1, 3, 2, 1, 1), (2, 2, 2, 0, 0), (None, 1, 0, 0, 0)])
    assert values(P.career_totals(events)) == values([
        ("Ayr", "Al", 4, 1, 1, 1, 3, 2), ("Ayr", "Cy", 0, 2, 0, 0, 1, 1), ("Bex", "Bo", 3, 0, 0, 0, 1, 1),
    ])


def test_quarantined_messages(spark):
    made = [None, " \n", "{bad", "[]", "7", '[{"Home": "Ayr"}]', '{"Home": "Ayr"}', "[null]"]
    reasons = lambda f: {r.offset: r.reason for r in f(messages(spark, made)).collect()}
    broken = {0: "null value", 1: "empty", 2: "invalid json"}
    assert reasons(M.match_quarantine) == broken | {3: "empty array", 4: "not a match"}
    assert reasons(M.player_quarantine) == broken | dict.fromkeys((3, 4, 5, 7), "not an object")


def test_copies_of_a_message_are_listed(spark):
    sent = messages(spark, ["a", "b", "a", None, "a"])
    assert [tuple(r) for r in M.redelivered(sent).collect()] == [(None, "a", 3, 0, 4)]
