"""Reports checked against a brute-force pandas computation over the same decoded rows."""

from __future__ import annotations

import pandas as pd

from touchline.operators import match_reports as R
from touchline.operators import players as P
from touchline.operators.matches import decode_matches
from touchline.sources.tables import read_table


def _matches(spark, folder, fields):
    return decode_matches(read_table(spark, folder, "match_messages"), fields)


def _records_by_hand(pdf: pd.DataFrame) -> dict:
    out: dict = {}
    for r in pdf.itertuples():
        if pd.isna(r.H_Score) or pd.isna(r.A_Score):
            continue
        for team, gf, ga in [(r.Home, r.H_Score, r.A_Score), (r.Away, r.A_Score, r.H_Score)]:
            if team is None:
                continue
            p, w, d, l, f, a = out.get(team, (0, 0, 0, 0, 0.0, 0.0))
            out[team] = (p + 1, w + (gf > ga), d + (gf == ga), l + (gf < ga), f + gf, a + ga)
    return out


def test_team_results_record(spark, folder):
    m = _matches(spark, folder, R.RECORD_FIELDS)
    got = {
        r.team: (r.played, r.wins, r.draws, r.losses, r.goals_for, r.goals_against)
        for r in R.team_results_record(m).collect()
    }
    assert got == _records_by_hand(m.select(*R.RECORD_FIELDS).toPandas())


def test_live_rollups_add_up(spark, folder):
    ev = P.decode_events(read_table(spark, folder, "player_event_messages"))
    pdf = ev.toPandas()
    totals = P.player_totals(ev)
    assert totals.agg({"matches_played": "sum"}).first()[0] == len(pdf)
    goals = pdf["goals"].sum(min_count=1)
    by_team = P.team_side_rollup(totals).agg({"team_goals": "sum"}).first()[0]
    by_match = P.match_rollup(totals).agg({"goals_in_match": "sum"}).first()[0]
    assert by_team == by_match == (None if pd.isna(goals) else int(goals))
    keys = pdf[P.PLAYER_KEY].astype(object).where(pdf[P.PLAYER_KEY].notna(), None)
    assert totals.count() == len(keys.drop_duplicates())


def test_standings_points_and_order(spark, folder):
    m = _matches(spark, folder, R.STANDINGS_FIELDS)
    rows = R.league_standings(m).toPandas()
    assert (rows["points"] == 3 * rows["won"] + rows["drawn"]).all()
    assert (rows["played"] == rows["won"] + rows["drawn"] + rows["lost"]).all()
    for _, g in rows.groupby("League", dropna=False):
        assert sorted(g["position"]) == list(range(1, len(g) + 1))
        ordered = g.sort_values("position")
        assert ordered["points"].is_monotonic_decreasing
