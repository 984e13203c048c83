"""Expected goals: better than league averages on later matches, and whole for every pair of teams."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest

from touchline.operators.forecast import goals_forecast
from touchline.plans import queries as Q

COLUMNS = "League string, Home string, Away string, Date string, H_Score double, A_Score double"


def test_strong_teams_are_told_from_weak_ones(spark):
    rng, rows = np.random.default_rng(5), []
    attack = dict(zip("ABCDEF", [2.0, 1.5, 1.2, 0.8, 0.6, 0.4]))
    for n in range(600):
        home, away = rng.choice(list(attack), 2, replace=False)
        day = (date(2026, 1, 1) + timedelta(n // 5)).strftime("%d.%m.%Y")
        rows.append(("L", str(home), str(away), day, float(rng.poisson(1.5 * attack[home])), float(rng.poisson(1.1 * attack[away]))))
    rows += [("New", "X", "Y", "01.05.2026", 2.0, 0.0)]  # its only match is held out
    unusable = [
        (None, "A", "B", "01.01.2026", 1.0, 1.0), ("L", "Q", "Q", "01.01.2026", 1.0, 1.0), ("L", "Q", "A", "31.02.2026", 1.0, 1.0),
        ("L", "Q", "A", "01.01.2026", None, 1.0), ("L", "Q", "A", "01.01.2026", -1.0, 1.0), ("L", None, "A", "01.01.2026", 1.0, 1.0),
    ]
    forecasts, errors = goals_forecast(spark.createDataFrame(rows + unusable, COLUMNS))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in forecasts.collect()}
    assert set(found) == {("L", a, b) for a in attack for b in attack if a != b} | {("New", "X", "Y"), ("New", "Y", "X")}
    assert errors["forecast"] < 0.9 * errors["average"]
    assert found["L", "A", "F"][0] == pytest.approx(3.0, rel=0.25) and found["L", "A", "F"][1] == pytest.approx(0.44, rel=0.5)
    earlier = [r for r in rows if r[0] == "L"][:480]
    assert found["New", "X", "Y"][2] == pytest.approx(np.mean([r[4] for r in earlier]), rel=0.02)


def test_no_matches(spark):
    forecasts, errors = goals_forecast(spark.createDataFrame([], COLUMNS))
    assert forecasts.count() == 0 and errors == {"forecast": None, "average": None}


def test_matches_of_the_topic(spark, data_root):
    rows = Q.team_goals_forecast(spark, f"{data_root}/odd").collect()
    pairs = {(r.League, r.home, r.away) for r in rows}
    assert len(pairs) == len(rows) > 0 and pairs == {(league, b, a) for league, a, b in pairs}
    assert all(math.isfinite(x) and x >= 0 for r in rows for x in tuple(r)[3:])
