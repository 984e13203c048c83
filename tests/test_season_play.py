"""In-play outcomes, title chances and league ratings compared with plain readings of small and odd tables."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from touchline.operators import match_reports as R
from touchline.operators import matches as MT
from touchline.operators.title_race import TITLE_FIELDS, title_chances
from touchline.plans import queries as Q
from touchline.sources.tables import read_table

PLACE = ["partition", "offset", "position"]


def decoded(spark, folder, fields):
    return [r.asDict(recursive=True) for r in MT.decode_matches(read_table(spark, folder, "match_messages"), fields).collect()]


def current(rows):
    """The latest version of every match whose key is whole."""
    found = {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], *(r[p] for p in PLACE))):
        key = tuple(r[k] for k in R.KEY)
        if None not in key:
            found[key] = r
    return found.values()


def test_in_play_outcomes(spark, folder):
    expected = Counter()
    for r in current(decoded(spark, folder, R.IN_PLAY_FIELDS)):
        goals = [
            (int(re.match("[0-9]+", i["minute"])[0]), i["team"]) for i in r["INC"] or []
            if i and i["type"] == "Goal" and i["team"] in ("Home", "Away") and re.fullmatch(r"[0-9]+\+?[0-9]*", i["minute"] or "")
        ]
        sides = Counter(side for _, side in goals)
        if (sides["Home"], sides["Away"]) != (r["H_Score"], r["A_Score"]):
            continue
        result = (r["H_Score"] > r["A_Score"]) - (r["H_Score"] < r["A_Score"])
        for minute in range(90):
            lead = sum(1 if side == "Home" else -1 for at, side in goals if at <= minute)
            expected.update([(minute, lead, "all"), (minute, lead, result)])
    rows = Q.in_play_outcomes(spark, folder).collect()
    found = {(r.minute, r.goal_diff): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows) > 0
    assert found == {(m, d): tuple(expected[m, d, kind] for kind in ("all", 1, 0, -1)) for m, d, kind in expected if kind == "all"}


def test_title_chances_match_all_outcomes(spark):
    """Seven matches have 2,187 outcomes, which can be weighed one by one."""
    at, odds = datetime(2026, 8, 1), {}
    games = [("A", "B"), ("B", "C"), ("C", "A"), ("B", "A"), ("C", "B"), ("A", "C"), ("A", "D")]
    rows = []
    for n, (home, away) in enumerate(games):
        odds[n] = (1.5 + 0.3 * n, 3.5, 4.0 - 0.3 * n)
        rows.append((at, 0, n, 1, "L", home, away, f"0{n + 1}.08.2026", "15:00", 2.0, float(n % 3), *odds[n]))
    unusable = [
        (at, 0, 10, 1, "L", "A", "A", "10.08.2026", "15:00", 1.0, 0.0, 2.0, 3.0, 4.0), (at, 0, 11, 1, None, "A", "B", "11.08.2026", "15:00", 1.0, 0.0, 2.0, 3.0, 4.0),
        (at, 0, 12, 1, "L", "E", "B", "12.08.2026", "15:00", None, 0.0, 2.0, 3.0, 4.0), (at, 0, 13, 1, "L", "E", "B", "13.08.2026", "15:00", 1.0, 0.0, 0.0, 3.0, 4.0),
    ]
    other = [(at, 0, 20, 1, "M", "A", "B", "20.08.2026", "15:00", 0.0, 0.0, 2.0, 4.0, 4.0)]
    columns = "timestamp timestamp, partition int, offset long, position int, League string, Home string, Away string, Date string, Time string, "
    table = spark.createDataFrame(rows + unusable + other + rows, columns + ", ".join(f"{c} double" for c in TITLE_FIELDS[5:]))

    titles, expected_points = Counter(), Counter()
    chances = {n: [1 / o / sum(1 / x for x in odds[n]) for o in odds[n]] for n in odds}
    for outcome in product(range(3), repeat=len(games)):
        chance, points = 1.0, Counter(dict.fromkeys("ABCD", 0))
        for n, (home, away) in enumerate(games):
            chance *= chances[n][outcome[n]]
            points[home] += (3, 1, 0)[outcome[n]]
            points[away] += (0, 1, 3)[outcome[n]]
        first = [t for t in points if points[t] == max(points.values())]
        titles.update({t: chance / len(first) for t in first})
        expected_points.update({t: chance * points[t] for t in points})

    found = {(r.League, r.team): r for r in title_chances(table).collect()}
    assert set(found) == {("L", t) for t in "ABCD"} | {("M", "A"), ("M", "B")}
    for team in "ABCD":
        assert found["L", team].title_chance == pytest.approx(titles[team], abs=0.03)
        assert found["L", team].expected_points == pytest.approx(expected_points[team])
    assert (found["L", "A"].played, found["L", "A"].points, found["L", "D"].points) == (5, 8, 0)
    assert found["M", "A"].expected_points == pytest.approx(1.75) and found["M", "B"].points == 1


def test_title_chances_of_a_league_add_up(spark, folder):
    rows = Q.league_title_chances(spark, folder)
    again = Q.league_title_chances(spark, folder)
    leagues = rows.groupBy("League").agg(F.sum("title_chance").alias("sum")).collect()
    assert leagues and all(r["sum"] == pytest.approx(1) for r in leagues)
    chances = [{(r.League, r.team): r.title_chance for r in t.collect()} for t in (rows, again)]
    assert chances[0] == pytest.approx(chances[1])
