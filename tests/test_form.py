"""Form before a match against a plain reading of all earlier matches."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from touchline.operators.form import pre_match_form
from touchline.plans import queries as Q

COLUMNS = "Home string, Away string, Date string, Time string, League string, H_Score double, A_Score double"


def plain(matches):
    out = {}
    timed = []
    for home, away, day, time, league, hs, as_ in matches:
        try:
            at = datetime.strptime(f"{day} {time}", "%d.%m.%Y %H:%M")
        except ValueError:
            continue
        if len(day) == 10 and len(time) == 5:
            timed.append((at, home, away, league, hs, as_, day, time))
    for at, home, away, league, _, _, day, time in timed:
        row = [league]
        for club in (home, away):
            earlier = []
            for when, h, a, l, hs, as_, *_ in timed:
                if when < at and l == league and club in (h, a) and hs is not None and as_ is not None:
                    own, other = (hs, as_) if club == h else (as_, hs)
                    earlier.append((when, h, a, 3 if own > other else int(own == other), own, other))
            latest = sorted(earlier, reverse=True)[:5]
            row.append(len(earlier))
            row += [sum(x[i] for x in latest) for i in (3, 4, 5)] + [(at.date() - latest[0][0].date()).days] if latest else [None] * 4
        out[home, away, day, time] = tuple(row)
    return out


def test_made_up_matches(spark):
    rng = random.Random(3)
    rows = {}
    for _ in range(600):
        home = "Ayr" if rng.random() < 0.3 else rng.choice("ABCDE")
        day = (date(2026, 8, 1) + timedelta(rng.randrange(60))).strftime("%d.%m.%Y")
        key = (home, rng.choice("ABCDE"), rng.choice([day, day, day, "31.02.2026", "1.8.2026"]), rng.choice(["15:00", "15:00", "20:45", "24:00", "9:30"]))
        rows[key] = (rng.choice(["L", "M", None]), *(rng.choice([0.0, 1.0, 2.0, None]) for _ in "ha"))
    rows = [(*k, *v) for k, v in rows.items()]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in pre_match_form(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == plain(rows) and len(found) > 200


def test_matches_of_the_topic(spark, folder):
    latest = Q.match_upsert_latest(spark, folder)
    rows = [tuple(r) for r in latest.select("Home", "Away", "Date", "Time", "League", "H_Score", "A_Score").collect()]
    found = Q.pre_match_form(spark, folder).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == plain(rows) and len(found) == len(plain(rows))
