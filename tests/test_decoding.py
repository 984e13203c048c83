"""Decoding topic payloads: odd shapes keep whatever can be read and drop nothing else."""

from __future__ import annotations

from datetime import datetime

from touchline.operators.matches import decode_matches, match_summary
from touchline.operators.messages import match_quarantine, player_quarantine
from touchline.operators.players import decode_events, player_totals
from touchline.schemas import MESSAGE_DDL


def _messages(spark, values, topic="t"):
    ts = datetime(2026, 8, 1)
    rows = [
        (None, None if v is None else v.encode("utf-8") if isinstance(v, str) else v, topic, 0, i, ts, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_DDL)


# Made-up match payloads: arrays, a lone object, null elements and broken JSON.
MATCH_VALUES = [
    '[{"Home": "Ada FC", "Away": "Bo United", "H_Score": 2, "A_Score": 1, "WIN": "1"}]',
    '{"Home": "Cy Town", "Away": "Ada FC", "H_Score": 0, "A_Score": 0, "WIN": "X"}',
    '[{"Home": "Dee", "Away": "Ek", "H_Score": 1, "A_Score": 3}, null, {"Home": "Fo", "Away": "Gi"}]',
    "[]",
    "[null]",
    "null",
    "",
    '[{"Home": "Ha", "Away": "Ik", "H_Sco',
    "not json",
    None,
    '[{"home": "lower", "Away": "Jo", "H_Score": "2", "A_Score": 1, "Extra": 5}]',
]


def test_match_shapes(spark):
    m = decode_matches(_messages(spark, MATCH_VALUES), ["Home", "Away", "H_Score", "A_Score", "WIN"])
    rows = sorted((r.offset, r.position, r.Home, r.Away, r.H_Score, r.A_Score) for r in m.collect())
    assert rows == [
        (0, 1, "Ada FC", "Bo United", 2.0, 1.0),
        (1, 1, "Cy Town", "Ada FC", 0.0, 0.0),
        (2, 1, "Dee", "Ek", 1.0, 3.0),
        (2, 2, None, None, None, None),
        (2, 3, "Fo", "Gi", None, None),
        (4, 1, None, None, None, None),
        (10, 1, None, "Jo", None, 1.0),
    ]


def test_match_summary_total_goals(spark):
    """A missing score counts as 0, so the total is never null."""
    m = decode_matches(_messages(spark, MATCH_VALUES[:3]), None)
    got = {(r.home_team, r.total_match_goals) for r in match_summary(m).collect()}
    assert got == {("Ada FC", 3.0), ("Cy Town", 0.0), ("Dee", 4.0), (None, 0.0), ("Fo", 0.0)}


# Made-up live player events, with bad values, odd sides and text counters.
EVENT_VALUES = [
    '{"match_id": 7, "team": "Ada FC", "player": "Pel", "goals": 1, "assists": 0, "yellow_cards": 0, "red_cards": 0, "home_away": "home"}',
    '{"match_id": 7, "team": "Ada FC", "player": "Pel", "goals": 1, "assists": 1, "yellow_cards": 1, "red_cards": 0, "home_away": "home"}',
    '{"match_id": 7, "team": "Ada FC", "player": "Pel", "goals": "1", "assists": 0, "yellow_cards": 0, "red_cards": 0, "home_away": "home"}',
    '{"match_id": 8, "team": "Bo", "player": null, "goals": 0, "assists": 0, "yellow_cards": 0, "red_cards": 1, "home_away": "AWAY"}',
    "{bad",
    "",
    None,
    "[1, 2]",
]


def test_event_shapes(spark):
    ev = decode_events(_messages(spark, EVENT_VALUES))
    assert ev.count() == len(EVENT_VALUES)
    totals = {
        (r.player, r.match_id): (r.total_goals, r.total_assists, r.total_yellow_cards, r.total_red_cards, r.matches_played)
        for r in player_totals(ev).collect()
    }
    assert totals[("Pel", 7)] == (2, 1, 1, 0, 3)
    assert totals[(None, 8)] == (0, 0, 0, 1, 1)
    assert totals[(None, None)][4] == 4


def test_bytes_of_an_event_are_decoded_once(spark):
    plan = decode_events(_messages(spark, EVENT_VALUES)).groupBy("match_id", "team").count()._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("makeValid") == 1


# Made-up messages that a lenient reader takes for matches or events, and the reason why they are none.
INVALID = {
    '[{"Home": "A"}] junk': "invalid json",
    '{"Home": "A"} {"Home": "B"}': "invalid json",
    '[{"Home": "A"}], [{"Home": "B"}]': "invalid json",
    '[{"Home": "A"}]]': "invalid json",
    b'[{"Home": "\xff"}]': "invalid json",
    "{'Home': 'A'}": "invalid json",
    '[{"Home": "A"},]': "invalid json",
    " \t\n": "empty",
    "[ ]": "empty array",
    "12.5": "not a match",
    '"text"': "not a match",
    "null": "not a match",
    None: "null value",
}
VALID = {
    '[{"Home": "A", "Home": "B"}]': ["B"],
    ' {"Home": 5, "Away": null}\n': ["5"],
    '[{"Home": true}, {"Home": "true"}, {"Home": {"name": "A"}}, {"Home": "[A]"}, {"Home": ["A"]}, 7]': [None, "true", None, "[A]", None, None],
    '{"Home": false}': [None],
}


def test_each_message_is_either_decoded_or_quarantined(spark):
    messages = _messages(spark, [*INVALID, *VALID])
    found = {}
    for r in sorted(decode_matches(messages, ["Home", "Away"]).collect(), key=lambda r: (r.offset, r.position)):
        found.setdefault(r.offset, []).append(r.Home)
    assert found == dict(enumerate(VALID.values(), len(INVALID)))
    assert {r.offset: r.reason for r in match_quarantine(messages).collect()} == dict(enumerate(INVALID.values()))


def test_player_events_are_whole_objects(spark):
    good = '{"match_id": 1, "team": "A", "player": "P", "goals": 1}'
    values = [good, good + " x", good + good, f"[{good}]", good.encode().replace(b"P", b"\xff"), good.replace('"P"', "true"), good.replace('"P"', '"true"'), "3", ""]
    messages = _messages(spark, values)
    found = {r.offset: (r.match_id, r.player, r.goals) for r in decode_events(messages).collect()}
    nothing = (None, None, None)
    assert found == {0: (1, "P", 1), 1: nothing, 2: nothing, 3: nothing, 4: nothing, 5: (1, None, 1), 6: (1, "true", 1), 7: nothing, 8: nothing}
    reasons = {r.offset: r.reason for r in player_quarantine(messages).collect()}
    assert reasons == {1: "invalid json", 2: "invalid json", 3: "not an object", 4: "invalid json", 7: "not an object", 8: "empty"}
