"""The incident grammar on made-up incident texts, with the incidents each one holds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.functions.incidents import parse_incidents


def raw(text):
    return (None, None, None, None, None, text)


# The texts are made up for these tests; each line shows one rule of the grammar.
CASES = {
    "['23 Yellow_Home-Ada Pel(Foul)', 'kick off']": [("23", "Yellow", "Home", "Ada Pel", "Foul", None), raw("kick off")],
    "['12 Red_Card_Away-Bo Li(Violent conduct)']": [("12", "Red", "Card_Away", "Bo Li", "Violent conduct", None)],
    "['45+2 Goal_Home - Cy Do( Penalty )']": [("45+2", "Goal", "Home", "- Cy Do", "Penalty", None)],
    "['90+ Sub-Dee Ek(In)', '70 Goal_Home-Ex Fo()']": [("90+", "Sub", "", "Dee Ek", "In", None), ("70", "Goal", "Home", "Ex Fo", "", None)],
    "['33 Yellow_Away-Gi Ha(Foul)(Late)']": [("33", "Yellow", "Away", "Gi Ha", "Foul", None)],
    "['80 Yellow_Home-Ik Jo']": [raw("80 Yellow_Home-Ik Jo")],
    '["51\' Goal_Away-O\'Ren(Header)"]': [raw('"51\' Goal_Away-O\'Ren(Header)"')],
    "['  5 Goal_Home-Åsa Øby(Shot)  ',   '9 Goal_Away-Łukasz Ż(Free kick)']": [
        ("5", "Goal", "Home", "Åsa Øby", "Shot", None), ("9", "Goal", "Away", "Łukasz Ż", "Free kick", None)
    ],
    "['']": [],
    "[]": [],
    "NA": [],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = spark.createDataFrame([(text,) for text in CASES], "inc string")
    found = rows.select("inc", parse_incidents(F.col("inc")).alias("p")).collect()
    return {r.inc: [(x.minute, x.type, x.team, x.player, x.reason, x.raw) for x in r.p] for r in found}


@pytest.mark.parametrize("text", CASES)
def test_incidents_of(parsed, text):
    assert parsed[text] == CASES[text]
