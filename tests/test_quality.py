"""Field checks and lateness on small message sets made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from touchline.functions.text import clean_double
from touchline.operators.messages import late_messages, player_event_quality

GOOD = '{"match_id":1,"team":"A","player":"P","goals":0,"assists":0,"yellow_cards":0,"red_cards":0,"home_away":"home"}'


def test_numbers_with_a_fraction_are_no_counters(spark):
    values = [GOOD, GOOD.replace('"goals":0', '"goals":1.0'), GOOD.replace('"match_id":1', '"match_id":1.0'), GOOD.replace('"goals":0', '"goals":"1"'), "{bad"]
    df = spark.createDataFrame([(bytearray(v.encode()),) for v in values], "value binary")
    found = {r["check"]: r["messages"] for r in player_event_quality(df).collect()}
    assert found["bad counter"] == 2 and found["bad match_id"] == 1 and found["not an object"] == 1
    assert found["bad player"] == found["bad team"] == found["bad home_away"] == found["unknown field"] == 0


def test_late_messages_count_copies_of_an_offset(spark):
    at = lambda s: datetime(2026, 7, 1, 0, 0, s)
    rows = [("t", 0, 1, at(9)), ("t", 0, 2, at(5)), ("t", 0, 2, at(5)), ("t", 0, 3, at(10))]
    found = late_messages(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")).first()
    assert (found.messages, found.late_messages, found.max_lateness_us) == (4, 2, 4_000_000)


def test_text_that_is_no_number_is_null(spark):
    df = spark.createDataFrame([(t,) for t in ("2.0", " 3 ", "12d", "1f", "Infinity", "NA", "-1e2")], "t string")
    assert [r[0] for r in df.select(clean_double(F.col("t"))).collect()] == [2.0, 3.0, None, None, None, None, -100.0]
