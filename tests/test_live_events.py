"""Alerts, repair of malformed events and incremental tables, on messages made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from touchline.operators import matches as MT
from touchline.operators.players import PLAYER_KEY
from touchline.plans.batch import upsert_latest
from touchline.plans.incremental import team_totals, update_from_topic, update_history, version_history
from touchline.schemas import MESSAGE
from touchline.sources.sinks import SnapshotPublisher
from touchline.sources.topics import Topic
from touchline.streaming.events import count_each_event_once, match_alerts, read_repaired, repair_events
from touchline.streaming.live import Trigger, distinct_players, read_appended, read_distinct_players, read_updated

ONCE = Trigger(available_now=True)


def land(spark, folder, values, first=0, seconds=0):
    """Append one file of messages, offsets from ``first``."""
    at = datetime(2026, 7, 1, 12, 0, seconds)
    rows = [
        (bytearray(b"k"), None if v is None else bytearray(v if isinstance(v, bytes) else v.encode()), "t", 0, first + i, at, 0)
        for i, v in enumerate(values)
    ]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(str(folder))


def event(**changes):
    return json.dumps({
        "match_id": 1, "team": "Ayr", "player": "Al", "goals": 0, "assists": 0, "yellow_cards": 0, "red_cards": 0, "home_away": "home",
    } | changes)


def test_alerts_come_once_and_survive_a_restart(spark, tmp_path):
    topic, table, checkpoint = tmp_path / "topic", str(tmp_path / "table"), str(tmp_path / "checkpoint")
    land(spark, topic, [
        event(goals=2), event(yellow_cards=1), event(player="Bo", red_cards=1), event(player=None, goals=5),
        event(player="Cy", goals=3, yellow_cards=2), event(match_id=2, goals=1), event(goals=-4), "{bad",
    ])
    match_alerts(spark, Topic(str(topic)), table, checkpoint, ONCE)
    first = [("Bo", "sent off"), ("Cy", "hat-trick"), ("Cy", "sent off")]
    read = lambda: sorted((r.player, r.alert) for r in read_appended(spark, table).collect())
    assert read() == first
    land(spark, topic, [event(goals=1, home_away="away"), event(player="Bo", red_cards=1), event(yellow_cards=1), event(goals=1)], 8)
    match_alerts(spark, Topic(str(topic)), table, checkpoint, ONCE)
    assert read() == [("Al", "hat-trick"), ("Al", "sent off"), *first]


def test_players_of_a_match_share_one_state(spark, tmp_path):
    topic = tmp_path / "topic"
    land(spark, topic, [event(match_id=i % 2, player=f"P{i % 10}", team=f"T{i % 2}", goals=1) for i in range(40)])
    query = match_alerts(spark, Topic(str(topic)), str(tmp_path / "table"), str(tmp_path / "checkpoint"), ONCE)
    assert read_appended(spark, str(tmp_path / "table")).count() == 10
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["numInputRows"]) == 2


def test_distinct_players_read_each_message_once(spark, tmp_path):
    topic, table, checkpoint = tmp_path / "topic", str(tmp_path / "table"), str(tmp_path / "checkpoint")
    run = lambda: distinct_players(spark, Topic(str(topic)), table, checkpoint, ONCE)
    read = lambda: {r.match_id: (r.players, r.events) for r in read_distinct_players(spark, table).collect()}
    land(spark, topic, [
        *[event()] * 3, event(home_away="away"), event(team="Bex"), event(player="al"), event(team=None), event(player=None),
        event(match_id=2, player=None), event(match_id=None), "{bad", None,
    ])
    query = run()
    assert read() == {1: (3, 8), 2: (0, 1), None: (1, 3)}
    assert sum(p["numInputRows"] for p in query.recentProgress) == 12
    land(spark, topic, [event(), event(player="Bo"), event(match_id=2), event(match_id=3, team=None)], 12)
    run()
    assert read() == {1: (4, 10), 2: (1, 2), 3: (0, 1), None: (1, 3)}


def test_ids_are_remembered_on_disk(spark, tmp_path):
    schema = "event_id string, value binary, arrived timestamp"
    at = datetime(2026, 7, 1, 12)
    rows = [(f"id {i % 5}", bytearray(event(goals=1).encode()), at) for i in range(12)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "feed"))
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    feed = spark.readStream.schema(schema).parquet(str(tmp_path / "feed"))
    count_each_event_once(spark, feed, str(tmp_path / "totals"), str(tmp_path / "checkpoint"), ONCE)
    total = read_updated(spark, str(tmp_path / "totals"), PLAYER_KEY).first()
    assert (total.total_goals, total.matches_played) == (5, 5)
    assert "RocksDB" in next((tmp_path / "checkpoint" / "offsets").glob("0")).read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def test_repair_keeps_no_messages_in_memory(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *_: kept.append(df) or df)
    land(spark, tmp_path / "topic", [event(), "{bad"])
    repair_events(spark, Topic(str(tmp_path / "topic")), str(tmp_path / "out"), str(tmp_path / "checkpoint"), ONCE)
    assert read_repaired(spark, str(tmp_path / "out")).count() == 1 and not kept


def test_repair_of_malformed_events(spark, tmp_path):
    topic, root = tmp_path / "topic", str(tmp_path / "out")
    land(spark, topic, [
        event(), event(match_id=" 7 ", goals=1.0, assists="2.00", yellow_cards=1.5, red_cards=True),
        event(team=" Ayr ", player="  ", home_away=" AWAY"), f"[{event(goals=3_000_000_000, home_away='left', extra=1)}]",
        f"[{event()},{event()}]", "[]", "{bad", None, "7", b'{"team":"\xff"}', '{"Team":"Ayr","team":5}', "[null]",
    ])
    repair_events(spark, Topic(str(topic)), root, str(tmp_path / "checkpoint"), ONCE)
    found = {r.offset: tuple(r)[3:] for r in read_repaired(spark, root).collect()}
    assert found == {
        0: (1, "Ayr", "Al", "home", 0, 0, 0, 0),
        1: (7, "Ayr", "Al", "home", 1, 2, None, None),
        2: (1, "Ayr", None, "away", 0, 0, 0, 0),
        3: (1, "Ayr", "Al", None, None, 0, 0, 0),
        10: (None,) * 8,
    }
    assert sorted(r.offset for r in read_appended(spark, f"{root}/quarantine").collect()) == [4, 5, 6, 7, 8, 9, 11]
    repair_events(spark, Topic(f"{root}/clean/*"), f"{root}2", str(tmp_path / "checkpoint2"), ONCE)
    assert {r.offset: tuple(r)[3:] for r in read_repaired(spark, f"{root}2").collect()} == found


def match(home, away, goals, shots=None, date="01.08.2026"):
    return {"Home": home, "Away": away, "Date": date, "Time": "15:00", "H_Score": goals[0], "A_Score": goals[1], "H_Shots_on_Goal": shots}


def test_incremental_tables_replace_corrected_matches(spark, tmp_path):
    topic, tables, checkpoint = tmp_path / "topic", SnapshotPublisher(spark, str(tmp_path / "tables")), str(tmp_path / "checkpoint")
    update = lambda: update_from_topic(spark, Topic(str(topic)), tables, checkpoint)
    land(spark, topic, [json.dumps([match("Ayr", "Bex", (2.0, 1.0), 5.0), match("Ayr", "Cod", (1.0, 1.0), date="08.08.2026")])], 0, 5)
    update()
    # A correction with a later time, one that is older than what is known, and a match without a date.
    land(spark, topic, [json.dumps(match("Ayr", "Bex", (0.0, 4.0)))], 1, 9)
    land(spark, topic, [json.dumps(match("Ayr", "Cod", (9.0, 9.0), date="08.08.2026")), json.dumps(match("Ayr", "Bex", (7.0, 7.0), date=None))], 2, 1)
    update()
    read = lambda: {r.team: (r.sides, r.total_goals, r.total_shots_on_goal) for r in team_totals(tables).collect()}
    assert read() == {"Ayr": (2, 1.0, None), "Bex": (1, 4.0, None), "Cod": (1, 1.0, None)}
    snapshot = tables.current()
    update()
    assert tables.current() == snapshot


def test_serving_table_keeps_the_latest_version(spark, tmp_path):
    topic, serving = tmp_path / "topic", SnapshotPublisher(spark, str(tmp_path / "serving"))
    run = lambda: {(r.Home, r.Away): (r.H_Score, r.A_Score, r.source_offset) for r in upsert_latest(spark, Topic(str(topic)), serving).collect()}
    land(spark, topic, [json.dumps(match("Ayr", "Bex", (2.0, 1.0)))], 0, 5)
    assert run() == run() == {("Ayr", "Bex"): (2.0, 1.0, 0)}
    land(spark, topic, [json.dumps(match("Ayr", "Bex", (3.0, 1.0))), json.dumps(match("Cod", "Bex", (0.0, 0.0)))], 1, 6)
    land(spark, topic, [json.dumps(match("Ayr", "Bex", (8.0, 8.0)))], 3, 2)
    expected = {("Ayr", "Bex"): (3.0, 1.0, 1), ("Cod", "Bex"): (0.0, 0.0, 2)}
    assert run() == expected
    # A write that fails leaves the table as it was.
    failing = serving.read_parts("match_latest").withColumn("part", F.raise_error(F.lit("stopped by the test")).cast("int"))
    try:
        serving.replace_parts({"match_latest": failing})
        raise AssertionError("the write should have failed")
    except PySparkException:
        pass
    assert {(r.Home, r.Away): (r.H_Score, r.A_Score, r.source_offset) for r in serving.read_parts("match_latest").collect()} == expected
    assert MT.decode_matches(Topic(str(topic)).read(spark), ["Home"]).count() == 4


def test_small_update_writes_only_the_parts_it_touches(spark, tmp_path):
    topic, serving = tmp_path / "topic", SnapshotPublisher(spark, str(tmp_path / "serving"))
    land(spark, topic, [json.dumps([match(f"Home {i}", "Bex", (1.0, 1.0)) for i in range(200)])], 0, 5)
    upsert_latest(spark, Topic(str(topic)), serving)
    before = serving.current()["parts"]["match_latest"]
    one = tmp_path / "one"
    land(spark, one, [json.dumps(match("Home 7", "Bex", (4.0, 1.0)))], 1, 6)
    found = {r.Home: r.H_Score for r in upsert_latest(spark, Topic(str(one)), serving).collect()}
    assert found == {f"Home {i}": 4.0 if i == 7 else 1.0 for i in range(200)}
    after = serving.current()["parts"]["match_latest"]
    assert len(before) > 40 and sum(before[p] != after[p] for p in before) == 1


def test_history_of_versions_in_any_order_of_arrival(spark, tmp_path):
    sent = [(1, (0.0, 0.0)), (2, (1.0, 0.0)), (3, (0.0, 0.0)), (4, (0.0, 0.0)), (5, (2.0, 0.0))]
    second = lambda n: datetime(2026, 7, 1, 12, 0, n)
    expected = [(1, 0.0, second(1), second(2)), (2, 1.0, second(2), second(3)), (3, 0.0, second(3), second(5)), (4, 2.0, second(5), None)]
    for n, runs in enumerate([[[0, 1, 2, 3, 4]], [[4, 2], [3, 0], [1], []], [[0, 3], [2, 1, 4]]]):
        topic, tables = tmp_path / f"topic{n}", SnapshotPublisher(spark, str(tmp_path / f"tables{n}"))
        for run in runs:
            for i in run:
                land(spark, topic, [json.dumps([match("Ayr", "Bex", sent[i][1]), match(None, "Bex", (1.0, 1.0))])], i, sent[i][0])
            update_from_topic(spark, Topic(str(topic)), tables, str(tmp_path / f"checkpoint{n}"), update_history)
        found = version_history(tables).orderBy("version").collect()
        assert [(r.version, r.H_Score, r.valid_from, r.valid_to) for r in found] == expected
        assert {r.incidents for r in found} == {None}
