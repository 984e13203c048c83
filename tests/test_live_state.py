"""Progress, restored tables and daily player counts of the live topic."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

from touchline.functions.text import utf8_text
from touchline.operators.players import decode_events
from touchline.plans import queries as Q
from touchline.plans.activity import active_players, update_days
from touchline.sources.sinks import SnapshotPublisher
from touchline.streaming.live import print_rows


def test_each_micro_batch_is_reported(spark, small):
    messages = spark.read.parquet(f"{small}/player_event_messages.parquet")
    rows = Q.live_player_stats_latency(spark, small).collect()
    groups = decode_events(messages).select("player", "team", "home_away", "match_id").distinct().count()
    assert sum(r.input_rows for r in rows) == messages.count() and max(r.state_rows for r in rows) == groups
    assert len({r.batch_id for r in rows}) == len(rows) and all(r.duration_ms >= r.write_ms > 0 for r in rows if r.input_rows)


def test_restored_totals_equal_the_batch_totals(spark, folder):
    restored, expected = Q.restore_live_tables(spark, folder), Q.player_totals_batch(spark, folder)
    assert restored.columns == expected.columns
    assert restored.count() == expected.count() and not restored.exceptAll(expected).count()


def test_active_players_of_days_weeks_and_four_weeks(spark, folder, tmp_path):
    messages = spark.read.parquet(f"{folder}/player_event_messages.parquet")
    seen = defaultdict(set)
    for r in decode_events(messages).selectExpr("unix_micros(timestamp) at", "player").distinct().collect():
        seen[(datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=r["at"])).date()].add(r.player)
    tables = SnapshotPublisher(spark, str(tmp_path / "days"))
    for third in range(3):
        update_days(tables, messages.where(f"pmod(hash(value, offset), 3) = {third}"))
    for found in (active_players(tables), Q.active_players_by_day(spark, folder)):
        found = {r.day: tuple(r)[1:] for r in found.collect()}
        assert found.keys() == seen.keys()
        errors = []
        for day, counts in found.items():
            for span, n in zip((1, 7, 28), counts, strict=True):
                exact = len(set().union(*(seen.get(day - timedelta(i), set()) for i in range(span))) - {None})
                errors.append(abs(n - exact) / max(exact, 1))
        assert max(errors) < 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_messages_are_printed_whole(spark, small, capfd):
    rows = spark.read.parquet(f"{small}/tail_messages.parquet").select(utf8_text("value").alias("value")).collect()
    print_rows(iter(rows))
    assert capfd.readouterr().out == "".join(f"{row}\n" for row in rows)
