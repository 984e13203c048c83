"""Streaming jobs that look at single player events: alerts, and repair of malformed messages."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from touchline.functions.json import player_event
from touchline.functions.text import strip_ws, utf8_text
from touchline.operators import players as P
from touchline.schemas import COUNTERS, PLAYER_EVENT
from touchline.sources.topics import Topic
from touchline.streaming.live import Trigger, _run, read_appended, stream_updates, write_batch

# --- alerts -----------------------------------------------------------------------------------


def alerts(events: DataFrame) -> DataFrame:
    """match_id, team, player and alert, once for each player who reaches one in a match.

    'hat-trick' comes with the third goal, 'sent off' with the second yellow
    card or the first red one.  The state of a match is three sums for each of
    its players; events that count nothing aren't shuffled.
    """
    counted = ["goals", "yellow_cards", "red_cards"]

    def reached(goals: int, yellow_cards: int, red_cards: int) -> list[str]:
        return ["hat-trick"] * (goals >= 3) + ["sent off"] * (yellow_cards >= 2 or red_cards >= 1)

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = {(team, player): sums for team, player, *sums in zip(*state.get, strict=True)} if state.exists else {}
        now = dict(before)
        for part in parts:
            for team, player, *more in zip(*(part[c].tolist() for c in ["team", "player", *counted]), strict=True):
                now[team, player] = [n + m for n, m in zip(now.get((team, player), (0, 0, 0)), more, strict=True)]
        state.update(tuple(map(list, zip(*((*who, *sums) for who, sums in now.items()), strict=True))))
        new = [
            (*key, *who, alert) for who, sums in now.items()
            for alert in reached(*sums) if alert not in reached(*before.get(who, (0, 0, 0)))
        ]
        if new:
            yield pd.DataFrame(new, columns=["match_id", "team", "player", "alert"])

    counters = [F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("long").alias(c) for c in counted]
    named = events.where("match_id is not null and team is not null and player is not null")
    telling = named.select("match_id", "team", "player", *counters).where("goals + yellow_cards + red_cards > 0")
    return telling.groupBy("match_id").applyInPandasWithState(
        follow, "match_id int, team string, player string, alert string",
        "team array<string>, player array<string>, goals array<long>, yellow_cards array<long>, red_cards array<long>",
        "append", GroupStateTimeout.NoTimeout,
    )


def match_alerts(
    spark: SparkSession, topic: Topic, root: str, checkpoint: str, trigger: Trigger | None = None, wait: bool = True
) -> StreamingQuery:
    """Append each alert to the table at ``root`` in the micro-batch that reaches it."""
    found = alerts(P.decode_events(topic.stream(spark, starting="earliest")))
    writer = (
        found.writeStream.outputMode("append").foreachBatch(lambda df, n: write_batch(df, root, n))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, trigger or Trigger("5 seconds"), wait)


# --- events with an id -------------------------------------------------------------------------


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def totals_by_event_id(events: DataFrame, remembered: str = "2 hours") -> DataFrame:
    """Running player totals of a stream of events with ``event_id`` and ``arrived``, each id counted once.

    An id is forgotten once events arrive that are later by ``remembered``, so
    copies must follow within that time.  What counts is when the broker took
    an event, not the time written in it: old events are never dropped.
    """
    return P.player_totals(events.withWatermark("arrived", remembered).dropDuplicatesWithinWatermark(["event_id"]))


def count_each_event_once(
    spark: SparkSession, feed: DataFrame, root: str, checkpoint: str, trigger: Trigger | None = None, wait: bool = True
) -> StreamingQuery:
    """Keep the totals of ``feed``, a stream of messages with ``event_id`` and ``arrived``, in the table at ``root``.

    All ids of a micro-batch are remembered at once, so the state is kept on
    the executors' disks with a bounded part of it in memory.
    """
    event = player_event(F.col("value"))
    totals = totals_by_event_id(feed.select("event_id", "arrived", event.alias("e")).select("event_id", "arrived", "e.*"))
    with _state_on_disk(spark):
        return stream_updates(totals, root, checkpoint, trigger, wait)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start in the block keep their state in RocksDB."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# --- repair ------------------------------------------------------------------------------------


def with_repaired_events(messages: DataFrame) -> DataFrame:
    """``messages`` and the ``event`` that each value holds, its fields repaired; null if it holds none.

    An event is a JSON object or an array of just one.  Whole numbers may be
    written as text or with a fraction of zero, names may have white space
    around them, and a side may be in any case.
    """
    kind = F.schema_of_variant
    within = lambda path: F.variant_get("_parsed", path, "variant")
    valid = F.is_valid_utf8(F.col("value").cast("string"))
    parsed = messages.withColumn("_parsed", F.when(valid, F.try_parse_json(utf8_text("value"))))
    lone = kind("_parsed").startswith("ARRAY") & within("$[1]").isNull()
    found = parsed.withColumn("_event", F.when(kind("_parsed").startswith("OBJECT"), F.col("_parsed")).when(lone, within("$[0]")))

    def whole(kind: Column, text: Column) -> Column:
        stripped = strip_ws(text)
        written = F.when(stripped.rlike(r"^-?[0-9]+(\.0+)?\z"), F.regexp_replace(stripped, r"\..*", "").try_cast("int"))
        number = text.try_cast("double")
        fits = (number == F.floor(number)) & number.between(-(1 << 31), (1 << 31) - 1)
        is_number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE")
        return F.when(kind == "STRING", written).when(is_number & fits, number.cast("int"))

    def name(kind: Column, text: Column) -> Column:
        return F.when(kind == "STRING", F.nullif(strip_ws(text), F.lit("")))

    def side(kind: Column, text: Column) -> Column:
        lower = F.lower(name(kind, text))
        return F.when(lower.isin("home", "away"), lower)

    repair = {"team": name, "player": name, "home_away": side}
    fields = PLAYER_EVENT.fieldNames()
    read = found.select(
        *messages.columns, kind("_event").startswith("OBJECT").alias("_is_event"),
        *(kind(F.variant_get("_event", f"$.{n}", "variant")).alias(f"_kind_{n}") for n in fields),
        *(F.try_variant_get("_event", f"$.{n}", "string").alias(f"_text_{n}") for n in fields),
    )
    event = F.struct(*(repair.get(n, whole)(F.col(f"_kind_{n}"), F.col(f"_text_{n}")).alias(n) for n in fields))
    return read.select(*messages.columns, F.when(F.col("_is_event"), event).alias("event"))


def repair_events(
    spark: SparkSession, topic: Topic, root: str, checkpoint: str, trigger: Trigger | None = None, wait: bool = True
) -> StreamingQuery:
    """Split a topic into ``clean``, a topic of repaired events, and ``quarantine``, messages without an event.

    Both lie below ``root``.  Messages keep their key and position, and a
    micro-batch that is run again replaces what it wrote.  Each of the two
    tables reads the messages anew: kept in memory, parsed ones take many
    times the room of the topic.
    """

    def emit(batch: DataFrame, n: int) -> None:
        read = with_repaired_events(batch)
        value = F.encode(F.to_json("event"), "UTF-8")
        write_batch(read.where("event is not null").withColumn("value", value).drop("event"), f"{root}/clean", n)
        write_batch(read.where("event is null").drop("event"), f"{root}/quarantine", n)

    stream = topic.stream(spark, starting="earliest")
    return _run(stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint), trigger or Trigger("5 seconds"), wait)


def read_repaired(spark: SparkSession, root: str) -> DataFrame:
    """The events of the clean topic below ``root`` with their positions."""
    messages = read_appended(spark, f"{root}/clean")
    event = F.from_json(utf8_text("value"), PLAYER_EVENT)
    order = ["match_id", "team", "player", "home_away", *COUNTERS]
    return messages.select("topic", "partition", "offset", event.alias("e")).select(
        "topic", "partition", "offset", *(F.col("e").getField(n).alias(n) for n in order)
    )
