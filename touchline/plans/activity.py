"""Distinct active players over any span of days, from one stored summary for each day.

A summary is a HyperLogLog sketch of the players seen on that day.  Sketches
can be merged, so new messages, late ones too, are added to the summaries of
their days, and a week is the union of seven of them.  Old messages are never
read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.players import decode_events
from touchline.session import write_and_reload
from touchline.sources.sinks import SnapshotPublisher

#: The logarithm of a sketch's registers; 14 gives a standard error below one percent.
PRECISION = 14


def update_days(tables: SnapshotPublisher, messages: DataFrame) -> None:
    """Add the players of ``messages`` to the summaries of their days (UTC), in the table ``active_players``."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    seen = decode_events(messages).groupBy(day.alias("day")).agg(F.hll_sketch_agg("player", PRECISION).alias("players"))
    incoming, _ = write_and_reload(seen.withColumn("part", tables.part_of("day")), "active-players")
    touched = [r["part"] for r in incoming.select("part").distinct().collect()]
    if not touched:
        return
    if (known := tables.read_parts("active_players", touched)) is not None:
        incoming = incoming.unionByName(known.withColumn("part", tables.part_of("day")))
    tables.replace_parts({"active_players": incoming.groupBy("part", "day").agg(F.hll_union_agg("players").alias("players"))})


def active_players(tables: SnapshotPublisher, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each day with messages, about how many players were active in the spans of days that end with it."""
    days = tables.read_parts("active_players")
    # Each day's summary counts towards the days after it, as far as the longest span reaches.
    reached = days.select("players", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(max(spans) - 1)), lambda i: F.date_add("day", i))).alias("age", "day"))
    counts = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("players")))), F.lit(0)).alias(f"players_{n}d") for n in spans
    ]
    return reached.join(days.select("day"), "day").groupBy("day").agg(*counts)
