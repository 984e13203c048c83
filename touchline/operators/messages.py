"""Message-level reports over topics: volumes, lateness, redelivery and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.json import STRICT, is_json, match_array
from touchline.functions.text import WS, utf8_text
from touchline.operators.grouping import prior_max
from touchline.schemas import PLAYER_FIELDS, match_struct

_TRIMMED_EMPTY = r"(?U)^" + WS + r"*\z"


def partition_counts(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, offset range, null values and value bytes."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
    )


def daily_volume(messages: DataFrame) -> DataFrame:
    """Per (topic, UTC day): messages and summed value bytes."""
    # The UTC day number, independent of the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    return messages.groupBy("topic", day.alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
    )


def late_messages(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, late messages and the greatest lateness in microseconds.

    A message is late when its time is before the greatest time of the
    partition's messages with smaller offsets.  The running maximum is taken
    in bounded offset buckets (see ``prior_max``), so a huge partition is not
    ordered in one task.
    """
    us = F.unix_micros("timestamp")
    with_us = messages.select("topic", "partition", "offset", us.alias("_us"))
    prior = prior_max(with_us, ["topic", "partition"], "offset", "_us", out="_prior")
    lateness = F.when(F.col("_us") < F.col("_prior"), F.col("_prior") - F.col("_us"))
    return prior.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(lateness).alias("late_messages"),
        F.coalesce(F.max(lateness), F.lit(0)).cast("long").alias("max_lateness_us"),
    )


def redelivered(messages: DataFrame) -> DataFrame:
    """Groups of messages with identical key and value bytes, delivered more than once."""
    groups = messages.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return groups.where(F.col("copies") > 1).select(
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
        "copies", "first_offset", "last_offset",
    )


def _unread(messages: DataFrame, reason: Column) -> DataFrame:
    """Messages that have a reason why nothing was read from them, with their text."""
    value, text = F.col("value"), utf8_text("value")
    invalid = (
        F.when(value.isNull(), "null value").when(text.rlike(_TRIMMED_EMPTY), "empty").when(~is_json(value), "invalid json").otherwise(reason)
    )
    return messages.select("topic", "partition", "offset", invalid.alias("reason"), text.alias("value_text")).where("reason is not null")


def match_quarantine(messages: DataFrame) -> DataFrame:
    """Processed-match messages from which the decoder gets no match, with the reason."""
    matches = match_array(F.col("value"), match_struct(["Home"]))
    without = messages.where(F.coalesce(F.size(matches), F.lit(0)) <= 0)
    return _unread(without, F.when(utf8_text("value").rlike(r"^\s*\["), "empty array").otherwise("not a match"))


def player_quarantine(messages: DataFrame) -> DataFrame:
    """Player-event messages whose value is not a JSON object."""
    return _unread(messages, F.when(~utf8_text("value").rlike(r"^\s*\{"), "not an object"))


EVENT_CHECKS = ["not an object", "bad match_id", "bad player", "bad team", "bad home_away", "bad counter", "unknown field"]


def player_event_quality(messages: DataFrame) -> DataFrame:
    """Messages failing each field check of a player event; all seven checks reported.

    JSON types are read from the parsed value itself (a variant), so text
    ``"1"`` or ``1.0`` in an integer field count as bad, as does text padded
    with white space in a name.
    """
    text = utf8_text("value")
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in PLAYER_FIELDS])
    messages = messages.select(
        F.try_parse_json(text).alias("parsed"), F.from_json(text, as_text, STRICT).alias("written"), F.json_object_keys(text).alias("keys"),
        (is_json(F.col("value")) & text.rlike(r"^\s*\{")).alias("is_object"),
    )
    v, is_obj = F.col("parsed"), F.col("is_object")

    def typ(name: str):
        return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))

    def integral(name: str):
        # A variant types 1.0 as a whole decimal; only the number's own text tells it from 1.
        written = F.col("written").getField(name).rlike(r"^-?[0-9]+\z")
        return F.coalesce(written & (typ(name) != "STRING"), F.lit(False))

    def good_name(name: str):
        s = F.variant_get(v, f"$.{name}", "string")
        return F.coalesce((typ(name) == "STRING") & ~s.rlike(r"(?U)^" + WS + r"|" + WS + r"\z"), F.lit(False))

    unknown = F.coalesce(F.size(F.array_except("keys", F.array(*[F.lit(k) for k in PLAYER_FIELDS]))) > 0, F.lit(False))
    checks = {
        "not an object": ~is_obj,
        "bad match_id": is_obj & ~integral("match_id"),
        "bad player": is_obj & ~good_name("player"),
        "bad team": is_obj & ~good_name("team"),
        "bad home_away": is_obj & ~F.coalesce(
            (typ("home_away") == "STRING") & F.variant_get(v, "$.home_away", "string").isin("home", "away"), F.lit(False)
        ),
        "bad counter": is_obj & ~(integral("goals") & integral("assists") & integral("yellow_cards") & integral("red_cards")),
        "unknown field": is_obj & unknown,
    }
    row = messages.agg(*[F.count(F.when(c, 1)).alias(f"c{i}") for i, c in enumerate(checks.values())])
    stack = F.array(*[F.struct(F.lit(k).alias("check"), F.col(f"c{i}").alias("messages")) for i, k in enumerate(checks)])
    return row.select(F.inline(stack))


# --- reference SQL (DuckDB) over the three topic tables, for checking the reports above ------

_ALL_TOPICS_SQL = (
    "(SELECT * FROM match_messages UNION ALL SELECT * FROM player_event_messages "
    "UNION ALL SELECT * FROM tail_messages)"
)

PARTITION_COUNTS_SQL = f"""
SELECT topic, "partition",
       COUNT(*)::BIGINT AS messages,
       MIN("offset")::BIGINT AS min_offset,
       MAX("offset")::BIGINT AS max_offset,
       COUNT(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       COALESCE(SUM(octet_length(value)), 0)::BIGINT AS value_bytes
FROM {_ALL_TOPICS_SQL} AS t
GROUP BY topic, "partition"
"""

DAILY_VOLUME_SQL = f"""
SELECT topic,
       CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       COUNT(*)::BIGINT AS messages,
       COALESCE(SUM(octet_length(value)), 0)::BIGINT AS value_bytes
FROM {_ALL_TOPICS_SQL} AS t
GROUP BY topic, CAST(timezone('UTC', "timestamp") AS DATE)
"""
