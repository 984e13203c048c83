"""Schemas of the match record, incidents, player events and topic messages."""

from __future__ import annotations

from pyspark.sql import types as T

# Incident as carried inside a match: either the five parsed fields or `raw`.
INCIDENT = T.StructType(
    [
        T.StructField("minute", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

_D = T.DoubleType()
_S = T.StringType()
_B = T.BooleanType()

# The 62 match fields in message order, named as in the match files' headers.
MATCH_FIELDS: list[tuple[str, T.DataType]] = (
    [("HomeScore", T.IntegerType())]
    + [(n, _D) for n in ("H_Throw_in", "A_Throw_in", "H_Yellow_Cards", "A_Yellow_Cards")]
    + [("League", _S), ("Home", _S), ("Away", _S), ("INC", T.ArrayType(INCIDENT))]
    + [("Round", _S), ("Date", _S), ("Time", _S)]
    + [(n, _D) for n in ("H_Score", "A_Score", "HT_H_Score", "HT_A_Score")]
    + [("WIN", _S)]
    + [(n, _D) for n in ("H_BET", "X_BET", "A_BET", "WIN_BET")]
    + [(n, _B) for n in ("OVER_2.5", "OVER_3.5", "H_15", "A_15", "H_45_50", "A_45_50", "H_90", "A_90")]
    + [(n, _D) for n in ("H_Missing_Players", "A_Missing_Players", "Missing_Players")]
    + [("H_Ball_Possession", _S), ("A_Ball_Possession", _S)]
    + [
        (side + stat, _D)
        for stat in (
            "Goal_Attempts",
            "Shots_on_Goal",
            "Attacks",
            "Dangerous_Attacks",
            "Shots_off_Goal",
            "Blocked_Shots",
            "Free_Kicks",
            "Corner_Kicks",
            "Offsides",
            "Throw_in0",
            "Goalkeeper_Saves",
            "Fouls",
            "Yellow_Cards0",
        )
        for side in ("H_", "A_")
    ]
    + [("Game Link", _S), ("match_result_category", _S)]
)

MATCH_FIELD_NAMES = [n for n, _ in MATCH_FIELDS]
MATCH_TYPES = dict(MATCH_FIELDS)

# Column names of the tabular CSV form, where `.` and space became `_`.
CSV_NAME = {"OVER_2.5": "OVER_2_5", "OVER_3.5": "OVER_3_5", "Game Link": "Game_Link"}
CSV_FIELD_NAMES = [CSV_NAME.get(n, n) for n in MATCH_FIELD_NAMES]
JSON_NAME = {v: k for k, v in CSV_NAME.items()}


def match_struct(fields: list[str] | None = None) -> T.StructType:
    """Struct of the named match fields (all 62 when None), in message order.

    Passing only the fields a query reads keeps the JSON decoder from
    materialising the other columns.
    """
    names = MATCH_FIELD_NAMES if fields is None else [n for n in MATCH_FIELD_NAMES if n in set(fields)]
    return T.StructType([T.StructField(n, MATCH_TYPES[n]) for n in names])


PLAYER_EVENT = T.StructType(
    [
        T.StructField("match_id", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("goals", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("yellow_cards", T.IntegerType()),
        T.StructField("red_cards", T.IntegerType()),
        T.StructField("home_away", T.StringType()),
    ]
)

PLAYER_FIELDS = [f.name for f in PLAYER_EVENT.fields]
COUNTERS = ["goals", "assists", "yellow_cards", "red_cards"]

# Columns of a message-broker record, as Spark's Kafka source yields them.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
MESSAGE_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
