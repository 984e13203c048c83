"""Ingest: match CSV lines to keyed JSON messages on the raw-matches topic.

Lines of the listed files get gap-free row ids in list order.  Each line
becomes one message: key ``{"row_id": N}`` and a JSON object of its 62
fields, where missing-value spellings are null, columns that hold only
numbers in their file are numbers, ``True``/``False`` are booleans and the
incident text is replaced by its parsed incident list.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.incidents import incident_map, parse_incidents
from touchline.functions.text import MISSING_TOKENS, NUMBER
from touchline.operators.csv_lines import file_starts, with_row_ids
from touchline.schemas import CSV_FIELD_NAMES, JSON_NAME
from touchline.session import write_and_reload
from touchline.sources.topics import Topic

log = logging.getLogger(__name__)

TRUE_TEXT = ["True", "TRUE", "true"]
FALSE_TEXT = ["False", "FALSE", "false"]


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(values: list[str]) -> str:
    return "(" + ", ".join(_sql_text(v) for v in values) + ")"


def _missing_sql(name: str) -> str:
    return f"(`{name}` IS NULL OR `{name}` IN {_in_list(MISSING_TOKENS)})"


def numeric_flags_sql(name: str) -> str:
    """SQL text of the per-file flag: every non-missing value of the field reads as a finite number."""
    finite = f"abs(try_cast(`{name}` AS DOUBLE)) < double('Infinity')"
    return f"coalesce(bool_and({_missing_sql(name)} OR coalesce(`{name}` RLIKE {_sql_text(NUMBER)} AND {finite}, false)), true)"


def json_value_sql(name: str) -> str:
    """SQL text of one field's JSON value (for all fields but the incident list).

    One expression string per field keeps a 62-field projection quick to
    build on the driver: the JVM parses each string once instead of the
    driver assembling the expression call by call.
    """
    quoted = f"to_json(array(`{name}`))"
    return (
        f"CASE WHEN {_missing_sql(name)} THEN 'null' "
        f"WHEN `_num_{name}` THEN CAST(try_cast(`{name}` AS DOUBLE) AS STRING) "
        f"WHEN `{name}` IN {_in_list(TRUE_TEXT)} THEN 'true' "
        f"WHEN `{name}` IN {_in_list(FALSE_TEXT)} THEN 'false' "
        f"ELSE substr({quoted}, 2, length({quoted}) - 2) END"
    )


def numeric_columns(lines: DataFrame) -> DataFrame:
    """Per source_file, one flag per field: every non-missing value reads as a number.

    One pass over the lines with 61 boolean aggregates; the result has one
    row per file.
    """
    fields = [c for c in CSV_FIELD_NAMES if c != "INC"]
    return lines.groupBy("source_file").agg(*[F.expr(numeric_flags_sql(c)).alias(f"_num_{c}") for c in fields])


def encode_messages(numbered: DataFrame, flags: DataFrame) -> DataFrame:
    """row_id, key and value text of each numbered line."""
    joined = numbered.join(flags, "source_file", "left")
    parts = []
    for n in CSV_FIELD_NAMES:
        value = F.to_json(F.transform(parse_incidents(F.col(n)), incident_map)) if n == "INC" else F.expr(json_value_sql(n))
        parts.append(F.concat(F.lit('"' + JSON_NAME.get(n, n) + '": '), value))
    return joined.select(
        "row_id",
        F.format_string('{"row_id": %d}', F.col("row_id")).alias("key"),
        F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}")).alias("value"),
    )


def ingest_matches(
    files: DataFrame,
    lines: DataFrame,
    topic: Topic | None = None,
    start_id: int = 1,
) -> DataFrame:
    """Encode every listed line as a keyed message and publish it to ``topic``.

    Returns row_id, key, value.  With a topic, the messages are written once
    and the returned rows are read back from what was published, so the
    encoding is not computed twice.
    """
    starts, _ = write_and_reload(file_starts(files, lines), "file-starts")
    for gap in starts.where("line_count = 0").orderBy("file_ordinal").toLocalIterator():
        log.warning("match file %d (%s) has no lines and is skipped", gap.file_ordinal, gap.file_name)
    numbered = with_row_ids(files, lines, start_id, starts)
    messages = encode_messages(numbered, numeric_columns(lines))
    if topic is None:
        return messages
    out = messages.select(
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        F.lit(topic.name).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(8)).cast("int").alias("partition"),
        F.col("row_id").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    topic.write(out)
    published = topic.read(lines.sparkSession)
    return published.select(
        F.get_json_object(F.col("key").cast("string"), "$.row_id").cast("long").alias("row_id"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
