"""Byte decoding and missing-value handling as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value in the match files (the default NA tokens of
# the pandas CSV reader), matched exactly and case-sensitively.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Python's str.isspace() set: Unicode White_Space plus the four separators
# U+001C..U+001F, which Java's \s leaves out even in Unicode mode.
WS = r"[\s\x{1c}-\x{1f}]"


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The spellings as one SQL array literal: a single expression per use instead
# of one literal per spelling keeps wide plans (62 fields) quick to build.
_MISSING_ARRAY_SQL = "array(" + ", ".join(_sql_string(t) for t in MISSING_TOKENS) + ")"


def is_missing(col: Column) -> Column:
    """True when the text is null or one of the missing-value spellings."""
    return col.isNull() | F.array_contains(F.expr(_MISSING_ARRAY_SQL), col)


def clean_text(col: Column) -> Column:
    """The text, or null for a missing-value spelling; no trimming."""
    return F.when(~is_missing(col), col)


#: Decimal numbers as text; type suffixes such as 12d and words such as Infinity are none.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def clean_double(col: Column) -> Column:
    """Text read as a double; missing spellings and non-numbers give null."""
    return F.when(col.rlike(NUMBER), clean_text(col)).try_cast("double")


def clean_boolean(col: Column) -> Column:
    """True/TRUE/true and False/FALSE/false as booleans, anything else null."""
    return F.when(col.isin("True", "TRUE", "true"), F.lit(True)).when(col.isin("False", "FALSE", "false"), F.lit(False))


def strip_ws(col: Column) -> Column:
    """Remove white space (as Python's str.strip() sees it) from both ends."""
    return F.regexp_replace(col, r"(?U)^" + WS + r"+|" + WS + r"+\z", "")
