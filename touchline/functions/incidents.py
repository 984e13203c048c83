"""The match-site incident grammar as built-in column expressions.

Incident text arrives as the text of a list literal, such as
``['23 Yellow_Home-Ada Pel(Foul)', 'kick off']``.  It is cut into pieces and
each piece is either parsed into (minute, type, team, player, reason) or kept
as ``raw`` text.  The rules mirror Python's string and regex semantics (which
the match site's own tooling used) in Java regex terms: ``\\z`` instead of
``$``, Unicode classes, ``.`` stopping only at ``\\n``, and the extra white
space characters U+001C..U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import WS, is_missing, strip_ws

# One piece: minute (digits, optional +, optional digits), white space, a label
# of ASCII letters and _, an optional dash, optional white space, the shortest
# player text, then the shortest reason text in parentheses.
PIECE_PATTERN = (
    r"(?U)(?d)^(\d+\+?\d*)" + WS + r"+([A-Za-z_]+)-?" + WS + r"*(.*?)\((.*?)\)"
)
# Separator between pieces: quote, comma, optional white space, quote.
SEPARATOR = r"(?U)'," + WS + r"*'"


def incident_pieces(inc_text: Column) -> Column:
    """Non-empty, trimmed pieces of the incident text, in order (array<string>).

    A missing-value spelling, empty text or ``[]`` gives an empty array.
    """
    body = F.regexp_replace(inc_text, r"^[\[\]]+|[\[\]]+\z", "")
    body = F.regexp_replace(body, r"^'+|'+\z", "")
    pieces = F.split(body, SEPARATOR)
    pieces = F.transform(pieces, lambda p: F.regexp_replace(strip_ws(p), r"^'+|'+\z", ""))
    pieces = F.filter(pieces, lambda p: p != "")
    empty = F.array().cast("array<string>")
    return F.when(is_missing(inc_text) | (inc_text == "[]"), empty).otherwise(pieces)


def parse_piece(piece: Column) -> Column:
    """struct<minute, type, team, player, reason, raw> for one piece."""
    matched = piece.rlike(PIECE_PATTERN)
    label = F.regexp_extract(piece, PIECE_PATTERN, 2)

    def group(i: int) -> Column:
        return F.regexp_extract(piece, PIECE_PATTERN, i)

    return F.when(
        matched,
        F.struct(
            group(1).alias("minute"),
            F.regexp_extract(label, r"^([^_]*)", 1).alias("type"),
            F.regexp_extract(label, r"^[^_]*_(.*)", 1).alias("team"),
            strip_ws(group(3)).alias("player"),
            strip_ws(group(4)).alias("reason"),
            F.lit(None).cast("string").alias("raw"),
        ),
    ).otherwise(
        F.struct(
            F.lit(None).cast("string").alias("minute"),
            F.lit(None).cast("string").alias("type"),
            F.lit(None).cast("string").alias("team"),
            F.lit(None).cast("string").alias("player"),
            F.lit(None).cast("string").alias("reason"),
            piece.alias("raw"),
        )
    )


def parse_incidents(inc_text: Column) -> Column:
    """array<struct<minute, type, team, player, reason, raw>> in input order."""
    return F.transform(incident_pieces(inc_text), parse_piece)


def incident_map(incident: Column) -> Column:
    """The incident as a map of its present fields, as it is sent on the wire.

    A raw incident is ``{raw}``; a parsed one has the five parsed fields.
    """
    return F.when(
        incident.getField("raw").isNotNull(), F.create_map(F.lit("raw"), incident.getField("raw"))
    ).otherwise(
        F.create_map(
            F.lit("minute"), incident.getField("minute"),
            F.lit("team"), incident.getField("team"),
            F.lit("type"), incident.getField("type"),
            F.lit("player"), incident.getField("player"),
            F.lit("reason"), incident.getField("reason"),
        )
    )
