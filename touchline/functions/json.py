"""JSON decoding of topic payloads with Spark's built-in JSON reader.

A payload counts as JSON only if it is valid UTF-8 and holds one value with
nothing after it.  Field names match exactly; a missing field or a value of the
wrong JSON type becomes null while the other fields survive (permissive
parsing with partial results).  A number in a text field is kept as its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.text import utf8_text
from touchline.schemas import PLAYER_EVENT

#: What Spark's JSON reader takes beyond the standard is switched off.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _marked(text: Column) -> tuple[Column, Column]:
    """A list of the text and a mark of its own, and the mark.

    Spark's reader stops after the first whole value.  The list's second
    element is the mark only if the text is exactly one value.
    """
    mark = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), mark


def _nothing_follows(value: Column, text: Column) -> Column:
    """Whether bytes that begin with a JSON value hold nothing else; skips over the value without reading it."""
    marked, mark = _marked(text)
    return F.coalesce(F.is_valid_utf8(value.cast("string")) & (F.get_json_object(marked, "$[1]") == mark), F.lit(False))


def is_json(value: Column) -> Column:
    """Whether bytes are one JSON value in valid UTF-8; false for null."""
    marked, mark = _marked(utf8_text(value))
    elements = F.from_json(marked, T.ArrayType(T.StringType()), STRICT)
    return F.coalesce(F.is_valid_utf8(value.cast("string")) & (F.get(elements, 1) == mark), F.lit(False))


def _text_fields(struct: T.StructType) -> list[str]:
    return [f.name for f in struct if isinstance(f.dataType, T.StringType)]


def _may_be_no_text(row: Column, struct: T.StructType) -> Column:
    """Whether a text field of a decoded object reads like a flag, a list or an object."""
    found = F.lit(False)
    for name in _text_fields(struct):
        found = found | F.coalesce(row.getField(name).rlike(r"^(true\z|false\z|[\[{])"), F.lit(False))
    return found


def _only_texts(row: Column, source: Column, struct: T.StructType) -> Column:
    """The decoded object with null for text fields that hold a flag, a list or an object in ``source``."""
    parsed = F.try_parse_json(source)

    def field(f: T.StructField) -> Column:
        value = row.getField(f.name)
        if isinstance(f.dataType, T.StringType):
            kind = F.schema_of_variant(F.try_variant_get(parsed, f"$['{f.name}']", "variant"))
            value = F.when(kind.rlike("^(BOOLEAN|ARRAY|OBJECT)"), F.lit(None)).otherwise(value)
        return value.alias(f.name)

    return F.struct(*map(field, struct))


def match_array(value: Column, match: T.StructType) -> Column:
    """The matches in the bytes of a message: the elements of an array, or a lone object; null for anything else.

    A null or non-object element gives an all-null match.
    """
    text = utf8_text(value)
    direct = F.from_json(text, T.ArrayType(match), STRICT)
    # Spark's reader gives up on a whole array when one element is not an object.
    elements = F.from_json(text, T.ArrayType(T.StringType()), STRICT)
    by_element = F.transform(elements, lambda e: F.from_json(e, match, STRICT))
    matches = F.coalesce(direct, by_element)
    sources = F.when(text.rlike(r"^\s*\["), elements).otherwise(F.array(text))
    checked = F.when(
        F.exists(matches, lambda m: _may_be_no_text(m, match)),
        F.transform(F.arrays_zip(matches.alias("m"), sources.alias("s")), lambda x: _only_texts(x["m"], x["s"], match)),
    ).otherwise(matches)
    return F.when(_nothing_follows(value, text), checked)


def player_event(value: Column, text: Column | None = None) -> Column:
    """The player event in the bytes of a message; all fields are null unless they are a JSON object.

    ``text`` is a column that holds ``utf8_text(value)`` already.  Without it
    Spark decodes the bytes anew for each use of the text below.
    """
    text = utf8_text(value) if text is None else text
    event = F.from_json(F.when(_nothing_follows(value, text), text), PLAYER_EVENT, STRICT)
    return F.when(_may_be_no_text(event, PLAYER_EVENT), _only_texts(event, text, PLAYER_EVENT)).otherwise(event)
