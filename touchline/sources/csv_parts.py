"""Match CSV parts: files whose headers may list the fields in any order or lack some.

A part is bound by column *name*, never by position: each file's header tells
where every field stands, and fields that it lacks become null, as do empty
ones.  Every other value stays text exactly as the file holds it (missing-value
spellings are left for the cleaning step).

A quoted field may hold line breaks, so a line of text isn't always a row.
Large files are still read in many ranges at once: the quotes of every range
are counted first, and the running sum over a file's ranges (a small table)
tells whether a range begins inside a quoted field.  Ranges without line
breaks in fields, which are most, are then parsed line by line where they
stand.  Only the lines of the others are put in order, to join those that
belong to one row.

A listed part that does not exist is reported and skipped.
"""

from __future__ import annotations

import csv
import io
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.schemas import CSV_FIELD_NAMES
from touchline.session import write_and_reload

log = logging.getLogger(__name__)

# File header spellings that are not valid plain column names, and their column names.
HEADER_TO_COLUMN = {"OVER_2.5": "OVER_2_5", "OVER_3.5": "OVER_3_5", "Game Link": "Game_Link"}

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_OPTIONS = {
    "escape": '"', "mode": "PERMISSIVE", "emptyValue": "", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _row_path(uri: Column) -> Column:
    """The path in a row's file URI, without scheme or authority and unescaped."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), _SCHEME, "")


def _data_files(spark: SparkSession, parts: list[tuple[int, str, str]]) -> list[tuple[int, str, str, str]]:
    """(ordinal, name, path, location) of every data file of every part that exists."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    found = []
    for ordinal, name, location in parts:
        p = jvm.org.apache.hadoop.fs.Path(location)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            log.warning("part %d (%s) is missing at %s and is skipped", ordinal, name, location)
            continue
        for st in fs.listStatus(p):
            path = st.getPath()
            if st.isFile() and st.getLen() and not path.getName().startswith(("_", ".")):
                found.append((ordinal, name, path.toUri().getPath(), path.toString()))
    return found


def _field_places(header: str) -> list[int | None]:
    """Where each match field stands in a header line; None for fields that it lacks."""
    names = [HEADER_TO_COLUMN.get(n, n) for n in next(csv.reader(io.StringIO(header.lstrip("﻿"))))]
    return [names.index(c) if c in names else None for c in CSV_FIELD_NAMES]


def read_rows(spark: SparkSession, locations: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of CSV files as text, and their ranges.

    Rows have path, start (of the range in which they begin), nth (from 1
    within the range, the file's header included) and text.  Ranges have path,
    start, n (rows) and head (the first line).  Quotes stand only in quoted
    fields, where they are doubled.  Blank lines between rows are left out.
    """
    text = F.col("value")
    lines, _ = write_and_reload(
        spark.read.option("lineSep", "\n").text(locations).select(
            _row_path(F.col("_metadata.file_path")).alias("path"), F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("seq"), F.regexp_replace(text, r"\r\z", "").alias("text"), text.endswith("\r").alias("cr"),
            (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))).alias("quotes"),
        ),
        "csv-lines",
    )
    range_key = ["path", "start"]
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges, _ = write_and_reload(
        lines.groupBy(*range_key).agg(
            F.min("seq").alias("first"), F.count(F.lit(1)).alias("lines"), F.sum("quotes").alias("quotes"), F.min_by("text", "seq").alias("head"),
            F.max((F.col("quotes") % 2 == 1) | (F.col("text") == "")).alias("uneven"),
        ).withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2),
        "csv-ranges",
    )
    is_plain = ~F.col("uneven") & (F.col("open") == 0)
    plain = lines.join(ranges.where(is_plain).select(*range_key, "first"), range_key).select(
        *range_key, (F.col("seq") - F.col("first") + 1).alias("nth"), "text"
    )

    in_order = Window.partitionBy(*range_key).orderBy("seq")
    before = F.col("open") + F.coalesce(F.sum("quotes").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    outside = (F.col("before") % 2 == 0)
    begins = outside & (F.col("text") != "")
    loose, _ = write_and_reload(
        lines.join(ranges.where(~is_plain).select(*range_key, "open"), range_key).withColumn("before", before)
        .where(begins | ~outside).withColumn("nth", F.sum(begins.cast("long")).over(in_order))
        .select(*range_key, "seq", "nth", "text", "cr"),
        "csv-loose-lines",
    )
    counted = ranges.join(loose.groupBy(*range_key).agg(F.max("nth").alias("begun")), range_key, "left").select(
        *range_key, F.when(is_plain, F.col("lines")).otherwise(F.coalesce("begun", F.lit(0))).alias("n"), "head"
    )
    # Lines before a range's first row belong to the last row that began in an earlier range.
    last_begun = F.last(F.when(F.col("n") > 0, F.struct("start", F.col("n").alias("nth"))), ignorenulls=True).over(earlier)
    owner = counted.select(*range_key, last_begun.alias("owner"))
    place = F.when(F.col("nth") > 0, F.struct("start", "nth")).otherwise(F.col("owner"))
    pieces = F.array_sort(F.collect_list(F.struct("start", "seq", "text", "cr")))
    # A line's own end is part of a field unless the row ends there.
    joined = F.aggregate(
        F.slice("pieces", F.lit(2), F.size("pieces")), F.struct(F.get("pieces", 0)["text"].alias("text"), F.get("pieces", 0)["cr"].alias("cr")),
        lambda row, x: F.struct(F.concat(row["text"], F.when(row["cr"], "\r\n").otherwise("\n"), x["text"]).alias("text"), x["cr"].alias("cr")),
    )["text"]
    mended = (
        loose.join(owner, range_key).groupBy("path", place.alias("place")).agg(pieces.alias("pieces"))
        .select("path", "place.start", "place.nth", joined.alias("text"))
    )
    return plain.unionByName(mended), counted


def read_csv_parts(spark: SparkSession, parts: list[tuple[int, str, str]]) -> DataFrame:
    """Lines of the listed parts as ``file_ordinal, source_file, line_no`` and the 62 fields as text.

    ``parts`` lists (ordinal, name, path); a path is a CSV file or a folder of
    CSV files, each with its own header line.  Quoted fields may hold commas,
    doubled quotes and line breaks.
    """
    files = _data_files(spark, parts)
    if not files:
        return spark.createDataFrame([], "file_ordinal int, source_file string, line_no int").select(
            "*", *[F.lit(None).cast("string").alias(c) for c in CSV_FIELD_NAMES]
        )
    listing = spark.createDataFrame([f[:3] for f in files], "file_ordinal int, source_file string, path string")
    rows, ranges = read_rows(spark, sorted({f[3] for f in files}))

    headers = [r["head"] for r in ranges.where("start = 0").select("head").distinct().collect()]
    layouts = spark.createDataFrame([(h, _field_places(h)) for h in headers], "head string, places array<int>")
    # A part folder may hold several files: they follow each other in name order.  Headers are no lines.
    is_first = (F.col("start") == 0).cast("long")
    earlier = Window.partitionBy("file_ordinal").orderBy("path", "start").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.join(listing, "path").withColumn("shift", F.coalesce(F.sum(F.col("n") - is_first).over(earlier), F.lit(0)) - is_first)
    layout_of = ranges.where("start = 0").join(layouts, "head").select("path", "places")
    width = max(len(next(csv.reader(io.StringIO(h)))) for h in headers)
    values = F.from_csv("text", F.lit(", ".join(f"c{i} string" for i in range(width))), _OPTIONS)
    parsed = (
        rows.join(placed.drop("n", "head"), ["path", "start"]).withColumn("line_no", (F.col("nth") + F.col("shift")).cast("int"))
        .where((F.col("start") > 0) | (F.col("nth") > 1)).join(layout_of, "path").withColumn("row", values)
        .withColumn("values", F.array(*[F.col("row").getField(f"c{i}") for i in range(width)]))
    )
    fields = [F.get("values", F.get("places", i)).alias(c) for i, c in enumerate(CSV_FIELD_NAMES)]
    return parsed.select("file_ordinal", "source_file", "line_no", *fields)
