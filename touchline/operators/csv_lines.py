"""Match CSV lines: listing order, gap-free row ids, cleaning and profiles.

The lines arrive as one row per data line of a CSV file (``source_file``,
``line_no`` and the 62 match fields as text).  A separate list names the files
in ingest order; a file may be listed twice and then counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.classes import team_class, time_importance, total_match_goals
from touchline.functions.incidents import parse_incidents
from touchline.functions.text import MISSING_TOKENS, clean_boolean, clean_double, clean_text, is_missing
from touchline.operators.grouping import ordinal_within
from touchline.schemas import CSV_FIELD_NAMES

TEXT_FIELDS = ["League", "Home", "Away", "Round", "Date", "Time", "WIN"]
NUMBER_FIELDS = [
    "H_Score", "A_Score", "H_Shots_on_Goal", "A_Shots_on_Goal",
    "H_Fouls", "A_Fouls", "H_Corner_Kicks", "A_Corner_Kicks",
]


def listed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the listed files, tagged with ``file_ordinal``.

    A file listed twice yields its lines twice; lines of unlisted files are
    dropped.  The file list is small and is broadcast by the planner when its
    size allows.
    """
    listing = files.select("file_ordinal", F.col("file_name").alias("source_file"))
    return lines.join(listing, "source_file", "inner")


def file_starts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed file: file_ordinal, file_name, line_count and first_row_id.

    Only the per-file counts (one row per listed file) are ordered as a whole,
    to run the sum of the earlier files' counts.
    """
    counts = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
    per_file = files.join(counts, files["file_name"] == counts["source_file"], "left").select(
        "file_ordinal", "file_name", F.coalesce("_n", F.lit(0)).cast("long").alias("line_count")
    )
    earlier = Window.orderBy("file_ordinal").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("line_count").over(earlier), F.lit(0)) + 1
    return per_file.withColumn(
        "first_row_id", F.when(F.col("line_count") > 0, start).cast("long")
    )


def with_row_ids(files: DataFrame, lines: DataFrame, start_id: int = 1, starts: DataFrame | None = None) -> DataFrame:
    """Listed lines with a gap-free ``row_id`` in (file_ordinal, line_no) order.

    Lines are numbered inside each listed file in bounded buckets of
    ``line_no`` (so a huge file is spread over many tasks), then offset by the
    file's first id.  ``start_id`` is the id of the very first line;
    ``starts`` is the result of :func:`file_starts` if it is known already.
    """
    tagged = listed_lines(files, lines)
    numbered = ordinal_within(tagged, ["file_ordinal"], "line_no", out="_k")
    starts = (file_starts(files, lines) if starts is None else starts).select("file_ordinal", "first_row_id")
    return numbered.join(starts, "file_ordinal").withColumn(
        "row_id", (F.col("first_row_id") + F.col("_k") - 1 + (start_id - 1)).cast("long")
    ).drop("_k", "first_row_id")


def clean_fields(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed, cleaned fields: text with missing spellings as null, numbers as double.

    ``keep`` names extra columns carried unchanged (such as row_id).
    """
    keep = keep or []
    return lines.select(
        *keep,
        "source_file",
        "line_no",
        *[clean_text(F.col(c)).alias(c) for c in TEXT_FIELDS],
        *[clean_double(F.col(c)).alias(c) for c in NUMBER_FIELDS],
        clean_boolean(F.col("OVER_2_5")).alias("OVER_2_5"),
    )


def csv_match_summary(cleaned: DataFrame) -> DataFrame:
    """Match summary rows from cleaned lines carrying a row_id."""
    return cleaned.select(
        "row_id",
        F.col("Home").alias("home_team"),
        F.col("Away").alias("away_team"),
        "League", "Date", "Time", "Round", "H_Score", "A_Score", "WIN",
        total_match_goals(F.col("H_Score"), F.col("A_Score")).alias("total_match_goals"),
    )


def csv_team_summary(cleaned: DataFrame) -> DataFrame:
    """Per exact team text over home and away sides of cleaned lines."""
    def side(team: str, p: str) -> Column:
        return F.struct(
            F.col(team).alias("team"),
            F.col(f"{p}_Score").alias("goals"),
            F.col(f"{p}_Shots_on_Goal").alias("shots"),
            F.col(f"{p}_Fouls").alias("fouls"),
            F.col(f"{p}_Corner_Kicks").alias("corners"),
        )

    sides = cleaned.select(F.inline(F.array(side("Home", "H"), side("Away", "A"))))
    return sides.groupBy("team").agg(
        F.sum("goals").alias("total_goals"),
        F.sum("shots").alias("total_shots_on_goal"),
        F.sum("fouls").alias("total_fouls"),
        F.sum("corners").alias("total_corners"),
    ).withColumn("team_class", team_class(F.col("total_goals")))


def incidents_of_lines(lines: DataFrame) -> DataFrame:
    """One row per kept incident piece: source_file, line_no, position and the parsed fields."""
    return lines.select(
        "source_file", "line_no", F.posexplode(parse_incidents(F.col("INC"))).alias("pos", "i")
    ).select(
        "source_file",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("i").getField(n).alias(n) for n in ("minute", "type", "team", "player", "reason", "raw")],
    )


def csv_incident_summary(lines: DataFrame) -> DataFrame:
    """Per (Home, Away, Date, Time) of cleaned text: raw incidents of lines that have any.

    Incidents are counted inside each line's parsed array, so no row per
    incident is built before the aggregation.
    """
    inc = parse_incidents(F.col("INC"))
    per_line = lines.select(
        *[clean_text(F.col(c)).alias(c) for c in ("Home", "Away", "Date", "Time")],
        inc.alias("_inc"),
    ).where(F.size("_inc") > 0)
    counted = per_line.select(
        "Home", "Away", "Date", "Time",
        F.size(F.filter("_inc", lambda x: x.getField("raw").isNotNull())).cast("long").alias("_n"),
    )
    return counted.groupBy("Home", "Away", "Date", "Time").agg(
        F.sum("_n").alias("num_incidents")
    ).withColumn("time_importance", time_importance(F.col("num_incidents")))


def raw_incident_texts(lines: DataFrame) -> DataFrame:
    """Distinct unparsed incident texts with occurrences and distinct lines."""
    raw = incidents_of_lines(lines).where(F.col("raw").isNotNull())
    return raw.groupBy("raw").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("source_file", "line_no").alias("lines"),
    )


def cards_per_player(lines: DataFrame) -> DataFrame:
    """Yellow and red cards per parsed player name."""
    inc = incidents_of_lines(lines).where(F.col("type").isin("Yellow", "Red"))
    return inc.groupBy("player").agg(
        F.count(F.when(F.col("type") == "Yellow", 1)).alias("yellows"),
        F.count(F.when(F.col("type") == "Red", 1)).alias("reds"),
    )


def _field_cells(lines: DataFrame) -> DataFrame:
    """One (field, value) row per match field of every line (an unpivot in one pass)."""
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in CSV_FIELD_NAMES])
    return lines.select(F.inline(cells))


def field_missing_profile(lines: DataFrame) -> DataFrame:
    """Per match field: lines holding a missing-value spelling (or null) and lines with a value.

    All 62 fields are counted in one scan with conditional aggregates; the
    result is then unpivoted, so no row per cell is ever built.
    """
    aggs = []
    for c in CSV_FIELD_NAMES:
        aggs.append(F.count(F.when(is_missing(F.col(c)), 1)).alias(f"m_{c}"))
    row = lines.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    stack = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"m_{c}").alias("missing")) for c in CSV_FIELD_NAMES])
    return row.select("_rows", F.inline(stack)).select(
        "field", F.col("missing").cast("long").alias("missing"), (F.col("_rows") - F.col("missing")).alias("present")
    )


def missing_token_counts(lines: DataFrame) -> DataFrame:
    """Which missing-value spellings occur, how often and in how many fields.

    Each line first reduces to the (field, token) cells that hold a token, so
    only those cells travel to the aggregation.
    """
    tokens = [t for t in MISSING_TOKENS]
    cells = _field_cells(lines).where(F.col("value").isin(tokens))
    per_field = cells.groupBy("value", "field").agg(F.count(F.lit(1)).alias("_n"))
    return per_field.groupBy(F.col("value").alias("token")).agg(
        F.sum("_n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("fields"),
    )


def team_name_variants(lines: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) of team names that have several exact spellings."""
    names = lines.select(F.inline(F.array(
        F.struct(clean_text(F.col("Home")).alias("name")),
        F.struct(clean_text(F.col("Away")).alias("name")),
    ))).where(F.col("name").isNotNull())
    normal = F.lower(F.regexp_replace(F.col("name"), r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z", ""))
    per_spelling = names.groupBy(normal.alias("normal_name"), "name").agg(F.count(F.lit(1)).alias("_n"))
    return per_spelling.groupBy("normal_name").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("long").alias("occurrences")
    ).where(F.col("spellings") > 1)


def _line_digest() -> Column:
    """SHA-256 of the 62 match fields as exact text.

    Each field is led by its length in bytes and null is a lone dash, so
    different lines never read alike.
    """
    cells = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in CSV_FIELD_NAMES]
    return F.unhex(F.sha2(F.concat(*cells), 256))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines whose 62 match fields are equal as exact text (nulls equal).

    Lines group on a digest of their fields.  No two texts with the same
    SHA-256 are known, so it stands for the whole line, and the fields
    themselves are neither shuffled nor sorted.
    """
    keyed = lines.select(_line_digest().alias("_line"), "source_file", "line_no")
    grouped = keyed.groupBy("_line").agg(
        F.min(F.struct("source_file", "line_no")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
    )
    return grouped.where(F.col("copies") > 1).select(
        F.col("_first.source_file").alias("first_file"),
        F.col("_first.line_no").alias("first_line"),
        "copies",
        "files",
    )


# --- reference SQL (DuckDB) over csv_files and match_csv, for checking the operators above ---

def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOKENS_SQL = "(" + ", ".join(_sql_text(t) for t in MISSING_TOKENS) + ")"


def _clean_sql(name: str) -> str:
    return f'CASE WHEN "{name}" IN {_TOKENS_SQL} THEN NULL ELSE "{name}" END'


FILE_LINE_COUNTS_SQL = """
WITH counts AS (
  SELECT source_file, COUNT(*) AS n FROM match_csv GROUP BY source_file
), per_file AS (
  SELECT f.file_ordinal, f.file_name, COALESCE(c.n, 0)::BIGINT AS line_count
  FROM csv_files f LEFT JOIN counts c ON c.source_file = f.file_name
)
SELECT file_ordinal, file_name, line_count,
       CASE WHEN line_count > 0 THEN
         (COALESCE(SUM(line_count) OVER (ORDER BY file_ordinal
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1)::BIGINT
       END AS first_row_id
FROM per_file
"""

ROW_IDS_SQL = """
SELECT f.file_ordinal, m.source_file, m.line_no,
       ROW_NUMBER() OVER (ORDER BY f.file_ordinal, m.line_no)::BIGINT AS row_id
FROM csv_files f JOIN match_csv m ON m.source_file = f.file_name
"""

FIELD_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field,
       COUNT(*) FILTER (WHERE "{c}" IS NULL OR "{c}" IN {_TOKENS_SQL})::BIGINT AS missing,
       COUNT(*) FILTER (WHERE "{c}" IS NOT NULL AND "{c}" NOT IN {_TOKENS_SQL})::BIGINT AS present
FROM match_csv"""
    for c in CSV_FIELD_NAMES
)

MISSING_TOKEN_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, "{c}" AS token FROM match_csv WHERE "{c}" IN {_TOKENS_SQL}"""
    for c in CSV_FIELD_NAMES
)
MISSING_TOKEN_COUNTS_SQL = f"""
SELECT token, COUNT(*)::BIGINT AS occurrences, COUNT(DISTINCT field)::BIGINT AS fields
FROM ({MISSING_TOKEN_COUNTS_SQL}) AS cells
GROUP BY token
"""

_FIELD_LIST_SQL = ", ".join(f'"{c}"' for c in CSV_FIELD_NAMES)

DUPLICATE_LINES_SQL = f"""
SELECT min_line.f AS first_file, min_line.l AS first_line, copies, files
FROM (
  SELECT MIN({{'f': source_file, 'l': line_no}}) AS min_line,
         COUNT(*)::BIGINT AS copies, COUNT(DISTINCT source_file)::BIGINT AS files
  FROM match_csv
  GROUP BY {_FIELD_LIST_SQL}
  HAVING COUNT(*) > 1
) AS g
"""


def _side_sql(team: str, p: str) -> str:
    return (
        f"SELECT {_clean_sql(team)} AS team, "
        f"TRY_CAST({_clean_sql(p + '_Score')} AS DOUBLE) AS goals, "
        f"TRY_CAST({_clean_sql(p + '_Shots_on_Goal')} AS DOUBLE) AS shots, "
        f"TRY_CAST({_clean_sql(p + '_Fouls')} AS DOUBLE) AS fouls, "
        f"TRY_CAST({_clean_sql(p + '_Corner_Kicks')} AS DOUBLE) AS corners "
        "FROM listed"
    )


CSV_TEAM_SUMMARY_SQL = f"""
WITH listed AS (
  SELECT m.* FROM match_csv m JOIN csv_files f ON m.source_file = f.file_name
), sides AS (
  {_side_sql("Home", "H")}
  UNION ALL
  {_side_sql("Away", "A")}
)
SELECT team,
       SUM(goals) AS total_goals, SUM(shots) AS total_shots_on_goal,
       SUM(fouls) AS total_fouls, SUM(corners) AS total_corners,
       CASE WHEN SUM(goals) > 10 THEN 'super team'
            WHEN SUM(goals) > 5 THEN 'soccer team'
            ELSE 'average team' END AS team_class
FROM sides
GROUP BY team
"""
