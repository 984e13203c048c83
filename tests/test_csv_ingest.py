"""CSV lines to messages and CSV parts to lines, on small files made up for the tests."""

from __future__ import annotations

import csv
import json
import logging
import random

import pytest

from touchline.operators import csv_lines as C
from touchline.plans.ingest import ingest_matches
from touchline.schemas import CSV_FIELD_NAMES, JSON_NAME
from touchline.sources.csv_parts import read_csv_parts, read_rows
from touchline.sources.topics import Topic


def lines(spark, rows):
    """Rows of (source_file, line_no, fields); fields that aren't given hold NA."""
    schema = "source_file string, line_no int, " + ", ".join(f"`{c}` string" for c in CSV_FIELD_NAMES)
    return spark.createDataFrame([(f, n, *(fields.get(c, "NA") for c in CSV_FIELD_NAMES)) for f, n, fields in rows], schema)


def listed(spark, *names):
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "file_ordinal int, file_name string")


def test_every_listed_line_becomes_a_message(spark, tmp_path, caplog):
    table = lines(spark, [
        ("b.csv", 1, {"Home": 'Ayr "A"', "H_Score": "2", "A_Score": "Infinity", "OVER_2_5": "True", "INC": "['23 Yellow_Home-Ada(Foul)', 'kick off']"}),
        ("b.csv", 2, {"Home": "7", "H_Score": "3.0", "A_Score": "1"}),
        ("a.csv", 1, {"Home": "7", "H_Score": "12d"}), ("other.csv", 1, {}),
    ])
    with caplog.at_level(logging.WARNING):
        found = ingest_matches(listed(spark, "b.csv", "gone.csv", "a.csv"), table, Topic(str(tmp_path / "topic"), "raw"), start_id=5)
        rows = sorted(found.collect())
    assert "gone.csv" in caplog.text and "a.csv" not in caplog.text
    assert [(r.row_id, json.loads(r.key)) for r in rows] == [(n, {"row_id": n}) for n in (5, 6, 7)]
    first, second, third = (json.loads(r.value) for r in rows)
    assert set(first) == {JSON_NAME.get(c, c) for c in CSV_FIELD_NAMES}
    assert (first["Home"], first["H_Score"], first["A_Score"], first["OVER_2.5"], first["League"]) == ('Ayr "A"', 2, "Infinity", True, None)
    assert first["INC"] == [{"minute": "23", "team": "Home", "type": "Yellow", "player": "Ada", "reason": "Foul"}, {"raw": "kick off"}]
    assert (second["Home"], second["H_Score"], second["A_Score"], second["INC"]) == ("7", 3, "1", [])
    assert (third["Home"], third["H_Score"]) == (7, "12d")


def test_csv_summaries(spark):
    goals = {"Home": "Ayr", "Away": "Bex", "Date": "d", "Time": "t", "H_Score": "6.0", "A_Score": "1", "INC": "['kick off', 'break']"}
    table = lines(spark, [("a.csv", 1, goals), ("a.csv", 2, goals), ("b.csv", 1, goals | {"Home": "None", "INC": "[]"})])
    assert sorted(map(tuple, C.csv_team_summary(C.clean_fields(table)).collect()), key=repr) == sorted([
        ("Ayr", 12.0, None, None, None, "super team"), ("Bex", 3.0, None, None, None, "average team"), (None, 6.0, None, None, None, "soccer team"),
    ], key=repr)
    assert [tuple(r) for r in C.csv_incident_summary(table).collect()] == [("Ayr", "Bex", "d", "t", 4, "medium importance")]
    assert [tuple(r) for r in C.duplicate_lines(table).collect()] == [("a.csv", 1, 2, 1)]
    assert sorted(map(tuple, C.raw_incident_texts(table).collect())) == [("break", 2, 2), ("kick off", 2, 2)]


def test_duplicate_lines_are_equal_in_every_field(spark):
    """Nulls equal nulls only, and text that moves into the next field makes another line."""
    fields = [
        {"Home": "Ayr", "Away": "Bex"}, {"Home": "AyrB", "Away": "ex"}, {"Home": "Ayr", "Away": None}, {"Home": None, "Away": "Ayr"},
        {"Home": "Ayr", "Away": ""}, {"Home": "Ayr", "Away": "-"}, {"Home": "ayr", "Away": "Bex"}, {"Home": "3:Ayr", "Away": "é"}, {},
    ]
    table = lines(spark, [("a.csv", n, f) for n, f in enumerate(fields)])
    assert C.duplicate_lines(table).isEmpty()
    again = lines(spark, [("b.csv", 7, fields[2]), ("a.csv", 5, fields[2]), (None, 9, fields[8]), ("a.csv", None, fields[8]), ("a.csv", 3, fields[3])])
    found = C.duplicate_lines(table.union(again))
    assert sorted(map(tuple, found.collect()), key=repr) == [("a.csv", 2, 3, 2), ("a.csv", 3, 2, 1), (None, 9, 3, 1)]
    shuffled = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in x or "Aggregate" in x]
    assert shuffled and not any("INC#" in x for x in shuffled)


def test_parts_are_read_by_column_name_in_list_order(spark, tmp_path, caplog):
    folder = tmp_path / "part two+%20.csv"
    folder.mkdir()
    (tmp_path / "part one.csv").write_text('Home,OVER_2.5,Away\nAyr,True,"Bex, ""B""\nand C"\nCod,NA,\n')
    (folder / "2.csv").write_text("Away,Home\nX,Y\n")
    (folder / "1.csv").write_text("Away,Home\nV,W\nT,U\n")
    parts = [(1, "two", str(folder)), (2, "gone", str(tmp_path / "gone.csv")), (3, "one", str(tmp_path / "part one.csv"))]
    with caplog.at_level(logging.WARNING):
        found = read_csv_parts(spark, parts).select("file_ordinal", "source_file", "line_no", "Home", "Away", "OVER_2_5", "League")
    assert "gone.csv" in caplog.text
    assert sorted(map(tuple, found.collect())) == [
        (1, "two", 1, "W", "V", None, None), (1, "two", 2, "U", "T", None, None), (1, "two", 3, "Y", "X", None, None),
        (3, "one", 1, "Ayr", 'Bex, "B"\nand C', "True", None), (3, "one", 2, "Cod", None, "NA", None),
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_part_is_read_in_many_ranges(spark, tmp_path, end):
    """Fields with line breaks, quotes and commas come back as the csv module reads them, wherever a range ends."""
    rng = random.Random(7)
    pieces = ["a", "B c", ",", '"', end, end + end, "é", " ", "x" * 30]
    rows = [["".join(rng.choices(pieces, k=rng.randrange(5))) for _ in range(3)] for _ in range(400)]
    rows[100] = ["x", end.join(["long"] * 300), "y"]
    path = tmp_path / "large.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator=end, quoting=csv.QUOTE_ALL)
        writer.writerow(["Away", "Game Link", "Home"])
        writer.writerows(rows[:200])
        f.write(end + end)
        writer.writerows(rows[200:])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        ranges = read_rows(spark, [str(path)])[1]
        found = read_csv_parts(spark, [(1, "large", str(path))]).select("line_no", "Away", "Game_Link", "Home").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert ranges.count() > 10
    assert [tuple(r)[1:] for r in sorted(found, key=lambda r: r.line_no)] == [tuple(x or None for x in row) for row in rows]
    assert sorted(r.line_no for r in found) == list(range(1, 401))
