"""Queries against their DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from touchline.operators import csv_lines as C
from touchline.operators import messages as M
from touchline.plans import queries as Q

TABLES = ["csv_files", "match_csv", "match_messages", "player_event_messages", "tail_messages"]

CASES = [
    ("csv_file_line_counts", Q.csv_file_line_counts, C.FILE_LINE_COUNTS_SQL),
    ("csv_row_ids", Q.csv_row_ids, C.ROW_IDS_SQL),
    ("field_missing_profile", Q.field_missing_profile, C.FIELD_MISSING_PROFILE_SQL),
    ("missing_token_counts", Q.missing_token_counts, C.MISSING_TOKEN_COUNTS_SQL),
    ("csv_duplicate_lines", Q.csv_duplicate_lines, C.DUPLICATE_LINES_SQL),
    ("csv_team_summary", Q.csv_team_summary, C.CSV_TEAM_SUMMARY_SQL),
    ("topic_partition_counts", Q.topic_partition_counts, M.PARTITION_COUNTS_SQL),
    ("topic_daily_volume", Q.topic_daily_volume, M.DAILY_VOLUME_SQL),
]


def _duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, str(v))


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, folder, name, query, sql):
    got_df = query(spark, folder)
    cols, want = _duck(folder, sql)
    assert got_df.columns == cols
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(want)
    got.sort(key=lambda r: [_key(v) for v in r])
    want.sort(key=lambda r: [_key(v) for v in r])
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
