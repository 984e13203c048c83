"""Named queries over a folder of tables: each takes (spark, folder) and returns a DataFrame.

The folder holds the tables as ``<name>.parquet``: ``csv_files`` and
``match_csv`` (match CSV lines), and the topics ``match_messages``,
``player_event_messages`` and ``tail_messages`` kept in the columns of a
message-broker source.  Queries that publish tables or run streams write below
the shared checkpoint folder of the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.classes import total_match_goals
from touchline.operators import csv_lines as C
from touchline.operators import match_reports as R
from touchline.operators import messages as M
from touchline.operators import matches as MT
from touchline.operators import players as P
from touchline.sources.sinks import SnapshotPublisher
from touchline.sources.tables import read_table
from touchline.sources.topics import Topic, file_topic
from touchline.session import work_dir

TOPICS = ["match_messages", "player_event_messages", "tail_messages"]


def _matches(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    return MT.decode_matches(read_table(spark, folder, "match_messages"), fields)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return P.decode_events(read_table(spark, folder, "player_event_messages"))


def _all_topics(spark: SparkSession, folder: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [read_table(spark, folder, t) for t in TOPICS])


def _csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "csv_files"), read_table(spark, folder, "match_csv")


# --- batch summaries of the processed-matches topic -------------------------------------

def _published(spark: SparkSession, df: DataFrame, table: str, tables: str | None) -> DataFrame:
    """Replace ``table`` below the folder ``tables`` by a new version and return that.

    Without a folder the table goes to one of this run's own, below the shared folder.
    """
    publisher = SnapshotPublisher(spark, f"{tables.rstrip('/')}/{table}" if tables else work_dir(spark, table))
    publisher.publish({table: df})
    return publisher.read(table)


def _match_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    return MT.match_summary(_matches(spark, folder, MT.MATCH_SUMMARY_FIELDS))


def _team_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    return MT.team_summary(_matches(spark, folder, MT.SIDE_FIELDS))


def _incident_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    return MT.incident_summary(_matches(spark, folder, MT.INCIDENT_SUMMARY_FIELDS))


def match_summary(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Decoded matches with teams, scores, result and total goals, written to the match_summary table."""
    return _published(spark, _match_summary_rows(spark, folder), "match_summary", tables)


def team_summary(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Per-team totals over home and away sides with a team class, written to the team_summary table."""
    return _published(spark, _team_summary_rows(spark, folder), "team_summary", tables)


def incident_summary(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Unparsed incidents per match key with an importance class, written to the incident_summary table."""
    return _published(spark, _incident_summary_rows(spark, folder), "incident_summary", tables)


def incident_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any twenty rows of the incident summary."""
    return _incident_summary_rows(spark, folder).limit(20)


def team_top20(spark: SparkSession, folder: str) -> DataFrame:
    order = [F.col("total_goals").desc_nulls_last(), F.col("team").asc_nulls_first()]
    return P.top_k(_team_summary_rows(spark, folder), order, 20)


def batch_match_reports(spark: SparkSession, folder: str) -> DataFrame:
    from touchline.plans.batch import run_batch_reports
    from touchline.sources.sinks import TableSink, counts_frame

    sink = TableSink(work_dir(spark, "batch_match_reports"))
    counts = run_batch_reports(spark, file_topic(folder, "match_messages"), sink)
    return counts_frame(spark, counts)


# --- match reports -----------------------------------------------------------------------

def league_team_totals(spark, folder):
    return R.league_team_totals(_matches(spark, folder, R.LEAGUE_TEAM_FIELDS))


def team_results_record(spark, folder):
    return R.team_results_record(_matches(spark, folder, R.RECORD_FIELDS))


def league_standings(spark, folder):
    return R.league_standings(_matches(spark, folder, R.STANDINGS_FIELDS))


def head_to_head(spark, folder):
    return R.head_to_head(_matches(spark, folder, R.H2H_FIELDS))


def team_form_last5(spark, folder):
    return R.team_form_last5(_matches(spark, folder, R.FORM_FIELDS))


def in_play_outcomes(spark, folder):
    """How matches went on to end, for each minute and goal difference."""
    return R.in_play_outcomes(_matches(spark, folder, R.IN_PLAY_FIELDS))


def scoreline_distribution(spark, folder):
    return R.scoreline_distribution(_matches(spark, folder, R.SCORE_FIELDS))


def halftime_comebacks(spark, folder):
    return R.halftime_comebacks(_matches(spark, folder, R.HALFTIME_FIELDS))


def home_advantage_by_league(spark, folder):
    return R.home_advantage_by_league(_matches(spark, folder, R.HOME_ADV_FIELDS))


def goals_by_round(spark, folder):
    return R.goals_by_round(_matches(spark, folder, R.ROUND_FIELDS))


def attack_efficiency(spark, folder):
    return R.attack_efficiency(_matches(spark, folder, MT.SIDE_FIELDS))


def goals_by_minute_bucket(spark, folder):
    return R.goals_by_minute_bucket(_matches(spark, folder, R.INCIDENT_FIELDS))


def top_scorers_from_incidents(spark, folder):
    return R.top_scorers(_matches(spark, folder, R.INCIDENT_FIELDS))


def cards_per_team_from_incidents(spark, folder):
    return R.cards_per_team(_matches(spark, folder, R.INCIDENT_FIELDS))


def incident_type_counts(spark, folder):
    return R.incident_type_counts(_matches(spark, folder, R.INCIDENT_FIELDS))


def incident_minute_parse_errors(spark, folder):
    return R.minute_parse_errors(_matches(spark, folder, R.INCIDENT_FIELDS))


def match_score_timelines(spark, folder):
    return R.score_timelines(_matches(spark, folder, R.TIMELINE_FIELDS))


def odds_implied_probabilities(spark, folder):
    return R.odds_implied_probabilities(_matches(spark, folder, R.ODDS_FIELDS))


def favourite_win_rate(spark, folder):
    return R.favourite_win_rate(_matches(spark, folder, R.FAVOURITE_FIELDS))


def possession_vs_result(spark, folder):
    return R.possession_vs_result(_matches(spark, folder, R.POSSESSION_FIELDS))


def match_consistency_checks(spark, folder):
    return R.match_consistency_checks(_matches(spark, folder, R.CONSISTENCY_FIELDS))


def match_duplicates(spark, folder):
    return R.match_duplicates(_matches(spark, folder, R.DUPLICATE_FIELDS))


def approx_goal_quantiles_by_league(spark, folder):
    return R.goal_quantiles_by_league(_matches(spark, folder, R.QUANTILE_FIELDS))


def sampled_matches(spark, folder, fraction: float = 0.1, seed: int = 42):
    """Each decoded match kept with probability ``fraction``, decided by a seeded hash of its position.

    The choice depends only on (partition, offset, position) and the seed, so
    it does not change with how the input is split or ordered.
    """
    m = _matches(spark, folder, MT.MATCH_SUMMARY_FIELDS)
    u = F.pmod(F.xxhash64("partition", "offset", "position", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    kept = m.where(u < fraction)
    return kept.select("partition", "offset", "position",
                       F.col("Home").alias("home_team"), F.col("Away").alias("away_team"),
                       "League", "Date", "Time", "Round", "H_Score", "A_Score", "WIN",
                       total_match_goals(F.col("H_Score"), F.col("A_Score")).alias("total_match_goals"))


def match_upsert_latest(spark, folder, tables: str | None = None):
    """Latest version per match key, merged into the serving table kept below ``tables``."""
    from touchline.plans.batch import upsert_latest

    serving = SnapshotPublisher(spark, f"{tables.rstrip('/')}/match_latest" if tables else work_dir(spark, "match_latest"))
    return upsert_latest(spark, file_topic(folder, "match_messages"), serving)


def pre_match_form(spark, folder):
    """The form that both teams brought into every match, from earlier matches only."""
    from touchline.operators.form import pre_match_form as run

    return run(R.latest_versions(_matches(spark, folder, R.UPSERT_FIELDS)))


def team_goals_forecast(spark, folder):
    """Goals expected in the next match of each pair of teams, from their scoring rates so far."""
    from touchline.operators.forecast import goals_forecast

    return goals_forecast(R.latest_versions(_matches(spark, folder, R.UPSERT_FIELDS)))[0]


# --- message-level reports ---------------------------------------------------------------

def topic_partition_counts(spark, folder):
    return M.partition_counts(_all_topics(spark, folder))


def topic_daily_volume(spark, folder):
    return M.daily_volume(_all_topics(spark, folder))


def late_message_report(spark, folder):
    return M.late_messages(_all_topics(spark, folder))


def redelivered_player_events(spark, folder):
    return M.redelivered(read_table(spark, folder, "player_event_messages"))


def match_message_quarantine(spark, folder, tables: str | None = None):
    """Match messages that give no match, with the reason, written to a quarantine table."""
    return _published(spark, M.match_quarantine(read_table(spark, folder, "match_messages")), "match_quarantine", tables)


def player_event_quarantine(spark, folder, tables: str | None = None):
    """Player-event messages that are not JSON objects, written to a quarantine table."""
    return _published(
        spark, M.player_quarantine(read_table(spark, folder, "player_event_messages")), "player_event_quarantine", tables
    )


def player_event_quality(spark, folder):
    return M.player_event_quality(read_table(spark, folder, "player_event_messages"))


# --- player events in batch ---------------------------------------------------------------

def player_totals_batch(spark, folder, tables: str | None = None):
    """The live player totals recomputed from the whole event topic, written to the player_totals table."""
    return _published(spark, P.player_totals(_events(spark, folder)), "player_totals", tables)


def player_goal_share(spark, folder):
    return P.goal_share(_events(spark, folder))


def match_discipline(spark, folder):
    return P.discipline(_events(spark, folder))


def player_career_totals(spark, folder):
    return P.career_totals(_events(spark, folder))


def approx_distinct_players_per_team(spark, folder):
    ev = _events(spark, folder)
    return ev.groupBy("team", "home_away").agg(F.approx_count_distinct("player", 0.01).alias("players"))


# --- match CSV lines ---------------------------------------------------------------------

def csv_row_ids(spark, folder):
    files, lines = _csv(spark, folder)
    return C.with_row_ids(files, lines).select("file_ordinal", "source_file", "line_no", "row_id")


def csv_file_line_counts(spark, folder):
    files, lines = _csv(spark, folder)
    return C.file_starts(files, lines)


def csv_clean_matches(spark, folder):
    return C.clean_fields(read_table(spark, folder, "match_csv"))


def incident_parse(spark, folder):
    return C.incidents_of_lines(read_table(spark, folder, "match_csv"))


def csv_team_summary(spark, folder):
    files, lines = _csv(spark, folder)
    return C.csv_team_summary(C.clean_fields(C.listed_lines(files, lines)))


def csv_incident_summary(spark, folder):
    files, lines = _csv(spark, folder)
    return C.csv_incident_summary(C.listed_lines(files, lines))


def csv_match_summary(spark, folder, tables: str | None = None):
    """Match summary straight from the listed CSV lines, written to a match_summary table."""
    files, lines = _csv(spark, folder)
    rows = C.csv_match_summary(C.clean_fields(C.with_row_ids(files, lines), keep=["row_id"]))
    return _published(spark, rows, "match_summary", tables)


def raw_incident_texts(spark, folder):
    return C.raw_incident_texts(read_table(spark, folder, "match_csv"))


def cards_per_player_from_incidents(spark, folder):
    return C.cards_per_player(read_table(spark, folder, "match_csv"))


def field_missing_profile(spark, folder):
    return C.field_missing_profile(read_table(spark, folder, "match_csv"))


def missing_token_counts(spark, folder):
    return C.missing_token_counts(read_table(spark, folder, "match_csv"))


def team_name_variants(spark, folder):
    return C.team_name_variants(read_table(spark, folder, "match_csv"))


def csv_duplicate_lines(spark, folder):
    return C.duplicate_lines(read_table(spark, folder, "match_csv"))


def ingest_matches(spark, folder):
    """Every listed CSV line as a keyed JSON message on a raw-matches topic below the shared folder."""
    from touchline.plans.ingest import ingest_matches as run

    files, lines = _csv(spark, folder)
    topic = Topic(location=work_dir(spark, "raw_matches"), name="raw_matches")
    return run(files, lines, topic)


# --- streaming jobs ----------------------------------------------------------------------
# Each runs its stream over everything available (an available-now trigger)
# and returns what the stream wrote, read back from its table.

def _stream_dirs(spark, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def live_player_stats_job(spark, folder):
    """Run the live job; report the rows of the final publication of its three tables."""
    from touchline.sources.sinks import TableSink, counts_frame
    from touchline.streaming.live import LIVE_TABLES, Trigger, live_player_stats

    table, checkpoint = _stream_dirs(spark, "live_player_stats")
    sink = TableSink(table)
    live_player_stats(spark, file_topic(folder, "player_event_messages"), sink, checkpoint,
                      Trigger(available_now=True))
    return counts_frame(spark, {t: sink.read(spark, t).count() for t in LIVE_TABLES})


def _live_table(spark, folder, name: str) -> DataFrame:
    from touchline.sources.sinks import TableSink
    from touchline.streaming.live import Trigger, live_player_stats

    table, checkpoint = _stream_dirs(spark, "live_player_stats")
    sink = TableSink(table)
    live_player_stats(spark, file_topic(folder, "player_event_messages"), sink, checkpoint,
                      Trigger(available_now=True))
    return sink.read(spark, name)


def player_statistics(spark, folder):
    return _live_table(spark, folder, "player_statistics")


def live_team_summary(spark, folder):
    return _live_table(spark, folder, "live_team_summary")


def live_match_summary(spark, folder):
    return _live_table(spark, folder, "live_match_summary")


def player_leaderboard_top20(spark, folder):
    return P.leaderboard(player_statistics(spark, folder), 20)


def team_side_top10(spark, folder):
    return P.team_side_top(live_team_summary(spark, folder), 10)


def match_goals_top10(spark, folder):
    return P.match_goals_top(live_match_summary(spark, folder), 10)


def tail_topic(spark, folder):
    from touchline.streaming.live import Trigger, read_appended, tail_topic as run

    table, checkpoint = _stream_dirs(spark, "tail_topic")
    run(spark, file_topic(folder, "tail_messages"), checkpoint, table_root=table,
        trigger=Trigger(available_now=True))
    return read_appended(spark, table)


def events_per_window_stream(spark, folder):
    from touchline.streaming.live import Trigger, read_updated, windowed_event_counts

    table, checkpoint = _stream_dirs(spark, "events_per_window")
    windowed_event_counts(spark, file_topic(folder, "player_event_messages"), table, checkpoint,
                          Trigger(available_now=True))
    return read_updated(spark, table, ["window_start"])


def stream_distinct_players(spark, folder):
    from touchline.streaming.live import Trigger, distinct_players, read_distinct_players

    table, checkpoint = _stream_dirs(spark, "distinct_players")
    distinct_players(spark, file_topic(folder, "player_event_messages"), table, checkpoint,
                     Trigger(available_now=True))
    return read_distinct_players(spark, table)


def stream_match_messages_to_table(spark, folder):
    from touchline.streaming.live import Trigger, matches_to_table, read_appended

    table, checkpoint = _stream_dirs(spark, "match_messages_table")
    matches_to_table(spark, file_topic(folder, "match_messages"), table, table + "_quarantine",
                     checkpoint, Trigger(available_now=True))
    return read_appended(spark, table)


def stream_player_events_to_table(spark, folder):
    from touchline.streaming.live import Trigger, events_to_table, read_appended

    table, checkpoint = _stream_dirs(spark, "player_events_table")
    events_to_table(spark, file_topic(folder, "player_event_messages"), table, checkpoint,
                    Trigger(available_now=True))
    return read_appended(spark, table)


def live_player_stats_latency(spark, folder):
    """Run the live job; per micro-batch, its input rows, durations and state, from the stream's progress reports."""
    from touchline.sources.sinks import TableSink
    from touchline.streaming.live import Trigger, live_player_stats
    from touchline.streaming.state import ProgressTable

    table, checkpoint = _stream_dirs(spark, "live_player_stats")
    progress = ProgressTable(spark, f"{table}_progress", "live_player_stats")
    spark.streams.addListener(progress)
    try:
        live_player_stats(spark, file_topic(folder, "player_event_messages"), TableSink(table), checkpoint, Trigger(available_now=True))
        progress.ended.wait(timeout=300)
    finally:
        spark.streams.removeListener(progress)
    return progress.read()


def restore_live_tables(spark, folder):
    """Run the live job, then publish its tables anew from its checkpoint alone, as after a loss of the tables."""
    from touchline.sources.sinks import TableSink
    from touchline.streaming.live import Trigger, live_player_stats
    from touchline.streaming.state import restore_live_tables as restore

    table, checkpoint = _stream_dirs(spark, "live_player_stats")
    live_player_stats(spark, file_topic(folder, "player_event_messages"), TableSink(table), checkpoint, Trigger(available_now=True))
    restored = TableSink(f"{table}_restored")
    restore(spark, checkpoint, restored)
    return restored.read(spark, "player_statistics")


def active_players_by_day(spark, folder, tables: str | None = None):
    """About how many players were active on each day, week and four weeks, from the daily summaries kept below ``tables``."""
    from touchline.plans.activity import active_players, update_days
    from touchline.plans.incremental import update_from_topic

    root = tables.rstrip("/") if tables else work_dir(spark, "active_players")
    days = SnapshotPublisher(spark, f"{root}/days")
    update_from_topic(spark, file_topic(folder, "player_event_messages"), days, f"{root}/checkpoint", update_days)
    return active_players(days)


def live_match_alerts(spark, folder):
    """Hat-tricks and dismissals of the live topic, each appended once to the alerts table."""
    from touchline.streaming.events import match_alerts
    from touchline.streaming.live import Trigger, read_appended

    table, checkpoint = _stream_dirs(spark, "match_alerts")
    match_alerts(spark, file_topic(folder, "player_event_messages"), table, checkpoint, Trigger(available_now=True))
    return read_appended(spark, table)


def repair_player_events(spark, folder):
    """Repaired events, published to a topic of clean events; messages without an event are quarantined."""
    from touchline.streaming.events import read_repaired, repair_events
    from touchline.streaming.live import Trigger

    table, checkpoint = _stream_dirs(spark, "repaired_events")
    repair_events(spark, file_topic(folder, "player_event_messages"), table, checkpoint, Trigger(available_now=True))
    return read_repaired(spark, table)


# --- team strength over the results graph -------------------------------------------------


def league_title_chances(spark, folder):
    """Each team's chance of finishing first by the bookmaker's odds, and its expected points beside those won."""
    from touchline.operators.title_race import TITLE_FIELDS, title_chances

    return title_chances(_matches(spark, folder, TITLE_FIELDS))


# --- learned match models ------------------------------------------------------------------

def match_outcome_model(spark, folder):
    """Fit the result model (saved below the shared folder) and score every match with odds."""
    from touchline.operators import models as ML

    examples = ML.outcome_examples(_matches(spark, folder, ML.OUTCOME_FIELDS)).cache()
    model = ML.fit_outcome_model(examples, work_dir(spark, "match_outcome_model"))
    return ML.score_outcomes(model, examples)


def over25_classifier(spark, folder):
    """Fit the over-2.5-goals model (saved below the shared folder) and score every match."""
    from touchline.operators import models as ML

    examples = ML.over25_examples(_matches(spark, folder, ML.OVER_FIELDS)).cache()
    model = ML.fit_over25_model(examples, work_dir(spark, "over25_classifier"))
    return ML.score_over25(model, examples)


# --- publishing, replay checks and the relay -------------------------------------------------

def publish_tables_consistently(spark, folder):
    """Publish the batch and player summary tables as one committed snapshot below the shared folder."""
    from touchline.plans.publishing import publish_summaries
    from touchline.sources.sinks import SnapshotPublisher

    publisher = SnapshotPublisher(spark, work_dir(spark, "published"))
    return publish_summaries(
        spark, file_topic(folder, "match_messages"), file_topic(folder, "player_event_messages"), publisher
    )


def player_event_replay_equivalence(spark, folder):
    """Run the live job over the event topic, then compare its tables with a one-batch recomputation."""
    from touchline.plans.publishing import batch_live_tables, replay_report
    from touchline.sources.sinks import TableSink
    from touchline.streaming.live import LIVE_TABLES, Trigger, live_player_stats

    topic = file_topic(folder, "player_event_messages")
    table, checkpoint = _stream_dirs(spark, "replay_check")
    sink = TableSink(table)
    live_player_stats(spark, topic, sink, checkpoint, Trigger(available_now=True))
    published = {t: sink.read(spark, t) for t in LIVE_TABLES}
    return replay_report(published, batch_live_tables(topic, spark))


def raw_topic_to_processed_relay(spark, folder):
    """Relay the match topic into a processed-matches topic below the shared folder; return what was relayed."""
    from touchline.plans.publishing import relay_matches

    out = Topic(location=work_dir(spark, "processed_matches"), name="processed_matches")
    out.write(relay_matches(read_table(spark, folder, "match_messages")))
    relayed = out.read(spark)
    return relayed.select(
        "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
