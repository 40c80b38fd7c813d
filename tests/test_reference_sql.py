"""Each query equals its reference SQL run in DuckDB on the same tables.

Runs on the sf0.01 tables and on the odd copy with nulls, repeated rows and
repeated keys. Floating-point columns are compared with a relative tolerance,
since sums depend on the order in which partial sums are combined.
"""

from __future__ import annotations

import os

import pytest

from keyflow.plans import clicks, text, topics, weather
from keyflow.streaming import daily_counts, jobs, publishing, stage_history
from tests.reference import diff_rows, duckdb_rows

CASES = [
    (text.text_normalize, text.NORMALIZED_MESSAGES_SQL, ()),
    (text.text_validate, text.MESSAGE_VALIDITY_SQL, ()),
    (text.text_reject_reason, text.MESSAGE_REJECT_REASONS_SQL, ()),
    (text.text_route, text.MESSAGE_ROUTES_SQL, ()),
    (text.text_clean_output, text.CLEAN_MESSAGES_SQL, ()),
    (text.text_dead_letter, text.DEAD_LETTER_MESSAGES_SQL, ()),
    (text.text_route_counts, text.ROUTE_REASON_COUNTS_SQL, ()),
    (text.text_routes_per_key, text.ROUTES_PER_KEY_SQL, ()),
    (text.text_forbidden_word_hits, text.FORBIDDEN_WORD_HITS_SQL, ()),
    (weather.weather_parse, weather.PARSED_READINGS_SQL, ()),
    (weather.weather_malformed_audit, weather.MALFORMED_LINES_SQL, ()),
    (weather.weather_hot_readings, weather.HOT_READINGS_SQL, ()),
    (weather.weather_fahrenheit, weather.FAHRENHEIT_READINGS_SQL, ()),
    (weather.station_means, weather.STATION_MEANS_SQL, (1, 3, 4, 6)),
    (weather.station_report_lines, weather.STATION_REPORT_LINES_SQL, ()),
    (weather.station_changelog, weather.STATION_CHANGELOG_SQL, (3, 4), {5: (3, 4)}),
    (
        weather.station_changelog_since_checkpoint,
        weather.RESUMED_STATION_CHANGELOG_SQL,
        (3, 4),
        {5: (3, 4)},
    ),
    (weather.weather_stage_counts, weather.STAGE_COUNTS_SQL, ()),
    (weather.station_reading_counts, weather.STATION_READING_COUNTS_SQL, (3,)),
    (weather.weather_analyzer_exactly_once, weather.DISTINCT_RECORD_STATION_MEANS_SQL, (2, 3)),
    (weather.weather_state_resume, weather.RESUMED_STATION_STATE_SQL, (1, 3, 4, 6)),
    (weather.station_report_lines_resumed, weather.RESUMED_STATION_REPORT_LINES_SQL, ()),
    (weather.station_checkpoint_validation, weather.INCONSISTENT_STATIONS_SQL, ()),
    (weather.weather_rejects_per_station, weather.REJECTS_PER_STATION_SQL, ()),
    (weather.reading_json_decode, weather.DECODED_READINGS_SQL, ()),
    (weather.payload_quarantine, weather.QUARANTINED_PAYLOADS_SQL, ()),
    (weather.payload_station_changelog, weather.PAYLOAD_STATION_CHANGELOG_SQL, (3, 4)),
    (jobs.payload_station_means_job, weather.PAYLOAD_STATION_MEANS_SQL, (2, 3)),
    (clicks.clicks_per_user, clicks.CLICKS_PER_USER_SQL, ()),
    (clicks.clicks_total, clicks.GLOBAL_CLICK_COUNT_SQL, ()),
    (clicks.click_counts_merged, clicks.MERGED_CLICK_COUNTS_SQL, ()),
    (clicks.click_changelog, clicks.USER_RUNNING_COUNTS_SQL, ()),
    (clicks.click_changelog_since_checkpoint, clicks.RESUMED_USER_RUNNING_COUNTS_SQL, ()),
    (clicks.global_click_changelog, clicks.GLOBAL_RUNNING_COUNTS_SQL, ()),
    (
        clicks.global_click_changelog_since_checkpoint,
        clicks.RESUMED_GLOBAL_RUNNING_COUNTS_SQL,
        (),
    ),
    (clicks.click_total_reconciliation, clicks.CLICK_RECONCILIATION_SQL, ()),
    (clicks.top_clickers, clicks.TOP_TEN_CLICKERS_SQL, ()),
    (clicks.submission_click_counts, clicks.SUBMISSION_CLICK_COUNTS_SQL, ()),
    (clicks.click_counter_exactly_once, clicks.DISTINCT_RECORD_CLICK_COUNTS_SQL, ()),
    (clicks.click_state_resume, clicks.RESUMED_CLICK_COUNTS_SQL, ()),
    (clicks.count_changelog_restore, clicks.RESTORED_COUNTS_SQL, ()),
    (clicks.state_snapshot_scan, clicks.SAVED_USER_COUNTS_SQL, ()),
    (clicks.global_count_lookup, clicks.SAVED_GLOBAL_COUNT_SQL, ()),
    (clicks.visible_users, clicks.VISIBLE_SAVED_USERS_SQL, ()),
    (clicks.active_user_count, clicks.ACTIVE_SAVED_USERS_SQL, ()),
    (clicks.users_sorted, clicks.SAVED_USERS_IN_DASHBOARD_ORDER_SQL, ()),
    (clicks.dashboard_snapshot, clicks.DASHBOARD_SQL, ()),
    (jobs.text_cleaner_job, jobs.TEXT_CLEANER_OUTPUT_SQL, ()),
    (jobs.weather_analyzer_job, jobs.WEATHER_ANALYZER_STATE_SQL, (2, 3, 4, 5), {6: (3, 5)}),
    (
        jobs.weather_analyzer_dedupe_job,
        jobs.DISTINCT_RECORD_WEATHER_STATE_SQL,
        (2, 3, 4, 5),
        {6: (3, 5)},
    ),
    (jobs.click_counter_job, jobs.CLICK_COUNTER_STATE_SQL, ()),
    (jobs.click_counter_dedupe_job, jobs.DISTINCT_RECORD_CLICK_COUNTER_STATE_SQL, ()),
    (jobs.click_ingest_job, jobs.INGESTED_CLICKS_SQL, ()),
    (jobs.submission_counter_job, jobs.SUBMISSION_COUNTER_STATE_SQL, ()),
    (jobs.click_state_resume_job, clicks.RESUMED_CLICK_COUNTS_SQL, ()),
    (jobs.weather_state_resume_job, weather.RESUMED_STATION_STATE_SQL, (1, 3, 4, 6)),
    (jobs.topic_landing, jobs.LANDED_CLICK_EVENTS_SQL, ()),
    (jobs.click_sessions_job, clicks.CLICK_SESSIONS_SQL, ()),
    (jobs.station_moving_means_job, weather.MOVING_MEANS_SQL, (3, 4)),
    (clicks.click_activity_hourly, clicks.HOURLY_ACTIVITY_SQL, ()),
    (topics.topic_delivery_report, topics.DELIVERY_REPORT_SQL, ()),
    (publishing.publish_topics_job, publishing.PUBLISHED_RESULTS_SQL, ()),
    (stage_history.stage_history_job, stage_history.STAGE_HISTORY_SQL, ()),
    (daily_counts.click_state_daily_job, daily_counts.DAILY_CHANGES_SQL, ()),
    (weather.station_checkpoint_repair, weather.REPAIRED_STATIONS_SQL, (1, 3, 4, 6)),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, case):
    query, sql, float_cols = case[:3]
    tie_cols = case[3] if len(case) > 3 else None
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = query(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    problems = diff_rows(df.collect(), expected, float_cols=float_cols, tie_cols=tie_cols)
    assert not problems, "\n".join(problems)
