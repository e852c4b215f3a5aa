"""Each job equals its reference SQL statement on the sf0.01 and odd tables."""

import pytest

from rillet.plans import file_queries as fq
from rillet.plans import history_queries as hq
from rillet.plans import store_queries as sq
from rillet.plans import stream_queries as streams
from rillet.plans import topic_queries as tq
from tests.compare import assert_same_rows, duck
from tests.conftest import tables_dir

CASES = {
    "parse_player_lines": (tq.parse_player_lines, tq.PARSE_PLAYER_LINES_SQL),
    "filter_player_lines": (tq.filter_player_lines, tq.FILTER_PLAYER_LINES_SQL),
    "player_lines_with_age": (tq.player_lines_with_age, tq.PLAYER_LINES_WITH_AGE_SQL),
    "players_without_age": (tq.players_without_age, tq.PLAYERS_WITHOUT_AGE_SQL),
    "total_score_per_name": (tq.total_score_per_name, tq.TOTAL_SCORE_PER_NAME_SQL),
    "daily_player_totals": (tq.daily_player_totals, tq.DAILY_PLAYER_TOTALS_SQL),
    "top_players_by_points": (tq.top_players_by_points, tq.TOP_PLAYERS_BY_POINTS_SQL),
    "top_players_per_day": (tq.top_players_per_day, tq.TOP_PLAYERS_PER_DAY_SQL),
    "point_histogram_per_name": (tq.point_histogram_per_name, tq.POINT_HISTOGRAM_PER_NAME_SQL),
    "weighted_point_per_name": (tq.weighted_point_per_name, tq.WEIGHTED_POINT_PER_NAME_SQL),
    "player_first_last_seen": (tq.player_first_last_seen, tq.PLAYER_FIRST_LAST_SEEN_SQL),
    "player_totals_changelog": (tq.player_totals_changelog, tq.PLAYER_TOTALS_CHANGELOG_SQL),
    "player_totals_changelog_stream": (streams.player_totals_changelog, tq.PLAYER_TOTALS_CHANGELOG_SQL),
    "hourly_player_totals": (streams.hourly_player_totals, streams.HOURLY_PLAYER_TOTALS_SQL),
    "reshape_player_records": (tq.reshape_player_records, tq.RESHAPE_PLAYER_RECORDS_SQL),
    "export_player_lines_csv": (tq.export_player_lines_csv, tq.EXPORT_PLAYER_LINES_CSV_SQL),
    "score_lines_total_score": (tq.score_lines_total_score, tq.SCORE_LINES_TOTAL_SCORE_SQL),
    "score_level_totals": (tq.score_level_totals, tq.SCORE_LEVEL_TOTALS_SQL),
    "parse_name_numbers": (tq.parse_name_numbers, tq.PARSE_NAME_NUMBERS_SQL),
    "name_number_stats": (tq.name_number_stats, tq.NAME_NUMBER_STATS_SQL),
    "points_json_decode": (tq.points_json_decode, tq.POINTS_JSON_DECODE_SQL),
    "points_totals_per_name": (tq.points_totals_per_name, tq.POINTS_TOTALS_PER_NAME_SQL),
    "distinct_players_per_day": (tq.distinct_players_per_day, tq.DISTINCT_PLAYERS_PER_DAY_SQL),
    "reject_reason_counts": (tq.reject_reason_counts, tq.REJECT_REASON_COUNTS_SQL),
    "dedupe_topic_records": (tq.dedupe_topic_records, tq.DEDUPE_TOPIC_RECORDS_SQL),
    "topic_compaction_latest_per_key": (tq.topic_compaction_latest_per_key, tq.TOPIC_COMPACTION_LATEST_PER_KEY_SQL),
    "topic_partition_summary": (tq.topic_partition_summary, tq.TOPIC_PARTITION_SUMMARY_SQL),
    "late_records": (tq.late_records, tq.LATE_RECORDS_SQL),
    "hourly_topic_volume": (tq.hourly_topic_volume, tq.HOURLY_TOPIC_VOLUME_SQL),
    "value_size_summary": (tq.value_size_summary, tq.VALUE_SIZE_SUMMARY_SQL),
    "late_landed_files": (fq.late_landed_files, fq.LATE_LANDED_FILES_SQL),
    "copied_landed_files": (fq.copied_landed_files, fq.COPIED_LANDED_FILES_SQL),
    "combine_file_partials": (fq.combine_file_partials, fq.COMBINE_FILE_PARTIALS_SQL),
    "sql_totals_over_files": (fq.sql_totals_over_files, fq.SQL_TOTALS_OVER_FILES_SQL),
    "user_function_map": (fq.user_function_map, fq.USER_FUNCTION_MAP_SQL),
    "user_function_fan_out": (fq.user_function_fan_out, fq.USER_FUNCTION_FAN_OUT_SQL),
    "union_source_totals": (fq.union_source_totals, fq.UNION_SOURCE_TOTALS_SQL),
    "landed_file_reject_counts": (fq.landed_file_reject_counts, fq.LANDED_FILE_REJECT_COUNTS_SQL),
    "strict_file_load": (fq.strict_file_load, fq.STRICT_FILE_LOAD_SQL),
    "latest_totals_from_snapshots": (sq.latest_totals_from_snapshots, sq.LATEST_TOTALS_FROM_SNAPSHOTS_SQL),
    "repeated_snapshot_batches": (sq.repeated_snapshot_batches, sq.REPEATED_SNAPSHOT_BATCHES_SQL),
    "snapshots_to_changelog": (sq.snapshots_to_changelog, sq.SNAPSHOTS_TO_CHANGELOG_SQL),
    "apply_total_changes": (sq.apply_total_changes, sq.APPLY_TOTAL_CHANGES_SQL),
    "check_total_changes": (sq.check_total_changes, sq.CHECK_TOTAL_CHANGES_SQL),
    "player_lines_with_stored_totals": (hq.player_lines_with_stored_totals, hq.PLAYER_LINES_WITH_STORED_TOTALS_SQL),
    "player_sessions": (hq.player_sessions, hq.PLAYER_SESSIONS_SQL),
    "weekly_player_retention": (hq.weekly_player_retention, hq.WEEKLY_PLAYER_RETENTION_SQL),
    "weekly_standings": (hq.weekly_standings, hq.WEEKLY_STANDINGS_SQL),
    "replayed_player_totals": (hq.replayed_player_totals, hq.REPLAYED_PLAYER_TOTALS_SQL),
    "consumer_lag": (hq.consumer_lag, hq.CONSUMER_LAG_SQL),
    "people_conflicting_ages": (sq.people_conflicting_ages, sq.PEOPLE_CONFLICTING_AGES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder, sql))
