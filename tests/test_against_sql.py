"""Check every job expressible in SQL against its DuckDB reference query."""

import pytest
from tests.comparison import assert_matches_sql, check_each
from trailmill.cli import discover_jobs
from trailmill.ingest import building_sql, comparing_sql, merge_sql, parsing_sql
from trailmill.jobs import geography, live, loading, movement, questions, social
from trailmill.operators import (
    altitude_sql,
    cleaning_sql,
    clusters_sql,
    corridors_sql,
    diaries_sql,
    distance_sql,
    duplicates_sql,
    encounters_sql,
    gaps_sql,
    maps_sql,
    nearest_sql,
    network_sql,
    places_sql,
    profiles_sql,
    proximity_sql,
    routes_sql,
    usage_sql,
)
from trailmill.streaming import results_sql

REFERENCE_SQL = {
    loading.ingest_in_commits: building_sql.STORED_FILES,
    loading.ingest_new_files: building_sql.FILES_ADDED_TO_STORED,
    loading.compare_delivery: comparing_sql.FILES_AGAINST_STORED_TRIPS,
    loading.track_file_report: parsing_sql.FILE_REPORT,
    loading.scan_labels: parsing_sql.MODE_LABELS,
    loading.load_users: building_sql.LOADED_USERS,
    loading.load_activities: building_sql.LOADED_ACTIVITIES,
    loading.load_trackpoints: building_sql.LOADED_POINTS,
    loading.merge_delivery: merge_sql.MERGE_REPORT,
    loading.relabel_activities: merge_sql.MODE_CHANGES,
    loading.rejected_lines: parsing_sql.REJECTED_LINES,
    loading.scan_labeled_ids: parsing_sql.LABELED_USERS,
    loading.scan_track_files: parsing_sql.DATA_LINES,
    loading.drop_oversize_tracks: parsing_sql.FILES_WITHIN_LIMIT,
    loading.track_bounds: parsing_sql.TRACK_BOUNDS,
    loading.match_labels: building_sql.FILES_WITH_MODES,
    questions.table_counts: usage_sql.TABLE_COUNTS,
    questions.points_per_user_stats: usage_sql.POINTS_PER_USER_STATS,
    questions.top_users_by_activities: usage_sql.TOP_USERS_BY_ACTIVITIES,
    questions.users_by_mode: usage_sql.BUS_USERS,
    questions.top_users_by_modes: usage_sql.TOP_USERS_BY_MODES,
    questions.duplicate_activities: duplicates_sql.DUPLICATE_ACTIVITIES,
    questions.overnight_user_count: usage_sql.USERS_ENDING_ON_LATER_DAY_OF_MONTH,
    questions.overnight_activities: usage_sql.ENDING_ON_LATER_DAY_OF_MONTH,
    questions.close_user_count: proximity_sql.CLOSE_USER_COUNT,
    questions.altitude_gain: altitude_sql.GAIN_ACROSS_ACTIVITIES,
    questions.longest_daily_distance: distance_sql.LONGEST_FINISHED_RUN,
    questions.invalid_activity_counts: gaps_sql.INVALID_ACTIVITY_COUNTS,
    questions.most_used_mode: usage_sql.MOST_USED_MODE,
    questions.overnight_user_count_corrected: usage_sql.USERS_ENDING_ON_OTHER_DATE,
    questions.overnight_activities_corrected: usage_sql.ENDING_ON_OTHER_DATE,
    questions.altitude_gain_corrected: altitude_sql.GAIN_WITHIN_ACTIVITIES,
    questions.longest_daily_distance_corrected: distance_sql.LONGEST_CALENDAR_DAY,
    movement.altitude_steps: altitude_sql.ALTITUDE_DELTAS,
    movement.fill_unknown_altitudes: altitude_sql.FILLED_ALTITUDES,
    movement.point_time_gaps: gaps_sql.POINT_TIME_GAPS,
    movement.split_trips_at_gaps: gaps_sql.TRIPS_SPLIT_AT_GAPS,
    movement.segment_distances: distance_sql.SEGMENT_DISTANCES,
    movement.daily_distance: distance_sql.DAILY_DISTANCE,
    movement.resample_tracks: cleaning_sql.RESAMPLED_TRACKS,
    movement.overlapping_activities: duplicates_sql.OVERLAPPING_ACTIVITIES,
    movement.label_points_by_interval: diaries_sql.POINTS_LABELLED_BY_INTERVAL,
    movement.trip_legs: diaries_sql.TRIP_LEGS,
    movement.diary_match_report: diaries_sql.DIARY_MATCH_REPORT,
    movement.mode_transitions: diaries_sql.MODE_TRANSITIONS,
    movement.activity_summary: profiles_sql.ACTIVITY_SUMMARY,
    movement.user_profile: profiles_sql.USER_PROFILE,
    movement.mode_share_rollup: profiles_sql.MODE_SHARE_ROLLUP,
    geography.density_grid: maps_sql.DENSITY_GRID,
    geography.origin_destination_flows: maps_sql.ORIGIN_DESTINATION_FLOWS,
    geography.cell_speed_profile: maps_sql.CELL_SPEED_PROFILE,
    geography.approx_busiest_cells: maps_sql.BUSIEST_CELLS,
    geography.home_and_work_cells: places_sql.HOME_AND_WORK_CELLS,
    geography.interesting_places: places_sql.INTERESTING_PLACES,
    geography.place_clusters: clusters_sql.PLACE_CLUSTERS,
    geography.similar_routes: routes_sql.SIMILAR_ROUTES,
    geography.nearest_trips: nearest_sql.NEAREST_TRIPS,
    geography.frequent_corridors: corridors_sql.FREQUENT_CORRIDORS,
    social.close_point_pairs: proximity_sql.CLOSE_POINT_PAIRS,
    social.close_users: network_sql.CONTACT_COUNTS,
    social.encounter_episodes: encounters_sql.ENCOUNTER_EPISODES,
    social.travel_companions: encounters_sql.TRAVEL_COMPANIONS,
    social.contact_components: network_sql.CONTACT_COMPONENTS,
    social.contact_rank: network_sql.CONTACT_RANK,
    social.contact_communities: network_sql.CONTACT_COMMUNITIES,
    social.contact_chains: network_sql.CONTACT_CHAINS,
    live.stream_ingest_tracks: building_sql.STORED_FILES,
    live.stream_clean_fixes: results_sql.CLEAN_FIXES,
    live.stream_latest_position: results_sql.LATEST_POSITIONS,
    live.stream_trip_sessions: results_sql.TRIP_SESSIONS,
    live.stream_invalid_activities: results_sql.INVALID_ACTIVITIES,
    live.stream_close_users: results_sql.DAILY_CONTACTS,
    live.stream_cell_occupancy: results_sql.CELL_OCCUPANCY,
    live.stream_daily_distance: results_sql.DAILY_DISTANCE,
    live.stream_feed_health: results_sql.FEED_HEALTH,
}

JOBS_REQUIRING_EXTRA_ARGS = [live.follow, geography.zone_visits]
JOBS_REJECTING_ORPHAN_POINTS = [loading.merge_delivery]

# One job for each way a hot key changes the query plan.
SKEW_SENSITIVE_JOBS = [
    questions.close_user_count,
    movement.altitude_steps,
    movement.fill_unknown_altitudes,
    movement.split_trips_at_gaps,
    movement.daily_distance,
    movement.resample_tracks,
    movement.overlapping_activities,
    movement.label_points_by_interval,
    movement.mode_transitions,
    movement.activity_summary,
    geography.cell_speed_profile,
    geography.place_clusters,
    geography.similar_routes,
    social.close_point_pairs,
    social.close_users,
    social.encounter_episodes,
    social.travel_companions,
    social.contact_components,
    live.stream_close_users,
]


def assert_jobs_match_sql(spark, location: str, jobs) -> None:
    check_each(
        jobs,
        lambda job: assert_matches_sql(
            job(spark, location), location, REFERENCE_SQL[job]
        ),
    )


def test_jobs_match_sql_on_sample_data(spark, small_sample):
    assert_jobs_match_sql(spark, small_sample, REFERENCE_SQL)


def test_jobs_match_sql_on_edge_cases(spark, awkward_tables):
    assert_jobs_match_sql(
        spark,
        awkward_tables,
        [job for job in REFERENCE_SQL if job not in JOBS_REJECTING_ORPHAN_POINTS],
    )


def test_jobs_match_sql_with_hot_keys(spark, awkward_tables, tiny_limits):
    assert_jobs_match_sql(spark, awkward_tables, SKEW_SENSITIVE_JOBS)
