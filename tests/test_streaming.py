"""Test that streaming output is independent of micro-batch boundaries and restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    DEGREES_PER_METER,
    at,
    make_delivery_tables,
    make_track_file,
    write_table,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    check_each,
    fetch_sql_rows,
)
from trailmill.ingest import building_sql
from trailmill.jobs import live
from trailmill.sources.batches import DailyTable
from trailmill.sources.tables import TableNotEmptyError, read_table
from trailmill.streaming import results_sql
from trailmill.streaming.backfill import backfill
from trailmill.streaming.job import StreamJob

REFERENCE_SQL = {
    "ingest_tracks": building_sql.STORED_FILES,
    "clean_fixes": results_sql.CLEAN_FIXES,
    "latest_position": results_sql.LATEST_POSITIONS,
    "trip_sessions": results_sql.TRIP_SESSIONS,
    "invalid_activities": results_sql.INVALID_ACTIVITIES,
    "close_users": results_sql.DAILY_CONTACTS,
    "cell_occupancy": results_sql.CELL_OCCUPANCY,
    "daily_distance": results_sql.DAILY_DISTANCE,
    "feed_health": results_sql.FEED_HEALTH,
}

MIDNIGHT = 12 * 3600


def make_fix(
    event_second: int, received_second: float, north: float = 0, user: str = "a"
) -> tuple:
    return (
        ord(user),
        user,
        north * DEGREES_PER_METER,
        0.0,
        0,
        at(event_second),
        at(received_second),
    )


@pytest.fixture
def deliver(spark, empty_tables, output):
    """Return a function that writes feed rows to the landing directory and runs a stream to process them."""

    def run(stream_name: str, *rows: tuple):
        landing_dir = Path(output, "landing")
        write_table(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            "fix_feed",
            rows,
        )
        return live.follow(spark, empty_tables, stream_name, output)

    return run


def crash_once_after_writing(job: StreamJob, failing_batch: int) -> list[int]:
    """Patch `job` to fail once between a write and its checkpoint, then restart. Return a log of written batch IDs."""
    original_write = job.write
    original_start = job.start
    written_batch_ids = []

    def write_and_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        written_batch_ids.append(batch_id)
        if written_batch_ids.count(failing_batch) == 1:
            raise RuntimeError("interrupted")

    def start_with_retry(stream_df):
        query = original_start(stream_df)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            return original_start(stream_df)
        return query

    job.write, job.start = write_and_fail, start_with_retry
    return written_batch_ids


def test_batch_replay_is_idempotent(spark, awkward_tables, output):
    check_each(
        live.STREAMING_JOBS,
        lambda name: check_replay(spark, awkward_tables, f"{output}/{name}", name),
    )


def check_replay(spark, location: str, output: str, stream_name: str) -> None:
    job = live.STREAMING_JOBS[stream_name].with_tables(spark, output, location)
    written_batch_ids = crash_once_after_writing(job, failing_batch=1)
    result_df = backfill(job, read_table(spark, location, job.input_table), n_batches=5)
    assert written_batch_ids[:3] == [0, 1, 1]
    assert_matches_sql(result_df, location, REFERENCE_SQL[stream_name])
    if stream_name == "ingest_tracks":
        assert not fetch_sql_rows(
            output, "SELECT id FROM trackpoints GROUP BY id HAVING count(*) > 1"
        )
    if stream_name == "clean_fixes":
        reasons = [
            "missing_user",
            "missing_time",
            "missing_position",
            "out_of_range",
            "out_of_range",
        ]
        assert_rows_equal(
            job.quarantine.rows().select("reason"), [(reason,) for reason in reasons]
        )


def test_redelivered_files_are_deduplicated_across_restarts(
    spark, empty_tables, output
):
    job = live.STREAMING_JOBS["ingest_tracks"].with_tables(spark, output, empty_tables)
    written_batch_ids = crash_once_after_writing(job, failing_batch=1)
    old_lines, new_lines = (
        make_delivery_tables({name: make_track_file(1, 2)})["track_lines"]
        for name in ("u/old.plt", "u/new.plt")
    )
    for index, lines in enumerate([old_lines, old_lines + new_lines + new_lines]):
        write_table(Path(output, "in", f"{index}.parquet"), "track_lines", lines)
        job.start(job.landing(f"{output}/in")).awaitTermination()
    assert written_batch_ids == [0, 1, 1]
    assert_rows_equal(
        job.result().select("file_name", "n_points"), [("old.plt", 2), ("new.plt", 2)]
    )
    assert_rows_equal(
        fetch_sql_rows(output, "SELECT id, activity_id FROM trackpoints"),
        [(1, 1), (2, 1), (3, 2), (4, 2)],
    )


def test_read_days_file_count_stays_bounded_as_batches_accumulate(spark, output):
    table = DailyTable(spark, output, "id BIGINT, day DATE")
    input_file_counts = []
    for batch_id in range(6):
        days = [f"2024-03-0{batch_id + 1}", f"2024-03-0{batch_id + 2}"]
        table.add_days(
            batch_id,
            spark.range(2).selectExpr("id", f"DATE '{days[0]}' + int(id) AS day"),
            days,
        )
        input_file_counts.append(len(table.read_days(days).inputFiles()))
    assert input_file_counts == [2, 3, 3, 3, 3, 3]
    assert_rows_equal(
        table.read_days(["2024-03-03", "2031-01-01"]).drop("day"), [(1, 1), (0, 2)]
    )
    assert table.rows().count() == 12


def test_new_stream_rejects_output_with_existing_tables(spark, awkward_tables):
    with pytest.raises(TableNotEmptyError):
        live.follow(
            spark,
            awkward_tables,
            "latest_position",
            output=awkward_tables,
            landing=awkward_tables,
        )


def test_fix_at_max_allowed_lateness_merges_two_trip_sessions(deliver):
    deliver(
        "trip_sessions",
        make_fix(0, 0),
        make_fix(600, 600),
        make_fix(900, 900, user="b"),
    )
    deliver("trip_sessions", make_fix(0, 900))
    trips_df = deliver("trip_sessions", make_fix(300, 900), make_fix(600, 900))
    assert_rows_equal(
        trips_df.where("user_id = 'a'"), [(ord("a"), "a", at(0), at(600), 3)]
    )


def test_late_fix_updates_daily_distance_on_both_sides_of_midnight(deliver):
    initial_df = deliver(
        "daily_distance",
        make_fix(MIDNIGHT - 100, MIDNIGHT),
        make_fix(MIDNIGHT + 100, MIDNIGHT + 100, north=100),
    )
    assert_rows_equal(initial_df, [("a", date(2024, 3, 5), 1, 0.1)])
    updated_df = deliver(
        "daily_distance", make_fix(MIDNIGHT - 1, 30 * 86400, north=1000)
    )
    assert_rows_equal(
        updated_df, [("a", date(2024, 3, 4), 1, 1.0), ("a", date(2024, 3, 5), 1, 0.9)]
    )


def test_close_users_retains_state_while_late_fixes_can_match(deliver):
    deliver("close_users", make_fix(0, 0), make_fix(630, 630, north=9000, user="c"))
    deliver("close_users", make_fix(0, 630, user="d"))
    contacts_df = deliver("close_users", make_fix(30, 630, north=40, user="b"))
    assert_rows_equal(contacts_df, [("a", "b", date(2024, 3, 4), at(30), at(30), 40.0)])


@pytest.mark.parametrize("name", ["cell_occupancy", "feed_health", "trip_sessions"])
def test_state_is_evicted_as_watermark_advances(spark, output, name):
    job = live.STREAMING_JOBS[name](spark, output)
    hours_by_batch = [range(50), [60], [61]]
    for index, hours in enumerate(hours_by_batch):
        write_table(
            Path(output, "in", f"{index}.parquet"),
            "fix_feed",
            [make_fix(3600 * n, 3600 * n) for n in hours],
        )
        query = job.start(job.landing(f"{output}/in"))
        query.awaitTermination()
    assert (
        0 < max(state.numRowsTotal for state in query.lastProgress.stateOperators) <= 8
    )
