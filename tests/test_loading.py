"""Tests for the output written by loads, resumed loads and merges."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.building import (
    HEADER,
    at,
    format_data_line,
    make_delivery_tables,
    read_rows,
    snapshot_mtimes,
    make_track_file,
    write_delivery_tree,
)
from tests.comparison import assert_rows_equal, collect_rows, fetch_sql_rows
from trailmill.ingest import building, parsing_sql
from trailmill.ingest.building import DeliveryChangedError
from trailmill.ingest.load import FILE_LOG_PATH, QUARANTINE_PATH
from trailmill.jobs import loading, questions
from trailmill.schemas import STORED_TABLES, column_names, get_table_schema
from trailmill.sources.batches import BatchTable
from trailmill.sources.tables import StoredTables, TableNotEmptyError, table_path

ORDERED_POINTS_SQL = """
    SELECT user_id, start_date_time, string_agg(date_time || ' ' || altitude ORDER BY trackpoints.id)
    FROM trackpoints JOIN activities ON activities.id = activity_id GROUP BY activity_id, user_id, start_date_time
"""


class InjectedFailure(Exception):
    pass


@pytest.fixture(scope="module")
def loaded(spark, awkward_tables, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("loaded"))
    loading.ingest_dataset(spark, awkward_tables, location)
    return location


def assert_quarantined(location: str, delivery: str) -> None:
    quarantined_rows = [
        tuple(row.values())[:5] for row in read_rows(location, QUARANTINE_PATH)
    ]
    assert_rows_equal(
        quarantined_rows, fetch_sql_rows(delivery, parsing_sql.REJECTED_LINES)
    )


def interrupt_load(
    spark, delivery: str, output: str, failing_table: str, n_commits: int
) -> None:
    original_add = BatchTable.add

    def fail_in_last_commit(table, batch_id, *args):
        if (
            table.path == table_path(output, failing_table)
            and batch_id == n_commits - 1
        ):
            raise InjectedFailure
        original_add(table, batch_id, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(BatchTable, "add", fail_in_last_commit)
        loading.ingest_in_commits(spark, delivery, output, n_commits)


def test_load_writes_tables_log_and_quarantine(loaded, awkward_tables):
    for name in STORED_TABLES:
        assert list(read_rows(loaded, name)[0]) == column_names(get_table_schema(name))
    log_rows = [tuple(row.values())[:6] for row in read_rows(loaded, FILE_LOG_PATH)]
    assert_rows_equal(log_rows, fetch_sql_rows(awkward_tables, parsing_sql.FILE_REPORT))
    assert_quarantined(loaded, awkward_tables)


@pytest.mark.parametrize(
    "job", [loading.ingest_dataset, loading.ingest_in_commits, loading.load_users]
)
def test_second_load_fails_without_modifying_output(spark, loaded, awkward_tables, job):
    mtimes_before = snapshot_mtimes(loaded)
    with pytest.raises(TableNotEmptyError):
        job(spark, awkward_tables, loaded)
    assert snapshot_mtimes(loaded) == mtimes_before


def test_load_populates_existing_empty_tables(spark, empty_tables, store, output):
    StoredTables.read(spark, empty_tables).create_at(output)
    totals_df = loading.ingest_dataset(
        spark,
        store(**make_delivery_tables({"u/t.plt": make_track_file(1, 2, altitude=4)})),
        output,
    )
    assert_rows_equal(totals_df, [("u", False, 1, 0, 2, 8)])


def test_trackpoint_files_have_disjoint_activity_id_ranges(spark, small_sample, output):
    loading.load_trackpoints(spark, small_sample, output)
    ids_per_file = [
        pq.read_table(file)["activity_id"].to_pylist()
        for file in Path(output).glob("trackpoints.parquet/part-*")
    ]
    bounds = [
        bound
        for file_ids in sorted(ids_per_file)
        for bound in (min(file_ids), max(file_ids) + 0.5)
    ]
    assert len(ids_per_file) > 1 and bounds == sorted(bounds)


def test_load_fails_if_file_is_truncated_between_passes(
    spark, tmp_path, output, monkeypatch
):
    dataset = write_delivery_tree(tmp_path / "tree", {"u/t.plt": make_track_file(1, 2)})
    validate_files = building.judge_files

    def validate_then_truncate(*args):
        report = validate_files(*args)
        write_delivery_tree(tmp_path / "tree", {"u/t.plt": make_track_file(1)})
        return report

    monkeypatch.setattr(building, "judge_files", validate_then_truncate)
    with pytest.raises(DeliveryChangedError):
        loading.ingest_dataset(spark, dataset, output)
    assert not list(Path(output).glob("[!_]*"))


# Synthetic edits that preserve file size, line count, and the first and last timestamps.
ORIGINAL_TRACK = make_track_file(1, 2, 3, 4)
MOVED_POINT_TRACK = [
    *HEADER,
    *(
        format_data_line(at(second), lat=41.0 if second == 2 else 40.0)
        for second in (1, 2, 3, 4)
    ),
]
REORDERED_TRACK = make_track_file(1, 3, 2, 4)
MALFORMED_TRACK = [line.replace("12:00:02", "12:00:xx") for line in ORIGINAL_TRACK]


@pytest.mark.parametrize(
    "job, edited",
    [
        (loading.ingest_dataset, MOVED_POINT_TRACK),
        (loading.ingest_in_commits, REORDERED_TRACK),
        (loading.merge_delivery, REORDERED_TRACK),
        (loading.load_trackpoints, MOVED_POINT_TRACK),
        (loading.load_trackpoints, MALFORMED_TRACK),
    ],
)
def test_load_jobs_fail_if_file_is_edited_between_passes(
    spark, store, tmp_path, output, monkeypatch, job, edited
):
    dataset = write_delivery_tree(
        tmp_path / "tree", {"u/s.plt": make_track_file(8, 9), "u/t.plt": ORIGINAL_TRACK}
    )
    validate_files = building.judge_files

    def validate_then_edit(*args):
        report = validate_files(*args)
        write_delivery_tree(tmp_path / "tree", {"u/t.plt": edited})
        return report

    monkeypatch.setattr(building, "judge_files", validate_then_edit)
    with pytest.raises(DeliveryChangedError, match="u/t.plt"):
        job(
            spark,
            dataset,
            output=output,
            **({"stored": store()} if job is loading.merge_delivery else {})
        )
    assert not list(Path(output).glob("trackpoints.parquet/[!_]*"))


def test_resume_fails_if_file_changed_after_interruption(spark, store, output):
    interrupt_load(
        spark,
        store(**make_delivery_tables({"u/t.plt": make_track_file(1, 2)})),
        output,
        "trackpoints",
        n_commits=1,
    )
    for lines in (make_track_file(1, 2, 3), make_track_file(1, 2, altitude=1)):
        with pytest.raises(DeliveryChangedError, match="u/t.plt"):
            loading.ingest_in_commits(
                spark, store(**make_delivery_tables({"u/t.plt": lines})), output
            )


def test_incremental_load_ingests_only_new_files(spark, tmp_path, output):
    dataset = write_delivery_tree(tmp_path / "tree", {"u/z.plt": make_track_file(1, 2)})
    loading.ingest_in_commits(spark, dataset, output)
    write_delivery_tree(tmp_path / "tree", {"new/_a.plt": make_track_file(3)})
    loading.ingest_in_commits(spark, dataset, output)
    assert_rows_equal(
        fetch_sql_rows(output, "SELECT id, activity_id FROM trackpoints"),
        [(1, 1), (2, 1), (3, 2)],
    )
    assert_rows_equal(questions.table_counts(spark, output), [(2, 2, 3)])


def test_merge_upserts_users_and_is_idempotent(spark, loaded, store, tmp_path):
    files = {
        "a/resent.plt": make_track_file(0, 7, 8, 1, altitude=2),
        "b/": [],
        "z/trip.plt": make_track_file(4, 3),
    }
    delivery = store(**make_delivery_tables(files, ["b"]))
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")

    report_df = loading.merge_delivery(spark, delivery, loaded, first_output).where(
        "action != 'kept'"
    )
    assert_rows_equal(
        report_df.select("action", "n_points", "altitude_sum"),
        [("replaced", 4, 8)] * 2 + [("inserted", 2, 0)],
    )
    users = dict(fetch_sql_rows(first_output, "FROM users"))
    assert (users["a"], users["b"], users["d"], users["z"]) == (
        False,
        True,
        True,
        False,
    )

    loading.merge_delivery(spark, delivery, first_output, second_output)
    for sql in (ORDERED_POINTS_SQL, "FROM users", "FROM activities"):
        assert_rows_equal(
            fetch_sql_rows(second_output, sql), fetch_sql_rows(first_output, sql)
        )


def test_relabelling_is_idempotent(spark, awkward_tables, output):
    first_run_df = loading.relabel_activities(spark, awkward_tables, output=output)
    assert {"filled", "changed", "kept"} == {
        action for (action,) in collect_rows(first_run_df.select("action"))
    }
    second_run_df = loading.relabel_activities(spark, awkward_tables, stored=output)
    assert_rows_equal(
        second_run_df.groupBy("action").count(),
        [("kept", len(awkward.tables()["activities"]))],
    )
