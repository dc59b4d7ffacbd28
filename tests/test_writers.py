"""Test that loads, streams, inserts, merges and deletes can run in any order and be interrupted at any point."""

import json
from pathlib import Path

import pytest

from tests.building import (
    NOON,
    TrackTablesBuilder,
    at,
    make_delivery_tables,
    make_track_file,
    write_table,
)
from tests.comparison import assert_rows_equal, fetch_sql_rows
from trailmill.jobs import live, loading

POINT_IDS_SQL = "SELECT id, activity_id FROM trackpoints"


def make_activity(activity_id: int, user: str = "u") -> tuple:
    return activity_id, user, None, NOON, NOON


def make_point(point_id: int | None, activity_id: int) -> tuple:
    return point_id, activity_id, 1.0, 1.0, 0, 0.0, NOON


def make_fix(user: str, second: int = 0) -> tuple:
    return 1, user, 1.0, 1.0, 0, at(second), at(second)


def make_two_user_tables() -> dict[str, list[tuple]]:
    builder = TrackTablesBuilder()
    for user in "uv":
        builder.track(user, [(0, 1, 1), (5, 1, 1)])
    return builder.tables()


def test_stream_after_full_load_ingests_only_new_files(
    spark, store, empty_tables, output
):
    files = {"u/a.plt": make_track_file(1, 2)}
    loading.ingest_dataset(spark, store(**make_delivery_tables(files)), output)
    for name in ("u/b.plt", "u/c.plt"):
        files[name] = make_track_file(3)
        write_table(
            Path(output, "landing", f"{name}.parquet"),
            "track_lines",
            make_delivery_tables(files)["track_lines"],
        )
        ingested_df = live.follow(spark, empty_tables, "ingest_tracks", output)
    assert_rows_equal(
        ingested_df.select("file_name", "n_points"),
        [("a.plt", 2), ("b.plt", 1), ("c.plt", 1)],
    )
    assert_rows_equal(
        fetch_sql_rows(output, POINT_IDS_SQL), [(1, 1), (2, 1), (3, 2), (4, 3)]
    )
