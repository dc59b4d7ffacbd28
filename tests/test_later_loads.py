"""Tests that an incremental load ingests new files and never skips a file without checking it first."""

import pytest

from tests.building import (
    HEADER,
    make_delivery_tables,
    snapshot_mtimes,
    make_track_file,
)
from tests.comparison import assert_rows_equal, fetch_sql_rows
from trailmill.ingest.building import DeliveryChangedError
from trailmill.ingest.load import QUARANTINE_PATH
from trailmill.jobs import loading
from trailmill.sources.tables import read_table

POINT_IDS_SQL = "SELECT id, activity_id FROM trackpoints"

# Synthetic files that violate their formats.
MALFORMED_TRACK_FILE = [*HEADER, "no point"]
MALFORMED_LABEL_FILE = ["header", "no label"]


def test_incremental_load_ingests_previously_rejected_files_and_fails_on_conflicts(
    spark, store, output
):
    files = {
        "u/a.plt": make_track_file(1, 2),
        "u/b.plt": MALFORMED_TRACK_FILE,
        "u/long.plt": make_track_file(3, 4, 5),
    }
    initial_delivery = store(**make_delivery_tables(files))
    loading.ingest_in_commits(
        spark, initial_delivery, output, n_commits=1, max_points=2
    )
    loading.ingest_in_commits(
        spark, initial_delivery, output, n_commits=1, max_points=3
    )
    assert_rows_equal(
        fetch_sql_rows(output, POINT_IDS_SQL), [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2)]
    )

    files |= {"u/b.plt": make_track_file(6), "v/": []}
    mtimes_before = snapshot_mtimes(output)
    with pytest.raises(DeliveryChangedError, match="u/a.plt"):
        loading.ingest_in_commits(
            spark,
            store(**make_delivery_tables(files | {"u/a.plt": make_track_file(2, 1)})),
            output,
        )
    assert snapshot_mtimes(output) == mtimes_before

    ingested_df = loading.ingest_in_commits(
        spark, store(**make_delivery_tables(files)), output, n_commits=1
    )
    assert_rows_equal(
        ingested_df.select("file_name", "n_points"),
        [("a.plt", 2), ("b.plt", 1), ("long.plt", 3)],
    )
    mtimes_before = snapshot_mtimes(output)
    loading.ingest_in_commits(spark, initial_delivery, output)
    assert snapshot_mtimes(output) == mtimes_before
