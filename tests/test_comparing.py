from tests.building import make_delivery_tables, make_track_file
from tests.comparison import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from trailmill.ingest import building_sql, comparing_sql
from trailmill.jobs import loading


def test_stored_verdict_requires_all_points_to_match_in_order(
    spark, store, either_plan
):
    seconds = range(30)
    files = {f"{user}/t.plt": make_track_file(*seconds) for user in "abcd"}
    previous_location = store(
        **make_delivery_tables({"a/rival.plt": make_track_file(0, 29), **files})
    )
    # The stored ids have uneven gaps and need more than 32 bits.
    points_select = "SELECT id * id + (1::BIGINT << 40), activity_id, lat, lon, altitude, date_days, date_time"
    stored_tables = {
        "activities": fetch_sql_rows(
            previous_location,
            f"SELECT * EXCLUDE (file_name) FROM ({building_sql.LOADED_ACTIVITIES})",
        ),
        "trackpoints": fetch_sql_rows(
            previous_location, f"{points_select} FROM ({building_sql.LOADED_POINTS})"
        ),
    }
    # Synthetic edits that preserve each file's first and last timestamps.
    files["b/t.plt"] = make_track_file(*seconds, altitude=1)
    files["c/t.plt"] = make_track_file(0, 2, 1, *seconds[3:])
    files["d/t.plt"] = make_track_file(0, *seconds[2:])
    location = store(
        **stored_tables,
        **make_delivery_tables(
            {**files, "e/t.plt": make_track_file(*seconds), "e/notes.txt": ["none"]}
        ),
    )

    comparison = loading.compare_delivery(spark, location)
    assert_matches_sql(comparison, location, comparing_sql.FILES_AGAINST_STORED_TRIPS)
    assert_rows_equal(
        comparison.select("user_id", "verdict", "activity_id"),
        [
            ("a", "stored", 2),
            ("b", "differs", 3),
            ("c", "differs", 4),
            ("d", "differs", 5),
            ("e", "new", None),
        ],
    )
