"""Reconcile a delivery with the stored tables to detect new files and verify that a load is complete.

Both sides are aggregated to one checksum per track, which avoids a point-level join. Only the stored points of
delivered trips are shuffled, and only as hashes.
"""

from pyspark.sql import DataFrame

from trailmill.ingest.building import IS_ACCEPTED, TRIP_KEY
from trailmill.ingest.parsing import FILE_KEY, POINT_HASH, checksum
from trailmill.operators.tracks import tracks
from trailmill.plans.frames import aggregate
from trailmill.plans.probing import among
from trailmill.plans.workspace import stage

_CONTENT_KEY = [*TRIP_KEY, "n_data_lines", "checksum"]


def compare_files(
    files: DataFrame, activities: DataFrame, points: DataFrame
) -> DataFrame:
    """Return `n_points` and a `verdict` for each accepted file in a staged `build_file_report` result.

    `n_activities` counts stored activities with the same user, start and end. `n_identical` counts those that also
    have the same points in the same order, ignoring ids. The verdict is 'stored' if any is identical, 'new' if none
    matches the key, and 'differs' otherwise. `activity_id` is the lowest identical id, or else the lowest matching id.
    """
    files = files.where(IS_ACCEPTED)
    candidates = stage(
        activities.join(files.select(*TRIP_KEY).distinct(), TRIP_KEY).selectExpr(
            "id AS activity_id", *TRIP_KEY
        )
    )
    stored_checksums = candidates.join(
        compute_track_checksums(among(points, candidates.select("activity_id"))),
        "activity_id",
    )
    trip_matches = aggregate(
        candidates, TRIP_KEY, "count(*) AS n_activities", "min(activity_id) AS lowest"
    )
    content_matches = aggregate(
        stored_checksums,
        _CONTENT_KEY,
        "count(*) AS n_identical",
        "min(activity_id) AS identical",
    )
    return (
        files.join(trip_matches, TRIP_KEY, "left")
        .join(content_matches, _CONTENT_KEY, "left")
        .selectExpr(
            *FILE_KEY,
            "n_data_lines AS n_points",
            "coalesce(n_activities, 0) AS n_activities",
            "coalesce(n_identical, 0) AS n_identical",
            "coalesce(identical, lowest) AS activity_id",
            "CASE WHEN identical IS NOT NULL THEN 'stored' WHEN lowest IS NULL THEN 'new' ELSE 'differs' END AS verdict",
        )
    )


def compute_track_checksums(points: DataFrame) -> DataFrame:
    """Compute `n_data_lines` and `checksum` per `activity_id`, as in the file report. Point ids may have gaps."""
    hashes = stage(points.selectExpr("activity_id", "id", POINT_HASH))
    numbered_hashes = tracks(hashes, "point_hash").with_running_sum(line_no="1").rows
    return aggregate(
        numbered_hashes,
        ["activity_id"],
        "count(*) AS n_data_lines",
        checksum("line_no"),
    )
