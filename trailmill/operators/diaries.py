"""Operators for travel diaries: per-user time intervals labelled with a transportation mode."""

from pyspark.sql import DataFrame

from trailmill.functions.clock import seconds
from trailmill.functions.geo import COORDINATES_IN_RANGE
from trailmill.operators.tracks import STEP_KM_EXPR, owners, tracks
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups
from trailmill.plans.workspace import checkpoint, stage

# Aggregates over the labels covering a timestamp. All three are associative and commutative.
_COVERAGE_AGGREGATES = (
    "min(first_label) AS first_label",
    "min(lowest_mode) AS lowest_mode",
    "max(highest_mode) AS highest_mode",
)


def _build_label_timeline(labels: DataFrame) -> DataFrame:
    """Return each `second` at which a user's covering labels change, with the `cover` in effect from then on.

    Each interval is decomposed into aligned blocks of 2**level seconds, at most two per level, as in a
    segment tree. Labels are aggregated per block, and each timestamp joins to the one block per level that
    contains it. This avoids row explosion from long or heavily overlapping intervals.
    """
    intervals = labels.where("start_date_time <= end_date_time").selectExpr(
        "user_id",
        f"{seconds('start_date_time')} AS start",
        f"{seconds('end_date_time')} + 1 AS stop",
        "struct(line_no, transportation_mode AS mode) AS first_label",
        "lower(transportation_mode) AS lowest_mode",
        "lower(transportation_mode) AS highest_mode",
    )
    boundary_blocks = (
        intervals.selectExpr(
            "*", "explode(sequence(0, length(bin(stop - start)) - 1)) AS level"
        )
        .selectExpr(
            "*",
            "-shiftright(-start, level) AS first_block",
            "shiftright(stop, level) - 1 AS last_block",
        )
        .where("first_block <= last_block")
        .selectExpr(
            "*", "stack(2, first_block, 1, last_block, 0) AS (block, unpaired_parity)"
        )
    )
    # Skip blocks whose sibling is also inside the interval: their parent on the next level covers both.
    unpaired_blocks = boundary_blocks.where("block & 1 = unpaired_parity")
    blocks = checkpoint(
        aggregate(unpaired_blocks, ["user_id", "level", "block"], *_COVERAGE_AGGREGATES)
    )
    max_level = blocks.selectExpr("coalesce(max(level), 0)").first()[0]

    changes = intervals.selectExpr(
        "user_id", "explode(array(start, stop)) AS second"
    ).distinct()
    lookup_keys = changes.selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS level"
    ).selectExpr("*", "shiftright(second, level) AS block")
    coverage = aggregate(
        lookup_keys.join(blocks, ["user_id", "level", "block"]),
        ["user_id", "second"],
        *_COVERAGE_AGGREGATES,
    )
    return changes.join(coverage, ["user_id", "second"], "left").selectExpr(
        "user_id",
        "second",
        """struct(first_label.line_no AS label_line_no, first_label.mode AS label_mode,
                  IF(lowest_mode = highest_mode, lowest_mode, NULL) AS agreed_mode) AS cover""",
    )


def with_covering_labels(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the diary labels covering each point's timestamp. Points need `id`, `user_id` and `date_time`.

    `label_line_no` and `label_mode` come from the first covering line. `agreed_mode` is the
    lower-cased mode if all covering lines share it. Interval bounds are inclusive. Points of
    users without a diary are neither staged nor sorted.
    """
    users_with_labels = stage(labels.select("user_id").distinct())
    # Label changes have a null id, so they sort before points in the same second.
    point_events = points.join(users_with_labels, "user_id", "left_semi").selectExpr(
        "*", f"{seconds('date_time')} AS second"
    )
    events = point_events.unionByName(
        _build_label_timeline(labels), allowMissingColumns=True
    )
    forward_filled = OrderedGroups.per_group(
        stage(events), ["user_id"], ["second", "id"]
    ).with_previous(current="cover")
    labelled_points = forward_filled.rows.where("id IS NOT NULL").selectExpr(
        *points.columns, "current.*"
    )
    return labelled_points.unionByName(
        points.join(users_with_labels, "user_id", "left_anti"), allowMissingColumns=True
    )


def label_points_by_interval(
    activities: DataFrame, points: DataFrame, labels: DataFrame
) -> DataFrame:
    """Label each point with the first diary line covering its timestamp, or nulls if there is none."""
    user_points = points.select("id", "activity_id", "date_time").join(
        owners(activities), "activity_id"
    )
    return with_covering_labels(user_points, labels).selectExpr(
        "id AS point_id", "activity_id", "user_id", "label_line_no", "label_mode"
    )


def split_trip_legs(
    activities: DataFrame, points: DataFrame, labels: DataFrame
) -> DataFrame:
    """Split each track of in-range points into legs, numbered from 1, wherever the diary's mode changes.

    Modes are lower-cased, and unlabelled points form legs with a null mode. Each segment is assigned to
    the leg of its later point, so leg distances sum to the activity's total distance.
    """
    valid_points = points.where(COORDINATES_IN_RANGE).select(
        "id", "activity_id", "lat", "lon", "date_time"
    )
    labelled_points = with_covering_labels(
        valid_points.join(owners(activities), "activity_id"), labels
    )
    with_mode = stage(
        labelled_points.selectExpr(
            *valid_points.columns, "user_id", "lower(label_mode) AS transportation_mode"
        )
    )
    with_leg_no = (
        tracks(with_mode, "user_id", "transportation_mode", "lat", "lon", "date_time")
        .with_previous(
            previous_lat="lat",
            previous_lon="lon",
            previous_mode="struct(transportation_mode)",
        )
        .with_running_sum(
            leg_no="IF(previous_mode = struct(transportation_mode), 0, 1)"
        )
    )
    return aggregate(
        with_leg_no.rows,
        ["activity_id", "leg_no", "user_id", "transportation_mode"],
        "min_by(date_time, id) AS start_date_time",
        "max_by(date_time, id) AS end_date_time",
        "count(*) AS n_points",
        f"coalesce(sum({STEP_KM_EXPR}), 0) AS km",
    )


def diary_match_report(activities: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each user's diary entries by match status. A load can only use matched entries.

    An entry is matched if it is the first with exactly the start and end of an activity, and shadowed if
    an earlier line has the same interval. The rest are reversed (end before start) or unmatched.
    """
    interval_keys = ["user_id", "start_date_time", "end_date_time"]
    activity_intervals = activities.selectExpr(
        *interval_keys, "true AS is_recorded"
    ).distinct()
    entries = (
        aggregate(labels, interval_keys, "count(*) AS n")
        .join(activity_intervals, interval_keys, "left")
        .fillna(False)
    )
    return aggregate(
        entries,
        ["user_id"],
        "sum(n) AS n_entries",
        "count_if(is_recorded) AS n_matched",
        "sum(n - 1) AS n_shadowed",
        "count_if(NOT is_recorded AND end_date_time < start_date_time) AS n_reversed",
        "count_if(NOT is_recorded AND end_date_time >= start_date_time) AS n_unmatched",
    )


def first_label_per_interval(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by user, start and end, keeping the first line's `transportation_mode`."""
    return aggregate(
        labels,
        ["user_id", "start_date_time", "end_date_time"],
        "min_by(transportation_mode, line_no) AS transportation_mode",
    )


def count_mode_transitions(labels: DataFrame) -> DataFrame:
    """Count transitions between lower-cased modes in a user's consecutive entries that start on the same date."""
    entries = first_label_per_interval(
        labels.where("start_date_time <= end_date_time")
    ).selectExpr(
        "*", "date(start_date_time) AS day", "lower(transportation_mode) AS to_mode"
    )
    daily_entries = OrderedGroups.per_group(
        entries, ["user_id", "day"], ["start_date_time", "end_date_time"]
    )
    counts = aggregate(
        daily_entries.with_previous(from_mode="to_mode").rows.where(
            "from_mode IS NOT NULL"
        ),
        ["from_mode", "to_mode"],
        "count(*) AS n_transitions",
        "count(DISTINCT user_id) AS n_users",
    )
    return counts.selectExpr(
        "*", "n_transitions / sum(n_transitions) OVER (PARTITION BY from_mode) AS share"
    )
