"""Mine travel corridors: maximal sequences of distinct map cells that several users follow.

Every position in every path runs a binary search for the longest frequent sequence starting there. The searches run
in lockstep, so the number of passes is logarithmic in the longest path. A position joins only the passes whose stride
fits in the rest of its path, so a few long paths add no work for the many short ones. A sequence of distinct cells is
identified by its set of transitions, and therefore by the XOR of two prefix hashes.

Searches that advance to a long sequence stop contributing support to the shorter ones that other searches try later.
Each frequent sequence therefore keeps a witness: one occurrence that marks every prefix it shares as frequent.
"""

from pyspark.sql import DataFrame

from trailmill.functions.geo import COORDINATES_IN_RANGE, grid_cell_index
from trailmill.operators.tracks import owners, tracks
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups
from trailmill.plans.skew import lookup_join
from trailmill.plans.workspace import stage

MIN_CELLS = 3

# Cells are numbered in row-major order from the south-west corner of the map.
_MAX_Y, _MAX_X = 9000, 18000
_N_COLUMNS = 2 * _MAX_X + 1
_CELL = f"({grid_cell_index('lat')} + {_MAX_Y}) * {_N_COLUMNS} + {grid_cell_index('lon')} + {_MAX_X}"
_CELL_NAME = (
    f"concat(cell DIV {_N_COLUMNS} - {_MAX_Y}, ',', cell % {_N_COLUMNS} - {_MAX_X})"
)

# State of a search from path position `start`, whose first `n_steps` are known to form a frequent sequence.
_ORIGIN_COLUMNS = ("activity_id", "start", "start_hash", "room")
_SEARCH_COLUMNS = (*_ORIGIN_COLUMNS, "user_id", "first_cell", "n_steps", "is_witness")
_SEQUENCE_KEY = ["first_cell", "n_steps", "step_hash"]


def find_frequent_corridors(
    activities: DataFrame, points: DataFrame, min_users: int = 3
) -> DataFrame:
    """Return `cells, n_cells, n_activities, n_users` for each frequent corridor not contained in a longer one.

    A path is the cells of an activity's in-range points, with consecutive duplicates removed. A corridor is three or
    more distinct cells that occur contiguously and in order in the paths of at least `min_users` users.
    """
    paths = _build_cell_paths(activities, points)
    max_steps = paths.selectExpr("nvl(max(room), 0)").first()[0]
    starts = paths.selectExpr(
        "activity_id",
        "position",
        "running_hash",
        "room",
        "user_id",
        "cell",
        "0L",
        "false",
    )
    starts = starts.toDF(*_SEARCH_COLUMNS)
    searches = starts.limit(0)
    for stride in (2**power for power in reversed(range(max_steps.bit_length()))):
        searches = searches.union(
            starts.where(f"room BETWEEN {stride} AND {2 * stride - 1}")
        )
        candidates = searches.where(f"n_steps + {2 * stride} >= {MIN_CELLS}")
        searches = _extend_sequences(candidates, paths, stride, min_users)
    return _format_corridors(
        _filter_maximal_sequences(
            stage(
                _with_sequence_hash(
                    searches.where(f"n_steps >= {MIN_CELLS - 1}"), paths, 0
                )
            )
        ),
        paths,
    )


def _build_cell_paths(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return each path's cells by `position`, with `room`: the steps left before it ends or revisits a cell."""
    visits = (
        tracks(points.where(COORDINATES_IN_RANGE), f"{_CELL} AS cell")
        .join(owners(activities))
        .with_previous(previous_cell="cell")
        .where("cell IS DISTINCT FROM previous_cell")
        .with_running_sum(position="1")
        .with_running_xor(
            running_hash="xxhash64(shiftleft(bigint(previous_cell), 32) + cell)"
        )
    )
    visits = stage(
        visits.rows.select("activity_id", "user_id", "position", "cell", "running_hash")
    )
    with_next_visit = OrderedGroups.per_group(
        visits, ["activity_id", "cell"], ["position"]
    ).with_next(next_time="position")
    reversed_paths = OrderedGroups.per_group(
        with_next_visit.rows.selectExpr("*", "-position AS back"),
        ["activity_id"],
        ["back"],
    )
    with_bounds = reversed_paths.with_running_max(
        last_position="position", return_back="-next_time"
    )
    return stage(
        with_bounds.rows.selectExpr(
            *visits.columns, "least(last_position, -return_back - 1) - position AS room"
        )
    )


def _with_sequence_hash(
    searches: DataFrame, paths: DataFrame, stride: int
) -> DataFrame:
    """Add the `step_hash` of each sequence extended by `stride` steps. Requires `n_steps + stride <= room`."""
    extended = searches.selectExpr("*", f"start + n_steps + {stride} AS position")
    end_hashes = paths.where(f"position > {stride}").select(
        "activity_id", "position", "running_hash"
    )
    return extended.join(end_hashes, ["activity_id", "position"]).selectExpr(
        *_SEARCH_COLUMNS, "running_hash ^ start_hash step_hash"
    )


def _extend_sequences(
    searches: DataFrame, paths: DataFrame, stride: int, min_users: int
) -> DataFrame:
    can_extend = f"n_steps + {stride} <= room"
    candidates = stage(_with_sequence_hash(searches.where(can_extend), paths, stride))
    support = aggregate(
        candidates,
        _SEQUENCE_KEY,
        f"bool_or(is_witness) OR count(DISTINCT user_id) >= {min_users} AS is_frequent",
        "NOT bool_and(is_witness) AS is_sought",
        f"min(struct({', '.join(_ORIGIN_COLUMNS)})) AS origin",
    )
    frequent = stage(support.where("is_frequent"))
    flagged = lookup_join(
        candidates, frequent.select(*_SEQUENCE_KEY, "is_sought"), _SEQUENCE_KEY, "left"
    )
    updated = flagged.where("is_sought IS NOT false").selectExpr(
        *_ORIGIN_COLUMNS,
        "user_id",
        "first_cell",
        f"n_steps + IF(is_sought, {stride}, 0) AS n_steps",
        "is_witness",
    )
    witnesses = frequent.selectExpr("origin.*", "NULL", "first_cell", "n_steps", "true")
    return stage(updated.union(witnesses).union(searches.where(f"NOT ({can_extend})")))


def _filter_maximal_sequences(sequences: DataFrame) -> DataFrame:
    """Drop prefixes of longer sequences (they have a witness) and suffixes (also found from the previous position).

    If a sequence has no witness, no search advanced past it, so all its occurrences are available to count.
    """
    suffixes = sequences.where("NOT is_witness").selectExpr(
        "activity_id", "start + 1", "n_steps - 1", "true"
    )
    suffixes = suffixes.toDF("activity_id", "start", "n_steps", "is_tail")
    corridors = aggregate(
        sequences.join(suffixes, ["activity_id", "start", "n_steps"], "left"),
        _SEQUENCE_KEY,
        "bool_or(is_witness OR is_tail IS NOT NULL) AS is_part",
        "count(DISTINCT activity_id) AS n_activities",
        "count(DISTINCT user_id) AS n_users",
        "min(struct(activity_id, start)) AS example",
    )
    return corridors.where("NOT is_part").select(
        "example.*", "n_steps", "n_activities", "n_users"
    )


def _format_corridors(corridors: DataFrame, paths: DataFrame) -> DataFrame:
    positions = corridors.selectExpr(
        "*", "explode(sequence(start, start + n_steps)) AS position"
    )
    cells_expr = f"array_join(sort_array(collect_list(struct(position, {_CELL_NAME} AS name))).name, ';') AS cells"
    formatted = aggregate(
        positions.join(paths, ["activity_id", "position"]),
        corridors.columns,
        cells_expr,
    )
    return formatted.selectExpr(
        "cells", "int(n_steps + 1) AS n_cells", "n_activities", "n_users"
    )
