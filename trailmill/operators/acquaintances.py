"""Count each user's contacts without materializing every user pair in dense cells.

Users in dense cells are indexed so that nearby users get adjacent indices. Each task compares one bucket of a
cell's probe rows (seekers) with one bucket of its build rows (residents), and emits a contact bitmap per probe
user and block of 32,768 indices. Spark ORs each user's bitmaps across cells and counts the set bits. Contacts
too sparse for a bitmap are emitted as pairs, as for ordinary cells, and counted only if no bitmap contains them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from trailmill.functions.closeness import USER_PAIR, Closeness
from trailmill.functions.geo import AXES, XYZ_COLUMNS, chord_meters
from trailmill.functions.grid import TOLERANCE
from trailmill.operators.crowds import DenseCells
from trailmill.plans.frames import aggregate
from trailmill.plans.ranking import with_rank
from trailmill.plans.skew import (
    join_where,
    lookup_join,
    get_max_group_rows,
    get_max_pairing_rows,
    get_shuffle_partitions,
)
from trailmill.plans.workspace import stage

# Size in bits of the bitmaps that Spark's `bitmap_or_agg` merges.
BLOCK_USERS = 32_768

# The build side is replicated per probe bucket, so cap the bucket count unless buckets would get too large.
_PROBE_BUCKETS = 32
_PAIR_BATCH_SIZE = 1 << 20
_FIX_COLUMNS = ("user", "pocket", "second", *AXES)

_CONTACT_ARROW_SCHEMA = pa.schema(
    {
        "user_a": pa.string(),
        "user_b": pa.string(),
        "block": pa.int64(),
        "bitmap": pa.binary(),
    }
)
_CONTACT_SCHEMA = "user_a STRING, user_b STRING, block BIGINT, bitmap BINARY"


def count_contacts(dense_cells: DenseCells, sparse_pairs: DataFrame) -> DataFrame:
    """Return `user_id, n_contacts`: distinct contacts per user across `dense_cells` and, as `user_a`, `sparse_pairs`."""
    user_index = _index_users(dense_cells)
    contacts = stage(_find_contacts(dense_cells, user_index))
    bitmaps = stage(
        aggregate(
            contacts.where("user_b IS NULL"),
            ["user_a", "block"],
            "bitmap_or_agg(bitmap) AS bitmap",
        )
    )
    pairs = stage(
        contacts.where("user_b IS NOT NULL")
        .select(*USER_PAIR)
        .unionByName(sparse_pairs)
        .distinct()
    )
    pairs = stage(
        lookup_join(pairs, user_index.toDF("user_b", "number"), ["user_b"], "left")
    )

    bit_position_exprs = (
        f"number DIV {BLOCK_USERS} AS block",
        f"int(number % {BLOCK_USERS}) AS bit",
    )
    indexed_pairs = pairs.where("number IS NOT NULL").selectExpr(
        "user_a", *bit_position_exprs
    )
    is_bit_set = "getbit(int(conv(hex(substring(bitmap, int(bit DIV 8) + 1, 1)), 16, 10)), bit % 8) = 1"
    not_in_bitmap = join_where(
        indexed_pairs, bitmaps, ["user_a", "block"], is_bit_set, "left_anti"
    ).select("user_a")
    pair_counts = not_in_bitmap.union(
        pairs.where("number IS NULL").select("user_a")
    ).selectExpr("*", "1L")
    counts = pair_counts.union(
        bitmaps.selectExpr("user_a", "bitmap_count(bitmap)")
    ).toDF("user_id", "n")
    return aggregate(counts, ["user_id"], "sum(n) AS n_contacts")


def _index_users(dense_cells: DenseCells) -> DataFrame:
    """Return `user, number`, indexed by first cell. Co-located users mostly share that cell, so they span few blocks."""
    users = aggregate(dense_cells.residents, ["user"], "min(cell) AS first_cell")
    return stage(
        with_rank(users, ["first_cell", "user"]).selectExpr("user", "rank AS number")
    )


def _find_contacts(dense_cells: DenseCells, user_index: DataFrame) -> DataFrame:
    """Return rows of a probe user `user_a` with either a `user_b`, or a `block` of user indices and its `bitmap`."""
    spark = user_index.sparkSession
    closeness = dense_cells.closeness
    max_group_rows = get_max_group_rows(spark)
    max_pairing_rows = get_max_pairing_rows(spark)
    build = _assign_buckets(
        lookup_join(dense_cells.residents, user_index, ["user"]),
        closeness,
        str(max_group_rows),
        "number",
    )
    # This join drops cells adjacent to dense cells, which have probe rows but no build rows.
    probe = lookup_join(dense_cells.seekers, _get_last_buckets(build), ["cell"])
    bucket_size = f"least(greatest(n_ranked DIV {_PROBE_BUCKETS} + 1, {8 * max_pairing_rows}), {max_group_rows})"
    probe = _assign_buckets(probe, closeness, bucket_size, "last_lot")
    build = lookup_join(build, _get_last_buckets(probe), ["cell"])

    def group_by_tile(fixes: DataFrame, side: str, other_side: str) -> GroupedData:
        tile_keys = ("cell", "seeker_lot", "resident_lot")
        bucket_exprs = (
            f"lot AS {side}_lot",
            f"explode(sequence(0, last_lot)) AS {other_side}_lot",
        )
        replicated = fixes.selectExpr("* EXCEPT (lot, last_lot)", *bucket_exprs)
        return replicated.repartition(
            get_shuffle_partitions(spark), *tile_keys
        ).groupBy(*tile_keys)

    def find_tile_contacts(probe_table: pa.Table, build_table: pa.Table) -> pa.Table:
        batches = _search_tile(
            _Stops(probe_table, "user"),
            _Stops(build_table, "number"),
            closeness,
            max(max_pairing_rows // 8, 2),
        )
        return pa.Table.from_batches(batches, _CONTACT_ARROW_SCHEMA)

    tiles = group_by_tile(probe, "seeker", "resident").cogroup(
        group_by_tile(build, "resident", "seeker")
    )
    return tiles.applyInArrow(find_tile_contacts, _CONTACT_SCHEMA)


def _assign_buckets(
    fixes: DataFrame, closeness: Closeness, bucket_size: str, *extra_columns: str
) -> DataFrame:
    """Split each cell's fixes into buckets (`lot`) that fit in one task, keeping a user's fixes together where possible."""
    projected = fixes.selectExpr(
        "*", f"xxhash64({closeness.pocket}) AS pocket", *XYZ_COLUMNS
    )
    projected = projected.select("cell", *_FIX_COLUMNS, *extra_columns)
    return with_rank(projected, [*extra_columns, *_FIX_COLUMNS], ["cell"]).selectExpr(
        *projected.columns, f"rank DIV {bucket_size} AS lot"
    )


def _get_last_buckets(fixes: DataFrame) -> DataFrame:
    return stage(aggregate(fixes, ["cell"], "max(lot) AS last_lot"))


class _Stops:
    """A bucket's fixes grouped into stops, one per user and microcell (`pocket`). A user's stops are contiguous.

    Each stop stores its first fix, the time of its last fix, and a bounding radius around the first fix.
    """

    def __init__(self, fixes: pa.Table, user_sort_key: str):
        fixes = fixes.sort_by(
            [(name, "ascending") for name in (user_sort_key, "pocket", "second")]
        ).combine_chunks()
        is_new_user = np.r_[
            True, pc.not_equal(fixes["user"][1:], fixes["user"][:-1])
        ].astype(bool)
        self.starts = np.flatnonzero(
            is_new_user | np.r_[True, np.diff(fixes["pocket"].to_numpy()) != 0]
        )
        self.sizes = np.diff(np.r_[self.starts, len(fixes)])
        self.users = fixes.filter(is_new_user).to_batches()[0]
        self.user = np.cumsum(is_new_user)[self.starts] - 1
        self.user_starts = np.flatnonzero(is_new_user[self.starts])
        self.fixes = np.array(
            [fixes[name].to_numpy() for name in (*AXES, "second")], float
        )
        self.first, self.last_second = (
            self.fixes[:, self.starts],
            self.fixes[-1, self.starts + self.sizes - 1],
        )
        self.radius = np.maximum.reduceat(
            _chord_distances(self.fixes, self.first.repeat(self.sizes, axis=1)),
            self.starts,
        )
        self.box = self.fixes.min(axis=1), self.fixes.max(axis=1)

    def nth_fix(self, stops: np.ndarray, n: np.ndarray) -> np.ndarray:
        return self.fixes[:, self.starts[stops] + n]


def _search_tile(
    probe: _Stops, build: _Stops, closeness: Closeness, min_bits: int
) -> Iterator[pa.RecordBatch]:
    self_idx = (
        pc.index_in(probe.users["user"], build.users["user"]).fill_null(-1).to_numpy()
    )
    batch_size = max(_PAIR_BATCH_SIZE // len(build.starts), 1)
    for start in range(0, len(probe.starts), batch_size):
        stops = np.arange(start, min(start + batch_size, len(probe.starts)))
        users = np.unique(probe.user[stops])
        contacts = _compute_contact_matrix(probe, stops, build, closeness)
        contacts[self_idx[users] >= 0, self_idx[users][self_idx[users] >= 0]] = False
        yield from _encode(
            probe.users["user"].take(users), build.users, contacts, min_bits
        )


def _compute_contact_matrix(
    probe: _Stops, stops: np.ndarray, build: _Stops, closeness: Closeness
) -> np.ndarray:
    """Return the boolean contact matrix (probe users by build users) for a contiguous range of probe stops."""
    first_fixes = probe.first[:, stops]
    user_idx = probe.user[stops] - probe.user[stops[0]]
    # A fix close to the furthest corner of the build side's bounding box is close to every build user.
    low, high = (corner[:, None] for corner in build.box)
    if _are_close(
        first_fixes,
        np.where(first_fixes - low > high - first_fixes, low, high),
        closeness,
    ).all():
        return np.ones((user_idx[-1] + 1, len(build.users)), bool)

    # First fixes resolve most user pairs. Compare the other fixes only for unmatched pairs that could still match.
    chords = _chord_distances(first_fixes[:, :, None], build.first[:, None])
    time_deltas = first_fixes[-1, :, None] - build.first[-1]
    is_close = (chords <= chord_meters(closeness.meters)) & (
        np.abs(time_deltas) <= closeness.seconds
    )
    contacts = _any_per_user(
        _any_per_user(is_close, np.flatnonzero(np.diff(user_idx, prepend=-1)), 0),
        build.user_starts,
        1,
    )
    if (
        len(stops) == probe.sizes[stops].sum()
        and len(build.starts) == build.fixes.shape[1]
    ):
        return contacts
    is_candidate = (
        chords
        <= chord_meters(closeness.meters)
        + TOLERANCE
        + probe.radius[stops, None]
        + build.radius
    )
    is_candidate &= first_fixes[-1, :, None] - build.last_second <= closeness.seconds
    is_candidate &= (
        build.first[-1] - probe.last_second[stops, None] <= closeness.seconds
    )
    probe_idx, build_idx = np.nonzero(is_candidate & ~contacts[user_idx][:, build.user])

    # Check the fix pairs of each unresolved stop pair in doubling batches, stopping early once its users match.
    n_checked = 0
    while len(probe_idx):
        n_pairs = probe.sizes[stops[probe_idx]] * build.sizes[build_idx]
        batch_size = min(
            max(_PAIR_BATCH_SIZE // len(probe_idx), 1),
            n_checked + 2,
            n_pairs.max() - n_checked,
        )
        pair_idx = np.minimum(
            np.arange(n_checked, n_checked + batch_size)[:, None], n_pairs - 1
        )
        probe_offsets, build_offsets = np.divmod(pair_idx, build.sizes[build_idx])
        is_match = _are_close(
            probe.nth_fix(stops[probe_idx], probe_offsets),
            build.nth_fix(build_idx, build_offsets),
            closeness,
        ).any(axis=0)
        contacts[user_idx[probe_idx[is_match]], build.user[build_idx[is_match]]] = True
        n_checked += batch_size
        is_unresolved = (n_pairs > n_checked) & ~contacts[
            user_idx[probe_idx], build.user[build_idx]
        ]
        probe_idx = probe_idx[is_unresolved]
        build_idx = build_idx[is_unresolved]
    return contacts


def _encode(
    probe_users: pa.Array,
    build_users: pa.RecordBatch,
    contacts: np.ndarray,
    min_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Encode a bitmap per probe user and block with at least `min_bits` contacts, and a row per remaining contact."""
    blocks, bits = np.divmod(build_users["number"].to_numpy(), BLOCK_USERS)
    bounds = np.r_[0, np.flatnonzero(np.diff(blocks)) + 1, len(blocks)]
    for i in np.flatnonzero(np.diff(bounds) >= min_bits):
        span = slice(bounds[i], bounds[i + 1])
        dense_rows = np.flatnonzero(
            np.count_nonzero(contacts[:, span], axis=1) >= min_bits
        )
        bit_matrix = np.zeros((len(dense_rows), bits[span][-1] + 1), bool)
        bit_matrix[:, bits[span]] = contacts[dense_rows, span]
        contacts[dense_rows, span] = False
        bitmaps = [
            row.tobytes() for row in np.packbits(bit_matrix, axis=1, bitorder="little")
        ]
        block_ids = np.full(len(dense_rows), blocks[span][0])
        yield pa.record_batch(
            [
                probe_users.take(dense_rows),
                pa.nulls(len(dense_rows), pa.string()),
                block_ids,
                bitmaps,
            ],
            schema=_CONTACT_ARROW_SCHEMA,
        )
    probe_idx, build_idx = np.nonzero(contacts)
    nulls = (
        pa.nulls(len(probe_idx), dtype) for dtype in _CONTACT_ARROW_SCHEMA.types[2:]
    )
    yield pa.record_batch(
        [probe_users.take(probe_idx), build_users["user"].take(build_idx), *nulls],
        schema=_CONTACT_ARROW_SCHEMA,
    )


def _any_per_user(is_close: np.ndarray, starts: np.ndarray, axis: int) -> np.ndarray:
    return (
        is_close
        if len(starts) == is_close.shape[axis]
        else np.logical_or.reduceat(is_close, starts, axis)
    )


def _chord_distances(fixes: np.ndarray, other_fixes: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(np.square(fixes[axis] - other_fixes[axis]) for axis in range(len(AXES)))
    )


def _are_close(
    fixes: np.ndarray, other_fixes: np.ndarray, closeness: Closeness
) -> np.ndarray:
    in_time_window = np.abs(fixes[-1] - other_fixes[-1]) <= closeness.seconds
    return in_time_window & (
        _chord_distances(fixes, other_fixes) <= chord_meters(closeness.meters)
    )
