"""Spatiotemporal proximity search between users.

GPS fixes are joined on the cells of a space-time grid: each fix is indexed in one cell and probes all cells
within its search radius. Sparse cells hold a bounded number of fixes and are joined directly. Dense cells
are detected up front and handled by `crowds`.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from trailmill.functions.clock import seconds
from trailmill.functions.closeness import (
    DIFFERENT_USERS_CONDITION,
    PAIR_DISTANCE_METERS,
    CANONICAL_PAIR_CONDITION,
    USER_PAIR,
    Closeness,
)
from trailmill.functions.geo import COORDINATES_IN_RANGE
from trailmill.functions.grid import Grid
from trailmill.operators.acquaintances import count_contacts
from trailmill.operators.crowds import DenseCells
from trailmill.operators.network import contact_counts
from trailmill.operators.tracks import owners
from trailmill.plans.frames import aggregate, suffix_columns
from trailmill.plans.skew import (
    HotGroups,
    find_hot_groups,
    join_where,
    get_max_pairing_rows,
)

# Cell widths, in multiples of the search radius. Wide cells replicate a fix 1.6 times across boundaries and narrow
# cells 5 times, but wide cells need far more comparisons. Wide cells are used unless more than MAX_BUSY_SHARE of
# the fixes are in busy cells, i.e. cells above a quarter of the pairing limit.
WIDE, NARROW = 16, 4
MAX_BUSY_SHARE = 0.2

# Density is estimated from a sample in which a cell at the pairing limit has about this many fixes.
SAMPLED_FIXES_AT_LIMIT = 40

# Weight of probes from other cells in a cell's size, so that cells next to a large hotspot also count as dense.
OUTSIDER_WEIGHT = 0.1

_CELL_KEYS = ["cell"]


@dataclass(frozen=True)
class ProximitySearch:
    """Proximity search over `fixes`, which have `user`, `second`, in-range `lat` and `lon`, and any extra columns."""

    fixes: DataFrame
    closeness: Closeness
    grid: Grid
    crowded: HotGroups | None

    @classmethod
    def among(
        cls,
        fixes: DataFrame,
        closeness: Closeness = Closeness(),
        users: DataFrame | None = None,
    ) -> Self:
        """Create a search over `fixes`. If given, `users` is joined on `activity_id` to supply the `user` column."""
        grid, hot_cells = _choose_grid(fixes, closeness)
        if users is not None:
            fixes = fixes.join(users, "activity_id").drop("activity_id")
        return cls(fixes, closeness, grid, hot_cells)

    @classmethod
    def of_points(
        cls,
        activities: DataFrame,
        points: DataFrame,
        *columns: str,
        closeness: Closeness = Closeness(),
    ) -> Self:
        """Create a search over the in-range track points, also selecting the SQL expressions in `columns`."""
        fixes = points.where(COORDINATES_IN_RANGE).selectExpr(
            "activity_id", "lat", "lon", f"{seconds('date_time')} AS second", *columns
        )
        return cls.among(
            fixes, closeness, owners(activities).withColumnRenamed("user_id", "user")
        )

    def pairs(self) -> DataFrame:
        """Return each close pair once, with `user_a` < `user_b` and the fixes' columns suffixed `_a` and `_b`.

        Pairs that are identical in all columns may be collapsed into one row; `n_pairs` holds their count.
        """
        return self._pairs(self.fixes, CANONICAL_PAIR_CONDITION)

    def pairs_from(self, condition: str) -> DataFrame:
        """Like `pairs`, but pair each fix that matches `condition` (as `_a`) with all fixes close to it."""
        return self._pairs(self.fixes.where(condition), DIFFERENT_USERS_CONDITION)

    def contacts(self) -> DataFrame:
        """Return the distinct `user_a, user_b` with at least one close pair of fixes."""
        user_pairs = self._in_ordinary_cells(
            self.fixes, CANONICAL_PAIR_CONDITION
        ).select(*USER_PAIR)
        if self.crowded:
            user_pairs = user_pairs.unionByName(
                self._crowds(self.fixes).contacts(CANONICAL_PAIR_CONDITION)
            )
        return user_pairs.distinct()

    def contact_counts(self) -> DataFrame:
        """Return `user_id, n_contacts` for each user with a contact, without enumerating pairs in dense cells."""
        if not self.crowded:
            return contact_counts(self.contacts())
        sparse_pairs = self._in_ordinary_cells(
            self.fixes, DIFFERENT_USERS_CONDITION
        ).select(*USER_PAIR)
        return count_contacts(self._crowds(self.fixes), sparse_pairs)

    def links(self, condition: str = "true") -> DataFrame:
        """Return enough `user_a, user_b` edges to preserve the connected components of the contact graph.

        Dense cells yield far fewer edges than contacts. A pair counts only if at least one fix matches `condition`.
        """
        query_fixes = self.fixes.where(condition)
        edges = (
            self._in_ordinary_cells(query_fixes, DIFFERENT_USERS_CONDITION)
            .select(*USER_PAIR)
            .distinct()
        )
        return (
            edges.unionByName(self._crowds(query_fixes).links())
            if self.crowded
            else edges
        )

    def users(self) -> DataFrame:
        """Return the distinct `user_id` of users with a contact. The cost is linear in the size of a dense cell."""
        close_users = self._in_ordinary_cells(
            self.fixes, DIFFERENT_USERS_CONDITION, "left_semi"
        ).selectExpr("user_a AS user")
        if self.crowded:
            close_users = close_users.unionByName(self._crowds(self.fixes).users())
        return close_users.distinct().toDF("user_id")

    def _pairs(self, query_fixes: DataFrame, user_condition: str) -> DataFrame:
        pairs = self._in_ordinary_cells(query_fixes, user_condition).selectExpr(
            "*", "1L AS n_pairs"
        )
        if self.crowded:
            pairs = pairs.unionByName(self._crowds(query_fixes).pairs(user_condition))
        return pairs.selectExpr("* EXCEPT (cell)", f"{PAIR_DISTANCE_METERS} AS meters")

    def _in_ordinary_cells(
        self, query_fixes: DataFrame, user_condition: str, how: str = "inner"
    ) -> DataFrame:
        probes = self.grid.within_reach(query_fixes)
        indexed = self.grid.home(self.fixes)
        if self.crowded:
            probes = self.crowded.outside(probes)
            indexed = self.crowded.outside(indexed)
        condition = f"{user_condition} AND {self.closeness.condition}"
        return join_where(
            suffix_columns(probes, "a", _CELL_KEYS),
            suffix_columns(indexed, "b", _CELL_KEYS),
            _CELL_KEYS,
            condition,
            how,
        )

    def _crowds(self, query_fixes: DataFrame) -> DenseCells:
        probes = self.grid.within_reach(query_fixes)
        indexed = self.grid.home(self.fixes)
        return DenseCells.of(
            self.crowded.inside(probes), self.crowded.inside(indexed), self.closeness
        )


def _choose_grid(
    fixes: DataFrame, closeness: Closeness
) -> tuple[Grid, HotGroups | None]:
    """Return the cheaper grid and its dense cells. Sampling only affects the plan; all fixes are still searched."""
    limit = get_max_pairing_rows(fixes.sparkSession)
    sampled_limit = min(limit, SAMPLED_FIXES_AT_LIMIT)
    sample = fixes.sample(fraction=sampled_limit / limit, seed=0)
    wide_grid = closeness.grid(WIDE)
    max_cell_rows, busy_share = (
        aggregate(wide_grid.home(sample), _CELL_KEYS, "count(*) AS n")
        .selectExpr(
            "coalesce(max(n), 0)",
            f"coalesce(sum(n) FILTER (WHERE 4 * n > {sampled_limit}) / sum(n), 0)",
        )
        .first()
    )
    grid = wide_grid if busy_share <= MAX_BUSY_SHARE else closeness.grid(NARROW)
    if max_cell_rows <= sampled_limit:
        return grid, None
    probes = grid.within_reach(grid.home(sample).withColumnRenamed("cell", "home"))
    return grid, find_hot_groups(
        probes.where(f"cell = home OR rand(1) < {OUTSIDER_WEIGHT}"),
        _CELL_KEYS,
        sampled_limit,
    )


def find_close_point_pairs(
    activities: DataFrame, points: DataFrame, closeness: Closeness = Closeness()
) -> DataFrame:
    """Return each close pair of points exactly once, with `user_a` < `user_b`."""
    pairs = ProximitySearch.of_points(
        activities, points, "id AS point", closeness=closeness
    ).pairs()
    return pairs.selectExpr(
        "user_a",
        "point_a",
        "user_b",
        "point_b",
        "abs(second_a - second_b) AS seconds_apart",
        "meters AS meters_apart",
    )


def count_close_users(
    activities: DataFrame, points: DataFrame, closeness: Closeness = Closeness()
) -> DataFrame:
    """Return one row with the number of users who have been close to another user."""
    return (
        ProximitySearch.of_points(activities, points, closeness=closeness)
        .users()
        .selectExpr("count(*) AS n_users")
    )


def contacts(
    activities: DataFrame, points: DataFrame, closeness: Closeness = Closeness()
) -> DataFrame:
    """Return the distinct pairs of users who have been close, with `user_a` < `user_b`."""
    return ProximitySearch.of_points(activities, points, closeness=closeness).contacts()
