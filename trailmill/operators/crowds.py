"""Proximity search over dense grid cells.

Identical fixes are deduplicated, and each user's fixes in a cell are aggregated into a visit with a bounding
box. Visits are joined first, and individual fixes are compared only for unresolved candidates. This avoids
quadratic cost in hot cells, such as a parked fleet or a full stadium. Salting spreads the rest across tasks.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from trailmill.functions.closeness import (
    DIFFERENT_USERS_CONDITION,
    USER_PAIR,
    Closeness,
)
from trailmill.functions.geo import AXES, XYZ_COLUMNS
from trailmill.functions.grid import bounding_box, boxes_within_distance
from trailmill.plans.components import connected_components
from trailmill.plans.frames import aggregate, suffix_columns, union_all
from trailmill.plans.skew import salted_join
from trailmill.plans.workspace import checkpoint, stage

_CELL_KEY = ["cell"]


@dataclass(frozen=True)
class DenseCells:
    """Match `seekers` (fixes within range of a `cell`) against `residents` (fixes inside it).

    See `ProximitySearch` for a description of the results.
    """

    seekers: DataFrame
    residents: DataFrame
    closeness: Closeness

    @classmethod
    def of(cls, seekers: DataFrame, residents: DataFrame, closeness: Closeness) -> Self:
        deduplicated = (
            checkpoint(aggregate(fixes, fixes.columns, "count(*) AS copies"))
            for fixes in (seekers, residents)
        )
        return cls(*deduplicated, closeness)

    def pairs(self, user_condition: str) -> DataFrame:
        matches = self._compare_fixes(self._near_visits(user_condition), "inner")
        return matches.selectExpr(
            "* EXCEPT (copies_a, copies_b)", "copies_a * copies_b AS n_pairs"
        )

    def contacts(self, user_condition: str) -> DataFrame:
        candidates = self._near_visits(user_condition)
        confirmed = candidates.where("certain").select(*USER_PAIR)
        return confirmed.unionByName(
            self._confirm(candidates.join(confirmed, USER_PAIR, "left_anti"))
        )

    def links(self) -> DataFrame:
        """Link users to the lowest user in their sub-cell (`pocket`), then search as that representative."""
        bucketed = self._with_pocket(self.seekers)
        with_representative = checkpoint(
            bucketed.join(
                aggregate(bucketed, ["pocket"], "min(user) AS leader"), "pocket"
            )
        )
        representative_search = replace(
            self,
            seekers=with_representative.selectExpr(
                "* EXCEPT (pocket, user, leader)", "leader AS user"
            ),
        )
        candidates = representative_search._near_visits(DIFFERENT_USERS_CONDITION)
        member_edges = with_representative.selectExpr(
            "leader AS user_a", "user AS user_b"
        ).distinct()
        components = connected_components(
            member_edges.unionByName(candidates.where("certain").select(*USER_PAIR))
        )
        cross_component_candidates = (
            candidates.join(components.toDF("user_a", "group_a"), "user_a")
            .join(components.toDF("user_b", "group_b"), "user_b", "left")
            .where("group_a IS DISTINCT FROM group_b")
        )
        return components.toDF(*USER_PAIR).unionByName(
            representative_search._confirm(cross_component_candidates)
        )

    def users(self) -> DataFrame:
        """Return the users that are close to another user.

        Users sharing a sub-cell match without a search. The rest are alone in their sub-cells, which bounds
        their number per cell.
        """
        subcell_users = (
            self._with_pocket(self.residents).select("pocket", "user").distinct()
        )
        shared_subcells = aggregate(
            subcell_users, ["pocket"], "count(*) AS n_users"
        ).where("n_users > 1")
        matched_users = checkpoint(
            subcell_users.join(shared_subcells, "pocket", "left_semi")
            .select("user")
            .distinct()
        )
        remaining_search = replace(
            self,
            seekers=checkpoint(self.seekers.join(matched_users, "user", "left_anti")),
        )
        return matched_users.unionByName(
            remaining_search.contacts(DIFFERENT_USERS_CONDITION).selectExpr(
                "user_a AS user"
            )
        )

    def _near_visits(self, user_condition: str) -> DataFrame:
        """Return `cell, user_a, user_b` with bounding boxes in range; `certain` if their first fixes are close."""
        bbox_condition = f"{boxes_within_distance(['second'], self.closeness.seconds)} AND {boxes_within_distance(AXES, self.closeness.meters)}"
        left = checkpoint(
            suffix_columns(_aggregate_visits(self.seekers), "a", _CELL_KEY)
        )
        right = suffix_columns(_aggregate_visits(self.residents), "b", _CELL_KEY)
        candidates = salted_join(
            left, right, _CELL_KEY, f"{user_condition} AND {bbox_condition}"
        )
        return stage(
            candidates.selectExpr(
                "cell", *USER_PAIR, f"{self.closeness.condition} AS certain"
            )
        )

    def _confirm(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate user pairs that have close fixes. A pass over one fix per sub-cell confirms most."""
        candidates = stage(candidates)
        if candidates.isEmpty():
            return candidates.select(*USER_PAIR)
        sampled_search = replace(
            self,
            seekers=self._thinned(self.seekers),
            residents=self._thinned(self.residents),
        )
        sampled_matches = stage(
            sampled_search._compare_fixes(candidates, "left_semi")
            .select(*USER_PAIR)
            .distinct()
        )
        remaining_matches = self._compare_fixes(
            candidates.join(sampled_matches, USER_PAIR, "left_anti"), "left_semi"
        )
        return union_all(
            [sampled_matches, remaining_matches.select(*USER_PAIR).distinct()]
        )

    def _compare_fixes(self, candidates: DataFrame, how: str) -> DataFrame:
        probe_fixes = salted_join(
            suffix_columns(self.seekers, "a", _CELL_KEY),
            candidates.select("cell", *USER_PAIR),
            ["cell", "user_a"],
        )
        return salted_join(
            probe_fixes,
            suffix_columns(self.residents, "b", _CELL_KEY),
            ["cell", "user_b"],
            self.closeness.condition,
            how,
        )

    def _with_pocket(self, fixes: DataFrame) -> DataFrame:
        return fixes.selectExpr("*", f"{self.closeness.pocket} AS pocket")

    def _thinned(self, fixes: DataFrame) -> DataFrame:
        return checkpoint(
            _with_first_fix(self._with_pocket(fixes), ["cell", "user", "pocket"]).drop(
                "pocket"
            )
        )


def _aggregate_visits(fixes: DataFrame) -> DataFrame:
    return _with_first_fix(
        fixes.selectExpr("*", *XYZ_COLUMNS),
        ["cell", "user"],
        *bounding_box([*AXES, "second"]),
    )


def _with_first_fix(fixes: DataFrame, keys: list[str], *aggregates: str) -> DataFrame:
    groups = aggregate(
        fixes, keys, *aggregates, "min(struct(second, lat, lon)) AS first_fix"
    )
    return groups.selectExpr("* EXCEPT (first_fix)", "first_fix.*")
