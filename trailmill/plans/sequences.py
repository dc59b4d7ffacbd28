"""Skew-tolerant window functions for groups of any size.

A window processes each group in a single task. Here, groups above the size limit are first split into slices
of consecutive rows. The window then runs per slice, and a summary table with one row per slice propagates
results across slice boundaries. If no group exceeds the limit, the plan is a regular window.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.plans.frames import aggregate
from trailmill.plans.skew import (
    broadcast_if_small,
    find_hot_groups,
    get_max_group_rows,
    get_shuffle_partitions,
)
from trailmill.plans.workspace import checkpoint

SLICE_COLUMN = "_slice"
UNSLICED = -1
_DUMMY_GROUP_KEY = "_only_group"


class _SlicedWindowFunction(NamedTuple):
    """SQL templates for a window function that can be computed slice by slice."""

    within_slice: str
    slice_summary: str
    across_slices: str
    combined: str


_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_PREVIOUS_NON_NULL_TEMPLATE = (
    f"last({{value}}, true) OVER ({{window}} {_PRECEDING_FRAME})"
)
_NEXT_NON_NULL_TEMPLATE = "lead({value}) IGNORE NULLS OVER ({window})"

_PREVIOUS = _SlicedWindowFunction(
    within_slice=_PREVIOUS_NON_NULL_TEMPLATE,
    slice_summary="max_by({value}, struct({order})) FILTER (WHERE ({value}) IS NOT NULL)",
    across_slices=_PREVIOUS_NON_NULL_TEMPLATE,
    combined="coalesce({own}, {carried})",
)
_NEXT = _SlicedWindowFunction(
    within_slice=_NEXT_NON_NULL_TEMPLATE,
    slice_summary="min_by({value}, struct({order})) FILTER (WHERE ({value}) IS NOT NULL)",
    across_slices=_NEXT_NON_NULL_TEMPLATE,
    combined="coalesce({own}, {carried})",
)
_RUNNING_SUM = _SlicedWindowFunction(
    within_slice="sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
    slice_summary="sum({value})",
    across_slices=f"sum({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
    combined="{own} + coalesce({carried}, 0)",
)
_RUNNING_XOR = _SlicedWindowFunction(
    within_slice="bit_xor({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
    slice_summary="bit_xor({value})",
    across_slices=f"bit_xor({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
    combined="{own} ^ coalesce({carried}, 0)",
)
_RUNNING_MAX = _SlicedWindowFunction(
    within_slice="max({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
    slice_summary="max({value})",
    across_slices=f"max({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
    combined="greatest({own}, {carried})",
)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a strict order within each group. Chained operations share one shuffle and one sort."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    max_slices: int = 0

    @classmethod
    def per_group(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Build one ordered group per key. Groups are counted first, so `df` should be cheap or checkpointed."""
        max_rows = get_max_group_rows(df.sparkSession)
        hot_groups = find_hot_groups(df, keys, max_rows)
        if hot_groups is None:
            return cls(df, keys, order_by)
        n_partitions = max(
            math.ceil(hot_groups.n_rows / max_rows),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        sliced_df = _assign_slice_ids(
            hot_groups.inside(df).repartitionByRange(n_partitions, *keys, *order_by)
        )
        unsliced_df = hot_groups.outside(df).withColumn(SLICE_COLUMN, F.lit(UNSLICED))
        return cls(
            unsliced_df.unionByName(sliced_df),
            keys,
            order_by,
            n_partitions + hot_groups.n_groups,
        )

    @classmethod
    def whole_table(cls, df: DataFrame, order_by: Sequence[str]) -> Self:
        """Treat all rows as a single ordered group."""
        sliced_df = _assign_slice_ids(
            df.repartitionByRange(*order_by).withColumn(_DUMMY_GROUP_KEY, F.lit(0))
        )
        return cls(
            sliced_df,
            [_DUMMY_GROUP_KEY],
            order_by,
            get_shuffle_partitions(df.sparkSession),
        )

    @property
    def is_sliced(self) -> bool:
        return self.max_slices > 0

    @property
    def rows(self) -> DataFrame:
        """The current result, without the internal slicing columns."""
        return (
            self.frame.drop(SLICE_COLUMN, _DUMMY_GROUP_KEY)
            if self.is_sliced
            else self.frame
        )

    @property
    def slices(self) -> DataFrame:
        """The rows of the sliced groups, with their slice IDs."""
        return self.frame.where(f"{SLICE_COLUMN} != {UNSLICED}")

    def mark(self, flag_col: str, lookup_df: DataFrame) -> Self:
        """Add a boolean column flagging rows with a match in `lookup_df`, whose rows must be distinct."""
        flagged_df = self.frame.join(
            lookup_df.withColumn(flag_col, F.lit(True)), lookup_df.columns, "left"
        )
        return replace(self, frame=flagged_df.fillna(False, [flag_col]))

    def where(self, condition: str) -> Self:
        """Filter by `condition`; subsequent operations see only the matching rows."""
        return replace(self, frame=self.frame.where(condition))

    def join(self, groups_df: DataFrame) -> Self:
        """Inner join with `groups_df` on the group keys.

        Joining on the keys alone would shuffle a hot group back into one partition, so its row is replicated per slice.
        """
        if self.is_sliced:
            slice_keys_df = broadcast_if_small(
                self.slices.select(*self._parts).distinct(), self.max_slices
            )
            groups_df = groups_df.join(slice_keys_df, list(self.keys), "left").fillna(
                UNSLICED, [SLICE_COLUMN]
            )
        return replace(self, frame=self.frame.join(groups_df, self._parts))

    def with_columns(self, **exprs: str) -> Self:
        """Add columns from row-level SQL expressions."""
        return replace(self, frame=self.frame.selectExpr("*", *_alias_exprs(exprs)))

    def with_previous(self, **exprs: str) -> Self:
        """Add the nearest non-null value before each row."""
        return self._scan(_PREVIOUS, exprs)

    def with_next(self, **exprs: str) -> Self:
        """Add the nearest non-null value after each row."""
        return self._scan(_NEXT, exprs)

    def with_running_sum(self, **exprs: str) -> Self:
        """Add a running sum that includes the current row. Values must not be null."""
        return self._scan(_RUNNING_SUM, exprs)

    def with_running_xor(self, **exprs: str) -> Self:
        """Add a running bitwise XOR that includes the current row. Values must be non-null integers."""
        return self._scan(_RUNNING_XOR, exprs)

    def with_running_max(self, **exprs: str) -> Self:
        """Add a running maximum that includes the current row."""
        return self._scan(_RUNNING_MAX, exprs)

    @property
    def _parts(self) -> list[str]:
        return [*self.keys, SLICE_COLUMN] if self.is_sliced else list(self.keys)

    def _scan(self, func: _SlicedWindowFunction, exprs: Mapping[str, str]) -> Self:
        window = _build_window_spec(self._parts, self.order)
        slice_exprs = {
            name: func.within_slice.format(value=expr, window=window)
            for name, expr in exprs.items()
        }
        if not self.is_sliced:
            return self.with_columns(**slice_exprs)
        final_exprs = {
            name: func.combined.format(
                own=slice_exprs[name], carried=f"_carried_{name}"
            )
            for name in exprs
        }
        joined_df = self.frame.join(self._carried(func, exprs), self._parts, "left")
        return replace(
            self,
            frame=joined_df.selectExpr(*self.frame.columns, *_alias_exprs(final_exprs)),
        )

    def _carried(
        self, func: _SlicedWindowFunction, exprs: Mapping[str, str]
    ) -> DataFrame:
        """Return one row per slice with the values carried over from the other slices in its group."""
        order_by = ", ".join(self.order)
        summary_df = aggregate(
            self.slices,
            [*self.keys, SLICE_COLUMN],
            *(
                f"{func.slice_summary.format(value=expr, order=order_by)} AS {name}"
                for name, expr in exprs.items()
            ),
        )
        window = _build_window_spec(self.keys, [SLICE_COLUMN])
        carry_exprs = {
            f"_carried_{name}": func.across_slices.format(value=name, window=window)
            for name in exprs
        }
        carry_df = checkpoint(
            summary_df.selectExpr(*self.keys, SLICE_COLUMN, *_alias_exprs(carry_exprs))
        )
        return broadcast_if_small(carry_df, self.max_slices)


def _assign_slice_ids(partitioned_df: DataFrame) -> DataFrame:
    """Use partition IDs as slice IDs. Range boundaries are sampled, so checkpoint to keep the IDs stable."""
    return checkpoint(partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def _build_window_spec(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"


def _alias_exprs(exprs: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in exprs.items()]
