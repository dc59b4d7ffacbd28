"""Grid indexes that turn a radius search into an equi-join on a cell id."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Added to every search radius so that floating-point error cannot exclude a neighbour across a cell boundary.
TOLERANCE = 0.001


@dataclass(frozen=True)
class Axis:
    """One grid dimension: a SQL expression (`value`), a cell width and a search radius (`reach`)."""

    value: str
    width: float
    reach: float

    def index(self, offset: float = 0.0) -> str:
        return f"floor(({self.value} + {offset}D) / {self.width}D)"


@dataclass(frozen=True)
class Grid:
    """A grid index. Joining `home` rows to `within_reach` rows on `cell` matches each nearby pair exactly once."""

    axes: Sequence[Axis]

    def home(self, df: DataFrame) -> DataFrame:
        """Add the id of the `cell` containing each row."""
        return df.selectExpr(
            "*", f"{self._number([axis.index() for axis in self.axes])} AS cell"
        )

    def within_reach(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `cell` that could contain a neighbour."""
        columns = df.columns
        index_cols = [f"_index_{i}" for i in range(len(self.axes))]
        span_exprs = [
            f"sequence({axis.index(-axis.reach - TOLERANCE)}, {axis.index(axis.reach + TOLERANCE)}) AS {index_col}_span"
            for axis, index_col in zip(self.axes, index_cols)
        ]
        df = df.selectExpr("*", *span_exprs)
        for index_col in index_cols:
            df = df.selectExpr("*", f"explode({index_col}_span) AS {index_col}")
        return df.selectExpr(*columns, f"{self._number(index_cols)} AS cell")

    @staticmethod
    def _number(indexes: Sequence[str]) -> str:
        """Build a cell id by packing the low bits of each index into one long.

        Ids of distant cells can collide. This only adds false positives, which the caller's exact
        predicate filters out; the cells around a given row always have distinct ids.
        """
        bits = 64 // len(indexes)
        return " | ".join(
            f"shiftleft({index} & {2**bits - 1}L, {bits * i})"
            for i, index in enumerate(indexes)
        )


def clique_cell_width(max_distance: float) -> float:
    """Return a cube width that guarantees any two positions in the cube are within `max_distance`."""
    return 0.99 * max_distance / math.sqrt(3)


def bounding_box(axes: Sequence[str]) -> list[str]:
    """Build the `<axis>_low` and `<axis>_high` aggregate expressions for each given column."""
    return [
        f"{agg_func}({axis}) AS {axis}_{bound}"
        for axis in axes
        for agg_func, bound in (("min", "low"), ("max", "high"))
    ]


def boxes_within_distance(axes: Sequence[str], max_distance: float) -> str:
    """Build a predicate that checks whether two bounding boxes, suffixed `_a` and `_b`, are within `max_distance`."""
    squared_gaps = (
        f"pow(greatest({axis}_low_a - {axis}_high_b, {axis}_low_b - {axis}_high_a, 0), 2)"
        for axis in axes
    )
    return f"sqrt({' + '.join(squared_gaps)}) <= {max_distance + TOLERANCE}D"
