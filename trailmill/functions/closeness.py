"""Proximity criteria for pairs of GPS fixes. A fix has a `user`, a `second`, and an in-range `lat` and `lon`."""

from dataclasses import dataclass

from trailmill.functions.geo import distance_meters, to_ecef
from trailmill.functions.grid import Axis, Grid, clique_cell_width

PAIR_DISTANCE_METERS = distance_meters("lat_a", "lon_a", "lat_b", "lon_b")
USER_PAIR = ["user_a", "user_b"]

# Self-join conditions: match each pair of users once, or in both directions.
CANONICAL_PAIR_CONDITION = "user_a < user_b"
DIFFERENT_USERS_CONDITION = "user_a != user_b"

# Lower bound on the length of one degree of latitude.
MIN_METERS_PER_DEGREE = 111_000


@dataclass(frozen=True)
class Closeness:
    """Inclusive distance and time thresholds for two fixes to count as close. Altitude is ignored."""

    meters: float = 50.0
    seconds: int = 30

    def __post_init__(self) -> None:
        if self.meters <= 0 or self.seconds < 0:
            raise ValueError(
                "Closeness needs a positive distance and a time that is not negative"
            )

    def grid(self, cell_size_factor: int) -> Grid:
        """Build a spatiotemporal search grid whose cell widths are multiples of the thresholds."""
        spatial_axes = [
            Axis(coord, cell_size_factor * self.meters, self.meters)
            for coord in to_ecef().values()
        ]
        return Grid(
            [
                *spatial_axes,
                Axis("second", cell_size_factor * max(self.seconds, 1), self.seconds),
            ]
        )

    @property
    def condition(self) -> str:
        """Exact proximity predicate for fixes `_a` and `_b`. Time and latitude prefilters skip most trigonometry."""
        return (
            f"abs(second_a - second_b) <= {self.seconds} "
            f"AND abs(lat_a - lat_b) <= {self.meters / MIN_METERS_PER_DEGREE}D AND {PAIR_DISTANCE_METERS} <= {self.meters}D"
        )

    @property
    def pocket(self) -> str:
        """SQL expression for a fix's clique cell, in which every pair of fixes is within both thresholds."""
        spatial_indexes = (
            f"floor({coord} / {clique_cell_width(self.meters)}D)"
            for coord in to_ecef().values()
        )
        return (
            f"struct({', '.join(spatial_indexes)}, floor(second / {self.seconds + 1}))"
        )
