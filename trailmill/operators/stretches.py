"""Single-pass pre-aggregation shared by the altitude gain, daily distance and recording gap queries.

Each track is aggregated into stretches: runs of points whose segments all end on the same date. That leaves about
one row per activity, so the points are counted, shuffled and sorted once regardless of how many queries run.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from trailmill.functions.geo import COORDINATES_IN_RANGE
from trailmill.operators import altitude, distance, gaps
from trailmill.operators.tracks import STEP_KM_EXPR, STEP_SECONDS_EXPR, owners, tracks
from trailmill.plans.frames import aggregate
from trailmill.plans.workspace import stage


@dataclass(frozen=True)
class Stretches:
    """Staged aggregates, one row per stretch. Points before a track's first segment form a stretch with null `day`."""

    rows: DataFrame

    @classmethod
    def of(cls, activities: DataFrame, points: DataFrame) -> Self:
        """Aggregate points into stretches and stage the result.

        Each query ignores different points, so the values it lags are set to null instead of filtering out rows.
        """
        steps = (
            tracks(points, "lat", "lon", "altitude", "date_time")
            .with_columns(
                known=f"IF({altitude.HAS_KNOWN_ALTITUDE}, altitude, NULL)",
                is_located=COORDINATES_IN_RANGE,
            )
            .with_previous(
                previous_time="date_time",
                previous_known="known",
                previous_lat="IF(is_located, lat, NULL)",
                previous_lon="IF(is_located, lon, NULL)",
            )
            .with_columns(
                day="IF(is_located AND previous_lat IS NOT NULL, date(date_time), NULL)"
            )
            .with_previous(previous_day="day")
            .with_running_sum(stretch="IF(day IS NULL OR day = previous_day, 0, 1)")
        )
        stretches = aggregate(
            steps.rows,
            ["activity_id", "stretch"],
            "max(day) AS day",
            f"sum({STEP_KM_EXPR}) FILTER (WHERE day IS NOT NULL) AS km",
            f"max({STEP_SECONDS_EXPR}) AS gap_seconds",
            "sum(greatest(bigint(known) - previous_known, 0)) AS feet",
            "min_by(known, id) FILTER (WHERE known IS NOT NULL) AS first_altitude",
            "max_by(known, id) FILTER (WHERE known IS NOT NULL) AS last_altitude",
        )
        return cls(
            stage(
                stretches.join(owners(activities, "transportation_mode"), "activity_id")
            )
        )

    def altitude_gain(
        self, top_n: int = 15, across_activities: bool = True
    ) -> DataFrame:
        """Return the same result as `altitude.altitude_gain`, computed from the stretches."""
        activity_gains = aggregate(
            self.rows.where("first_altitude IS NOT NULL"),
            ["activity_id", "user_id"],
            "sum(feet) AS feet",
            "min_by(first_altitude, stretch) AS first_altitude",
            "max_by(last_altitude, stretch) AS last_altitude",
        )
        return altitude.rank_users_by_altitude_gain(
            activity_gains, top_n, across_activities
        )

    def longest_finished_run(self) -> DataFrame:
        """Return the same result as `distance.longest_finished_run`, computed from the stretches."""
        labelled = self.rows.where(
            "day IS NOT NULL AND transportation_mode IS NOT NULL"
        )
        return distance.find_longest_finished_run(
            distance.aggregate_daily_runs(labelled.select(*distance.STRETCH_KEYS, "km"))
        )

    def invalid_activity_counts(self) -> DataFrame:
        """Return the same result as `gaps.invalid_activity_counts`, computed from the stretches."""
        return gaps.count_invalid_activities_per_user(
            self.rows.where(gaps.is_pause_expr())
            .select("activity_id", "user_id")
            .distinct()
        )
