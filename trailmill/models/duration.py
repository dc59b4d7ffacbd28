"""Predict trip duration from features known before departure.

The model is a linear regression of log duration on log distance, followed by residual corrections for
increasingly specific groups of trips. The corrections are tables applied with joins, so the model can
store one per user and route without collecting them to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import is_weekend, seconds
from trailmill.functions.geo import distance_km, grid_cell_index
from trailmill.models.holdout import HELD_OUT
from trailmill.operators.tracks import owners, get_track_endpoints
from trailmill.plans.frames import aggregate
from trailmill.plans.workspace import stage
from trailmill.sources.tables import table_path

# Grouping keys for the residual corrections, from coarsest to finest.
CORRECTION_KEYS = {
    "mode": "mode",
    "hour": f"hour(start_date_time), {is_weekend('start_date_time')}",
    "user": "user_id, mode IS NULL",
    "route": "user_id, mode, least(origin, destination), greatest(origin, destination)",
}

# Pseudo-count of zero-residual trips, which shrinks each correction towards zero.
PRIOR_TRIPS = 2

# Added to every distance, because a round trip has zero displacement but still takes time.
MIN_KM = 0.1

_REGRESSION_SCHEMA = "intercept DOUBLE, slope DOUBLE, shortest DOUBLE, longest DOUBLE, median_seconds DOUBLE"
_CORRECTION_SCHEMA = "kind BIGINT, correction DOUBLE"


def build_duration_features(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Build model features for activities with a positive duration and at least two in-range points."""
    trip_metadata = owners(
        activities.where("end_date_time > start_date_time"),
        "lower(transportation_mode) AS mode",
        "start_date_time",
        f"{seconds('end_date_time')} - {seconds('start_date_time')} AS actual_seconds",
        f"{HELD_OUT} AS held_out",
    )
    trips = trip_metadata.join(
        get_track_endpoints(points).where("n_points >= 2"), "activity_id"
    ).selectExpr(
        *trip_metadata.columns,
        f"ln({distance_km('first_lat', 'first_lon', 'last_lat', 'last_lon')} + {MIN_KM}) AS log_km",
        f"array({grid_cell_index('first_lat')}, {grid_cell_index('first_lon')}) AS origin",
        f"array({grid_cell_index('last_lat')}, {grid_cell_index('last_lon')}) AS destination",
    )
    return stage(trips)


def train(trips: DataFrame, model_path: str) -> None:
    """Fit the model to `actual_seconds` and save it."""
    trips.selectExpr(
        "coalesce(regr_intercept(ln(actual_seconds), log_km), avg(ln(actual_seconds))) AS intercept",
        "coalesce(regr_slope(ln(actual_seconds), log_km), 0) AS slope",
        "min(ln(actual_seconds)) AS shortest",
        "max(ln(actual_seconds)) AS longest",
        "double(percentile_approx(actual_seconds, 0.5)) AS median_seconds",
    ).write.parquet(table_path(model_path, "line"))
    estimates = _apply_regression(trips, model_path)
    for name, group_key in CORRECTION_KEYS.items():
        aggregate(
            estimates.selectExpr("*", f"xxhash64({group_key}) AS kind"),
            ["kind"],
            f"sum(ln(actual_seconds) - estimate) / (count(*) + {PRIOR_TRIPS}) AS correction",
        ).write.parquet(table_path(model_path, name))
        estimates = _apply_correction(estimates, model_path, name)


def predict(trips: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model, adding `predicted_seconds` and `baseline_seconds` (the median training duration).

    Predictions are clamped to the range of training durations, and are null if the training set was empty.
    """
    estimates = _apply_regression(trips, model_path)
    for name in CORRECTION_KEYS:
        estimates = _apply_correction(estimates, model_path, name)
    return estimates.selectExpr(
        *trips.columns,
        "exp(least(greatest(estimate, shortest), longest)) AS predicted_seconds",
        "median_seconds AS baseline_seconds",
    )


def compute_log_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute log ratio of predicted to actual duration for the model and the baseline."""
    return predictions.selectExpr(
        "count(*) AS n_trips",
        "avg(abs(ln(predicted_seconds / actual_seconds))) AS model_error",
        "avg(abs(ln(baseline_seconds / actual_seconds))) AS baseline_error",
    )


def _apply_regression(trips: DataFrame, model_path: str) -> DataFrame:
    regression_params = (
        trips.sparkSession.read.schema(_REGRESSION_SCHEMA)
        .parquet(table_path(model_path, "line"))
        .first()
    )
    constants = {
        name: F.lit(value).cast("double")
        for name, value in regression_params.asDict().items()
    }
    return trips.withColumns(constants).selectExpr(
        "*", "intercept + slope * log_km AS estimate"
    )


def _apply_correction(trips: DataFrame, model_path: str, name: str) -> DataFrame:
    corrections = trips.sparkSession.read.schema(_CORRECTION_SCHEMA).parquet(
        table_path(model_path, name)
    )
    return (
        trips.selectExpr("*", f"xxhash64({CORRECTION_KEYS[name]}) AS kind")
        .join(corrections, "kind", "left")
        .selectExpr(
            "* EXCEPT (kind, correction, estimate)",
            "estimate + coalesce(correction, 0) AS estimate",
        )
    )
