"""Predict a trip's destination from its user, start time and origin.

For each context seen in training, the model stores the most frequent destination and a confidence score.
A new trip can match several contexts, and the rule with the highest confidence is used. The model is a
table applied with a join, so it scales with the number of users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import is_weekend
from trailmill.functions.geo import grid_cell_index
from trailmill.models.holdout import HELD_OUT
from trailmill.operators.tracks import owners, get_track_endpoints
from trailmill.plans.frames import aggregate
from trailmill.plans.workspace import stage

_ORIGIN = "origin_y, origin_x"
_TIME_BUCKET = f"hour(start_date_time) DIV 6, {is_weekend('start_date_time')}"

# Context type -> (key expressions, confidence weight).
CONTEXTS = {
    "user_origin_time": (f"user_id, {_ORIGIN}, {_TIME_BUCKET}", 1.0),
    "user_origin": (f"user_id, {_ORIGIN}", 1.0),
    "user_time": (f"user_id, {_TIME_BUCKET}", 0.5),
    "user": ("user_id", 0.6),
    "origin": (_ORIGIN, 0.05),
}
BASELINE_CONTEXT = "user"
FALLBACK_CONTEXT = "any"

_RULE_SCHEMA = (
    "kind STRING, situation BIGINT, cell_y INT, cell_x INT, confidence DOUBLE"
)


def extract_trip_endpoints(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return the origin and actual destination grid cells of each activity with at least two in-range points."""
    trip_metadata = owners(activities, "start_date_time", f"{HELD_OUT} AS held_out")
    trips = trip_metadata.join(
        get_track_endpoints(points).where("n_points >= 2"), "activity_id"
    ).selectExpr(
        *trip_metadata.columns,
        f"{grid_cell_index('first_lat')} AS origin_y",
        f"{grid_cell_index('first_lon')} AS origin_x",
        f"{grid_cell_index('last_lat')} AS actual_y",
        f"{grid_cell_index('last_lon')} AS actual_x",
    )
    return stage(trips)


def _explode_contexts(
    trips: DataFrame, contexts: dict[str, tuple[str, float]]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{context_type}', xxhash64({key}), {weight}D"
        for context_type, (key, weight) in contexts.items()
    )
    return trips.selectExpr(
        "*", f"stack({len(contexts)}, {stack_args}) AS (kind, situation, trust)"
    )


def train(trips: DataFrame, model_path: str) -> None:
    """Fit one rule per context and save the rules to `model_path`."""
    counts = aggregate(
        _explode_contexts(trips, {**CONTEXTS, FALLBACK_CONTEXT: ("0", 0.0)}),
        ["kind", "situation", "trust", "actual_y", "actual_x"],
        "count(*) AS n",
    )
    rules = aggregate(
        counts,
        ["kind", "situation", "trust"],
        "min(struct(-n, actual_y, actual_x)) AS best",
        "trust * max(n) / (sum(n) + 1) AS confidence",
    )
    model = rules.selectExpr(
        "kind",
        "situation",
        "best.actual_y AS cell_y",
        "best.actual_x AS cell_x",
        "confidence",
    )
    model.write.parquet(model_path)


def predict(trips: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model, adding `predicted_y`, `predicted_x` and `baseline` (the user's most frequent destination)."""
    rules = trips.sparkSession.read.schema(_RULE_SCHEMA).parquet(model_path)
    best_matches = aggregate(
        _explode_contexts(trips, CONTEXTS).join(rules, ["kind", "situation"]),
        ["activity_id"],
        "min_by(struct(cell_y, cell_x), struct(-confidence, cell_y, cell_x)) AS surest",
        f"min(struct(cell_y, cell_x)) FILTER (WHERE kind = '{BASELINE_CONTEXT}') AS baseline",
    )
    fallback = (
        rules.where(f"kind = '{FALLBACK_CONTEXT}'")
        .selectExpr("struct(cell_y, cell_x)")
        .scalar()
    )
    predictions = trips.join(best_matches, "activity_id", "left").withColumn(
        "guess", F.coalesce("surest", fallback)
    )
    return predictions.selectExpr(
        *trips.columns,
        "guess.cell_y AS predicted_y",
        "guess.cell_x AS predicted_x",
        "baseline",
    )


def hit_rates(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of destinations predicted correctly by the model and by the baseline."""
    return predictions.selectExpr(
        "count(*) AS n_trips",
        "avg(int(predicted_y <=> actual_y AND predicted_x <=> actual_x)) AS model_hit_rate",
        "avg(int(baseline.cell_y <=> actual_y AND baseline.cell_x <=> actual_x)) AS baseline_hit_rate",
    )
