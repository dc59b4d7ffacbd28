"""Detect trips that are outliers for their transportation mode.

A baseline median and spread are fitted per mode and measure on a log scale. Both statistics are robust,
which prevents masking by outliers in the training data. A trip is flagged for each measure whose robust
z-score reaches a threshold (Iglewicz and Hoaglin, 1993).
"""

from pyspark.sql import DataFrame

from trailmill.functions.geo import distance_km
from trailmill.models.features import compute_trip_features
from trailmill.operators.tracks import owners
from trailmill.plans.frames import aggregate, suffix_columns

# Comparison group label for trips with no mode.
ALL_TRIPS = "all trips"

# Prior weight, in trips, used to shrink each mode's statistics towards the global ones.
PRIOR_TRIPS = 1

# Reason code for trips with too few usable points to compute any measure.
NOT_MEASURABLE = "not_measurable"

# Lower bound on the spread, so that differences under about 20% never score above 1.
MIN_SPREAD = 0.2

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Added to both distances in the detour ratio, so that GPS jitter on a short trip is not flagged as a detour.
SLACK_KM = 0.2

# Measure name -> (SQL expression, reason code for low outliers, reason code for high outliers).
MEASURES = {
    "median_kmh": ("median_kmh", "too_slow", "too_fast"),
    "detour_ratio": (
        f"(timed_km + {SLACK_KM}) / (direct_km + {SLACK_KM})",
        None,
        "detour",
    ),
    "minutes": ("timed_seconds / 60", None, "too_long"),
    "burst_ratio": ("fastest_kmh / top_kmh", None, "position_jump"),
}


def compute_trip_measures(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per trip and `measure`, keeping only positive `observed` values."""
    endpoint_exprs = (
        "min_by(previous_lat, id)",
        "min_by(previous_lon, id)",
        "max_by(lat, id)",
        "max_by(lon, id)",
    )
    trips = compute_trip_features(
        points,
        f"{distance_km(*endpoint_exprs)} AS direct_km",
        "max(km * 3600 / greatest(abs(gap_seconds), 1)) AS fastest_kmh",
    ).join(owners(activities, "lower(transportation_mode) AS mode"), "activity_id")
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, (expr, _, _) in MEASURES.items()
    )
    measures = trips.selectExpr(
        "activity_id",
        "user_id",
        "mode",
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, observed)",
    )
    return measures.where("observed > 0")


def fit_baselines(measures: DataFrame) -> DataFrame:
    """Estimate each measure's median (`usual`) and `spread` per `mode`. Rows with a null mode cover all trips.

    Modes with fewer trips are shrunk more strongly towards the global statistics.
    """
    exploded = measures.selectExpr(
        "measure", "observed", "explode(array_distinct(array(mode, NULL))) AS mode"
    )
    quartiles = aggregate(
        exploded,
        ["mode", "measure"],
        "count(*) AS n_trips",
        "percentile_approx(observed, array(0.25, 0.5, 0.75)) AS q",
    )
    mode_stats = quartiles.selectExpr(
        "* EXCEPT (q)",
        "ln(q[1]) AS centre",
        f"ln(q[2] / q[0]) / {NORMAL_IQR} AS spread",
    )

    def build_shrinkage_expr(column: str) -> str:
        return f"(n_trips * {column} + {PRIOR_TRIPS} * {column}_overall) / (n_trips + {PRIOR_TRIPS})"

    return mode_stats.join(
        suffix_columns(mode_stats.where("mode IS NULL"), "overall", ["measure"]),
        "measure",
    ).selectExpr(
        "mode",
        "measure",
        "n_trips",
        f"exp({build_shrinkage_expr('centre')}) AS usual",
        f"greatest({build_shrinkage_expr('spread')}, {MIN_SPREAD}) AS spread",
    )


def flag_anomalies(
    activities: DataFrame,
    measures: DataFrame,
    baselines: DataFrame,
    min_score: float = 3.5,
) -> DataFrame:
    """Return one row per anomalous trip, with all its `reasons` and details of the one with the highest `score`.

    A labelled trip whose speed is an outlier for its mode is reported as 'doubtful_mode'. A trip with no
    measures cannot be scored and is reported as NOT_MEASURABLE, with null details.
    """
    peer_key_expr = "struct(mode) AS peers"
    deviations = (
        measures.selectExpr("*", peer_key_expr)
        .join(
            baselines.selectExpr(peer_key_expr, "measure", "usual", "spread"),
            ["peers", "measure"],
        )
        .selectExpr("*", f"coalesce(mode, '{ALL_TRIPS}') AS compared_with")
        .selectExpr("*", "ln(observed / usual) / spread AS deviation")
    )
    reason_clauses = " ".join(
        f"WHEN measure = '{measure}' AND deviation {direction} 0 THEN '{reason}'"
        for measure, (_, *reasons) in MEASURES.items()
        for direction, reason in zip("<>", reasons)
        if reason
    )
    outliers = deviations.where(f"abs(deviation) >= {min_score}D").selectExpr(
        "*",
        "abs(deviation) AS score",
        f"CASE WHEN measure = 'median_kmh' AND mode IS NOT NULL THEN 'doubtful_mode' {reason_clauses} END AS reason",
    )
    trips = aggregate(
        outliers.where("reason IS NOT NULL"),
        ["activity_id", "user_id", "mode"],
        "array_join(sort_array(collect_set(reason)), ',') AS reasons",
        "max(struct(score, measure, observed, usual, compared_with)) AS worst",
    )
    flagged = trips.selectExpr(
        "activity_id", "user_id", "mode AS transportation_mode", "reasons", "worst.*"
    )
    unscored_defaults = owners(
        activities,
        "lower(transportation_mode) AS transportation_mode",
        f"'{NOT_MEASURABLE}' AS reasons",
    )
    return flagged.unionByName(
        unscored_defaults.join(measures, "activity_id", "left_anti"),
        allowMissingColumns=True,
    )
