"""Cluster users into segments by when they travel."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from trailmill.functions.clock import is_weekend
from trailmill.models.holdout import order_deterministically
from trailmill.plans.frames import aggregate, run_concurrently
from trailmill.plans.workspace import checkpoint

# Each feature is the fraction of a user's activities whose start time matches the predicate.
BEHAVIOR_FEATURES = {
    "morning_share": "hour(start_date_time) BETWEEN 6 AND 9",
    "night_share": "hour(start_date_time) >= 22 OR hour(start_date_time) <= 5",
    "weekend_share": is_weekend("start_date_time"),
}

# K-means can converge to a poor local optimum, so run it with several seeds and keep the best model.
N_INITIALIZATIONS = 6


def segment_users(activities: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return each active user's features and k-means `segment`. Segments are numbered in sorted centroid order.

    Users with identical features are clustered as one weighted row.
    """
    user_features = checkpoint(
        aggregate(
            activities,
            ["user_id"],
            *(
                f"avg(int({predicate})) AS {name}"
                for name, predicate in BEHAVIOR_FEATURES.items()
            ),
        )
    )
    assembler = VectorAssembler(inputCols=list(BEHAVIOR_FEATURES), outputCol="features")
    distinct_features = checkpoint(
        assembler.transform(
            order_deterministically(
                aggregate(
                    user_features, list(BEHAVIOR_FEATURES), "count(*) AS n_users"
                ),
                *BEHAVIOR_FEATURES,
            )
        )
    )
    if distinct_features.isEmpty():
        return user_features.selectExpr("*", "0 AS segment")

    estimators = (
        KMeans(k=n_segments, weightCol="n_users", initSteps=3, maxIter=100, seed=seed)
        for seed in range(N_INITIALIZATIONS)
    )
    models = run_concurrently(
        activities.sparkSession,
        [partial(estimator.fit, distinct_features) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = ", ".join(
        str(sorted(centroids).index(centroid)) for centroid in centroids
    )
    return best_model.transform(assembler.transform(user_features)).selectExpr(
        *user_features.columns, f"array({segment_ids})[prediction] AS segment"
    )


def describe_segments(users: DataFrame) -> DataFrame:
    """Return the user count and mean feature values of each segment."""
    return aggregate(
        users,
        ["segment"],
        "count(*) AS n_users",
        *(f"avg({name}) AS {name}" for name in BEHAVIOR_FEATURES),
    )
