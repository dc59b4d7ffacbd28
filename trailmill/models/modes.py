"""Classify the transportation mode of trips or points from movement features alone, using a random forest."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.geo import COORDINATES_IN_RANGE
from trailmill.models.features import (
    MISSING,
    POINT_FEATURES,
    TRIP_FEATURES,
    compute_point_features,
    compute_trip_features,
)
from trailmill.models.forests import predicted_class
from trailmill.models.holdout import HELD_OUT, ROLE, order_deterministically
from trailmill.operators.diaries import with_covering_labels
from trailmill.operators.tracks import owners
from trailmill.plans.frames import aggregate
from trailmill.plans.workspace import checkpoint, stage


def predict_trip_modes(
    activities: DataFrame, points: DataFrame, model_path: str
) -> DataFrame:
    """Train on labelled trips and predict the mode of every activity with at least two in-range points."""
    labels = owners(
        activities,
        "lower(transportation_mode) AS actual_mode",
        f"{HELD_OUT} AS held_out",
    )
    examples = compute_trip_features(points).join(labels, "activity_id")
    return _train_and_predict(
        examples, ["activity_id"], list(TRIP_FEATURES), model_path
    )


def predict_point_modes(
    activities: DataFrame, points: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train on points whose diary labels all agree and predict the mode of every in-range point."""
    valid_points = points.where(COORDINATES_IN_RANGE).select(
        "id", "activity_id", "lat", "lon", "date_time"
    )
    user_points = valid_points.join(
        owners(activities, f"{HELD_OUT} AS held_out"), "activity_id"
    )
    labelled_points = stage(
        with_covering_labels(user_points, labels).select(
            *valid_points.columns, "held_out", "agreed_mode"
        )
    )
    examples = compute_point_features(labelled_points, "held_out", "agreed_mode")
    examples = examples.withColumnsRenamed(
        {"id": "point_id", "agreed_mode": "actual_mode"}
    )
    return _train_and_predict(
        examples, ["point_id", "activity_id"], list(POINT_FEATURES), model_path
    )


def _train_and_predict(
    examples: DataFrame, keys: Sequence[str], features: list[str], model_path: str
) -> DataFrame:
    examples = stage(
        examples.selectExpr(*keys, f"{ROLE} AS role", "actual_mode", *features)
    )
    train_df = examples.where("role = 'train'")
    if train_df.isEmpty():
        predictions = examples.selectExpr("*", "CAST(NULL AS STRING) AS predicted_mode")
    else:
        train_classifier(order_deterministically(train_df, keys[0]), features).save(
            model_path
        )
        predictions = classify(examples, model_path)
    return predictions.select(*keys, "role", "actual_mode", "predicted_mode")


def train_classifier(examples: DataFrame, features: list[str]) -> PipelineModel:
    """Fit a pipeline mapping the `features` columns to `predicted_mode`, with a class for every `actual_mode`.

    Modes are free text, so tree size scales with the number of classes. Each class's total weight is the square
    root of its example count, so rare classes get their own splits while ambiguous cases still favour common ones.
    """
    class_counts = dict(
        examples.groupBy("actual_mode")
        .count()
        .orderBy(F.desc("count"), "actual_mode")
        .collect()
    )
    modes = list(class_counts)
    # Declaring the number of classes saves a pass over the data. The classifier requires at least two.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(modes), 2)}}
    class_index = (F.array_position(F.lit(modes), F.col("actual_mode")) - 1).cast("int")
    label = class_index.cast("double").alias("label", metadata=label_metadata)
    weight = F.lit([count**-0.5 for count in class_counts.values()])[
        class_index
    ].alias("weight")

    assembler = VectorAssembler(inputCols=features, outputCol="features")
    classifier = RandomForestClassifier(
        numTrees=16,
        maxDepth=max(6, len(modes).bit_length() + 2),
        maxBins=max(32, 2 * len(modes)),
        impurity="entropy",
        weightCol="weight",
        seed=0,
        rawPredictionCol="",
        probabilityCol="",
    )
    # Training scans the input several times. Checkpointing preserves the row order, which sampling depends on.
    forest = classifier.fit(
        checkpoint(
            assembler.transform(examples.fillna(MISSING)).select(
                "features", label, weight
            )
        )
    )
    return PipelineModel(
        [
            assembler,
            forest,
            IndexToString(
                inputCol="prediction", outputCol="predicted_mode", labels=modes
            ),
        ]
    )


def classify(examples: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model, adding `predicted_mode`. `examples` must contain the model's feature columns."""
    assembler, forest, label_converter = PipelineModel.load(model_path).stages
    features = [F.col(name).cast("double") for name in assembler.getInputCols()]
    forest_path = f"{model_path}/stages/1_{forest.uid}"
    class_index = predicted_class(
        examples.sparkSession, forest_path, forest.getMaxDepth(), features
    )
    return examples.fillna(MISSING).withColumn(
        "predicted_mode", F.lit(list(label_converter.getLabels()))[class_index]
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count test rows by actual and predicted mode."""
    return aggregate(
        predictions.where("role = 'test'"),
        ["actual_mode", "predicted_mode"],
        "count(*) AS n_rows",
    )


def accuracy_per_mode(confusion_matrix: DataFrame) -> DataFrame:
    """Compute accuracy per actual mode, plus overall accuracy in the row where `actual_mode` is null."""
    return confusion_matrix.rollup("actual_mode").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(
            "sum(IF(actual_mode = predicted_mode, n_rows, 0)) / sum(n_rows) AS accuracy"
        ),
    )
