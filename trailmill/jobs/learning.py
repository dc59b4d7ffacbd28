"""Jobs that train a model, save it to `output`, run inference with the saved model and write evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.models import anomalies, destination, duration, modes, segments
from trailmill.plans.workspace import make_output_path, stage
from trailmill.sources.tables import read_table, read_tracks, write_result


def predict_transport_mode(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Predict the transport mode of every trip with a model trained on the labelled trips."""
    output = output or make_output_path(spark, "trip-modes")
    return _write_with_accuracy(
        modes.predict_trip_modes(*read_tracks(spark, location), f"{output}/model"),
        output,
    )


def predict_point_modes(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Predict the transport mode of every point with a model trained on the labelled intervals."""
    output = output or make_output_path(spark, "point-modes")
    labels = read_table(spark, location, "mode_labels")
    predictions = modes.predict_point_modes(
        *read_tracks(spark, location), labels, f"{output}/model"
    )
    return _write_with_accuracy(predictions, output)


def _write_with_accuracy(predictions: DataFrame, output: str) -> DataFrame:
    predictions = write_result(predictions, output, "predictions")
    confusion_matrix = write_result(
        modes.confusion_counts(predictions), output, "confusion"
    )
    write_result(modes.accuracy_per_mode(confusion_matrix), output, "accuracy")
    return predictions


def predict_trip_duration(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Train a duration model and return predicted and actual durations for the held-out trips."""
    output = output or make_output_path(spark, "durations")
    trips = duration.build_duration_features(*read_tracks(spark, location))
    duration.train(trips.where("NOT held_out"), f"{output}/model")
    predictions = write_result(
        duration.predict(trips.where("held_out"), f"{output}/model"),
        output,
        "predictions",
    )
    write_result(duration.compute_log_errors(predictions), output, "errors")
    return predictions.select("activity_id", "actual_seconds", "predicted_seconds")


def predict_destination(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Train a destination model and return predicted and actual destination cells for the held-out trips."""
    output = output or make_output_path(spark, "destinations")
    trips = destination.extract_trip_endpoints(*read_tracks(spark, location))
    destination.train(trips.where("NOT held_out"), f"{output}/model")
    predictions = write_result(
        destination.predict(trips.where("held_out"), f"{output}/model"),
        output,
        "predictions",
    )
    write_result(destination.hit_rates(predictions), output, "hit_rates")
    return predictions.select(
        "activity_id", "user_id", "actual_y", "actual_x", "predicted_y", "predicted_x"
    )


def user_segments(
    spark: SparkSession, location: str, output: str | None = None, n_segments: int = 4
) -> DataFrame:
    """Segment users by when they travel."""
    users = segments.segment_users(
        read_table(spark, location, "activities"), n_segments
    )
    write_result(
        segments.describe_segments(users),
        output or make_output_path(spark, "segments"),
        "segments",
    )
    return users


def anomalous_trips(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    min_score: float = 3.5,
) -> DataFrame:
    """Flag trips with detours, speed outliers, position jumps, suspect mode labels or unusable tracks."""
    activities, points = read_tracks(spark, location)
    measures = stage(anomalies.compute_trip_measures(activities, points))
    baselines = write_result(
        anomalies.fit_baselines(measures),
        output or make_output_path(spark, "anomalies"),
        "usual_trips",
    )
    return anomalies.flag_anomalies(activities, measures, baselines, min_score)
