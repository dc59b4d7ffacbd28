"""Tests for model accuracy on held-out trips and for the absence of data leakage."""

import random
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.building import DEGREES_PER_METER, TrackTablesBuilder, at, read_rows
from tests.comparison import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.conftest import settings
from tests.measuring import measured
from trailmill.jobs import learning
from trailmill.models import anomalies, features, modes
from trailmill.operators.tracks_sql import POINTS_CTE
from trailmill.plans.skew import MAX_GROUP_ROWS_SETTING
from trailmill.sources.tables import read_table

TRAINING_DAY = datetime(2024, 3, 4, 8)
HELD_OUT_DAY = datetime(2024, 3, 5, 8)
METERS_PER_SECOND = {"walk": 1.4, "bike": 5, "car": 16}


def make_straight_track(speed: float, n_points: int = 20) -> list[tuple]:
    return [
        (20 * n, 10 + 20 * n * speed * DEGREES_PER_METER, 10) for n in range(n_points)
    ]


def make_commuter_tracks(held_out_mode: str | None = None) -> TrackTablesBuilder:
    rng = random.Random(0)
    builder = TrackTablesBuilder()
    for mode, speed in list(METERS_PER_SECOND.items()) * 15:
        builder.track(
            mode,
            make_straight_track(speed * rng.uniform(0.8, 1.2)),
            mode.upper(),
            TRAINING_DAY,
        )
        builder.track(
            mode,
            make_straight_track(speed * rng.uniform(0.8, 1.2)),
            held_out_mode or mode,
            HELD_OUT_DAY,
        )
    return builder


@pytest.mark.parametrize(
    "job", [learning.predict_transport_mode, learning.predict_point_modes]
)
def test_mode_accuracy_on_held_out_days(spark, large_sample, output, job):
    test_df = job(spark, large_sample, output).where("role = 'test'")
    accuracy = test_df.selectExpr("avg(int(actual_mode <=> predicted_mode))").first()[0]
    assert accuracy >= 0.65
    accuracy_by_mode = {
        row["actual_mode"]: row["accuracy"] for row in read_rows(output, "accuracy")
    }
    assert accuracy_by_mode[None] == pytest.approx(accuracy)
    assert Path(output, "model").is_dir()


def test_held_out_labels_do_not_leak_into_trip_predictions(spark, store):
    baseline_df, mislabelled_df = (
        learning.predict_transport_mode(
            spark, store(**make_commuter_tracks(mode).tables())
        )
        for mode in (None, "rocket")
    )
    assert baseline_df.where("predicted_mode IS DISTINCT FROM actual_mode").isEmpty()
    assert_rows_equal(
        mislabelled_df.select("activity_id", "predicted_mode"),
        collect_rows(baseline_df.select("activity_id", "predicted_mode")),
    )


def test_rarest_of_forty_modes_is_predicted_and_reported(spark, store, output):
    rng = random.Random(0)
    builder = TrackTablesBuilder()
    for mode_index in list(range(39)) * 12:
        builder.track(
            "u",
            make_straight_track(rng.uniform(1, 2), 5),
            f"stroll {mode_index}",
            TRAINING_DAY,
        )
    for speed in (190, 200, 210):
        builder.track("u", make_straight_track(speed, 5), "airplane", TRAINING_DAY)
    flight_ids = [
        builder.track("u", make_straight_track(205, 5), mode, HELD_OUT_DAY)
        for mode in ("Airplane", "airplane", "bus", None)
    ]
    predictions_df = learning.predict_transport_mode(
        spark, store(**builder.tables()), output
    )
    assert_rows_equal(
        predictions_df.groupBy("role").count(),
        [("train", 471), ("test", 3), ("unlabelled", 1)],
    )
    assert_rows_equal(
        predictions_df.where(f"activity_id >= {flight_ids[0]}").select(
            "predicted_mode"
        ),
        [("airplane",)] * 4,
    )
    confusion_rows = [tuple(row.values()) for row in read_rows(output, "confusion")]
    assert_rows_equal(
        confusion_rows, [("airplane", "airplane", 2), ("bus", "airplane", 1)]
    )


def test_held_out_labels_do_not_leak_into_point_predictions(spark, store):
    def collect_predictions(held_out_mode: str | None) -> list[tuple]:
        builder = make_commuter_tracks(held_out_mode)
        labels = [
            (user, activity_id, start, end, mode)
            for activity_id, user, mode, start, end in builder.activities
        ]
        predictions_df = learning.predict_point_modes(
            spark, store(**builder.tables(), mode_labels=labels)
        )
        return collect_rows(predictions_df.select("point_id", "role", "predicted_mode"))

    baseline_rows = collect_predictions(None)
    assert {row[1:] for row in baseline_rows} == {
        (role, mode) for role in ("train", "test") for mode in METERS_PER_SECOND
    }
    assert_rows_equal(collect_predictions("rocket"), baseline_rows)


def test_block_size_does_not_affect_long_track_features(spark, store, monkeypatch):
    builder = TrackTablesBuilder()
    builder.track(
        "u", [(10 * n, n * n * DEGREES_PER_METER / 100, 0) for n in range(10_000)]
    )
    points_df = read_table(spark, store(**builder.tables()), "trackpoints")
    blockwise_rows = features.compute_point_features(points_df).collect()
    assert len({row.track_log_speed for row in blockwise_rows}) == 1
    monkeypatch.setattr(features, "BLOCK_POINTS", 10**6)
    assert_rows_equal(
        features.compute_point_features(points_df),
        [tuple(row) for row in blockwise_rows],
    )


def test_point_features_use_one_shuffle_and_match_sliced_plan(spark, store):
    rng = random.Random(0)
    builder = TrackTablesBuilder()
    for n_points in (1, 2, 30, 9000):
        builder.track(
            "u",
            [
                (10 * n, (n + rng.random()) * 10 * DEGREES_PER_METER, 0)
                for n in range(n_points)
            ],
        )
    points_df = read_table(spark, store(**builder.tables()), "trackpoints")
    with measured(spark) as metrics:
        unsliced_rows = collect_rows(features.compute_point_features(points_df))
    assert metrics.rows_shuffled < 1.1 * len(builder.trackpoints)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "2000"}):
        assert_rows_equal(features.compute_point_features(points_df), unsliced_rows)


def test_batch_inference_matches_saved_pipeline(spark, output):
    examples_df = spark.range(4000).selectExpr(
        "id",
        "nullif(hash(id) % 7, 0) AS a",
        "hash(id, 1) / 1e9 AS b",
        "concat('mode ', pmod(hash(id) % 7 + hash(id, 1) DIV 1000000000 + id % 3, 9)) AS actual_mode",
    )
    modes.train_classifier(examples_df.where("id < 2000"), ["a", "b"]).save(output)
    pipeline_predictions_df = PipelineModel.load(output).transform(
        examples_df.fillna(features.MISSING)
    )
    expected = collect_rows(pipeline_predictions_df.select("id", "predicted_mode"))
    assert len({mode for _, mode in expected}) == 9
    assert_rows_equal(
        modes.classify(examples_df, output).select("id", "predicted_mode"), expected
    )


@pytest.mark.parametrize(
    "day, predicted", [(TRAINING_DAY, "bús"), (HELD_OUT_DAY, None)]
)
def test_mode_prediction_with_zero_or_one_training_trip(spark, store, day, predicted):
    builder = TrackTablesBuilder()
    builder.track("u", [(0, 1, 1), (0, 1, 1)], "BÚS", day)
    builder.track("u", make_straight_track(3))
    builder.track("u", [(0, 1, 1), (9, 99, 1)], "too short")
    predictions_df = learning.predict_transport_mode(spark, store(**builder.tables()))
    assert_rows_equal(
        predictions_df.select("activity_id", "predicted_mode"),
        [(1, predicted), (2, predicted)],
    )


def test_point_labels_require_overlapping_intervals_to_agree(spark, awkward_tables):
    sql = f"""
        WITH {POINTS_CTE}
        SELECT id, if(count(DISTINCT lower(l.transportation_mode)) = 1, min(lower(l.transportation_mode)), NULL)
        FROM located p LEFT JOIN mode_labels l
          ON l.user_id = p.user_id AND date_time BETWEEN start_date_time AND end_date_time
        GROUP BY id
    """
    predictions_df = learning.predict_point_modes(spark, awkward_tables)
    assert_rows_equal(
        predictions_df.select("point_id", "actual_mode"),
        fetch_sql_rows(awkward_tables, sql),
    )
    assert predictions_df.where("predicted_mode IS NULL").isEmpty()


def test_duration_model_outperforms_median_baseline(spark, large_sample, output):
    _, actual, predicted = np.array(
        collect_rows(learning.predict_trip_duration(spark, large_sample, output))
    ).T
    (errors,) = read_rows(output, "errors")
    assert errors["model_error"] == pytest.approx(
        np.abs(np.log(predicted / actual)).mean()
    )
    assert errors["model_error"] <= 0.85 * errors["baseline_error"]


def test_destination_model_outperforms_per_user_most_frequent_baseline(
    spark, large_sample, output
):
    hits = [
        row[2:4] == row[4:6]
        for row in collect_rows(
            learning.predict_destination(spark, large_sample, output)
        )
    ]
    (rates,) = read_rows(output, "hit_rates")
    assert rates["model_hit_rate"] == pytest.approx(np.mean(hits))
    assert rates["model_hit_rate"] >= rates["baseline_hit_rate"] + 0.08


def test_unseen_users_fall_back_to_global_training_statistics(spark, store):
    builder = TrackTablesBuilder()
    builder.track("known", [(0, 1, 1), (600, 1.055, 1.055)], None, TRAINING_DAY)
    activity_id = builder.track(
        "stranger", [(0, -50, -50), (9, -50, -50)], "new mode", HELD_OUT_DAY
    )
    location = store(**builder.tables())
    assert_rows_equal(
        learning.predict_trip_duration(spark, location), [(activity_id, 9, 600.0)]
    )
    assert_rows_equal(
        learning.predict_destination(spark, location),
        [(activity_id, "stranger", -5000, -5000, 105, 105)],
    )


def test_empty_training_set_yields_null_predictions(spark, store):
    builder = TrackTablesBuilder()
    builder.track("u", [(0, 1, 1), (9, 2, 2)], None, HELD_OUT_DAY)
    location = store(**builder.tables())
    assert_rows_equal(learning.predict_trip_duration(spark, location), [(1, 9, None)])
    assert_rows_equal(
        learning.predict_destination(spark, location), [(1, "u", 200, 200, None, None)]
    )


def best_k_means_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("data", ["small_sample", "sample", "large_sample"])
def test_segments_have_near_optimal_k_means_cost(spark, request, data, output):
    users_pdf = learning.user_segments(
        spark, request.getfixturevalue(data), output
    ).toPandas()
    points = users_pdf.iloc[:, 1:4].to_numpy()
    segments = users_pdf.segment.to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    squared_distances = (
        (points[:, None] - [points[segments == n].mean(axis=0) for n in range(4)]) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert squared_distances[
        np.arange(len(points)), segments
    ].sum() <= 1.2 * best_k_means_cost(points)
    assert sum(row["n_users"] for row in read_rows(output, "segments")) == len(
        users_pdf
    )


def test_four_user_profiles_yield_four_segments_in_deterministic_order(spark, store):
    start_times = {
        "noon": at(0),
        "saturday": at(5 * 86400),
        "night": at(10 * 3600),
        "morning": at(-6 * 3600),
    }
    activities = [
        (n, user, None, start, start)
        for n, (user, start) in enumerate(start_times.items())
    ]
    assert_rows_equal(
        learning.user_segments(spark, store(activities=activities)),
        [
            ("noon", 0.0, 0.0, 0.0, 0),
            ("saturday", 0.0, 0.0, 1.0, 1),
            ("night", 0.0, 1.0, 0.0, 2),
            ("morning", 1.0, 0.0, 0.0, 3),
        ],
    )


def test_only_injected_anomalies_are_flagged(spark, store):
    builder = make_commuter_tracks()
    track_with_jump = make_straight_track(5, 40)
    track_with_jump[20] = (track_with_jump[20][0], 11, 10)
    round_trip = [
        (20 * n, 10 + min(n, 20 - n) * 320 * DEGREES_PER_METER, 10) for n in range(21)
    ]
    expected = [
        (builder.track("u", make_straight_track(16), "walk"), "doubtful_mode"),
        (builder.track("u", round_trip, "car"), "detour"),
        (builder.track("u", track_with_jump, "bike"), "position_jump"),
        (builder.track("u", make_straight_track(5, 400), "bike"), "too_long"),
        (
            builder.track("u", [(0, 1, 1), (0, 1, 1), (5, 200, 1)], "walk"),
            "not_measurable",
        ),
        (builder.track("u", []), "not_measurable"),
    ]
    assert_rows_equal(
        learning.anomalous_trips(spark, store(**builder.tables())).select(
            "activity_id", "reasons"
        ),
        expected,
    )


def test_mode_baseline_shrinkage_decreases_with_sample_size(spark):
    rows = [(None, "speed", 1.0)] * 100 + [
        (str(n), "speed", 100.0) for n in (1, 9, 10) for _ in range(n)
    ]
    baselines_df = anomalies.fit_baselines(
        spark.createDataFrame(rows, "mode STRING, measure STRING, observed DOUBLE")
    )
    assert_rows_equal(
        baselines_df.select("mode", "usual"),
        [(None, 1.0), *((str(n), 100 ** (n / (n + 1))) for n in (1, 9, 10))],
    )
