"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import DataFrame
from trailmill.jobs import geography, loading, movement, questions, social

PER_POINT_JOBS = [
    loading.track_file_report,
    questions.invalid_activity_counts,
    questions.longest_daily_distance_corrected,
    movement.altitude_steps,
    movement.fill_unknown_altitudes,
    movement.resample_tracks,
    movement.segment_distances,
    movement.split_trips_at_gaps,
    geography.home_and_work_cells,
    social.close_point_pairs,
    social.encounter_episodes,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", PER_POINT_JOBS)
def test_plan_has_no_nested_loop_join_python_udf_or_single_partition(
    spark, small_sample, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|SinglePartition",
        plan_of(job(spark, small_sample)),
    )


@pytest.mark.parametrize(
    "job",
    [
        movement.segment_distances,
        movement.split_trips_at_gaps,
        movement.resample_tracks,
    ],
)
def test_windows_join_and_aggregate_share_one_shuffle_per_table(
    spark, small_sample, no_broadcasts, plan_of, job
):
    plan = plan_of(job(spark, small_sample))
    assert re.findall(r"hashpartitioning\((\w+)", plan) == [
        "activity_id",
        "activity_id",
    ]
    assert "Broadcast" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_sample, plan_of):
    plan = plan_of(questions.altitude_gain_corrected(spark, small_sample))
    assert "Not(EqualTo(altitude,-777))" in plan
    assert "ReadSchema: struct<id:bigint,activity_id:bigint,altitude:int>" in plan
    assert "TakeOrderedAndProject" in plan


def test_label_lines_are_tokenized_only_once(spark, small_sample, plan_of):
    assert (
        plan_of(loading.scan_labels(spark, small_sample)).count("regexp_extract_all")
        == 1
    )


def test_skewed_track_shuffle_keys_include_slice(
    spark, awkward_tables, tiny_limits, plan_of
):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)",
        plan_of(movement.segment_distances(spark, awkward_tables)),
    )
    assert shuffle_keys and all("_slice" in key for key in shuffle_keys)
