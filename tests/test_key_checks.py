"""Tests that key checks are exact and keep shuffle volume low."""

import random
from collections import Counter

import pytest

from tests.building import make_track_file, write_delivery_tree
from tests.comparison import assert_rows_equal
from tests.measuring import measured
from trailmill.jobs import loading
from trailmill.plans.ranking import with_rank
from trailmill.plans.uniqueness import find_duplicate_candidates
from trailmill.plans.workspace import stage

N_STORED = 2_000_000


def test_uniqueness_check_on_sorted_ids_avoids_full_shuffle(spark, no_broadcasts):
    ids_df = stage(
        spark.range(-1000, N_STORED, numPartitions=11).where(
            "id NOT BETWEEN 500 AND 600"
        )
    )
    with measured(spark) as metrics:
        assert find_duplicate_candidates(ids_df, "id").isEmpty()
        with_duplicates_df = ids_df.union(
            spark.range(-1, 1_000_000, 550 + 1, 1).limit(3)
        )
        assert Counter(
            row.id
            for row in find_duplicate_candidates(
                stage(with_duplicates_df), "id"
            ).collect()
        ) == {-1: 2, 1101: 2}
    assert metrics.rows_shuffled < 1000


def test_finds_all_duplicates_in_unsorted_ids(spark):
    rng = random.Random(1)
    ids = [2**63 - 1, 2**63 - 1, -(2**63), None, None, *[7] * 300]
    for _ in range(200):
        start = rng.choice([-1, 0, 1, 2**24]) * 2**16 + rng.randrange(-3000, 3000)
        ids += range(start, start + rng.randrange(40), rng.choice([1, 1, 3]))[
            :: rng.choice([1, -1])
        ]
    ids_df = stage(
        spark.createDataFrame([(key,) for key in ids], "id BIGINT").coalesce(3)
    )
    duplicates_df = (
        find_duplicate_candidates(ids_df, "id").groupBy("id").count().where("count > 1")
    )
    assert_rows_equal(
        duplicates_df,
        [(key, n) for key, n in Counter(ids).items() if n > 1 and key is not None],
    )


def test_clean_load_does_not_shuffle_trackpoints(spark, tmp_path, output):
    dataset = write_delivery_tree(
        tmp_path / "tree",
        {f"u{n % 3}/{n}.plt": make_track_file(*range(2500)) for n in range(20)},
    )
    with measured(spark) as metrics:
        assert (
            loading.ingest_dataset(spark, dataset, output)
            .groupBy()
            .sum("n_points")
            .first()[0]
            == 50_000
        )
    assert metrics.rows_shuffled < 1000


def test_ranks_continue_across_partitions_and_reset_per_group(spark, no_coalescing):
    df = spark.range(600, numPartitions=3).selectExpr(
        "IF(id < 590, 'hot', string(id DIV 2)) AS key", "-id AS value"
    )
    expected = [("hot", -n, 589 - n, 590) for n in range(590)]
    expected += [(str(n // 2), -n, 1 - n % 2, 2) for n in range(590, 600)]
    assert_rows_equal(with_rank(df, ["value"], ["key"]), expected)
