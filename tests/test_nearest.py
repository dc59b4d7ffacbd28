import random

from tests.building import DEGREES_PER_METER, NOON, TrackTablesBuilder
from tests.comparison import assert_matches_sql
from tests.measuring import measured
from trailmill.jobs import geography
from trailmill.operators import nearest
from trailmill.operators.nearest_sql import NEAREST_TRIPS
from trailmill.plans import skew


def test_candidate_cube_count_scales_with_k_when_no_cube_has_k_trips(
    spark, store, tiny_limits, monkeypatch
):
    builder = TrackTablesBuilder()
    original_descend = nearest._descend
    cube_counts = []
    for n in range(3600):
        builder.track(
            "u",
            [
                (
                    0,
                    10 + n // 60 * 700 * DEGREES_PER_METER,
                    n % 60 * 700 * DEGREES_PER_METER,
                )
            ],
        )
    feed = [
        (
            n,
            "u",
            10 + (15_000 + 137 * n) * DEGREES_PER_METER,
            (15_000 + 291 * n) * DEGREES_PER_METER,
            0,
            NOON,
            NOON,
        )
        for n in range(10)
    ]
    location = store(**builder.tables(), fix_feed=feed)

    def descend_and_count(*args):
        cubes_df = original_descend(*args)
        cube_counts.append(cubes_df.count())
        return cubes_df

    monkeypatch.setattr(nearest, "_descend", descend_and_count)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 5000)
    for k in (5, 200):
        nearest_df = geography.nearest_trips(spark, location, k=k)
        assert_matches_sql(
            nearest_df, location, NEAREST_TRIPS.replace("rank <= 5", f"rank <= {k}")
        )
        assert cube_counts[-1] < 1.2 * k * len(feed)


def test_query_points_are_distributed_across_tasks(spark, store, monkeypatch):
    rng = random.Random(0)
    builder = TrackTablesBuilder()
    for n in range(1600):
        builder.track(
            "u",
            [
                (
                    0,
                    10 + n // 40 * 400 * DEGREES_PER_METER,
                    n % 40 * 400 * DEGREES_PER_METER,
                )
            ],
        )
    query_points = [
        (
            10 + rng.uniform(0, 16_000) * DEGREES_PER_METER,
            rng.uniform(0, 16_000) * DEGREES_PER_METER,
        )
        for _ in range(1500)
    ]
    location = store(
        **builder.tables(),
        fix_feed=[
            (n, "u", *point, 0, NOON, NOON) for n, point in enumerate(query_points)
        ],
    )
    monkeypatch.setattr(nearest, "MAX_PAIRS_PER_TASK", 100_000, raising=False)
    with measured(spark) as metrics:
        assert_matches_sql(
            geography.nearest_trips(spark, location), location, NEAREST_TRIPS
        )
    assert metrics.peak_task_bytes < 30e6


def test_dense_region_is_subdivided_without_dropping_trips(spark, store):
    rng = random.Random(0)
    builder = TrackTablesBuilder()

    def sample_point(sigma_meters: float) -> tuple[float, float]:
        return (
            10 + rng.gauss(0, sigma_meters) * DEGREES_PER_METER,
            20 + rng.gauss(0, sigma_meters) * DEGREES_PER_METER,
        )

    for sigma_meters in (0.3, 10, 300) * 100:
        builder.track("u", [(n, *sample_point(sigma_meters)) for n in range(20)])
    feed = [
        (n, "u", *sample_point(sigma_meters), 0, NOON, NOON)
        for n, sigma_meters in enumerate((0.3, 10, 300, 50_000) * 15)
    ]
    location = store(**builder.tables(), fix_feed=feed)
    assert_matches_sql(
        geography.nearest_trips(spark, location), location, NEAREST_TRIPS
    )
