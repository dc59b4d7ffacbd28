import random

import pytest

from tests.building import TrackTablesBuilder
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.measuring import measured
from trailmill.jobs import geography
from trailmill.operators.corridors_sql import FREQUENT_CORRIDORS


def make_track_through_cells(grid_columns) -> list[tuple]:
    return [(0, 0.005, column / 100 + 0.005) for column in grid_columns]


@pytest.mark.parametrize("n_cells", [5, 40])
def test_merging_diverging_and_looping_paths_match_sql(spark, store, request, n_cells):
    if n_cells == 5:
        request.getfixturevalue("tiny_limits")
    rng = random.Random(n_cells)
    builder = TrackTablesBuilder()
    roads = [rng.sample(range(n_cells), n_cells) * 2 for _ in range(3)]
    for _ in range(70):
        legs = (
            rng.choice(roads)[rng.randrange(n_cells) :][: rng.randrange(2 * n_cells)]
            for _ in range(3)
        )
        builder.track(
            f"u{rng.randrange(12)}",
            make_track_through_cells(column for leg in legs for column in leg),
        )
    location = store(**builder.tables())
    corridors = geography.frequent_corridors(spark, location)
    assert_matches_sql(corridors, location, FREQUENT_CORRIDORS)
    assert corridors.count() > 20


def test_long_corridor_does_not_shuffle_every_subpath(spark, store):
    builder = TrackTablesBuilder()
    for user, first, last in [
        ("a", 0, 2000),
        ("a", 0, 2000),
        ("b", -9, 1990),
        ("c", 7, 2100),
        ("d", 1500, 100),
    ]:
        builder.track(
            user,
            make_track_through_cells(range(first, last, 1 if first < last else -1)),
        )
    with measured(spark) as metrics:
        corridors = geography.frequent_corridors(spark, store(**builder.tables()))
        assert_rows_equal(
            corridors,
            [(";".join(f"0,{column}" for column in range(7, 1990)), 1983, 4, 3)],
        )
    assert metrics.rows_shuffled < 60 * len(builder.trackpoints)


def test_long_path_adds_no_passes_over_short_paths(spark, store, no_broadcasts):
    builder = TrackTablesBuilder()
    for n in range(1500):
        builder.track(
            f"u{n % 3}", make_track_through_cells(range(n // 3 * 4, n // 3 * 4 + 3))
        )
    builder.track("far", make_track_through_cells(range(-300, -1)))
    location = store(**builder.tables())
    with measured(spark) as metrics:
        assert_matches_sql(
            geography.frequent_corridors(spark, location), location, FREQUENT_CORRIDORS
        )
    assert metrics.rows_shuffled < 18 * len(builder.trackpoints)
