import random
from collections import Counter

import numpy as np
import pytest

from tests.building import (
    DEGREES_PER_METER,
    TrackTablesBuilder,
    haversine_meters,
    read_rows,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.conftest import settings
from tests.measuring import measured
from trailmill.jobs import geography
from trailmill.operators import roads
from trailmill.plans.skew import MAX_GROUP_ROWS_SETTING


@pytest.mark.parametrize("centre", [(0.0, 180.0), (1.3, 103.8)])
def test_infers_four_way_junction_from_noisy_tracks(spark, store, output, centre):
    rng = random.Random(0)
    builder = TrackTablesBuilder()

    def add_track(north: float, east: float, mode: str | None = None) -> None:
        offsets = [-600, *range(-600 + rng.randrange(20, 80), 600, 80), 600]
        fixes = [
            (
                offset // 10,
                centre[0] + (offset * north + rng.gauss(0, 3)) * DEGREES_PER_METER,
                (
                    centre[1]
                    + (offset * east + rng.gauss(0, 3)) * DEGREES_PER_METER
                    + 180
                )
                % 360
                - 180,
            )
            for offset in offsets
        ]
        builder.track("u", [*fixes, (100, 400, 0)], mode)

    for _ in range(10):
        add_track(1, 0, "car")
        add_track(-1, 0)
        add_track(0, 1, "bus")
        add_track(0.7, 0.7, "Súbway")
    add_track(0.7, -0.7, "car")

    streets = (
        geography.infer_road_network(spark, store(**builder.tables()), output)
        .orderBy("n_passes")
        .collect()
    )
    junctions = sorted(
        read_rows(output, "junctions"), key=lambda junction: junction["n_streets"]
    )
    assert [junction["n_streets"] for junction in junctions] == [1, 1, 1, 1, 4]
    assert haversine_meters((junctions[-1]["lat"], junctions[-1]["lon"]), centre) < 20
    assert [street.n_passes for street in streets] == pytest.approx(
        [10, 10, 20, 20], abs=1
    )
    for street in streets:
        assert junctions[-1]["junction_id"] in (
            street.from_junction,
            street.to_junction,
        )
        assert street.meters == pytest.approx(600, abs=50)
        assert street.mean_kmh == pytest.approx(36, abs=3)


def test_infers_grid_topology_and_pass_counts_from_one_minute_samples(
    spark, store, output
):
    rng = random.Random(1)
    builder = TrackTablesBuilder()
    block_meters = 2400
    # A 3x3 street grid, with both straight routes and routes that turn at junctions.
    routes = [[(n, -1), (n, 3)] for n in range(3)] + [
        [(-1, n), (3, n)] for n in range(3)
    ]
    routes += [[(0, -1), (0, 1), (2, 1), (2, 3)], [(-1, 2), (1, 2), (1, 0), (3, 0)]]
    expected = Counter()
    for route in routes * 8:
        waypoints = np.array(route) * block_meters
        cumulative_meters = np.r_[
            0, np.abs(np.diff(waypoints, axis=0)).sum(axis=1).cumsum()
        ]
        offsets = np.r_[
            0,
            np.arange(rng.randrange(60, 600, 10), cumulative_meters[-1] - 50, 600),
            cumulative_meters[-1],
        ]
        north, east = (
            np.interp(offsets, cumulative_meters, axis)
            + [rng.gauss(0, 3) for _ in offsets]
            for axis in waypoints.T
        )
        builder.track(
            "u",
            zip(
                (offsets // 10).tolist(),
                north * DEGREES_PER_METER,
                30 + east * DEGREES_PER_METER,
            ),
            "car",
        )
        midpoints = np.arange(block_meters / 2, cumulative_meters[-1], block_meters)
        expected.update(
            zip(
                *(
                    np.interp(midpoints, cumulative_meters, axis) * 2 // block_meters
                    for axis in waypoints.T
                )
            )
        )

    streets = geography.infer_road_network(
        spark, store(**builder.tables()), output
    ).collect()
    assert Counter(
        junction["n_streets"] for junction in read_rows(output, "junctions")
    ) == {4: 9, 1: 12}
    midpoints = [
        (street.from_lat + street.to_lat, street.from_lon + street.to_lon - 60)
        for street in streets
    ]
    grid_keys = [
        tuple(round(degrees / DEGREES_PER_METER / block_meters) for degrees in midpoint)
        for midpoint in midpoints
    ]
    assert dict(
        zip(grid_keys, (street.n_passes for street in streets))
    ) == pytest.approx(dict(expected), abs=1)


def make_street_grid(n_streets: int, block_meters: int) -> TrackTablesBuilder:
    """Build tracks on a square grid, traversing each street one to six times with a fix every 200 metres."""
    rng = random.Random(2)
    builder = TrackTablesBuilder()
    for street in range(2 * n_streets):
        for _ in range(1 + street % 6):
            offsets = range(rng.randrange(-400, -200), n_streets * block_meters, 200)
            positions = np.array(
                [
                    (
                        offset + rng.gauss(0, 5),
                        street // 2 * block_meters + rng.gauss(0, 5),
                    )
                    for offset in offsets
                ]
            )
            north, east = positions.T if street % 2 else positions.T[::-1]
            builder.track(
                "u",
                zip(
                    range(0, 20 * len(offsets), 20),
                    north * DEGREES_PER_METER - 20,
                    east * DEGREES_PER_METER - 50,
                ),
                "car",
            )
    return builder


def test_road_inference_does_not_shuffle_rasterized_track_cells(
    spark, store, no_broadcasts
):
    builder = make_street_grid(6, 1500)
    with measured(spark) as metrics:
        assert (
            geography.infer_road_network(spark, store(**builder.tables())).count() > 20
        )
    assert metrics.rows_shuffled < 25 * len(builder.trackpoints)


def test_road_network_is_independent_of_tile_size_and_skew_handling(
    spark, store, output, monkeypatch
):
    location = store(**make_street_grid(6, 500).tables())
    monkeypatch.setattr(roads, "TILE_CELLS", 10**6)
    single_tile_rows = collect_rows(geography.infer_road_network(spark, location))
    monkeypatch.setattr(roads, "TILE_CELLS", 16)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "100"}):
        assert_rows_equal(
            geography.infer_road_network(spark, location, output), single_tile_rows
        )
    node_degrees = Counter(
        (link[f"lat_{end}"], link[f"lon_{end}"])
        for link in read_rows(output, "links")
        for end in "ab"
    )
    junctions = {
        (row["lat"], row["lon"]): row["n_streets"]
        for row in read_rows(output, "junctions")
    }
    assert len(junctions) > 20
    assert {
        node: degree for node, degree in node_degrees.items() if degree != 2
    } == junctions
