"""Test stay point detection and track simplification against reference implementations."""

import math
import random
from collections import namedtuple
from itertools import groupby

import numpy as np
import pytest

from tests.building import (
    EARTH_RADIUS,
    DEGREES_PER_METER,
    TrackTablesBuilder,
    haversine_meters,
)
from tests.comparison import assert_rows_equal, fetch_sql_rows
from trailmill.jobs import movement
from trailmill.operators import stays
from trailmill.operators.tracks_sql import POINTS_CTE

Point = namedtuple("Point", "id activity_id user_id lat lon date_time")


def load_tracks(location: str) -> list[list[Point]]:
    rows = fetch_sql_rows(
        location,
        f"WITH {POINTS_CTE} SELECT {', '.join(Point._fields)} FROM located ORDER BY activity_id, id",
    )
    return [
        list(track)
        for _, track in groupby(
            map(Point._make, rows), key=lambda point: point.activity_id
        )
    ]


def reference_stay_points(track: list[Point]) -> list[tuple]:
    stay_points, start = [], 0
    while start < len(track):
        anchor, stop = track[start], start
        while (
            stop < len(track) and haversine_meters(anchor[3:5], track[stop][3:5]) <= 50
        ):
            stop += 1
        if (track[stop - 1].date_time - anchor.date_time).total_seconds() > 300:
            stay_points.append((*anchor, track[stop - 1].date_time, stop - start))
            start = stop
        else:
            start += 1
    return stay_points


def to_ecef(point: Point) -> list[float]:
    lat = math.radians(point.lat)
    lon = math.radians(point.lon)
    return [
        EARTH_RADIUS * value
        for value in (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )
    ]


def reference_douglas_peucker(track: list[Point]) -> list[Point]:
    start, end = to_ecef(track[0]), to_ecef(track[-1])

    def distance_to_segment(point: Point) -> float:
        dot_product = sum(
            (p - s) * (e - s) for p, s, e in zip(to_ecef(point), start, end)
        )
        fraction = (
            min(max(dot_product / math.dist(start, end) ** 2, 0), 1)
            if start != end
            else 0
        )
        return math.dist(
            to_ecef(point), [s + fraction * (e - s) for s, e in zip(start, end)]
        )

    farthest = max(track, key=distance_to_segment)
    if distance_to_segment(farthest) <= 10:
        return []
    split_index = track.index(farthest)
    return [
        *reference_douglas_peucker(track[: split_index + 1]),
        farthest,
        *reference_douglas_peucker(track[split_index:]),
    ]


def check_stays(spark, location: str) -> None:
    expected = [
        stay for track in load_tracks(location) for stay in reference_stay_points(track)
    ]
    assert len(expected) > 10
    assert_rows_equal(movement.stay_points(spark, location), expected)


def check_simplification(spark, location: str) -> None:
    expected = {
        point
        for track in load_tracks(location)
        for point in (track[0], track[-1], *reference_douglas_peucker(track))
    }
    assert_rows_equal(
        movement.simplify_tracks(spark, location),
        [(p.id, p.activity_id, p.lat, p.lon) for p in expected],
    )


@pytest.fixture(scope="module")
def odd_tracks(store) -> str:
    rng = random.Random(0)
    builder = TrackTablesBuilder(first_id=-50)
    builder.track("single", [(0, 1, 1)])
    builder.track("exactly 300 s", [(0, 1, 1), (300, 1, 1)])
    builder.track("301 s", [(0, 1, 1), (5, 95, 1), (301, 1, 1)])
    builder.track("clock returns", [(0, 1, 1), (900, 1, 1), (-400, 1, 1), (10, 1, 1)])
    builder.track("copies", [(0, 2, 2)] * 30 + [(400, 2, 2)] * 30)
    builder.track("there and back twice", [(n, 3 + n % 2 / 100, 3) for n in range(5)])
    builder.track(
        "date line",
        [(100 * n, 0, lon) for n, lon in enumerate([179.9999, -179.9999] * 3)],
    )
    builder.track("pole", [(100 * n, 89.9998, 67 * n - 170) for n in range(6)])
    for _ in range(8):
        second, north, east, fixes = 0, 0.0, 0.0, []
        for _ in range(rng.randint(1, 12)):
            step_meters = rng.choice([0, 4, 15, 60, 150])
            for _ in range(rng.randint(1, 15)):
                second += rng.choice([0, 10, 10, 30, 60, 60, 60, 310, -90])
                north = north + rng.gauss(step_meters / 2, step_meters)
                east = east + rng.gauss(0, step_meters)
                fixes.append(
                    (
                        second,
                        50 + north * DEGREES_PER_METER,
                        8 + east * DEGREES_PER_METER,
                    )
                )
        builder.track("wanderer", fixes)
    tables = builder.tables()
    rng.shuffle(tables["trackpoints"])
    return store(**tables)


@pytest.mark.parametrize("check", [check_stays, check_simplification])
def test_matches_reference_on_edge_cases(spark, odd_tracks, either_plan, check):
    check(spark, odd_tracks)


@pytest.mark.parametrize("check", [check_stays, check_simplification])
def test_matches_reference_on_sample_data(spark, sample, check):
    check(spark, sample)


def test_stay_detection_is_near_linear_for_stationary_track_with_clock_reset(
    monkeypatch,
):
    n_points = 200_000
    vector_counts = []
    original_lengths = stays.lengths
    xyz = np.random.default_rng(0).uniform(-10, 10, (n_points, 3))
    monkeypatch.setattr(
        stays,
        "lengths",
        lambda vectors: vector_counts.append(len(vectors)) or original_lengths(vectors),
    )
    assert not list(
        stays._find_stays(
            xyz, np.r_[np.arange(n_points - 1), 0], np.array([0, n_points]), 50, 300
        )
    )
    assert sum(vector_counts) < 40 * n_points


def test_bounding_box_pruning_matches_linear_scan():
    xyz = np.random.default_rng(1).normal(0, 2, (3000, 3)).cumsum(axis=0)
    stop_indices = stays._BoundingBoxHierarchy(xyz).stretch_stops(
        np.arange(2900), np.full(2900, 2900), 50
    )
    assert stop_indices.tolist() == [
        anchor + stays._count_leading_points_within(xyz[anchor:2900], 50)
        for anchor in range(2900)
    ]
