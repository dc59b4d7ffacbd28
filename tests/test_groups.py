"""Tests for moving group detection against a brute-force search over all time intervals."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import count

import pytest

from tests.building import DEGREES_PER_METER, TrackTablesBuilder, at
from tests.comparison import assert_rows_equal, fetch_sql_rows
from trailmill.jobs import social
from trailmill.operators.proximity_sql import PAIRS_CTE

EPOCH = datetime(1970, 1, 1)


def reference_groups(
    edges: list[tuple], min_users: int = 3, min_minutes: int = 3
) -> list[tuple]:
    clusters = defaultdict(list)
    for minute, *pair in edges:
        overlapping = [cluster for cluster in clusters[minute] if cluster & set(pair)]
        disjoint = [
            cluster for cluster in clusters[minute] if cluster not in overlapping
        ]
        clusters[minute] = [*disjoint, set(pair).union(*overlapping)]
    results = []
    for start_minute in list(clusters):
        groups = clusters[start_minute]
        for end_minute in count(start_minute):
            groups = [
                group & cluster
                for group in groups
                for cluster in clusters[end_minute]
                if len(group & cluster) >= min_users
            ]
            if not groups:
                break
            results += [
                (
                    ",".join(sorted(group)),
                    at(60 * start_minute, EPOCH),
                    at(60 * end_minute, EPOCH),
                    len(group),
                )
                for group in groups
                if end_minute - start_minute + 1 >= min_minutes
                and not any(
                    group <= cluster
                    for cluster in clusters[start_minute - 1] + clusters[end_minute + 1]
                )
            ]
    return results


@pytest.mark.parametrize("min_users, min_minutes", [(3, 3), (2, 1)])
def test_groups_match_reference_on_random_edges(spark, store, min_users, min_minutes):
    rng = random.Random(min_users)
    users = ["a", "b", "c", "d d", "", "é", "g", "h", "i"]
    edges = [
        (minute, *rng.sample(users, 2))
        for minute in range(-70, 130)
        for _ in range(rng.choice([2, 6, 8, 12]))
    ]
    edges += [
        (minute, user, "always")
        for minute in range(-20, 125)
        for user in ("a", "there")
    ]
    expected = reference_groups(edges, min_users, min_minutes)
    assert len(expected) > 100
    builder = TrackTablesBuilder()
    for edge_index, (minute, user_a, user_b) in enumerate(edges):
        start = 60 * minute + rng.choice([0, 29, 30, 59])
        builder.track(user_a, [(start, edge_index / 100, 0)], start=EPOCH)
        builder.track(
            user_b, [(start + rng.choice([0, 1, 30]), edge_index / 100, 0)], start=EPOCH
        )
    assert_rows_equal(
        social.moving_groups(spark, store(**builder.tables()), min_users, min_minutes),
        expected,
    )


def assert_groups_match_close_pairs(spark, location: str) -> None:
    edges = fetch_sql_rows(
        location,
        f"WITH {PAIRS_CTE} SELECT DISTINCT epoch(earlier)::BIGINT // 60, user_a, user_b FROM pairs",
    )
    expected = reference_groups(edges)
    assert len(expected) > 5
    assert_rows_equal(social.moving_groups(spark, location), expected)


def test_groups_match_reference_on_sample_tracks(spark, sample):
    assert_groups_match_close_pairs(spark, sample)


def test_groups_match_reference_on_dense_crowd(spark, store, tiny_limits):
    rng = random.Random(0)
    builder = TrackTablesBuilder()
    for user in range(45):
        center = rng.uniform(0, 450), rng.uniform(0, 450)
        times = range(rng.randrange(35), 420, 35)
        builder.track(
            f"u{user}",
            [
                (time, *(rng.gauss(coord, 10) * DEGREES_PER_METER for coord in center))
                for time in times
            ],
        )
    assert_groups_match_close_pairs(spark, store(**builder.tables()))
