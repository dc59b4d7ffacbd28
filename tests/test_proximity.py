import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.building import DEGREES_PER_METER, TrackTablesBuilder, at, haversine_meters
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.measuring import measured
from trailmill.functions.closeness import Closeness
from trailmill.jobs import geography, social
from trailmill.operators import clusters_sql, network, network_sql, routes_sql
from trailmill.operators.proximity import ProximitySearch
from trailmill.plans import skew
from trailmill.plans.frames import run_concurrently

FIXES_SCHEMA = "user STRING, second BIGINT, lat DOUBLE, lon DOUBLE"


def test_proximity_thresholds_are_inclusive_at_any_location(spark, store):
    cases = {
        "49.93 m": (True, (0, 10, 10), (0, 10.000449, 10)),
        "50.04 m": (False, (0, 20, 10), (0, 20.000450, 10)),
        "30 s": (True, (43190, 30, 10), (43220, 30, 10)),
        "31 s": (False, (0, 40, 10), (31, 40, 10)),
        "date line": (True, (0, 0, 179.9999), (0, 0, -179.9999)),
        "pole": (True, (0, 89.9999, 0), (0, 89.9999, 180)),
        "out of range": (False, (0, 91, 0), (0, 91, 0)),
    }
    builder = TrackTablesBuilder()
    builder.track("alone", [(0, 50, 10), (0, 50, 10)])
    for name, (_, fix_a, fix_b) in cases.items():
        builder.track(name, [fix_a])
        builder.track(f"{name}, other", [fix_b])
    pairs_df = social.close_point_pairs(spark, store(**builder.tables()))
    assert_rows_equal(
        pairs_df.select("user_a"),
        [(name,) for name, (is_close, *_) in cases.items() if is_close],
    )


@pytest.mark.parametrize("closeness", [Closeness(), Closeness(meters=20, seconds=0)])
def test_proximity_search_matches_brute_force(spark, either_plan, closeness):
    rng = random.Random(0)
    fixes = [
        ("fleet", rng.randrange(3), -rng.uniform(60, 90) * DEGREES_PER_METER, 0.0)
        for _ in range(40)
    ] * 2
    for user in range(40):
        north = rng.uniform(0, 250)
        east = rng.uniform(0, 250)
        second = rng.choice([0, 0, 45, 100])
        for _ in range(rng.randint(1, 6)):
            position = (
                (north + rng.gauss(0, 12)) * DEGREES_PER_METER,
                (east + rng.gauss(0, 12)) * DEGREES_PER_METER,
            )
            fixes += [
                (f"u{user}", second + rng.choice([0, 15]), *position)
            ] * rng.randint(1, 2)
    close_pairs = [
        (a[0], b[0])
        for a, b in combinations(sorted(fixes), 2)
        if a[0] != b[0]
        and abs(a[1] - b[1]) <= closeness.seconds
        and haversine_meters(a[2:], b[2:]) <= closeness.meters
    ]
    close_users = {(user,) for pair in close_pairs for user in pair}
    assert 0 < len(close_users) < 40

    search = ProximitySearch.among(
        spark.createDataFrame(fixes, FIXES_SCHEMA), closeness
    )
    pair_counts = [(*pair, close_pairs.count(pair)) for pair in set(close_pairs)]
    contact_counts = Counter(user for pair in set(close_pairs) for user in pair)
    checks = [
        lambda: assert_rows_equal(
            search.contact_counts(), list(contact_counts.items())
        ),
        lambda: assert_rows_equal(search.users(), list(close_users)),
        lambda: assert_rows_equal(search.contacts(), list(set(close_pairs))),
        lambda: assert_rows_equal(
            search.pairs().groupBy("user_a", "user_b").sum("n_pairs"), pair_counts
        ),
    ]
    run_concurrently(spark, checks)


def test_dense_cluster_avoids_pairwise_comparison(spark):
    # Comparing these fixes pairwise would take tens of billions of operations.
    fixes_df = spark.range(300_000).selectExpr(
        "IF(id < 100000, 'fleet', string(id)) AS user",
        "60L AS second",
        "IF(id < 100000, 0.0009D, 0) + id / 1e10 AS lat",
        "0.001D AS lon",
    )
    search = ProximitySearch.among(fixes_df)
    assert search.users().count() == 200_000
    assert search.links().where("user_a != user_b").count() == 199_999


def test_contact_counts_in_dense_cluster_avoid_shuffling_all_pairs(spark):
    # All users share one location. Every tenth user returns on day two, and two users meet a new user on day three.
    position_exprs = ("1 + id % 97 / 1e6 AS lat", "1 + id % 89 / 1e6 AS lon")
    day1_df = spark.range(50_000).selectExpr(
        "string(id) AS user", "100 + id % 20 AS second", *position_exprs
    )
    day2_df = spark.range(0, 60_000, 10).selectExpr(
        "string(id) AS user", "86400L AS second", *position_exprs
    )
    day3_df = spark.createDataFrame(
        [(user, 172_800, 1.0, 1.0) for user in ("1", "2", "stranger")], FIXES_SCHEMA
    )
    with measured(spark) as metrics:
        counts = dict(
            ProximitySearch.among(day1_df.union(day2_df).union(day3_df))
            .contact_counts()
            .collect()
        )
    expected = {
        str(n): 49_999 + 1000 * (n % 10 == 0) + (n in (1, 2)) for n in range(50_000)
    }
    assert counts == expected | {str(n): 5999 for n in range(50_000, 60_000, 10)} | {
        "stranger": 2
    }
    assert metrics.rows_shuffled < 40 * 56_000


def test_contact_counts_for_dense_random_walks_match_brute_force(spark):
    rng = np.random.default_rng(0)
    n_users = 1200
    n_steps = 6
    walks = rng.uniform(0, 110, (n_users, 1, 2)) + rng.normal(
        0, 4, (n_users, n_steps, 2)
    ).cumsum(axis=1)
    seconds = (rng.integers(0, 70, (n_users, 1)) + 4 * np.arange(n_steps)).ravel()
    north, east = walks.reshape(-1, 2).T
    is_close = (np.hypot(north - north[:, None], east - east[:, None]) <= 50) & (
        abs(seconds - seconds[:, None]) <= 30
    )
    expected = (
        is_close.reshape(n_users, n_steps, n_users, n_steps)
        .any(axis=(1, 3))
        .sum(axis=1)
        - 1
    )
    users = (str(n // n_steps) for n in range(len(seconds)))
    fixes = list(
        zip(
            users,
            seconds.tolist(),
            (north * DEGREES_PER_METER).tolist(),
            (east * DEGREES_PER_METER).tolist(),
        )
    )
    search = ProximitySearch.among(
        spark.createDataFrame(fixes, FIXES_SCHEMA).coalesce(2)
    )
    assert search.crowded
    assert_rows_equal(
        search.contact_counts(),
        [(str(user), n) for user, n in enumerate(expected.tolist())],
    )


def test_contact_between_high_volume_users_avoids_pairwise_comparison(spark):
    fixes_df = spark.range(300_000).selectExpr(
        "string(id DIV 150000) AS user",
        "60L AS second",
        "(id - 100000 * (id DIV 150000)) / 1e8 AS lat",
        "0.001D AS lon",
    )
    search = ProximitySearch.among(fixes_df)
    assert_rows_equal(search.contacts(), [("0", "1")])
    assert_rows_equal(search.contact_counts(), [("0", 1), ("1", 1)])


def test_fixes_are_deduplicated_before_pairing(spark):
    fixes_df = spark.range(300_000).selectExpr(
        "string(id DIV 100000) AS user", "0L AS second", "1D AS lat", "1D AS lon"
    )
    assert_rows_equal(
        ProximitySearch.among(fixes_df).pairs().select("n_pairs"), [(10**10,)] * 3
    )


def test_contact_chains_require_strictly_increasing_timestamps(spark):
    contacts = [
        ("a", "b", 10),
        ("b", "c", 10),
        ("b", "d", 5),
        ("a", "e", 99),
        ("b", "f", 11),
        ("e", "f", 12),
        ("e", "g", 13),
    ]
    chains_df = network.trace_contact_chains(
        spark.createDataFrame(contacts, "user_a STRING, user_b STRING, second BIGINT"),
        "a",
    )
    assert_rows_equal(
        chains_df.selectExpr("user_id", "second(reached_at)"),
        [("b", 10), ("f", 11), ("e", 12), ("g", 13)],
    )


def test_contact_chains_match_sql_above_broadcast_threshold(spark, sample, monkeypatch):
    for module in (network, skew):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 1)
    assert_matches_sql(
        social.contact_chains(spark, sample), sample, network_sql.CONTACT_CHAINS
    )


def test_episode_ends_only_when_gap_exceeds_five_minutes(spark, store):
    builder = TrackTablesBuilder()
    for user in "ab":
        builder.track(user, [(0, 1, 1), (300, 1, 1), (601, 1, 1)])
    episodes_df = social.encounter_episodes(spark, store(**builder.tables()))
    assert_rows_equal(
        episodes_df,
        [("a", "b", at(0), at(300), 2, 0.0), ("a", "b", at(601), at(601), 1, 0.0)],
    )


def test_clusters_near_distance_threshold_match_sql(spark, store, either_plan):
    rng = random.Random(1)
    builder = TrackTablesBuilder()
    for row, gap in enumerate([44, 47, 49, 49.8, 50.2, 53]):
        for east in (-25 - gap / 2, gap / 2):
            for _ in range(60):
                lon = (east + rng.uniform(0, 25)) * DEGREES_PER_METER % 360 - 180
                builder.track(
                    "u",
                    [(0, (300 * row + rng.uniform(0, 25)) * DEGREES_PER_METER, lon)],
                )
    for _ in range(150):
        builder.track(
            "u",
            [
                (
                    0,
                    5 + rng.uniform(0, 600) * DEGREES_PER_METER,
                    rng.uniform(0, 600) * DEGREES_PER_METER,
                )
            ],
        )
    location = store(**builder.tables())
    clusters_df = geography.place_clusters(spark, location)
    assert_matches_sql(clusters_df, location, clusters_sql.PLACE_CLUSTERS)
    assert clusters_df.select("kind").distinct().count() == 3


def test_similar_routes_match_sql_on_full_length_tracks(spark, sample):
    assert_matches_sql(
        geography.similar_routes(spark, sample), sample, routes_sql.SIMILAR_ROUTES
    )
