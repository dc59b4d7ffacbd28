"""Test the analysis jobs on small inputs with hand-computed expected results."""

import math

import pytest

from tests.building import DEGREES_PER_METER, TrackTablesBuilder, at
from tests.comparison import assert_rows_equal
from trailmill.jobs import geography, movement, social
from trailmill.operators import network
from trailmill.plans.workspace import stage


def make_contact_tables(*pairs: str) -> dict[str, list[tuple]]:
    """Build tables in which only the given pairs of single-letter user IDs are in contact."""
    builder = TrackTablesBuilder()
    for lat, pair in enumerate(pairs):
        for user in pair:
            builder.track(user, [(0, lat, 0)])
    return builder.tables()


def test_trip_legs_and_diary_match_report(spark, store):
    builder = TrackTablesBuilder()
    builder.track("u", [(10 * n, 100 * n * DEGREES_PER_METER, 0) for n in range(5)])
    intervals = [(0, 10, "Walk"), (20, 30, "bus"), (20, 30, "car"), (90, 80, "bus")]
    labels = [
        ("u", line, at(start), at(end), mode)
        for line, (start, end, mode) in enumerate(intervals)
    ]
    builder.track("v", [(0, 99, 0), (7, 99, 0)])
    location = store(
        **builder.tables(), mode_labels=[*labels, ("v", 0, at(0), at(7), "taxi")]
    )
    assert_rows_equal(
        movement.trip_legs(spark, location),
        [
            (1, 1, "u", "walk", at(0), at(10), 2, 0.1),
            (1, 2, "u", "bus", at(20), at(30), 2, 0.2),
            (1, 3, "u", None, at(40), at(40), 1, 0.1),
        ],
    )
    assert_rows_equal(
        movement.diary_match_report(spark, location),
        [("u", 4, 0, 1, 1, 2), ("v", 1, 1, 0, 0, 0)],
    )


def test_pagerank_of_hub_with_two_contacts(spark, store):
    # Each iteration updates the hub's score h to 0.05 + 0.85 (1 - h), which oscillates and converges to 18/37.
    hub_score = 18 / 37 + (1 / 3 - 18 / 37) * 0.85**20
    ranks_df = social.contact_rank(
        spark, store(**make_contact_tables("ab", "ac", "ac"))
    )
    assert_rows_equal(
        ranks_df,
        [
            ("a", 2, hub_score),
            ("b", 1, (1 - hub_score) / 2),
            ("c", 1, (1 - hub_score) / 2),
        ],
    )


def test_two_bridged_triangles_form_two_communities(spark, store):
    communities_df = social.contact_communities(
        spark, store(**make_contact_tables("ab", "af", "bf", "cd", "ce", "de", "ef"))
    )
    assert_rows_equal(
        communities_df,
        [*((user, "a", 3) for user in "abf"), *((user, "c", 3) for user in "cde")],
    )


def test_long_contact_chain_converges_in_few_iterations(
    spark, no_coalescing, monkeypatch
):
    stage_calls = []
    monkeypatch.setattr(network, "stage", lambda df: stage_calls.append(1) or stage(df))
    contacts = [
        *((str(n), str(n + 1), n) for n in range(200)),
        ("200", "same second", 199),
        ("100", "too early", 5),
    ]
    chains_df = network.trace_contact_chains(
        spark.createDataFrame(contacts, "user_a STRING, user_b STRING, second BIGINT"),
        "0",
    )
    reached_at_by_user = {
        row.user_id: 60 * row.reached_at.minute + row.reached_at.second
        for row in chains_df.collect()
    }
    assert reached_at_by_user == {str(n + 1): n for n in range(200)}
    assert len(stage_calls) < 10


@pytest.mark.parametrize(
    ("iterations", "share"), [(1, 2 / 3), (2, 5 / 8), (50, (math.sqrt(5) - 1) / 2)]
)
def test_place_scores_follow_fibonacci_ratios(spark, store, iterations, share):
    builder = TrackTablesBuilder()
    for user, lat in [("a", 1), ("a", 2), ("b", 1), ("b", 1)]:
        builder.track(user, [(0, 50, 50), (1, lat, 0)])
    scores_df = geography.interesting_places(
        spark, store(**builder.tables()), iterations
    )
    assert_rows_equal(scores_df, [(100, 0, 2, share), (200, 0, 1, 1 - share)])


def test_travel_companions_share_at_least_half_of_both_trips(spark, store):
    builder = TrackTablesBuilder()
    route = [(100 * n, 500 * n * DEGREES_PER_METER, 0) for n in range(4)]
    builder.track("a", route)
    builder.track("b", route[:2])
    builder.track("passer", [route[3], (400, 1, 1)])
    assert_rows_equal(
        social.travel_companions(spark, store(**builder.tables())),
        [(1, 2, "a", "b", 0.5, 1.0)],
    )


def test_resampling_interpolates_across_antimeridian_but_not_long_gaps(spark, store):
    builder = TrackTablesBuilder()
    builder.track("u", [(30, 0, 179), (150, 4, -177), (480, 9, 9), (480, 8, 8)])
    resampled_df = movement.resample_tracks(spark, store(**builder.tables()))
    assert_rows_equal(
        resampled_df,
        [
            (1, at(60), 1.0, -180.0, True),
            (1, at(120), 3.0, -178.0, True),
            (1, at(480), 9.0, 9.0, False),
        ],
    )


def test_fills_unknown_altitudes(spark, store):
    builder = TrackTablesBuilder()
    builder.track("u", [(0, 0, 0, feet) for feet in (-777, 0, -777, -5, -777, -777, 4)])
    builder.track("u", [(0, 0, 0, -777)])
    interpolated_rows = [
        (3, 1, -3, "between"),
        (5, 1, -2, "between"),
        (6, 1, 1, "between"),
    ]
    filled_df = movement.fill_unknown_altitudes(spark, store(**builder.tables()))
    assert_rows_equal(
        filled_df, [(1, 1, 0, "nearest"), *interpolated_rows, (8, 2, None, "none")]
    )


def test_profiles_include_active_and_inactive_users(spark, store):
    builder = TrackTablesBuilder()
    for day in (0, 1, 3):
        builder.track(
            "u", [(0, 0, 0), (600, 2000 * DEGREES_PER_METER, 0)], start=at(86400 * day)
        )
    profiles_df = movement.user_profile(
        spark, store(**{**builder.tables(), "users": [("u", True), ("v", False)]})
    )
    assert_rows_equal(
        profiles_df, [("u", 3, 6, 3, 2, 6.0, 1.0), ("v", 0, 0, 0, 0, 0.0, None)]
    )


def test_nearest_trips_are_found_at_any_distance(spark, store, output):
    builder = TrackTablesBuilder()
    builder.track("a", [(0, 0, 179), (1, 0, -179.5), (2, 0, -179.5)])
    builder.track("b", [(0, 0, 179.5)])
    builder.track("c", [(0, 0, 90), (1, 95, 180)])
    spark.sql(
        "VALUES ('east', 0D, 180D), ('origin', 0D, 0D) AS places(name, lat, lon)"
    ).write.parquet(output)
    assert_rows_equal(
        geography.nearest_trips(spark, store(**builder.tables()), output, k=2).drop(
            "date_time"
        ),
        [
            ("east", 1, 1, "a", 2, 0.5 / DEGREES_PER_METER),
            ("east", 2, 2, "b", 4, 0.5 / DEGREES_PER_METER),
            ("origin", 1, 3, "c", 5, 90 / DEGREES_PER_METER),
            ("origin", 2, 1, "a", 1, 179 / DEGREES_PER_METER),
        ],
    )
