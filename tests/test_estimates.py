"""Check that approximate jobs match the exact results within their documented error bounds."""

import math

from tests.building import TrackTablesBuilder
from tests.comparison import collect_rows, fetch_sql_rows
from trailmill.jobs import geography, movement
from trailmill.operators import areas_sql, maps_sql, tracks_sql


def test_visitor_counts_within_relative_error(spark, store, sample):
    builder = TrackTablesBuilder()
    for user in range(6000):
        builder.track(
            str(user or ""),
            [(0, 1, 1), (40 * 86400, 1, 1), (0, 2 + user.bit_length(), -1), (0, 99, 0)],
        )
    for location in (sample, store(**builder.tables())):
        exact = {
            row[:4]: row[4]
            for row in fetch_sql_rows(location, maps_sql.EXACT_CELL_VISITORS)
        }
        estimates = {
            row[:4]: row[4]
            for row in collect_rows(geography.approx_cell_visitors(spark, location))
        }
        assert estimates.keys() == exact.keys()
        assert all(
            abs(estimates[key] - n_users) <= 0.05 * n_users
            for key, n_users in exact.items()
        )


def test_speed_quantiles_within_rank_error(spark, large_sample, awkward_tables):
    sql = f"""
        WITH {tracks_sql.SEGMENTS_CTE}
        SELECT lower(transportation_mode), list_sort(list(km * 3600 / gap_seconds)) FROM segments
        WHERE transportation_mode IS NOT NULL AND gap_seconds BETWEEN 1 AND 300 GROUP BY ALL
    """
    for location in (large_sample, awkward_tables):
        speeds = dict(fetch_sql_rows(location, sql))
        rows = collect_rows(movement.approx_speed_quantiles(spark, location))
        assert {row[:2] for row in rows} == {
            (mode, len(values)) for mode, values in speeds.items()
        }
        for mode, n, *estimates in rows:
            for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
                min_rank = max(math.floor((quantile - 0.005) * n), 1)
                max_rank = min(math.ceil((quantile + 0.005) * n), n)
                assert (
                    speeds[mode][min_rank - 1] - 1e-6
                    <= estimate
                    <= speeds[mode][max_rank - 1] + 1e-6
                )


def test_similar_users_have_high_recall_and_no_false_positives(
    spark, store, large_sample
):
    builder = TrackTablesBuilder()
    for user in range(30):
        builder.track(
            f"twin {user}", [(0, -0.005, -0.085), (0, 0.075, 0.075), (0, 0.075, 0.075)]
        )
        builder.track(
            f"drifter {user}",
            [(0, (user + cell) / 100 + 0.005, 5) for cell in range(12)],
        )
    for location in (large_sample, store(**builder.tables())):
        exact_pairs = set(fetch_sql_rows(location, areas_sql.EXACT_SIMILAR_USERS))
        approx_pairs = collect_rows(geography.approx_similar_users(spark, location))
        assert (
            len(set(approx_pairs)) == len(approx_pairs) >= 0.97 * len(exact_pairs) > 0
        )
        assert (
            {pair for pair in exact_pairs if pair[2] == 1}
            <= set(approx_pairs)
            <= exact_pairs
        )
