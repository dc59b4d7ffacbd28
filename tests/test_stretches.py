"""Tests for computing altitude gain, daily distance and recording gaps in a single pass over the trackpoints."""

from tests.comparison import assert_matches_sql, check_each
from tests.measuring import measured
from trailmill.jobs import questions
from trailmill.operators import altitude_sql, distance_sql, gaps_sql
from trailmill.operators.stretches import Stretches
from trailmill.plans import skew
from trailmill.sources.tables import read_table, read_tracks

QUERIES_BY_SQL = {
    altitude_sql.GAIN_ACROSS_ACTIVITIES: Stretches.altitude_gain,
    altitude_sql.GAIN_WITHIN_ACTIVITIES: lambda stretches: stretches.altitude_gain(
        across_activities=False
    ),
    distance_sql.LONGEST_FINISHED_RUN: Stretches.longest_finished_run,
    gaps_sql.INVALID_ACTIVITY_COUNTS: Stretches.invalid_activity_counts,
}


def assert_queries_match_sql(spark, location: str) -> None:
    stretches = Stretches.of(*read_tracks(spark, location))
    check_each(
        QUERIES_BY_SQL,
        lambda sql: assert_matches_sql(QUERIES_BY_SQL[sql](stretches), location, sql),
    )


def test_queries_match_sql_on_sample_data(spark, sample):
    assert_queries_match_sql(spark, sample)


def test_queries_match_sql_on_edge_cases(spark, awkward_tables, either_plan):
    assert_queries_match_sql(spark, awkward_tables)


def test_report_shares_one_count_and_shuffle_across_queries(
    spark, large_sample, output, monkeypatch
):
    queries = (
        questions.altitude_gain,
        questions.longest_daily_distance,
        questions.invalid_activity_counts,
    )
    monkeypatch.setattr(questions, "STANDING_QUESTIONS", queries)
    monkeypatch.setattr(skew, "MAX_FOOTERS", 0)
    n_points = read_table(spark, large_sample, "trackpoints").count()
    with measured(spark) as metrics:
        assert questions.answer_report(spark, large_sample, output).where(
            "n_rows > 0"
        ).count() == len(queries)
    assert (
        round(metrics.rows_read / n_points) == 2
        and round(metrics.rows_shuffled / n_points) == 1
    )
