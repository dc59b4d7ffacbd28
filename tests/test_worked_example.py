"""End-to-end tests that ingest fifteen points from a directory tree and check hand-computed query results."""

from datetime import date, datetime

import pytest

from tests.building import (
    HEADER,
    format_data_line,
    format_label_line,
    read_rows,
    write_delivery_tree,
)
from tests.comparison import assert_rows_equal, collect_rows
from trailmill.jobs import loading, questions, reporting


def moment(text: str) -> datetime:
    return datetime.fromisoformat(f"2008-{text}")


def track(*points: tuple[str, float, float]) -> list[str]:
    return [
        *HEADER,
        *(
            format_data_line(moment(time), lat, altitude=altitude)
            for time, lat, altitude in points
        ),
    ]


def make_label_file(*entries: tuple[str, str, str]) -> list[str]:
    return [
        "header",
        *(
            format_label_line(moment(start), moment(end), mode)
            for start, end, mode in entries
        ),
    ]


MONTH_END = ("01-31 23:58:00", "02-01 00:03:00")
MIDNIGHT = ("03-02 23:59:00", "03-03 00:00:30")
MORNING = ("03-01 10:00:00", "03-01 10:06:01")

FILES = {
    "000/Trajectory/a.plt": track(
        (MONTH_END[0], 39.9, 100), (MONTH_END[1], 39.901, 110)
    ),
    "000/Trajectory/b.plt": track(
        (MONTH_END[0], 39.9, 100), (MONTH_END[1], 39.901, 110)
    ),
    "000/labels.txt": make_label_file((*MONTH_END, "car")),
    "001/Trajectory/a.plt": track(
        (MORNING[0], 40, 200),
        ("03-01 10:01:00", 40.001, -777),
        (MORNING[1], 40.002, 250.5),
    ),
    "001/Trajectory/b.plt": track(
        (MIDNIGHT[0], 40, 50), ("03-02 23:59:30", 40.001, 40), (MIDNIGHT[1], 40.011, 45)
    ),
    "001/labels.txt": make_label_file(
        (*MORNING, "bus"), (*MORNING, "walk"), (*MIDNIGHT, "bus")
    ),
    "002/Trajectory/a.plt": track(
        ("03-01 10:00:30", 40.0004, 0), ("03-01 10:02:00", 40.0034, 20)
    ),
    "002/Trajectory/b.plt": track(
        ("03-05 08:00:00", 41, 10), ("03-05 08:01:00", 41.005, 10)
    ),
    "002/Trajectory/c.plt": track(("01-31 23:58:31", 39.9, 5)),
    "002/labels.txt": make_label_file(
        ("03-01 10:00:30", "03-01 10:02:00", "walk"),
        ("03-05 08:00:00", "03-05 08:01:00", "bus"),
        ("01-31 23:58:31", "01-31 23:58:32", "taxi"),
    ),
    "003/Trajectory/a.plt": track(*[("04-01 00:00:00", 42, 0)] * 2501),
    "004/": [],
}

EXPECTED_RESULTS = {
    questions.table_counts: [(5, 7, 15)],
    questions.points_per_user_stats: [(4, 6, 5.0)],
    questions.top_users_by_activities: [(1, "002", 3), (2, "000", 2), (3, "001", 2)],
    questions.users_by_mode: [("001",), ("002",)],
    questions.top_users_by_modes: [(1, "002", 2), (2, "001", 1), (3, "000", 0)],
    questions.duplicate_activities: [("000", None, *map(moment, MONTH_END), 2)],
    questions.overnight_user_count: [(1,)],
    questions.overnight_user_count_corrected: [(2,)],
    questions.overnight_activities: [(4, "001", "bus", *map(moment, MIDNIGHT))],
    questions.overnight_activities_corrected: [
        (1, "000", None, *map(moment, MONTH_END), 1),
        (2, "000", None, *map(moment, MONTH_END), 1),
        (4, "001", "bus", *map(moment, MIDNIGHT), 1),
    ],
    questions.close_user_count: [(2,)],
    questions.altitude_gain: [
        (1, "001", 44.5008),
        (2, "000", 6.096),
        (3, "002", 6.096),
    ],
    questions.altitude_gain_corrected: [
        (1, "001", 17.0688),
        (2, "000", 6.096),
        (3, "002", 6.096),
    ],
    questions.longest_daily_distance: [
        ("bus", "001", 0.222390),
        ("walk", "002", 0.333585),
    ],
    questions.longest_daily_distance_corrected: [
        ("bus", "001", date(2008, 3, 3), 1.111951),
        ("walk", "002", date(2008, 3, 1), 0.333585),
    ],
    questions.invalid_activity_counts: [("001", 1)],
    questions.most_used_mode: [("001", "bus"), ("002", "bus")],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("tables"))
    totals_df = loading.ingest_dataset(
        spark,
        write_delivery_tree(
            tmp_path_factory.mktemp("tree"), FILES, ["001", "002"], "\r\n"
        ),
        location,
    )
    assert_rows_equal(
        totals_df,
        [
            ("000", False, 2, 0, 4, 420),
            ("001", True, 2, 2, 6, -191),
            ("002", True, 3, 2, 5, 45),
            ("003", False, 0, 0, 0, 0),
            ("004", False, 0, 0, 0, 0),
        ],
    )
    return location


@pytest.mark.parametrize("question", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, tables, question):
    assert_rows_equal(
        question(spark, tables), EXPECTED_RESULTS[question], tolerance=1e-6
    )


def test_report_writes_and_counts_every_query_result(spark, tables, output):
    report = {
        name: counts
        for name, *counts in collect_rows(
            questions.answer_report(spark, tables, output)
        )
    }
    expected_user_counts = [5, None, 3, 2, 3, 1, 1, 1, 2, 3, 2, 1, 2]
    for query, n_users in zip(
        questions.STANDING_QUESTIONS, expected_user_counts, strict=True
    ):
        assert report[query.__name__] == [len(EXPECTED_RESULTS[query]), n_users]
        written_rows = [
            tuple(row.values()) for row in read_rows(output, query.__name__)
        ]
        assert_rows_equal(written_rows, EXPECTED_RESULTS[query], tolerance=1e-6)


def test_report_names_failed_query_and_writes_remaining_results(
    spark, tables, tmp_path
):
    def unanswerable(spark, location):
        return spark.read.parquet(f"{location}/missing")

    with pytest.raises(ExceptionGroup, match="unanswerable"):
        reporting.write_query_results(
            spark, tables, str(tmp_path), [unanswerable, questions.table_counts]
        )
    assert [path.name for path in tmp_path.iterdir()] == ["table_counts.parquet"]


def test_most_used_mode_is_sorted_by_user(spark, sample):
    users = [user for user, _ in collect_rows(questions.most_used_mode(spark, sample))]
    assert len(users) > 1 and users == sorted(users)
