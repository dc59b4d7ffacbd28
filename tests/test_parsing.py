"""Tests for parsing track and label files. All lines are synthetic, and some are deliberately malformed."""

from datetime import datetime

from tests.building import HEADER, at, make_delivery_tables, make_track_file
from tests.comparison import assert_rows_equal
from trailmill.jobs import loading

DATA_LINES = {
    "1,2,anything,3,4,2024-02-29,23:59:59": None,
    "-999999999.5,0.0,,3,4,2024-2-9,1:2:3\r": None,
    "": "field_count",
    "1,2,0,3,4,2024-02-29": "field_count",
    "1,2,0,3,4,2024-02-29,23:59:59,": "field_count",
    "x,2,0,3,4,never,ever": "number",
    " 1,2,0,3,4,2024-02-29,23:59:59": "number",
    "1,+2,0,3,4,2024-02-29,23:59:59": "number",
    "1,2,0,3.,4,2024-02-29,23:59:59": "number",
    "1,2,0,1234567890,4,2024-02-29,23:59:59": "number",
    "1,2,0,3,4e1,2024-02-29,23:59:59": "number",
    "١,2,0,3,4,2024-02-29,23:59:59": "number",
    "1,2,0,3,4,2023-02-29,23:59:59": "time",
    "1,2,0,3,4,24-02-29,23:59:59": "time",
    "1,2,0,3,4,0000-01-01,00:00:00": "time",
    "1,2,0,3,4,2024-02-29,23:59:60": "time",
    "1,2,0,3,4,2024-02-29,23:59:59.5": "time",
    "1,2,0,3,4,2024-02-29,23:59:59 ": "time",
    "1,2,0,3,4,2024-02-29,23:59:59\r\r": "time",
}

LABEL_LINES = {
    " \t2024/3/5  1:2:3\t2024/03/04 00:00:00 cable car \r": None,
    "2024/03/05 01:02:03 2024/03/05 01:02:03 " + "é" * 16: None,
    "\r": "field_count",
    "2024/03/05 01:02:03 2024/03/05 01:02:03 bus": "field_count",
    "2024-03-05 01:02:03 2024/03/05 01:02:03 " + "x" * 17: "time",
    "2024/03/05 01:02:03 2024/04/31 01:02:03 bus": "time",
    "2024/03/05 01:02:03 2024/03/05 01:02:03 " + "x" * 17: "mode_length",
}


def test_rejected_lines_report_first_failed_rule(spark, store):
    files = {
        "u/t.plt": [*HEADER, *DATA_LINES],
        "u/labels.txt": ["header", *LABEL_LINES],
    }
    expected = [
        ("u", file_name, line_number, reason, line.removesuffix("\r"))
        for file_name, start_line, cases in (
            ("t.plt", 7, DATA_LINES),
            ("labels.txt", 2, LABEL_LINES),
        )
        for line_number, (line, reason) in enumerate(cases.items(), start=start_line)
        if reason
    ]
    assert_rows_equal(
        loading.rejected_lines(spark, store(**make_delivery_tables(files, ["u"]))),
        expected,
    )


def test_altitudes_round_half_away_from_zero(spark, store):
    altitude_cases = {
        "250.5": 251,
        "-0.5": -1,
        "2.5": 3,
        "-777": -777,
        "0.4" + "9" * 60: 0,
        "999999999.5": 10**9,
    }
    lines = [
        f"91.5,-200,0,{raw_altitude},4.25,2024-3-10,2:30:0"
        for raw_altitude in altitude_cases
    ]
    points_df = loading.load_trackpoints(
        spark, store(**make_delivery_tables({"u/t.plt": [*HEADER, *lines]}))
    )
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    expected = [
        (n, 1, "u", "t.plt", n + 6, 91.5, -200.0, altitude, 4.25, dst_gap_time)
        for n, altitude in enumerate(altitude_cases.values(), 1)
    ]
    assert_rows_equal(points_df, expected)


def test_size_limit_is_inclusive_and_checked_before_parsing(spark, store):
    files = {
        "u/fits_plt": make_track_file(5, 9, 2),
        "u/over.plt": [*make_track_file(1, 2), "junk", "junk"],
        "u/x.PLT": ["junk"],
    }
    assert_rows_equal(
        loading.track_file_report(
            spark, store(**make_delivery_tables(files)), max_points=3
        ),
        [
            ("u", "fits_plt", "accepted", 3, at(5), at(2)),
            ("u", "over.plt", "oversize", 4, None, None),
            ("u", "x.PLT", "ignored", 0, None, None),
        ],
    )
