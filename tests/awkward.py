"""Synthetic tables that cover as many edge cases as possible in a few rows."""

import random
from datetime import datetime

from tests.building import (
    HEADER,
    DEGREES_PER_METER,
    NOON,
    TrackTablesBuilder,
    at,
    format_data_line,
    make_delivery_tables,
    format_label_line,
    make_track_file,
)

# On this date, daylight saving time skips from 02:00 to 03:00 in the test session's time zone.
DST_START = datetime(2024, 3, 10, 1, 58)
YEAR_END = datetime(2023, 12, 31, 23, 58)
LEAP_DAY_EVE = datetime(2024, 2, 28, 23, 59)

# Trackpoints that reference a nonexistent activity.
ORPHAN_POINTS = [
    (n, 2**40 + 1, 30.0, 30.0, 9000 + n, 0.0, at(400 * n)) for n in range(3)
]


def tables() -> dict[str, list[tuple]]:
    all_tables = {
        **_build_stored_tables(),
        **make_delivery_tables(DELIVERY_FILES, LABELED_IDS),
        "mode_labels": _build_label_rows(),
        "fix_feed": build_feed_rows(),
    }
    for rows in all_tables.values():
        random.Random(0).shuffle(rows)
    return all_tables


def _build_stored_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    builder = TrackTablesBuilder(first_id=2**40, id_step=2**21)
    builder.track(
        "a",
        [
            (0, 1, 1, 10),
            (300, 1.001, 1, -777),
            (601, 1.002, 1, 15),
            (1, 1.003, 1, -778),
        ],
        "bus",
    )
    builder.track(
        "a", [(60 * n, 2 + n / 1e3, 2, n) for n in (0, 1, 3, 4, 63)], "Bus", DST_START
    )
    builder.track(
        "a", [(60 * n, 2 + n / 1e3, 2, -777) for n in range(5)], "walk", YEAR_END
    )
    builder.track(
        "a",
        [(0, 1, 1, -777), (20, 1.02, 1, -3), (20, 1.03, 1, -777), (40, 1.04, 1, -4)],
        "bus",
    )
    builder.track(
        "a",
        [(50 * n, 3, 3 + n / 1e3, 2**31 - 1 if n % 2 else -(2**31)) for n in range(4)],
        "bús",
        LEAP_DAY_EVE,
    )
    builder.track("b", [(0, 95, 0, 7), (10, 0, 200, 9)], "bus ")
    builder.track(
        "b",
        [(0, 5, 5), (9, 5.5, 5), (19, 5.0001, 5), (29, 400, 5, -777), (39, 5.0002, 5)],
        "CAR",
    )
    builder.track("b", [], "taxi")
    builder.track("b", [(0, -0.0, -0.005)], "")
    builder.track("c", [(0, 10, 20), (60, -10, -160)], "самолёт")
    for mode in ("walk", "WALK", "wálk", None, None, ""):
        builder.track(
            "d",
            [(0, -7, -7), (130, -7.001, -7.001), (130, -7.001, -7.001)],
            mode,
            at(6 * 3600),
        )
    builder.track(
        "e",
        [(50, 0, 179.9999), (130, 0.0001, -179.9997), (180, 0.0002, 180)],
        "car",
        YEAR_END,
    )
    builder.track(
        "f",
        [(80, 0, -179.9999), (110, 0.0001, -179.9998), (200, 0.0002, 179.9999)],
        "taxi",
        YEAR_END,
    )
    for user, lon in zip("efghef", range(-180, 180, 60)):
        builder.track(user, [(0, 89.9999, lon), (25, 90, lon)], None, at(-4 * 3600))

    # A dense cluster of tracks, and one long track that crosses it.
    for track_index in range(24):
        fixes = [
            (
                40 * n + rng.randrange(30),
                30 + rng.uniform(0, 130 * DEGREES_PER_METER),
                30 + rng.uniform(0, 130 * DEGREES_PER_METER),
            )
            for n in range(5)
        ]
        builder.track(
            f"u{track_index % 9}",
            fixes,
            rng.choice([None, "walk", "bike"]),
            at(rng.choice([0, 600])),
        )
    long_track = [
        (
            25 * n,
            30 + n % 7 * 20 * DEGREES_PER_METER,
            30 + n * 3 * DEGREES_PER_METER,
            rng.choice([-777, n, -n]),
        )
        for n in range(70)
    ]
    builder.track("g", long_track, "bike")
    builder.track("g", long_track, "bus", at(12 * 3600 - 900))

    stored = builder.tables()
    stored["users"] = [(user, user != "b") for user, _ in stored["users"]] + [
        ("idle", True)
    ]
    stored["activities"] += [
        (-5, "h", "run", datetime(2024, 1, 5), datetime(2024, 2, 5)),
        (7, "h", "run", datetime(2024, 2, 5), datetime(2024, 2, 6)),
        (8, "h", None, datetime(2024, 2, 1), datetime(2024, 1, 20)),
        (9, "h", None, datetime(2024, 1, 31), datetime(2024, 2, 1)),
    ]
    stored["trackpoints"] += ORPHAN_POINTS
    return stored


def _build_label_rows() -> list[tuple]:
    rng = random.Random(2)
    starts = [rng.randrange(1800) for _ in range(25)]
    return [
        ("a", 5, at(0), at(300), "bus"),
        ("a", 3, at(300), at(300), "Walk"),
        ("a", 2, at(700), at(0), "reversed"),
        ("a", 9, at(0), at(300), "rival"),
        ("a", 7, at(180, DST_START), at(200, DST_START), "wálk"),
        ("d", 1, datetime(1901, 1, 1), datetime(2200, 1, 1), "forever"),
        *(
            (
                "g",
                n,
                at(start),
                at(start + rng.randrange(-20, 200)),
                rng.choice(["bike", "BIKE", "run"]),
            )
            for n, start in enumerate(starts)
        ),
    ]


def build_feed_rows() -> list[tuple]:
    rng = random.Random(3)
    rows = [
        (1, "a", 1.0, 1.0, None, at(0), at(0)),
        (1, "a", 1.0, 1.0, -777, at(0), at(9 * 86400)),
        (1, "a", 1.0, 1.0, 5, at(0), at(600)),
        (1, "a", 1.002, 1.0, 5, at(300), at(900)),
        (1, "a", 1.004, 1.0, 5, at(601), at(602)),
        (1, "a", 1.003, 1.01, 5, at(450), at(1050.001)),
        (1, "a", 0.9, 1.0, 5, at(300), at(8 * 86400)),
        (1, "b", 9.0, 9.0, 5, at(700), at(699.999)),
        (2, None, 1.0, 1.0, 5, at(0), at(1)),
        (2, "b", None, 1.0, 5, at(0), at(1)),
        (2, "b", 1.0, 181.0, 5, at(0), at(1)),
        (2, "b", float("nan"), 1.0, 5, at(0), at(1)),
        (2, "b", 1.0, 1.0, 5, None, at(3600)),
    ]
    for start in (YEAR_END, NOON, DST_START):
        for _ in range(50):
            offset_seconds = rng.randrange(0, 1500, 10)
            device = rng.randrange(3, 7)
            delay = rng.choice([0, 0.5, 3, 590, 600, 601, 90_000, -1])
            position = (
                rng.randrange(-2, 2) * 20 * DEGREES_PER_METER,
                rng.choice([179.9999, -179.9999]),
            )
            user = {3: "u0x", 4: "u1", 5: "u2x", 6: "u0"}[device]
            rows.append(
                (
                    device,
                    user,
                    *position,
                    0,
                    at(offset_seconds, start),
                    at(offset_seconds + delay, start),
                )
            )
    return rows + rows[-10:]


# The malformed lines below are corrupted on purpose.
DELIVERY_FILES = {
    "a/Trajectory/one.plt": make_track_file(0, 601, 1, altitude=250.5),
    "a/Trajectory/_a copy+100%.plt": make_track_file(0, 1, altitude=-0.5),
    "a/fjäll/deep/er/still/.hidden_plt": [
        f"{line}\r" for line in make_track_file(900, 800, altitude=-777)
    ],
    "a/upper.PLT": make_track_file(0, 1),
    "a/sub/labels.txt": ["not a diary"],
    "a/header.plt": HEADER,
    "a/half.plt": HEADER[:3],
    "a/gap.plt": [
        *HEADER,
        format_data_line(at(180, DST_START)),
        "-1,2,,3,4,2024-3-10,3:4:5",
    ],
    "a/labels.txt": [
        format_label_line(at(900), at(800), "header"),
        format_label_line(at(0), at(1), "seventeen_letters"),
        f"  {format_label_line(at(0), at(1), 'cable car')}\r",
        format_label_line(at(0), at(1), "rival"),
        format_label_line(at(900), at(800), "sixteen_lettérs!"),
        "2024/3/10 2:1:0 2024/03/10 03:04:05 walk",
        "2024/02/30 00:00:00 2024/03/01 00:00:00 bus",
        "2024/03/01 00:00:00 2024/03/01",
        "",
    ],
    "b/full.plt": make_track_file(*range(2500)),
    "b/over.plt": [*make_track_file(*range(2500)), "junk"],
    "b/bad.plt": [
        *make_track_file(0),
        "",
        "1,2,0,NaN,4,2024-03-04,12:00:00",
        "1,2,0,3,4,2024-03-04,24:00:00",
        "x" * 50_000,
    ],
    "b/labels.txt": [
        "header",
        format_label_line(at(0), at(2499), "unlisted"),
        "broken",
    ],
    "d/resent.plt": make_track_file(6 * 3600, 6 * 3600 + 130, altitude=3),
    "d/labels.txt": [
        "header",
        format_label_line(at(6 * 3600), at(6 * 3600 + 130), "walk"),
    ],
    "new/first.plt": make_track_file(5),
    "_empty/": [],
}
LABELED_IDS = ["a\r", "a", "b ", "", "d", "new", "nobody"]
