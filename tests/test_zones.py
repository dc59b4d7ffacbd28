import math
import random
from fractions import Fraction
from itertools import groupby

import pytest

from tests.building import TrackTablesBuilder
from tests.comparison import assert_rows_equal
from trailmill.jobs import geography
from trailmill.plans import skew

ZONES_SCHEMA = "name STRING, corners ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>"

POLYGONS = {
    "comb": [
        (0, 0),
        (0, 5),
        (4, 5),
        (4, 4),
        (1, 4),
        (1, 3),
        (4, 2.5),
        (1, 2),
        (1, 1),
        (4, 1),
        (4, 0),
    ],
    "closed ring": [(2, 2), (2, 3), (3, 3), (2, 2)],
    "car park": [(1, 1), (1, 1 + 2**-16), (1 + 2**-16, 1)],
    "date line": [(0, 178), (2, 183), (4, 178), (2, 180)],
    "polar cap": [(3, -180), (3, 180), (95, 180), (95, -180)],
    "flat": [(2, -1), (2, 1)],
    "nothing": [],
}


def polygon_contains(vertices: list[tuple], lat: float, lon: float) -> bool:
    """Return whether a point is on the polygon's boundary or inside it, using the winding number test."""
    vectors = [
        (Fraction(y) - Fraction(lat), Fraction(x) - Fraction(lon)) for y, x in vertices
    ]
    cross_dot_pairs = [
        (y * u - x * v, y * v + x * u)
        for (y, x), (v, u) in zip(vectors, vectors[1:] + vectors[:1])
    ]
    return (
        any(cross == 0 and dot <= 0 for cross, dot in cross_dot_pairs)
        or abs(sum(math.atan2(*pair) for pair in cross_dot_pairs)) > 3
    )


def run_zone_visits(spark, location: str, polygons: dict, base_dir):
    rows = [
        (name, [(float(lat), float(lon)) for lat, lon in vertices])
        for name, vertices in polygons.items()
    ]
    spark.createDataFrame(rows, ZONES_SCHEMA).coalesce(2).write.parquet(
        str(base_dir / "zones")
    )
    return geography.zone_visits(spark, location, str(base_dir / "zones"))


def test_zone_visits_match_brute_force(
    spark, store, tmp_path, either_plan, request, monkeypatch
):
    if "tiny_limits" in request.fixturenames:
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 20)
    rng = random.Random(0)
    builder = TrackTablesBuilder()
    for user, min_lon in zip("abcabc", [-1, -1, 0, 177, 177, 176]):
        positions = [
            (rng.randrange(-1, 10) / 2, min_lon + rng.randrange(14) / 2)
            for _ in range(50)
        ]
        positions = [
            position for position in positions for _ in range(rng.randint(1, 2))
        ] + [(1, 1), (91, 1), (1, 1), (3, -180)]
        builder.track(
            user,
            [
                (rng.randrange(9999), lat, lon - 360 * (lon > 180))
                for lat, lon in positions
            ],
        )
    expected = []
    for name, vertices in POLYGONS.items():
        for activity_id, user, *_ in builder.activities:
            track = [
                point
                for point in builder.trackpoints
                if point[1] == activity_id and point[2] <= 90
            ]
            runs = groupby(
                track,
                lambda p: any(
                    polygon_contains(vertices, p[2], p[3] + lon_offset)
                    for lon_offset in (-360, 0, 360)
                ),
            )
            for run in (list(run) for is_inside, run in runs if is_inside):
                expected.append(
                    (
                        name,
                        run[0][0],
                        activity_id,
                        user,
                        run[0][-1],
                        run[-1][-1],
                        len(run),
                    )
                )
    assert {row[0] for row in expected} == POLYGONS.keys() - {"nothing"}
    assert_rows_equal(
        run_zone_visits(spark, store(**builder.tables()), POLYGONS, tmp_path), expected
    )


def test_zone_visits_scale_to_polygons_with_many_vertices(spark, store, tmp_path):
    # Testing every point against every edge would take billions of operations.
    def point_on_circle(radius: float, fraction: float) -> tuple[float, float]:
        return radius * math.sin(math.tau * fraction), radius * math.cos(
            math.tau * fraction
        )

    builder = TrackTablesBuilder()
    builder.track(
        "u",
        [
            (n, *point_on_circle(9.999 if n % 4 else 10.001, n / 20_000))
            for n in range(20_000)
        ],
    )
    circle = {"circle": [point_on_circle(10, n / 100_000) for n in range(100_000)]}
    assert_rows_equal(
        run_zone_visits(spark, store(**builder.tables()), circle, tmp_path)
        .groupBy("n_points")
        .count(),
        [(3, 5000)],
    )


def test_empty_zones_table_returns_no_visits_and_invalid_vertex_raises(
    spark, awkward_tables, tmp_path
):
    assert run_zone_visits(spark, awkward_tables, {}, tmp_path / "none").isEmpty()
    with pytest.raises(Exception, match="unusable corner"):
        run_zone_visits(
            spark, awkward_tables, {"broken": [(0, 0), (math.nan, 1), (1, 1)]}, tmp_path
        )
