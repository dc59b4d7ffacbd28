"""Mask tracks for sharing: pseudonymise ids and remove points near where a user's trips start or end.

Each user's sensitive locations are grouped into small spatial buckets (the `pocket` column), and each grid cell
lists the buckets in range. This bounds the number of distance checks per point, even at a location with millions
of arrivals. Only points near the boundary of a bucket's masking radius are compared with its individual locations.
"""

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame

from trailmill.functions.geo import (
    AXES,
    COORDINATES_IN_RANGE,
    XYZ_COLUMNS,
    distance_meters,
)
from trailmill.functions.grid import TOLERANCE, Axis, Grid, bounding_box
from trailmill.operators.tracks import owners, get_track_endpoints
from trailmill.plans.copies import fingerprint_expr
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups
from trailmill.plans.skew import lookup_join, salted_join
from trailmill.plans.workspace import stage

# Bucket and grid cell widths, as multiples of the masking radius.
_POCKET, _CELL = 0.25, 4
_PSEUDONYM_LENGTH = 32


class MaskedTracks(NamedTuple):
    """Shareable `points` and their `aliases`, which map back to the original ids and must be stored separately."""

    points: DataFrame
    aliases: DataFrame

    def report(self) -> DataFrame:
        """Return the aliases, published and withheld counts and published time range of each published activity."""
        published_aggs = (
            "count(*) AS n_published",
            "min(date_time) AS earliest",
            "max(date_time) AS latest",
        )
        alias_keys = ["user_alias", "trip_alias"]
        trips = aggregate(self.points, alias_keys, *published_aggs).join(
            self.aliases, alias_keys
        )
        count_exprs = ("n_published", "n_points - n_published AS n_withheld")
        return trips.selectExpr(
            "activity_id", *alias_keys, *count_exprs, "earliest", "latest"
        )


def mask_tracks(
    activities: DataFrame,
    points: DataFrame,
    meters: float = 200.0,
    secret: str | None = None,
) -> MaskedTracks:
    """Remove every point within `meters` of the first or last in-range point of any activity of the same user.

    The remaining points keep their coordinates and timestamp, and get aliases and a sequence number (`position`)
    among the trip's published points. Aliases are keyed hashes, deterministic for a given `secret`. The default
    secret is a fingerprint of the removed endpoints, which recipients do not have. Pass an explicit secret if
    aliases must stay stable when the tracks change.
    """
    if meters < 0:
        raise ValueError("The radius must not be negative")
    endpoints = stage(
        get_track_endpoints(points).join(owners(activities), "activity_id")
    )
    locations = endpoints.selectExpr(
        "user_id", "stack(2, first_lat, first_lon, last_lat, last_lon) AS (lat, lon)"
    ).distinct()
    if secret is None:
        secret = str(
            endpoints.selectExpr(fingerprint_expr(*endpoints.columns)).first()[0]
        )
    alias_exprs = (
        _pseudonym_expr(secret, "user", "user_id"),
        _pseudonym_expr(secret, "trip", "activity_id"),
    )
    aliases = stage(
        endpoints.selectExpr("user_id", "activity_id", *alias_exprs, "n_points")
    )

    valid_points = points.where(COORDINATES_IN_RANGE).select(
        "activity_id", "id", "lat", "lon", "date_time"
    )
    published = _exclude_points_near(
        lookup_join(valid_points, aliases.drop("n_points"), ["activity_id"]).drop(
            "activity_id"
        ),
        locations,
        meters,
    )
    # Grouping by alias also prevents the output files from leaking the order of the original ids.
    numbered = (
        OrderedGroups.per_group(published, ["trip_alias"], ["id"])
        .with_running_sum(position="1")
        .rows
    )
    return MaskedTracks(
        numbered.select(
            "user_alias", "trip_alias", "position", "lat", "lon", "date_time"
        ),
        aliases,
    )


def _exclude_points_near(
    points: DataFrame, locations: DataFrame, meters: float
) -> DataFrame:
    """Return the points that are more than `meters` from every location with the same `user_id`."""
    radius = max(meters, 1)
    bucket_expr = f"xxhash64({', '.join(f'floor({axis} / {_POCKET * radius}D)' for axis in AXES)}) AS pocket"
    locations = locations.selectExpr(
        "user_id", "lat AS own_lat", "lon AS own_lon", *XYZ_COLUMNS
    ).selectExpr("*", bucket_expr)
    locations = stage(locations)
    sample_agg = "min(struct(own_lat, own_lon)) AS sample"
    buckets = aggregate(
        locations,
        ["user_id", "pocket"],
        sample_agg,
        "count(*) AS n_places",
        *bounding_box(AXES),
    )
    grid = Grid(
        [Axis(axis, _CELL * radius, meters + _POCKET * radius / 2) for axis in AXES]
    )
    centre_exprs = (f"({axis}_low + {axis}_high) / 2 AS {axis}" for axis in AXES)
    bucket_cells = grid.within_reach(
        buckets.selectExpr(
            "user_id", "struct(* EXCEPT (user_id)) AS pocket", *centre_exprs
        )
    )
    cells = stage(
        aggregate(bucket_cells, ["user_id", "cell"], "collect_list(pocket) AS pockets")
    )
    n_entries = cells.selectExpr("nvl(sum(size(pockets)), 0)").first()[0]

    def within_radius_expr(prefix: str) -> str:
        return f"{distance_meters('lat', 'lon', f'{prefix}own_lat', f'{prefix}own_lon')} <= {meters}D"

    squared_bbox_distance = " + ".join(
        f"pow(greatest(p.{axis}_low - {axis}, {axis} - p.{axis}_high, 0), 2)"
        for axis in AXES
    )
    candidate_buckets = f"filter(pockets, p -> p.n_places > 1 AND sqrt({squared_bbox_distance}) <= {meters + TOLERANCE}D).pocket"
    prefiltered = stage(
        lookup_join(
            grid.home(points.selectExpr("*", *XYZ_COLUMNS)),
            cells,
            ["user_id", "cell"],
            "left",
            size=n_entries,
        )
        .where(
            f"pockets IS NULL OR NOT exists(pockets, p -> {within_radius_expr('p.sample.')})"
        )
        .selectExpr(*points.columns, f"nvl({candidate_buckets}, array()) AS doubts")
    )
    boundary_points = prefiltered.where("size(doubts) > 0")
    candidates = boundary_points.selectExpr(
        "user_id", "id", "lat", "lon", "explode(doubts) AS pocket"
    )
    excluded = salted_join(
        candidates,
        locations.drop(*AXES),
        ["user_id", "pocket"],
        within_radius_expr(""),
        "left_semi",
    )
    outside_radius = stage(boundary_points.join(excluded, "id", "left_anti"))
    return (
        prefiltered.where("size(doubts) = 0").unionByName(outside_radius).drop("doubts")
    )


def _pseudonym_expr(secret: str, kind: str, value: str) -> str:
    """Build SQL for the truncated HMAC-SHA-256 (RFC 2104) of `<kind>:<value>`, keyed with the secret's SHA-256."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        f"X'{bytes(byte ^ pad for byte in key).hex()}'" for pad in (0x36, 0x5C)
    )
    message = f"binary(concat('{kind}:', {value}))"
    digest = f"sha2(concat({outer_key}, unhex(sha2(concat({inner_key}, {message}), 256))), 256)"
    return f"left({digest}, {_PSEUDONYM_LENGTH}) AS {kind}_alias"
