"""Geospatial SQL expressions using a spherical Earth model."""

import math

# Mean Earth radius and the length of the international foot.
EARTH_RADIUS_KM = 6371.0088
EARTH_RADIUS_METERS = 6371008.8
METERS_PER_FOOT = 0.3048

COORDINATES_IN_RANGE = "(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)"

AXES = ("x", "y", "z")


def _central_angle(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + "
        f"cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    # Rounding can push the haversine above 1 for antipodes. nanvl() handles this and, unlike least(), preserves nulls.
    return f"(2 * nanvl(asin(sqrt({haversine})), pi() / 2))"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the great-circle distance in kilometres, or null if any coordinate is null."""
    return f"({EARTH_RADIUS_KM}D * {_central_angle(lat_a, lon_a, lat_b, lon_b)})"


def distance_meters(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    return f"({EARTH_RADIUS_METERS}D * {_central_angle(lat_a, lon_a, lat_b, lon_b)})"


def chord_meters(arc_meters: float) -> float:
    """Convert a great-circle distance to its chord length in metres."""
    return (
        2
        * EARTH_RADIUS_METERS
        * math.sin(min(arc_meters / (2 * EARTH_RADIUS_METERS), math.pi / 2))
    )


def grid_cell_index(degrees: str, cells_per_degree: int = 100) -> str:
    """Return the map grid row index for a latitude, or the column index for a longitude."""
    return f"int(floor({degrees} * {cells_per_degree}))"


def to_ecef(lat: str = "lat", lon: str = "lon") -> dict[str, str]:
    """Convert latitude and longitude to Earth-centred, Earth-fixed (ECEF) x, y and z in metres.

    A chord is never longer than its arc, so positions within d metres of each other differ by at most d
    on every axis. Grids over these axes need no special handling for the poles or the antimeridian.
    """
    return {
        "x": f"({EARTH_RADIUS_METERS}D * cos(radians({lat})) * cos(radians({lon})))",
        "y": f"({EARTH_RADIUS_METERS}D * cos(radians({lat})) * sin(radians({lon})))",
        "z": f"({EARTH_RADIUS_METERS}D * sin(radians({lat})))",
    }


XYZ_COLUMNS = tuple(f"{expr} AS {axis}" for axis, expr in to_ecef().items())


def ecef_to_latitude(x: str, y: str, z: str) -> str:
    """Return the latitude of an ECEF vector of any magnitude."""
    return f"degrees(atan2({z}, hypot({x}, {y})))"


def ecef_to_longitude(x: str, y: str) -> str:
    """Return the longitude of an ECEF vector of any magnitude."""
    return f"degrees(atan2({y}, {x}))"
