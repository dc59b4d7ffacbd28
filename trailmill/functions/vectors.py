"""NumPy counterparts of the Earth-centred coordinates in `geo`, for work inside tasks."""

import math

import numpy as np
import pyarrow as pa

from trailmill.functions.geo import EARTH_RADIUS_METERS


def positions(lat: pa.Array, lon: pa.Array) -> np.ndarray:
    """One row of x, y and z in metres for each position."""
    lat = np.radians(lat.to_numpy())
    lon = np.radians(lon.to_numpy())
    from_axis = EARTH_RADIUS_METERS * np.cos(lat)
    return np.column_stack(
        [
            from_axis * np.cos(lon),
            from_axis * np.sin(lon),
            EARTH_RADIUS_METERS * np.sin(lat),
        ]
    )


def lengths(vectors: np.ndarray) -> np.ndarray:
    """The length of each row."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def chord_meters(arc_meters: float) -> float:
    """The straight distance between two positions that are `arc_meters` apart along the surface."""
    return 2 * EARTH_RADIUS_METERS * math.sin(arc_meters / (2 * EARTH_RADIUS_METERS))
