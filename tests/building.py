"""Helpers for building small test tables and directory trees."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trailmill.schemas import SCHEMAS

ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

EARTH_RADIUS = 6371008.8
DEGREES_PER_METER = math.degrees(1 / EARTH_RADIUS)
NOON = datetime(2024, 3, 4, 12)
HEADER = [f"header {number}" for number in range(1, 7)]


def at(seconds: float, start: datetime = NOON) -> datetime:
    return start + timedelta(seconds=seconds)


def haversine_meters(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def write_table(path: Path, name: str, rows: Iterable[tuple]) -> None:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(directory: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def read_rows(location: str, name: str) -> list[dict]:
    return pq.read_table(f"{location}/{name}.parquet").to_pylist()


def to_serial_date(timestamp: datetime) -> float:
    return (timestamp - datetime(1899, 12, 30)) / timedelta(days=1)


class TrackTablesBuilder:
    """Build the users, activities and trackpoints tables one track at a time."""

    def __init__(self, first_id: int = 1, id_step: int = 1):
        self.activities, self.trackpoints = [], []
        self._activity_ids = count(first_id, id_step)
        self._point_ids = count(first_id, id_step)

    def track(
        self,
        user: str,
        fixes: Iterable[tuple],
        mode: str | None = None,
        start: datetime = NOON,
    ) -> int:
        """Add an activity with GPS fixes `(seconds after start, lat, lon[, altitude])`, and return its id."""
        activity_id = next(self._activity_ids)
        timestamps = []
        for seconds, lat, lon, *altitude in fixes:
            timestamps.append(at(seconds, start))
            values = (
                float(lat),
                float(lon),
                *(altitude or [0]),
                to_serial_date(timestamps[-1]),
                timestamps[-1],
            )
            self.trackpoints.append((next(self._point_ids), activity_id, *values))
        self.activities.append(
            (
                activity_id,
                user,
                mode,
                (timestamps or [start])[0],
                (timestamps or [start])[-1],
            )
        )
        return activity_id

    def tables(self) -> dict[str, list[tuple]]:
        users = [
            (user, True)
            for user in sorted({activity[1] for activity in self.activities})
        ]
        return {
            "users": users,
            "activities": self.activities,
            "trackpoints": self.trackpoints,
        }


def format_data_line(
    timestamp: datetime, lat: float = 40.0, lon: float = 116.3, altitude: float = 0
) -> str:
    return f"{lat},{lon},0,{altitude},{to_serial_date(timestamp):.10f},{timestamp:%Y-%m-%d,%H:%M:%S}"


def format_label_line(start: datetime, end: datetime, mode: str) -> str:
    return f"{start:%Y/%m/%d %H:%M:%S}\t{end:%Y/%m/%d %H:%M:%S}\t{mode}"


def make_track_file(*seconds: int, altitude: float = 0) -> list[str]:
    return [
        *HEADER,
        *(format_data_line(at(second), altitude=altitude) for second in seconds),
    ]


def make_delivery_tables(
    files: Mapping[str, list[str]], listed: Iterable[str] = ()
) -> dict[str, list[tuple]]:
    """Build the archive tables for `files`, which maps `<user>/<name>` to lines; `<user>/` is an empty directory."""
    tables = {
        "labeled_ids": [(line,) for line in listed],
        "track_lines": [],
        "label_lines": [],
    }
    for path, lines in files.items():
        user, name = path.split("/", 1)
        table, key = (
            ("label_lines", (user,))
            if name == "labels.txt"
            else ("track_lines", (user, name))
        )
        tables[table] += [
            (*key, line_number, line) for line_number, line in enumerate(lines, start=1)
        ]
    return {**tables, "user_dirs": sorted({(path.split("/")[0],) for path in files})}


def write_delivery_tree(
    dataset: Path,
    files: Mapping[str, list[str]],
    listed: Iterable[str] = (),
    line_ending: str = "\n",
) -> str:
    """Write `files` as a directory tree under `dataset`. See `make_delivery_tables` for the input format."""
    (dataset / "Data").mkdir(parents=True, exist_ok=True)
    (dataset / "labeled_ids.txt").write_bytes(
        "".join(line + line_ending for line in listed).encode()
    )
    for path, lines in files.items():
        directory, name = f"Data/{path}".rsplit("/", 1)
        (dataset / directory).mkdir(parents=True, exist_ok=True)
        if name:
            (dataset / directory / name).write_bytes(
                "".join(line + line_ending for line in lines).encode()
            )
    return str(dataset)


def snapshot_mtimes(location: str) -> dict[Path, int]:
    """Return the modification time of every file under `location`, to verify that nothing was modified."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(location).rglob("*")
        if path.is_file()
    }
