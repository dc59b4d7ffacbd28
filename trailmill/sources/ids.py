"""Per-table id high-water marks, from which all writers allocate new ids.

Each mark is stored as the name of an empty directory, `_ids/<table>/<id>`, and is advanced by a single rename
before any row with a higher id becomes visible. It never decreases, even when rows are deleted, so a failed
writer leaves at most a gap in the id sequence.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from trailmill.plans.frames import union_all
from trailmill.sources.filesystem import Folder
from trailmill.sources.tables import read_table, table_exists

NUMBERED_TABLES = ("activities", "trackpoints")

HighWaterMarks = Mapping[str, int]


def read_high_water_marks(spark: SparkSession, location: str) -> HighWaterMarks:
    """Return the recorded high-water mark of each numbered table (0 if none), without reading the tables."""
    marks = {
        name: Folder(spark, _high_water_mark_path(location, name)).names()
        for name in NUMBERED_TABLES
    }
    return {
        name: max(map(int, dir_names), default=0) for name, dir_names in marks.items()
    }


def highest_ids(spark: SparkSession, location: str) -> HighWaterMarks:
    """Return the greater of the recorded high-water mark and the maximum stored id for each numbered table.

    Stored ids can exceed the mark if a table was copied here or populated by other tools. The query filters on
    ids above the mark, so Parquet statistics usually let the scan skip all rows.
    """
    marks = read_high_water_marks(spark, location)
    max_id_dfs = [
        read_table(spark, location, name)
        .where(f"id > {mark}")
        .selectExpr(f"'{name}' name", f"nvl(max(id), {mark}) id")
        for name, mark in marks.items()
        if table_exists(spark, location, name)
    ]
    return {**marks, **dict(union_all(max_id_dfs).collect())} if max_id_dfs else marks


def update_high_water_marks(
    spark: SparkSession, location: str, new_marks: HighWaterMarks
) -> None:
    """Advance each given table's high-water mark if the new value is higher."""
    current_marks = read_high_water_marks(spark, location)
    for name, new_mark in new_marks.items():
        if new_mark > current_marks[name]:
            marker_dir = Folder(
                spark, f"{_high_water_mark_path(location, name)}/{current_marks[name]}"
            )
            marker_dir.create()
            marker_dir.publish_as(f"{_high_water_mark_path(location, name)}/{new_mark}")


def _high_water_mark_path(location: str, name: str) -> str:
    return f"{location}/_ids/{name}"
