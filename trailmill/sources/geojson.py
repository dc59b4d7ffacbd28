"""Read and write activities as newline-delimited GeoJSON (RFC 7946), one feature per line."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.functions.geo import COORDINATES_IN_RANGE, distance_km
from trailmill.operators.tracks import owners
from trailmill.plans.frames import aggregate
from trailmill.plans.skew import find_hot_groups, get_max_group_rows

# The nesting of `coordinates` depends on the geometry type, so it is read as a string and parsed afterwards.
FEATURE_SCHEMA = """
    type STRING,
    geometry STRUCT<type: STRING, coordinates: STRING>,
    properties STRUCT<activity_id: BIGINT, user_id: STRING, transportation_mode: STRING>
"""


def write_features(activities: DataFrame, points: DataFrame, path: str) -> None:
    """Write each activity's in-range points, ordered by id, as a LineString, or as a Point if there is only one.

    Each feature is a single line, so a single task writes it. Tracks too large to collect into one row are
    written to separate files, one row per point, using a space as the line separator since JSON ignores it.
    """
    valid_points = points.where(COORDINATES_IN_RANGE).join(
        owners(activities, "transportation_mode"), "activity_id"
    )
    window = "OVER (PARTITION BY activity_id ORDER BY id)"
    flagged = valid_points.selectExpr(
        "*",
        f"lag(id) {window} IS NULL AS opens",
        f"lead(id) {window} IS NULL AS closes",
    )
    prefix_expr = """concat(
        '{"type":"Feature","properties":',
        to_json(struct(activity_id, user_id, transportation_mode), map('ignoreNullFields', 'false')),
        ',"geometry":{"type":', IF(closes, '"Point","coordinates":', '"LineString","coordinates":['))"""
    suffix_expr = "CASE WHEN NOT closes THEN ',' WHEN opens THEN '}}' ELSE ']}}' END"
    fragment_expr = f"concat(IF(opens, {prefix_expr}, ''), '[', lon, ',', lat, ']', {suffix_expr}) AS piece"
    fragments = flagged.selectExpr("activity_id", "id", "opens", fragment_expr)

    hot_groups = find_hot_groups(
        points, ["activity_id"], get_max_group_rows(points.sparkSession)
    )
    line_expr = "array_join(sort_array(collect_list((id, piece))).piece, '') AS line"
    aggregate(
        hot_groups.outside(fragments) if hot_groups else fragments,
        ["activity_id"],
        line_expr,
    ).select("line").write.text(path)
    if hot_groups:
        ordered = (
            hot_groups.inside(fragments)
            .repartition("activity_id")
            .sortWithinPartitions("activity_id", "id")
        )
        numbered = ordered.selectExpr(
            "*", f"monotonically_increasing_id() % {2**33} AS row_in_file"
        )
        text_df = numbered.selectExpr(
            r"concat(IF(opens AND row_in_file > 0, '\n', ''), piece)"
        )
        text_df.write.mode("append").option("maxRecordsPerFile", 0).text(
            path, lineSep=" "
        )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read each feature's properties, along with the columns `geometry_type` and `path` (an array of [lon, lat])."""
    features = spark.read.schema(FEATURE_SCHEMA).json(path, mode="FAILFAST")
    coords_expr = "IF(geometry.type = 'Point', concat('[', geometry.coordinates, ']'), geometry.coordinates)"
    return features.selectExpr(
        "properties.*",
        "geometry.type AS geometry_type",
        f"from_json({coords_expr}, 'ARRAY<ARRAY<DOUBLE>>') AS path",
    )


def describe_features(features: DataFrame) -> DataFrame:
    """Replace each feature's `path` with its point count, first position and length in kilometers."""
    distances_expr = f"zip_with(path, slice(path, 2, size(path)), (a, b) -> {distance_km('a[1]', 'a[0]', 'b[1]', 'b[0]')})"
    return features.selectExpr(
        "* EXCEPT (path)",
        "bigint(size(path)) AS n_points",
        "path[0][0] AS first_lon",
        "path[0][1] AS first_lat",
        f"aggregate({distances_expr}, 0D, (total, km) -> total + coalesce(km, 0)) AS km",
    )
