"""Geospatial jobs for maps, places and routes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailmill.operators import (
    areas,
    clusters,
    corridors,
    maps,
    nearest,
    places,
    roads,
    routes,
)
from trailmill.operators.zones import find_zone_visits as match_zones
from trailmill.plans.frames import run_concurrently
from trailmill.plans.workspace import make_output_path
from trailmill.sources.tables import read_table, read_tracks, write_result


def density_grid(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write a heat map of point and visitor counts, partitioned by zoom level."""
    grid = maps.build_density_grid(*read_tracks(spark, location))
    return write_result(
        grid,
        output or make_output_path(spark, "maps"),
        "density_grid",
        partition_by="cells_per_degree",
    )


def origin_destination_flows(spark: SparkSession, location: str) -> DataFrame:
    """Compute the trip count, user count and median travel time per origin-destination cell pair."""
    return maps.compute_origin_destination_flows(*read_tracks(spark, location))


def cell_speed_profile(spark: SparkSession, location: str) -> DataFrame:
    """Compute the median speed of buses, cars and taxis per grid cell and hour of the day."""
    return maps.compute_cell_speed_profile(*read_tracks(spark, location))


def approx_busiest_cells(
    spark: SparkSession, location: str, min_share: float = 0.001
) -> DataFrame:
    """Find grid cells that contain at least `min_share` of all points."""
    cells = maps.find_busiest_cells(
        read_table(spark, location, "trackpoints"), min_share
    )
    return cells.withColumnRenamed("n_points", "approx_points")


def approx_cell_visitors(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write visitor sketches per cell and month, and use them to estimate monthly and overall visitor counts."""
    sketches = maps.build_visitor_sketches(*read_tracks(spark, location))
    return maps.estimate_visitors(
        write_result(
            sketches, output or make_output_path(spark, "maps"), "visitor_sketches"
        )
    )


def home_and_work_cells(spark: SparkSession, location: str) -> DataFrame:
    """Infer each user's home and work cells from their trip destinations."""
    return places.infer_home_and_work_cells(*read_tracks(spark, location))


def interesting_places(
    spark: SparkSession, location: str, iterations: int = 10
) -> DataFrame:
    """Score grid cells by the travel experience of their visitors."""
    return places.score_interesting_places(*read_tracks(spark, location), iterations)


def place_clusters(
    spark: SparkSession, location: str, meters: float = 50.0, min_arrivals: int = 5
) -> DataFrame:
    """Find frequently visited places by density-based clustering of trip destinations."""
    return clusters.cluster_arrivals(
        *read_tracks(spark, location), meters, min_arrivals
    )


def similar_routes(
    spark: SparkSession, location: str, meters: float = 200.0
) -> DataFrame:
    """Find pairs of trips that follow the same route."""
    return routes.find_similar_routes(*read_tracks(spark, location), meters)


def frequent_corridors(
    spark: SparkSession, location: str, min_users: int = 3
) -> DataFrame:
    """Find the longest grid cell sequences shared by at least `min_users` users, regardless of trip endpoints."""
    return corridors.find_frequent_corridors(*read_tracks(spark, location), min_users)


def zone_visits(spark: SparkSession, location: str, zones: str) -> DataFrame:
    """Find each user's zone visits, with start and end times.

    `zones` is the path to a Parquet table of polygons with identifier columns and `corners`, an array of `lat, lon`.
    """
    return match_zones(*read_tracks(spark, location), spark.read.parquet(zones))


def approx_similar_users(
    spark: SparkSession, location: str, min_jaccard: float = 0.5
) -> DataFrame:
    """Find similar user pairs by Jaccard similarity of their visited cells. A few pairs may be missed."""
    return areas.find_similar_users(*read_tracks(spark, location), min_jaccard)


def nearest_trips(
    spark: SparkSession, location: str, positions: str | None = None, k: int = 5
) -> DataFrame:
    """Find the `k` nearest trips to each position, with the time of closest approach.

    `positions` is the path to a Parquet table with a key, `lat` and `lon`. Defaults to each logger's latest position.
    """
    if positions:
        query_points = spark.read.parquet(positions)
    else:
        query_points = nearest.get_latest_positions(
            read_table(spark, location, "fix_feed")
        )
    return nearest.find_nearest_trips(*read_tracks(spark, location), query_points, k)


def infer_road_network(
    spark: SparkSession, location: str, output: str | None = None, min_passes: int = 3
) -> DataFrame:
    """Write the streets, junctions and links inferred from the tracks, and return the streets with their traffic."""
    output = output or make_output_path(spark, "roads")
    network = roads.infer_road_network(*read_tracks(spark, location), min_passes)
    write_tasks = (
        partial(write_result, df, output, name)
        for name, df in network._asdict().items()
    )
    return roads.RoadNetwork(*run_concurrently(spark, write_tasks)).streets
