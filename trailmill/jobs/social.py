"""Proximity and contact network jobs. Two users are close when within 30 seconds and 50 metres of each other."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.operators import encounters, groups, network, proximity
from trailmill.sources.tables import read_table, read_tracks


def close_point_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Find all pairs of close points from different users."""
    return proximity.find_close_point_pairs(*read_tracks(spark, location))


def close_users(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct contacts for each user who has at least one."""
    return proximity.ProximitySearch.of_points(
        *read_tracks(spark, location)
    ).contact_counts()


def encounter_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Find encounters between user pairs, with start time, end time and distance apart."""
    return encounters.find_encounter_episodes(*read_tracks(spark, location))


def travel_companions(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of trips on which two users travelled together."""
    return encounters.find_travel_companions(*read_tracks(spark, location))


def moving_groups(
    spark: SparkSession, location: str, min_users: int = 3, min_minutes: int = 3
) -> DataFrame:
    """Find groups of at least `min_users` users who stay together for at least `min_minutes` minutes."""
    return groups.find_moving_groups(
        *read_tracks(spark, location), min_users=min_users, min_minutes=min_minutes
    )


def contact_components(spark: SparkSession, location: str) -> DataFrame:
    """Find the connected components of the contact network."""
    edges = proximity.ProximitySearch.of_points(*read_tracks(spark, location)).links()
    return network.find_contact_components(read_table(spark, location, "users"), edges)


def contact_rank(spark: SparkSession, location: str, iterations: int = 20) -> DataFrame:
    """Compute each user's PageRank in the contact network."""
    return network.compute_contact_pagerank(_contacts(spark, location), iterations)


def contact_communities(
    spark: SparkSession, location: str, iterations: int = 10
) -> DataFrame:
    """Detect communities in the contact network."""
    return network.detect_contact_communities(_contacts(spark, location), iterations)


def contact_chains(
    spark: SparkSession, location: str, source_user: str | None = None
) -> DataFrame:
    """Trace contact chains from `source_user`, which defaults to the user with the most contacts."""
    return network.trace_contact_chains(
        encounters.find_meetings(*read_tracks(spark, location)), source_user
    )


def _contacts(spark: SparkSession, location: str) -> DataFrame:
    return proximity.contacts(*read_tracks(spark, location))
