"""Write a new version of the tables with selected users erased."""

from functools import partial

from pyspark.sql import DataFrame

from trailmill.ingest.versions import write_version
from trailmill.operators.erasure import (
    PERSONAL_TABLES,
    build_erasure_report,
    without_users,
)
from trailmill.plans.workspace import stage
from trailmill.sources.tables import read_table


def erase_users(user_ids: DataFrame, source_location: str, location: str) -> DataFrame:
    """Copy the tables from `source_location` to `location` without the given users, and return an erasure report.

    `user_ids` must have a single column. Erased ids are never reused, and the users' files are removed from the load
    log. Raises if `location` has rows, unless resuming an interrupted erasure of the same users from the same tables.
    """
    spark = user_ids.sparkSession
    users_to_erase = stage(user_ids.toDF("user_id").distinct())
    transform = partial(without_users, erased=users_to_erase)
    write_version(
        spark,
        source_location,
        location,
        "erasure",
        PERSONAL_TABLES,
        transform,
        erased_users=users_to_erase,
    )
    before, after = (
        {name: read_table(spark, path, name) for name in PERSONAL_TABLES}
        for path in (source_location, location)
    )
    return build_erasure_report(before, after)
