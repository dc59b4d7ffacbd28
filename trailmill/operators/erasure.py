"""Erase users' data from every table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from trailmill.operators.tracks import owners
from trailmill.plans.frames import aggregate, union_all
from trailmill.plans.workspace import stage

PERSONAL_TABLES = ("users", "activities", "trackpoints", "mode_labels", "fix_feed")

Tables = Mapping[str, DataFrame]


def without_users(tables: Tables, erased: DataFrame) -> dict[str, DataFrame]:
    """Remove users from `PERSONAL_TABLES` and any logs. `erased` is a staged DataFrame of exact `user_id` values."""
    # Staging gives Spark size statistics for both id lists, so it avoids shuffling large tables when the lists are small.
    erased_activity_ids = stage(
        owners(tables["activities"])
        .join(erased, "user_id", "left_semi")
        .select("activity_id")
    )
    keys_by_table = {"users": erased.toDF("id"), "trackpoints": erased_activity_ids}
    return {
        name: tables[name].join(
            keys_by_table.get(name, erased),
            keys_by_table.get(name, erased).columns,
            "left_anti",
        )
        for name in tables
    }


def build_erasure_report(before: Tables, after: Tables) -> DataFrame:
    """Count removed and remaining rows per table and user, including rows with a null user."""
    counts = _count_rows_per_user(before, "n_before").unionByName(
        _count_rows_per_user(after, "n_after"), allowMissingColumns=True
    )
    aggregates = ["sum(n_before - n_after) AS n_removed", "sum(n_after) AS n_kept"]
    return aggregate(counts.fillna(0), ["table_name", "user_id"], *aggregates)


def _count_rows_per_user(tables: Tables, count_column: str) -> DataFrame:
    """Return partial row counts. Points are pre-aggregated per activity before the join that adds `user_id`."""
    point_counts = aggregate(tables["trackpoints"], ["activity_id"], "count(*) AS n")
    counts_by_table = {
        name: df.selectExpr("*", "1L AS n") for name, df in tables.items()
    }
    counts_by_table["users"] = counts_by_table["users"].withColumnRenamed(
        "id", "user_id"
    )
    counts_by_table["trackpoints"] = point_counts.join(
        owners(tables["activities"]), "activity_id", "left"
    )
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "user_id", f"n AS {count_column}")
        for name, df in counts_by_table.items()
    )
