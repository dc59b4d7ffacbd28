"""Usage statistics by user, transportation mode and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.modes import collate_ci_ai
from trailmill.operators.tracks import owners
from trailmill.plans.frames import aggregate, union_all


def get_top_users(totals: DataFrame, metric: str, top_n: int) -> DataFrame:
    """Return the `top_n` users by `metric` with their `user_rank`, breaking ties by lowest user id."""
    top_users = totals.orderBy(F.desc(metric), "user_id").limit(top_n)
    return top_users.selectExpr(
        f"row_number() OVER (ORDER BY {metric} DESC, user_id) AS user_rank", "*"
    )


def count_table_rows(
    users: DataFrame, activities: DataFrame, points: DataFrame
) -> DataFrame:
    """Return one row with the number of users, activities and track points."""
    tables = {"n_users": users, "n_activities": activities, "n_trackpoints": points}
    counts = union_all(
        df.selectExpr(f"'{name}' AS name", "count(*) AS n")
        for name, df in tables.items()
    )
    return counts.selectExpr(
        *(f"max(n) FILTER (WHERE name = '{name}') AS {name}" for name in tables)
    )


def compute_points_per_user_stats(
    activities: DataFrame, points: DataFrame
) -> DataFrame:
    """Return the minimum, maximum and mean number of points per user, excluding users with no points."""
    per_activity = aggregate(points, ["activity_id"], "count(*) AS n")
    per_user = aggregate(
        per_activity.join(owners(activities), "activity_id"), ["user_id"], "sum(n) AS n"
    )
    return per_user.selectExpr(
        "min(n) AS min_points", "max(n) AS max_points", "avg(n) AS avg_points"
    )


def top_users_by_activities(activities: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the users with the most activities."""
    return get_top_users(
        aggregate(activities, ["user_id"], "count(*) AS n_activities"),
        "n_activities",
        top_n,
    )


def users_by_mode(activities: DataFrame, mode: str = "bus") -> DataFrame:
    """Return the users who have travelled by `mode`, ignoring case and accents."""
    return activities.where(collate_ci_ai() == mode).select("user_id").distinct()


def get_top_users_by_modes(activities: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the users with the most distinct modes, ignoring case and accents. Users with no mode count as 0."""
    user_modes = activities.select("user_id", "transportation_mode").distinct()
    per_user = user_modes.groupBy("user_id").agg(
        F.count_distinct(collate_ci_ai()).alias("n_modes")
    )
    return get_top_users(per_user, "n_modes", top_n)


def get_most_used_mode(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Return each labelled user's most frequent mode, ordered by user id.

    Spelling variants are counted separately. Ties go to the mode that sorts first.
    """
    labelled_users = users.where("has_labels").selectExpr("id AS user_id")
    mode_counts = aggregate(
        activities.where("transportation_mode IS NOT NULL"),
        ["user_id", "transportation_mode"],
        "count(*) AS n",
    )
    top_modes = aggregate(
        mode_counts,
        ["user_id"],
        "min_by(transportation_mode, struct(-n, transportation_mode)) AS most_used_transportation_mode",
    )
    return top_modes.join(labelled_users, "user_id", "left_semi").orderBy("user_id")


def filter_ending_on_later_day_of_month(activities: DataFrame) -> DataFrame:
    """Return the activities that end on a later day of the month than they start.

    Month and year are ignored, so a trip from 31 January to 1 February is excluded.
    """
    overnight = activities.where("day(start_date_time) < day(end_date_time)")
    return overnight.withColumnRenamed("id", "activity_id")


def filter_ending_on_other_date(activities: DataFrame) -> DataFrame:
    """Return the activities that start and end on different calendar dates, with the signed `days_apart`."""
    with_days_apart = activities.selectExpr(
        "*", "datediff(date(end_date_time), date(start_date_time)) AS days_apart"
    )
    return with_days_apart.where("days_apart != 0").withColumnRenamed(
        "id", "activity_id"
    )


def count_distinct_users(df: DataFrame) -> DataFrame:
    """Return one row with the number of distinct users in `df`."""
    return df.selectExpr("count(DISTINCT user_id) AS n_users")
