"""The rules for rows of the live feed, which arrive in `received_at` order."""

from pyspark.sql import DataFrame

from trailmill.functions.clock import seconds
from trailmill.functions.geo import COORDINATES_IN_RANGE

MAX_DELAY_SECONDS = 600

# An on-time fix is never further behind the newest one than the delay, so this watermark drops none.
WATERMARK = f"{MAX_DELAY_SECONDS + 1} seconds"

# Why a row cannot be used; null if it can.
INVALID_REASON = f"""CASE WHEN user_id IS NULL THEN 'missing_user'
                 WHEN date_time IS NULL THEN 'missing_time'
                 WHEN lat IS NULL OR lon IS NULL THEN 'missing_position'
                 WHEN NOT {COORDINATES_IN_RANGE} THEN 'out_of_range' END"""
IS_VALID = f"({INVALID_REASON}) IS NULL"

IS_FUTURE = "date_time > received_at"
IS_LATE = f"received_at > date_time + INTERVAL {MAX_DELAY_SECONDS} SECONDS"
IS_ON_TIME = f"{IS_VALID} AND NOT {IS_FUTURE} AND NOT {IS_LATE}"


def event_time(time: str) -> str:
    """A wall-clock time as an instant, which watermarks need, without consulting the session time zone."""
    return f"timestamp_seconds({seconds(time)})"


def collect_distinct_dates(days: DataFrame) -> list[str]:
    """The distinct dates in a one-column frame. The calendar bounds them."""
    return [
        date
        for (date,) in days.toDF("day").distinct().selectExpr("string(day)").collect()
    ]


def build_day_filter(dates: list[str]) -> str:
    """The condition that `day` is one of some dates. As literals, they can prune a scan."""
    literals = ", ".join(f"DATE '{date}'" for date in dates)
    return f"day IN ({literals})" if dates else "false"
