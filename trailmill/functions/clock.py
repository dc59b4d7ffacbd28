"""SQL expressions for TIMESTAMP_NTZ values that are independent of the session time zone.

`timestampdiff` and `date_trunc` first cast a TIMESTAMP_NTZ to a TIMESTAMP_LTZ, which shifts values that
fall in a daylight-saving gap. Use the expressions in this module instead.
"""

# A track is split wherever the gap between consecutive points exceeds this threshold.
MAX_GAP_SECONDS = 300


def seconds(timestamp: str) -> str:
    """Return a SQL expression for the whole seconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ."""
    return f"unix_timestamp({timestamp})"


def seconds_to_timestamp(epoch_seconds: str) -> str:
    """Return a SQL expression that converts epoch seconds to a TIMESTAMP_NTZ (the inverse of `seconds`)."""
    return f"timestampadd(SECOND, {epoch_seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def month_start(timestamp: str) -> str:
    """Return a SQL expression that truncates a TIMESTAMP_NTZ to the first day of its month."""
    return f"trunc(date({timestamp}), 'MONTH')"


def is_weekend(timestamp: str) -> str:
    """Return a SQL predicate that is true when a TIMESTAMP_NTZ falls on a Saturday or Sunday."""
    return f"(weekday(date({timestamp})) >= 5)"
