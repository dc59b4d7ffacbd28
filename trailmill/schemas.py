"""Explicit schemas for all tables. Schemas are never inferred from data.

Timestamps are wall-clock times without a time zone, coordinates are in degrees and altitudes are in feet.
"""

# Sentinel value that loggers write for a missing altitude. Other negative altitudes are valid.
UNKNOWN_ALTITUDE = -777

# Maximum string lengths allowed in the stored tables, in characters.
MAX_USER_ID_LENGTH = 6
MAX_MODE_LENGTH = 16

STORED_TABLES = ("users", "activities", "trackpoints")

SCHEMAS = {
    # Stored tables: a user has activities, and an activity has track points ordered by ID.
    "users": "id STRING, has_labels BOOLEAN",
    "activities": (
        "id BIGINT, user_id STRING, transportation_mode STRING, "
        "start_date_time TIMESTAMP_NTZ, end_date_time TIMESTAMP_NTZ"
    ),
    "trackpoints": (
        "id BIGINT, activity_id BIGINT, lat DOUBLE, lon DOUBLE, altitude INT, "
        "date_days DOUBLE, date_time TIMESTAMP_NTZ"
    ),
    # Transportation mode labels parsed from travel diaries.
    "mode_labels": (
        "user_id STRING, line_no BIGINT, start_date_time TIMESTAMP_NTZ, "
        "end_date_time TIMESTAMP_NTZ, transportation_mode STRING"
    ),
    # A raw dataset of text files, archived as one row per folder or line.
    "user_dirs": "user_dir STRING",
    "labeled_ids": "line STRING",
    "track_lines": "user_dir STRING, file_name STRING, line_no BIGINT, line STRING",
    "label_lines": "user_dir STRING, line_no BIGINT, line STRING",
    # GPS fixes streamed from live loggers.
    "fix_feed": (
        "device_id BIGINT, user_id STRING, lat DOUBLE, lon DOUBLE, altitude INT, "
        "date_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
}


def get_table_schema(table: str) -> str:
    """Return a table's schema as a DDL string."""
    if table not in SCHEMAS:
        raise ValueError(
            f"Unknown table {table!r}; the tables are {', '.join(SCHEMAS)}"
        )
    return SCHEMAS[table]


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema. Fields must be separated by a comma and a space."""
    return [field.split()[0] for field in schema.split(", ")]
