"""DuckDB SQL reference queries for `audit`."""

_VIOLATION_QUERIES = {
    ("duplicate_key", "error"): """
        (SELECT 1 AS t, id FROM users UNION ALL SELECT 2, id::TEXT FROM activities
         UNION ALL SELECT 3, id::TEXT FROM trackpoints)
        QUALIFY row_number() OVER (PARTITION BY t, id) > 1
    """,
    ("null_value", "error"): """
        (SELECT id || has_labels AS text FROM users
         UNION ALL SELECT id || user_id || start_date_time || end_date_time FROM activities
         UNION ALL SELECT '' || id || activity_id || lat || lon || altitude || date_days || date_time
                   FROM trackpoints)
        WHERE text IS NULL
    """,
    (
        "activity_without_user",
        "error",
    ): "activities ANTI JOIN users ON users.id = user_id",
    (
        "point_without_activity",
        "error",
    ): "trackpoints ANTI JOIN activities ON activities.id = activity_id",
    ("long_user_id", "error"): "users WHERE length(id) > 6",
    ("long_mode", "error"): "activities WHERE length(transportation_mode) > 16",
    ("bad_coordinates", "warning"): "trackpoints WHERE abs(lat) > 90 OR abs(lon) > 180",
    ("date_days_mismatch", "warning"): """
        trackpoints WHERE abs(date_days * 86400 - date_diff('second', TIMESTAMP '1899-12-30', date_time)) > 1
    """,
    (
        "activity_without_points",
        "warning",
    ): "activities ANTI JOIN trackpoints ON activities.id = activity_id",
    ("end_before_start", "warning"): "activities WHERE end_date_time < start_date_time",
    ("bounds_mismatch", "warning"): """
        activities JOIN (SELECT activity_id, list(date_time ORDER BY id) AS times FROM trackpoints GROUP BY 1)
        ON id = activity_id WHERE start_date_time != times[1] OR end_date_time != times[-1]
    """,
    ("mode_without_labels", "warning"): """
        activities
        WHERE transportation_mode IS NOT NULL AND user_id IN (SELECT id FROM users WHERE NOT has_labels)
    """,
}

VIOLATIONS_PER_RULE = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, '{severity}' AS severity, count(*) AS violations FROM (SELECT 1 FROM {from_clause})"
    for (rule, severity), from_clause in _VIOLATION_QUERIES.items()
)
