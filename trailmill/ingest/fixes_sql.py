"""DuckDB SQL reference query for appending the live feed to the stored tables."""

APPENDED_FIXES = """
    WITH judged AS (
        SELECT *,
               CASE WHEN device_id IS NULL OR user_id IS NULL OR lat IS NULL OR lon IS NULL OR altitude IS NULL
                         OR date_time IS NULL OR received_at IS NULL THEN 'null_value'
                    WHEN length(user_id) > 6 THEN 'too_long'
                    WHEN user_id NOT IN (SELECT id FROM users) THEN 'missing_parent'
                    ELSE 'inserted' END AS outcome
        FROM fix_feed
    ), numbered AS (
        SELECT *, (SELECT greatest(max(id), 0) FROM trackpoints) + row_number() OVER (
            ORDER BY received_at, device_id, user_id, date_time, lat, lon, altitude
        ) AS point_id
        FROM judged WHERE outcome = 'inserted'
    ), grouped AS (
        SELECT *, min(point_id) OVER trip AS first_id,
               arg_min(date_time, point_id) OVER trip AS start_date_time,
               arg_max(date_time, point_id) OVER trip AS end_date_time
        FROM numbered WINDOW trip AS (PARTITION BY device_id, user_id, date_time::DATE)
    )
    SELECT device_id, user_id, received_at, outcome, point_id,
           (SELECT greatest(max(id), 0) FROM activities) + dense_rank() OVER (ORDER BY first_id) AS activity_id,
           lat, lon, altitude, date_diff('second', TIMESTAMP '1899-12-30', date_time) / 86400 AS date_days,
           date_time, start_date_time, end_date_time
    FROM grouped
    UNION ALL BY NAME
    SELECT device_id, user_id, received_at, outcome FROM judged WHERE outcome != 'inserted'
"""
