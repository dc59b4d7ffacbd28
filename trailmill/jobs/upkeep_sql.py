"""DuckDB SQL equivalents of the table maintenance jobs in `upkeep`."""

ALL_USERS = "SELECT * FROM users"
ALL_ACTIVITIES = "SELECT * FROM activities"
ALL_TRACKPOINTS = "SELECT * FROM trackpoints"

MONTHLY_OVERVIEW = """
    SELECT has_labels, date_trunc('month', start_date_time)::DATE AS month,
           count(DISTINCT user_id) AS n_users, count(DISTINCT activity_id) AS n_activities,
           count(*) AS n_points, max(altitude) FILTER (altitude != -777) AS max_altitude
    FROM users JOIN activities ON users.id = user_id JOIN trackpoints ON activities.id = activity_id
    GROUP BY ALL
"""
