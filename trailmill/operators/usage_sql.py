"""DuckDB SQL equivalents of the `usage` operators."""

from trailmill.operators.tracks_sql import NORMALIZED_MODE, POINTS_CTE

TABLE_COUNTS = """
    SELECT (SELECT count(*) FROM users) AS n_users,
           (SELECT count(*) FROM activities) AS n_activities,
           (SELECT count(*) FROM trackpoints) AS n_trackpoints
"""

POINTS_PER_USER_STATS = f"""
    WITH {POINTS_CTE}
    SELECT min(n) AS min_points, max(n) AS max_points, avg(n) AS avg_points
    FROM (SELECT count(*) AS n FROM owned GROUP BY user_id)
"""

TOP_USERS_BY_ACTIVITIES = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id))::INT AS user_rank,
           user_id, count(*) AS n_activities
    FROM activities GROUP BY user_id QUALIFY user_rank <= 15
"""

BUS_USERS = f"SELECT DISTINCT user_id FROM activities WHERE {NORMALIZED_MODE} = 'bus'"

TOP_USERS_BY_MODES = f"""
    SELECT (row_number() OVER (ORDER BY n_modes DESC, user_id))::INT AS user_rank, *
    FROM (SELECT user_id, count(DISTINCT {NORMALIZED_MODE}) AS n_modes FROM activities GROUP BY ALL)
    QUALIFY user_rank <= 10
"""

MOST_USED_MODE = """
    SELECT user_id, first(transportation_mode ORDER BY n DESC, transportation_mode)
               AS most_used_transportation_mode
    FROM (SELECT user_id, transportation_mode, count(*) AS n FROM activities GROUP BY ALL)
    WHERE transportation_mode IS NOT NULL AND user_id IN (SELECT id FROM users WHERE has_labels)
    GROUP BY ALL ORDER BY user_id
"""

ENDING_ON_LATER_DAY_OF_MONTH = """
    SELECT id AS activity_id, * EXCLUDE (id) FROM activities WHERE day(start_date_time) < day(end_date_time)
"""

ENDING_ON_OTHER_DATE = """
    SELECT id AS activity_id, * EXCLUDE (id), (end_date_time::DATE - start_date_time::DATE)::INT AS days_apart
    FROM activities WHERE start_date_time::DATE != end_date_time::DATE
"""

USERS_ENDING_ON_LATER_DAY_OF_MONTH = (
    f"SELECT count(DISTINCT user_id) AS n_users FROM ({ENDING_ON_LATER_DAY_OF_MONTH})"
)

USERS_ENDING_ON_OTHER_DATE = (
    f"SELECT count(DISTINCT user_id) AS n_users FROM ({ENDING_ON_OTHER_DATE})"
)
