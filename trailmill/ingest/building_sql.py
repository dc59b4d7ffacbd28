"""DuckDB SQL reference queries for `building`."""

from trailmill.ingest.parsing_sql import FILE_CTES, LABEL_CTES

LOAD_CTES = f"""
    {FILE_CTES}, {LABEL_CTES},
    new_users AS (SELECT user_dir AS id, user_dir IN (FROM listed) AS has_labels FROM user_dirs),
    new_activities AS (
        SELECT row_number() OVER (ORDER BY user_id, file_name) AS id,
               user_id, file_name, transportation_mode, start_date_time, end_date_time
        FROM accepted LEFT JOIN first_labels USING (user_id, start_date_time, end_date_time)
    ),
    new_points AS (
        SELECT row_number() OVER (ORDER BY user_id, file_name, line_no) AS id,
               new_activities.id AS activity_id, user_id, file_name, line_no,
               try_cast(fields[1] AS DOUBLE) AS lat, try_cast(fields[2] AS DOUBLE) AS lon,
               try_cast(round(try_cast(fields[4] AS DECIMAL(38, 28))) AS INT) AS altitude,
               try_cast(fields[5] AS DOUBLE) AS date_days, date_time
        FROM data_lines JOIN new_activities USING (user_id, file_name)
    ),
    new_trips AS (
        SELECT new_activities.*, count(*) AS n_points, sum(altitude)::BIGINT AS altitude_sum
        FROM new_activities JOIN new_points ON new_activities.id = activity_id GROUP BY ALL
    )
"""

LOADED_USERS = f"WITH {LOAD_CTES} SELECT * FROM new_users"

LOADED_ACTIVITIES = f"WITH {LOAD_CTES} SELECT * FROM new_activities"

LOADED_POINTS = f"WITH {LOAD_CTES} SELECT * FROM new_points"

FILES_WITH_MODES = f"""
    WITH {LOAD_CTES}
    SELECT user_id, file_name, start_date_time, end_date_time, transportation_mode FROM new_activities
"""

STORED_FILES = f"WITH {LOAD_CTES} SELECT * EXCLUDE (id, altitude_sum) FROM new_trips"

FILES_ADDED_TO_STORED = f"""
    WITH {LOAD_CTES}
    SELECT * EXCLUDE (id, altitude_sum),
           (SELECT greatest(max(id), 0) FROM activities) + id AS activity_id,
           (SELECT greatest(max(id), 0) FROM trackpoints)
               + (sum(n_points) OVER (ORDER BY id))::BIGINT - n_points + 1 AS first_point_id
    FROM new_trips
"""
