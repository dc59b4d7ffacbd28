"""DuckDB reference query for the `erasure` operators."""

ROWS_OF_USERS_WITHOUT_FOLDER = """
    WITH owned AS (
        SELECT 'users' AS table_name, id AS user_id FROM users
        UNION ALL SELECT 'activities', user_id FROM activities
        UNION ALL SELECT 'trackpoints', user_id FROM trackpoints LEFT JOIN activities ON activities.id = activity_id
        UNION ALL SELECT 'mode_labels', user_id FROM mode_labels
        UNION ALL SELECT 'fix_feed', user_id FROM fix_feed
    ), erased AS (
        SELECT id FROM users EXCEPT SELECT user_dir FROM user_dirs
    )
    SELECT table_name, user_id, count(id) AS n_removed, count(*) - count(id) AS n_kept
    FROM owned LEFT JOIN erased ON id = user_id
    GROUP BY ALL
"""
