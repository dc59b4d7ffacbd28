"""DuckDB reference queries for the `diaries` operators."""

from trailmill.operators.tracks_sql import TRACK_WINDOW, POINTS_CTE, SEGMENTS_CTE

POINTS_LABELLED_BY_INTERVAL = f"""
    WITH {POINTS_CTE}
    SELECT id AS point_id, activity_id, owned.user_id, min(line_no) AS label_line_no,
           arg_min(mode_labels.transportation_mode, line_no) AS label_mode
    FROM owned LEFT JOIN mode_labels
      ON mode_labels.user_id = owned.user_id AND date_time BETWEEN start_date_time AND end_date_time
    GROUP BY ALL
"""

TRIP_LEGS = f"""
    WITH {SEGMENTS_CTE},
    marked AS (
        SELECT id, activity_id, user_id, date_time, km, lower(label_mode) AS mode,
               row_number() {TRACK_WINDOW} = 1 OR mode IS DISTINCT FROM lag(mode) {TRACK_WINDOW} AS is_new
        FROM located
        JOIN (SELECT point_id AS id, label_mode FROM ({POINTS_LABELLED_BY_INTERVAL})) USING (id)
        LEFT JOIN (SELECT id, km FROM segments) USING (id)
    )
    SELECT activity_id, leg_no, user_id, mode AS transportation_mode,
           arg_min(date_time, id) AS start_date_time, arg_max(date_time, id) AS end_date_time,
           count(*) AS n_points, coalesce(sum(km), 0) AS km
    FROM (SELECT *, count(*) FILTER (is_new) {TRACK_WINDOW} AS leg_no FROM marked)
    GROUP BY ALL
"""

DIARY_MATCH_REPORT = """
    WITH judged AS (
        SELECT user_id,
               CASE WHEN line_no > min(line_no) OVER (PARTITION BY user_id, start_date_time, end_date_time)
                        THEN 'shadowed'
                    WHEN EXISTS (
                        FROM activities a WHERE a.user_id = l.user_id
                        AND a.start_date_time = l.start_date_time AND a.end_date_time = l.end_date_time
                    ) THEN 'matched'
                    WHEN end_date_time < start_date_time THEN 'reversed' ELSE 'unmatched' END AS fate
        FROM mode_labels l
    )
    SELECT user_id, count(*) AS n_entries,
           count(*) FILTER (fate = 'matched') AS n_matched, count(*) FILTER (fate = 'shadowed') AS n_shadowed,
           count(*) FILTER (fate = 'reversed') AS n_reversed, count(*) FILTER (fate = 'unmatched') AS n_unmatched
    FROM judged GROUP BY ALL
"""

MODE_TRANSITIONS = """
    WITH entries AS (
        SELECT user_id, start_date_time, end_date_time, lower(arg_min(transportation_mode, line_no)) AS mode
        FROM mode_labels WHERE end_date_time >= start_date_time GROUP BY ALL
    ),
    transitions AS (
        SELECT user_id, lag(mode) OVER diary AS from_mode, mode AS to_mode
        FROM entries
        WINDOW diary AS (PARTITION BY user_id ORDER BY start_date_time, end_date_time)
        QUALIFY start_date_time::DATE = lag(start_date_time::DATE) OVER diary
    )
    SELECT from_mode, to_mode, count(*) AS n_transitions, count(DISTINCT user_id) AS n_users,
           count(*) / sum(count(*)) OVER (PARTITION BY from_mode) AS share
    FROM transitions GROUP BY from_mode, to_mode
"""
