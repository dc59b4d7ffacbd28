"""DuckDB SQL equivalent of the `masking` report, without the alias columns."""

from trailmill.operators.tracks_sql import ENDPOINTS_CTE, METERS_A_TO_B

PUBLISHED_AND_WITHHELD = f"""
    WITH {ENDPOINTS_CTE},
    judged AS (
        SELECT a.activity_id, a.id, a.date_time, min({METERS_A_TO_B}) > 200 AS is_public
        FROM located a JOIN (FROM departures UNION ALL FROM arrivals) b USING (user_id) GROUP BY ALL
    )
    SELECT activity_id, count(*) FILTER (is_public) AS n_published, count(*) FILTER (NOT is_public) AS n_withheld,
           min(date_time) FILTER (is_public) AS earliest, max(date_time) FILTER (is_public) AS latest
    FROM judged GROUP BY ALL HAVING n_published > 0
"""
