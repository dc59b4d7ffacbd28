"""DuckDB SQL reference queries for `cleaning`."""

from trailmill.operators.tracks_sql import (
    TRACK_WINDOW,
    METERS_A_TO_B,
    POINTS_CTE,
    meters,
)

POSITION_FAULTS = f"""
    WITH numbered AS (
        SELECT *, row_number() {TRACK_WINDOW} AS n FROM trackpoints WHERE abs(lat) <= 90 AND abs(lon) <= 180
    ),
    measured AS (
        SELECT p.id, p.activity_id, {METERS_A_TO_B} AS direct,
               {meters("a.lat", "a.lon", "p.lat", "p.lon")} AS way_in,
               {meters("p.lat", "p.lon", "b.lat", "b.lon")} AS way_out
        FROM numbered p
        JOIN numbered a ON a.activity_id = p.activity_id AND a.n = p.n - 1
        JOIN numbered b ON b.activity_id = p.activity_id AND b.n = p.n + 1
    )
    SELECT id AS point_id, activity_id, 'spike' AS reason
    FROM measured WHERE way_in > 1000 AND way_out > 1000 AND way_in + way_out > 5 * direct
    UNION ALL
    SELECT id, activity_id, 'out_of_range' FROM trackpoints WHERE abs(lat) > 90 OR abs(lon) > 180
"""

RESAMPLED_TRACKS = f"""
    WITH {POINTS_CTE},
    timed AS (
        SELECT activity_id, date_time, arg_min(lat, id) AS lat, arg_min(lon, id) AS lon,
               row_number() OVER (PARTITION BY activity_id ORDER BY date_time) AS n
        FROM located GROUP BY activity_id, date_time
    ),
    legs AS (
        SELECT a.*, b.lat - a.lat AS north, b.lon - a.lon AS east,
               date_trunc('minute', a.date_time) + to_minutes(ahead) AS tick,
               epoch(tick - a.date_time) / epoch(b.date_time - a.date_time) AS part
        FROM timed a JOIN timed b ON a.activity_id = b.activity_id AND b.n = a.n + 1
        JOIN range(1, 6) minutes(ahead) ON date_trunc('minute', a.date_time) + to_minutes(ahead) < b.date_time
        WHERE b.date_time - a.date_time <= INTERVAL 300 SECOND
    )
    SELECT activity_id, date_time AS tick, lat, lon, false AS interpolated
    FROM timed WHERE second(date_time) = 0
    UNION ALL
    SELECT activity_id, tick, lat + part * north,
           CASE WHEN east > 180 THEN (lon + part * (east - 360) + 540) % 360 - 180
                WHEN east < -180 THEN (lon + part * (east + 360) + 540) % 360 - 180
                ELSE lon + part * east END,
           true
    FROM legs
"""
