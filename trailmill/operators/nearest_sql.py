"""DuckDB SQL equivalent of the `nearest` operator."""

NEAREST_TRIPS = """
    WITH positions AS (
        SELECT device_id, lat, lon FROM fix_feed WHERE abs(lat) <= 90 AND abs(lon) <= 180
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY received_at DESC, lat, lon) = 1
    ), measured AS (
        SELECT device_id, activity_id, user_id, p.id AS point_id, date_time,
               2 * 6371008.8::DOUBLE * asin(least(1, sqrt(
                   pow(sin(radians(p.lat - q.lat) / 2), 2)
                   + cos(radians(q.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - q.lon) / 2), 2)))) AS meters
        FROM positions q, trackpoints p JOIN activities ON activities.id = activity_id
        WHERE abs(p.lat) <= 90 AND abs(p.lon) <= 180
    ), closest AS (
        FROM measured
        QUALIFY row_number() OVER (PARTITION BY device_id, activity_id ORDER BY round(meters, 3), point_id) = 1
    )
    SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY round(meters, 3), activity_id)::INT AS rank,
           activity_id, user_id, point_id, date_time, meters
    FROM closest
    QUALIFY rank <= 5
"""
