"""DuckDB expressions and CTEs shared by the other SQL modules."""


def meters(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""(2 * 6371008.8 * asin(least(1, sqrt(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))))"""


METERS_A_TO_B = meters("a.lat", "a.lon", "b.lat", "b.lon")

CELL_EXPRS = "floor(lat * 100)::INT AS cell_y, floor(lon * 100)::INT AS cell_x"

NORMALIZED_MODE = "lower(strip_accents(transportation_mode))"

TRACK_WINDOW = "OVER (PARTITION BY activity_id ORDER BY id)"

POINTS_CTE = """
    owned AS (
        SELECT trackpoints.*, user_id, transportation_mode
        FROM trackpoints JOIN activities ON activities.id = trackpoints.activity_id
    ),
    located AS (SELECT * FROM owned WHERE abs(lat) <= 90 AND abs(lon) <= 180)
"""

SEGMENTS_CTE = f"""
    {POINTS_CTE},
    segments AS (
        SELECT *,
               date_time::DATE AS day,
               {meters(f"lag(lat) {TRACK_WINDOW}", f"lag(lon) {TRACK_WINDOW}", "lat", "lon")} / 1000 AS km,
               date_diff('second', lag(date_time) {TRACK_WINDOW}, date_time) AS gap_seconds
        FROM located
        QUALIFY row_number() {TRACK_WINDOW} > 1
    )
"""

ENDPOINTS_CTE = f"""
    {POINTS_CTE},
    departures AS (SELECT * FROM located QUALIFY id = min(id) OVER (PARTITION BY activity_id)),
    arrivals AS (SELECT * FROM located QUALIFY id = max(id) OVER (PARTITION BY activity_id))
"""

POINTS_WITH_ACTIVITY = f"WITH {POINTS_CTE} SELECT * FROM owned"
