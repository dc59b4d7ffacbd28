"""DuckDB SQL equivalents of the transformations in `parsing`."""

_LINE_WITHOUT_CR = r"regexp_replace(line, '\r$', '')"


def _parse_timestamp_sql(date_expr: str, time_expr: str, separator: str) -> str:
    time_pattern = "([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
    date_pattern = separator.join(["[0-9]{4}", "[0-9]{1,2}", "[0-9]{1,2}"])
    return f"""
        CASE WHEN regexp_full_match({date_expr}, '{date_pattern}') AND {date_expr} NOT LIKE '0000%'
                  AND regexp_full_match({time_expr}, '{time_pattern}')
             THEN try_strptime({date_expr} || ' ' || {time_expr}, '%Y{separator}%m{separator}%d %H:%M:%S') END
    """


LABEL_CTES = rf"""
    listed AS (SELECT DISTINCT {_LINE_WITHOUT_CR} AS user_id FROM labeled_ids),
    diary AS (
        SELECT user_dir AS user_id, line_no, {_LINE_WITHOUT_CR} AS text,
               regexp_extract_all(text, '[^ \t]+') AS tokens,
               {_parse_timestamp_sql("tokens[1]", "tokens[2]", "/")} AS start_date_time,
               {_parse_timestamp_sql("tokens[3]", "tokens[4]", "/")} AS end_date_time,
               tokens[5] AS transportation_mode,
               CASE WHEN len(tokens) < 5 THEN 'field_count'
                    WHEN start_date_time IS NULL OR end_date_time IS NULL THEN 'time'
                    WHEN length(tokens[5]) > 16 THEN 'mode_length' END AS reason
        FROM label_lines WHERE line_no > 1 AND user_dir IN (FROM listed)
    ),
    first_labels AS (
        SELECT user_id, start_date_time, end_date_time,
               arg_min(transportation_mode, line_no) AS transportation_mode
        FROM diary WHERE reason IS NULL GROUP BY ALL
    )
"""

FILE_CTES = rf"""
    data_lines AS MATERIALIZED (
        SELECT user_dir AS user_id, file_name, line_no, {_LINE_WITHOUT_CR} AS text,
               string_split(text, ',') AS fields,
               {_parse_timestamp_sql("fields[6]", "fields[7]", "-")} AS date_time,
               CASE WHEN len(fields) != 7 THEN 'field_count'
                    WHEN NOT regexp_full_match(
                        concat_ws(',', fields[1], fields[2], fields[4], fields[5], ''),
                        '(-?[0-9]{{1,9}}(\.[0-9]+)?,){{4}}'
                    ) THEN 'number'
                    WHEN date_time IS NULL THEN 'time' END AS reason
        FROM track_lines WHERE line_no > 6
    ),
    files AS MATERIALIZED (
        SELECT user_id, file_name,
               CASE WHEN file_name NOT LIKE '%plt' THEN 'ignored'
                    WHEN count(line_no) > 2500 THEN 'oversize'
                    WHEN count(line_no) = 0 THEN 'empty'
                    WHEN count(reason) > 0 THEN 'malformed' ELSE 'accepted' END AS status,
               count(line_no) AS n_data_lines,
               if(status = 'accepted', arg_min(date_time, line_no), NULL) AS start_date_time,
               if(status = 'accepted', arg_max(date_time, line_no), NULL) AS end_date_time
        FROM (SELECT DISTINCT user_dir AS user_id, file_name FROM track_lines)
        LEFT JOIN data_lines USING (user_id, file_name) GROUP BY user_id, file_name
    ),
    accepted AS (SELECT * FROM files WHERE status = 'accepted')
"""

LABELED_USERS = f"WITH {LABEL_CTES} SELECT * FROM listed"

MODE_LABELS = f"""
    WITH {LABEL_CTES}
    SELECT user_id, line_no, start_date_time, end_date_time, transportation_mode
    FROM diary WHERE reason IS NULL
"""

DATA_LINES = f"""
    WITH {FILE_CTES} SELECT user_id, file_name, line_no, text AS line FROM data_lines WHERE file_name LIKE '%plt'
"""

FILE_REPORT = f"WITH {FILE_CTES} SELECT * FROM files"

FILES_WITHIN_LIMIT = f"""
    WITH {FILE_CTES}
    SELECT user_id, file_name, n_data_lines AS n_points FROM files WHERE status NOT IN ('ignored', 'oversize')
"""

TRACK_BOUNDS = f"WITH {FILE_CTES} SELECT user_id, file_name, start_date_time, end_date_time FROM accepted"

REJECTED_LINES = f"""
    WITH {FILE_CTES}, {LABEL_CTES}
    SELECT user_id, file_name, line_no, reason, text AS line
    FROM data_lines JOIN files USING (user_id, file_name) WHERE status = 'malformed' AND reason IS NOT NULL
    UNION ALL
    SELECT user_id, 'labels.txt', line_no, reason, text FROM diary WHERE reason IS NOT NULL
"""
