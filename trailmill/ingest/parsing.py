"""Parsers for track files, label files and the list of labelled users.

The parsers never raise on malformed input. A malformed line gets the name of the first failed validation
rule as its `reason`; for valid lines, `reason` is null.
"""

from pyspark.sql import DataFrame

from trailmill.plans.frames import aggregate, with_columns_no_pushdown
from trailmill.schemas import MAX_MODE_LENGTH, column_names, get_table_schema
from trailmill.sources.folder_tree import LABELS_FILE

# Track file format: name suffix (no dot required), header length and maximum points per file.
TRACK_SUFFIX = "plt"
TRACK_HEADER_LINES = 6
MAX_POINTS = 2500

LABEL_HEADER_LINES = 1

FILE_KEY = ["user_id", "file_name"]

POINT_VALUE_COLUMNS = ("lat", "lon", "altitude", "date_days", "date_time")
POINT_HASH = f"IF(date_time IS NULL, NULL, xxhash64({', '.join(POINT_VALUE_COLUMNS)})) AS point_hash"

# A prime whose square does not overflow a long.
_CHECKSUM_MODULUS = 2**31 - 1

# A data line is `lat,lon,unused,altitude,date_days,date,time`. A label line is `date time date time mode`.
_NUMBER_PATTERN = r"-?[0-9]{1,9}(?:\.[0-9]+)?"
_TRACK_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_LABEL_DATE_PATTERN = r"(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"
_TIME_PATTERN = r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
_NUMERIC_FIELDS_PATTERN = (
    rf"\A{_NUMBER_PATTERN},{_NUMBER_PATTERN},[^,]*,{_NUMBER_PATTERN},{_NUMBER_PATTERN},"
)
_DATA_LINE_PATTERN = (
    rf"{_NUMERIC_FIELDS_PATTERN}{_TRACK_DATE_PATTERN},{_TIME_PATTERN}\z"
)

_IS_TRACK = f"endswith(file_name, '{TRACK_SUFFIX}')"

# Strip a single trailing carriage return to handle CRLF line endings.
_LINE_WITHOUT_CR = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"


def get_labeled_users(labeled_ids: DataFrame) -> DataFrame:
    """Return the distinct `user_id` values whose labels should be loaded. Only the line ending is trimmed."""
    return labeled_ids.selectExpr(f"{_LINE_WITHOUT_CR} AS user_id").distinct()


def extract_data_lines(track_lines: DataFrame) -> DataFrame:
    """Return the lines after the header of every track file, regardless of file size."""
    data_lines = track_lines.where(f"{_IS_TRACK} AND line_no > {TRACK_HEADER_LINES}")
    return data_lines.selectExpr(
        "user_dir AS user_id", "file_name", "line_no", f"{_LINE_WITHOUT_CR} AS line"
    )


def get_files_within_limit(
    track_lines: DataFrame, max_points: int = MAX_POINTS
) -> DataFrame:
    """Return track files whose data line count, `n_points`, is at most `max_points`. The line text is not read."""
    tracks = track_lines.where(_IS_TRACK).withColumnRenamed("user_dir", "user_id")
    point_counts = aggregate(
        tracks, FILE_KEY, f"count_if(line_no > {TRACK_HEADER_LINES}) AS n_points"
    )
    return point_counts.where(f"n_points <= {max_points}")


def parse_track_lines(
    track_lines: DataFrame, max_points: int = MAX_POINTS
) -> DataFrame:
    """Parse each line into a point, or into a rejection `reason` and the raw `line` if it is malformed.

    Headers, lines past the size limit and non-track files are not parsed and have nulls in these columns. Extra
    input columns are passed through.
    """
    extra_cols = [
        name
        for name in track_lines.columns
        if name not in column_names(get_table_schema("track_lines"))
    ]
    should_parse = (
        f"{_IS_TRACK} AND line_no - {TRACK_HEADER_LINES} BETWEEN 1 AND {max_points}"
    )
    lines = track_lines.selectExpr(
        "user_dir AS user_id",
        "file_name",
        "line_no",
        f"IF({should_parse}, {_LINE_WITHOUT_CR}, NULL) AS line",
        *extra_cols,
    )
    timestamp_expr = (
        "try_cast(replace(substring_index(line, ',', -2), ',', ' ') AS TIMESTAMP_NTZ)"
    )
    timestamped_lines = with_columns_no_pushdown(
        lines,
        f"IF(line RLIKE r'{_DATA_LINE_PATTERN}', {timestamp_expr}, NULL) AS date_time",
    )
    return timestamped_lines.selectExpr(
        "*", "IF(date_time IS NULL, NULL, split(line, ',', 6)) AS fields"
    ).selectExpr(
        *FILE_KEY,
        "line_no",
        "double(fields[0]) AS lat",
        "double(fields[1]) AS lon",
        # Casting to decimal rounds half away from zero, regardless of the number of fractional digits.
        "int(CAST(fields[3] AS DECIMAL(10))) AS altitude",
        "double(fields[4]) AS date_days",
        "date_time",
        f"""CASE WHEN line IS NULL OR date_time IS NOT NULL THEN NULL
                 WHEN size(split(line, ',', 8)) != 7 THEN 'field_count'
                 WHEN line NOT RLIKE r'{_NUMERIC_FIELDS_PATTERN}' THEN 'number'
                 ELSE 'time' END AS reason""",
        "IF(date_time IS NULL, line, NULL) AS line",
        *extra_cols,
    )


def checksum(position_col: str) -> str:
    """Build an aggregate expression for an order-sensitive checksum of a track's POINT_HASH values.

    Positions are relative to the first point, so line numbers and point ids give the same result.
    """
    residue = f"pmod(point_hash, {_CHECKSUM_MODULUS})"
    hash_sum = f"(sum({residue}) % {_CHECKSUM_MODULUS})"
    first_position = (
        f"pmod(min(IF(point_hash IS NULL, NULL, {position_col})), {_CHECKSUM_MODULUS})"
    )
    weighted_sum = f"pmod(sum({residue} * pmod({position_col}, {_CHECKSUM_MODULUS}) % {_CHECKSUM_MODULUS}) - {first_position} * {hash_sum}, {_CHECKSUM_MODULUS})"
    return f"bit_xor(point_hash) ^ (shiftleft({hash_sum}, 31) | {weighted_sum}) AS checksum"


def build_file_report(
    parsed_lines: DataFrame, max_points: int = MAX_POINTS
) -> DataFrame:
    """Return one row per file with its `status`: ignored, oversize, empty, malformed or accepted.

    An accepted file's start and end times come from its first and last data lines, which are not necessarily
    the earliest and latest. The `checksum` covers the points from the file's valid lines.
    """
    file_stats = aggregate(
        parsed_lines.selectExpr("*", POINT_HASH),
        FILE_KEY,
        f"count_if(line_no > {TRACK_HEADER_LINES}) AS n_data_lines",
        "count(date_time) AS n_well_formed",
        "min_by(date_time, line_no) FILTER (WHERE date_time IS NOT NULL) AS first_time",
        "max_by(date_time, line_no) AS last_time",
        checksum("line_no"),
    )
    status_expr = f"""CASE WHEN NOT {_IS_TRACK} THEN 'ignored'
                      WHEN n_data_lines > {max_points} THEN 'oversize'
                      WHEN n_data_lines = 0 THEN 'empty'
                      WHEN n_well_formed < n_data_lines THEN 'malformed'
                      ELSE 'accepted' END AS status"""
    return file_stats.selectExpr("*", status_expr).selectExpr(
        *FILE_KEY,
        "status",
        "n_data_lines",
        "IF(status = 'accepted', first_time, NULL) AS start_date_time",
        "IF(status = 'accepted', last_time, NULL) AS end_date_time",
        "checksum",
    )


def parse_label_lines(label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Parse each label line of the users in `labeled_ids` into an interval, mode, rejection `reason` and raw `line`."""

    def parse_timestamp(token_index: int) -> str:
        timestamp_text = (
            f"concat(get(tokens, {token_index}), ' ', get(tokens, {token_index + 1}))"
        )
        is_valid = (
            rf"{timestamp_text} RLIKE r'\A{_LABEL_DATE_PATTERN} {_TIME_PATTERN}\z'"
        )
        return f"IF({is_valid}, try_cast(replace({timestamp_text}, '/', '-') AS TIMESTAMP_NTZ), NULL)"

    lines = (
        label_lines.where(f"line_no > {LABEL_HEADER_LINES}")
        .selectExpr("user_dir AS user_id", "line_no", f"{_LINE_WITHOUT_CR} AS line")
        .join(get_labeled_users(labeled_ids), "user_id", "left_semi")
    )
    tokenized_lines = with_columns_no_pushdown(
        lines, r"regexp_extract_all(line, r'[^ \t]+', 0) AS tokens"
    )
    parsed_labels = with_columns_no_pushdown(
        tokenized_lines,
        f"{parse_timestamp(0)} AS start_date_time",
        f"{parse_timestamp(2)} AS end_date_time",
        "get(tokens, 4) AS transportation_mode",
    )
    return parsed_labels.selectExpr(
        "* EXCEPT (tokens)",
        f"""CASE WHEN transportation_mode IS NULL THEN 'field_count'
                 WHEN start_date_time IS NULL OR end_date_time IS NULL THEN 'time'
                 WHEN length(transportation_mode) > {MAX_MODE_LENGTH} THEN 'mode_length' END AS reason""",
    )


def mode_labels(parsed_labels: DataFrame) -> DataFrame:
    """Return the valid labels with the schema of the `mode_labels` table."""
    return parsed_labels.where("reason IS NULL").drop("reason", "line")


def get_rejected_label_lines(parsed_labels: DataFrame) -> DataFrame:
    """Return the source location, rejection reason and raw text of each malformed label line."""
    return parsed_labels.where("reason IS NOT NULL").selectExpr(
        "user_id", f"'{LABELS_FILE}' AS file_name", "line_no", "reason", "line"
    )


def get_rejected_track_lines(
    parsed_lines: DataFrame, max_points: int = MAX_POINTS
) -> DataFrame:
    """Return the malformed track lines. Oversize files are skipped entirely, so their errors are not reported."""
    oversize_files = parsed_lines.where(
        f"line_no = {TRACK_HEADER_LINES + max_points + 1}"
    )
    return get_malformed_lines(parsed_lines).join(oversize_files, FILE_KEY, "left_anti")


def get_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.where("reason IS NOT NULL").select(
        *FILE_KEY, "line_no", "reason", "line"
    )
