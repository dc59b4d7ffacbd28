"""Read WARC archives, reassembling segmented records that may span multiple files."""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_128_hexdigest

from trailmill.llm.arrays import map_rows
from trailmill.llm.spreading import attach, settle
from trailmill.llm.warc_format import (
    GZIP_DELIMITER,
    decode_chunked,
    decompress_members,
    parse_int_field,
    sha1_base32,
    parse_header,
    parse_records,
)
from trailmill.plans.frames import aggregate

RECORD_SCHEMA = (
    "record_id STRING, record_type STRING, refers_to STRING, fields MAP<STRING,STRING>, "
    "payload BINARY, payload_digest STRING, fault STRING, archive STRING"
)
_SEGMENT_SCHEMA = "origin STRING, number BIGINT, content STRING, total_length BIGINT, head BINARY, block BINARY, archive STRING"

_MAX_RECENT_SEGMENTS = 10_000

# Hadoop fails the entire read on the first corrupt byte of a gzip file, so bypass its decompression.
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the `.warc.gz` files in `folder` in one pass, returning one RECORD_SCHEMA row per logical record.

    `fields` holds the record's headers, keyed by lowercase name. `payload` is its block without any HTTP header or
    chunked encoding, and `payload_digest` is computed from it. `archive` is a file containing the start of the
    record. Exact duplicates of records and segments are removed. A corrupt record has `fault` set and a null
    payload, unless the only error is a digest mismatch. Surrounding records are unaffected. `fault` is one of:

    - `truncated`: Content-Length is missing or exceeds the block length, or the compressed data is truncated or
      corrupt. If the header was also lost, the row only identifies the archive.
    - `segments`: segment numbers are not contiguous from 1 to a final segment, or a segment has conflicting versions.
    - `total_length`: the segment lengths do not sum to the total declared by the final segment.
    - `chunking`: the chunked encoding is malformed.
    - `digest`: the payload does not match the SHA-1 digest declared in the header.
    """
    # The codec's option name varies between Hadoop builds.
    extension_option = getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION
    reader = spark.read.option("io.compression.codecs", _PASSTHROUGH_CODEC).option(
        extension_option, ".gz"
    )
    # These files are not splittable, so each is streamed in order by a single task, roughly one record at a time.
    raw_df = reader.text(
        folder,
        lineSep=GZIP_DELIMITER.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    segments = map_rows(
        raw_df.selectExpr("_metadata.file_path AS archive", "binary(value) AS bytes"),
        _parts,
        _SEGMENT_SCHEMA,
    )
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "content", "archive"
    )
    return map_rows(sorted_segments, _reassemble_segments, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the record each revisit refers to, or null if there is none.

    `records` is scanned three times, so it should be materialised first.
    """
    revisits = records.where("record_type = 'revisit'")
    reference_counts = aggregate(revisits, ["refers_to"], "count(*) AS n_rows")
    targets = records.selectExpr(
        "record_id AS refers_to", f"struct({', '.join(columns)}) AS original"
    )
    originals = settle(
        targets.join(reference_counts, "refers_to").dropDuplicates(["refers_to"])
    )
    resolved = attach(
        revisits.where("refers_to IS NOT NULL"),
        originals,
        "refers_to",
        "record_id",
        "left",
    )
    other_records = records.where(
        "NOT (record_type <=> 'revisit') OR refers_to IS NULL"
    )
    return other_records.unionByName(resolved, allowMissingColumns=True)


def _parts(pieces: Iterator[dict]) -> Iterator[dict]:
    """Parse each physical record into a segment row keyed by `origin`. Unsegmented records use their content key.

    Duplicates of recently seen segments are dropped before the shuffle to limit partition skew.
    """
    recent_keys = set()
    for archive, archive_pieces in groupby(pieces, itemgetter("archive")):
        for index, (header, fields, block) in enumerate(
            parse_records(
                decompress_members(
                    piece["bytes"] + GZIP_DELIMITER for piece in archive_pieces
                )
            )
        ):
            content_key = (
                f"{archive}#{index}"
                if block is None
                else xxh3_128_hexdigest(header + block)
            )
            if content_key in recent_keys:
                continue
            if len(recent_keys) >= _MAX_RECENT_SEGMENTS:
                recent_keys.clear()
            recent_keys.add(content_key)
            segment = {
                "origin": content_key,
                "content": content_key,
                "head": header,
                "block": block,
                "archive": archive,
            }
            if block is not None and "warc-segment-number" in fields:
                segment |= {
                    "origin": fields.get(
                        "warc-segment-origin-id",
                        fields.get("warc-record-id", content_key),
                    ),
                    "number": parse_int_field(fields, "warc-segment-number") or 0,
                    "total_length": parse_int_field(
                        fields, "warc-segment-total-length"
                    ),
                    "head": None if "warc-segment-origin-id" in fields else header,
                }
            yield segment


def _reassemble_segments(parts: Iterator[dict]) -> Iterator[dict]:
    """Concatenate each origin's segments, buffering one record at a time. Input must be sorted by origin and number."""
    for origin, origin_parts in groupby(parts, itemgetter("origin")):
        segments = [
            next(duplicates)
            for _, duplicates in groupby(origin_parts, itemgetter("content"))
        ]
        header = next(
            (segment["head"] for segment in segments if segment["head"] is not None),
            None,
        )
        fields = (
            {"warc-record-id": origin} if header is None else parse_header(header)[0]
        )
        block = b"".join(segment["block"] or b"" for segment in segments)
        yield {
            **_decode_record(fields, block, _validate_segments(segments, len(block))),
            "archive": segments[0]["archive"],
        }


def _validate_segments(parts: list[dict], actual_length: int) -> str | None:
    if parts[0]["number"] is None:
        return "truncated" if parts[0]["block"] is None else None
    if parts[-1]["total_length"] is None or [part["number"] for part in parts] != list(
        range(1, len(parts) + 1)
    ):
        return "segments"
    return None if parts[-1]["total_length"] == actual_length else "total_length"


def _decode_record(fields: dict[str, str], block: bytes, fault: str | None) -> dict:
    record_type = fields.get("warc-type")
    payload = None
    digest = None
    if not fault and record_type != "revisit":
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        http_fields, payload = parse_header(block) if is_http else ({}, block)
        if http_fields.get("transfer-encoding", "").lower().endswith("chunked"):
            payload = decode_chunked(payload)
        if payload is None:
            fault = "chunking"
        else:
            digest = sha1_base32(payload)
            expected_digest = fields.get("warc-payload-digest", "").upper()
            fault = (
                "digest"
                if re.fullmatch("SHA1:[A-Z2-7]{32}", expected_digest)
                and expected_digest != f"SHA1:{digest}"
                else None
            )
    metadata = {
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "fields": fields,
    }
    return {
        **metadata,
        "record_type": record_type,
        "payload": payload,
        "payload_digest": digest,
        "fault": fault,
    }
