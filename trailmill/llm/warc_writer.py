"""Write web pages to WARC archives."""

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame

from trailmill.llm.arrays import map_rows
from trailmill.llm.spreading import attach, settle
from trailmill.llm.warc_format import (
    encode_chunked,
    format_header,
    format_record,
    sha1_base32,
)
from trailmill.plans.frames import aggregate
from trailmill.sources.filesystem import Folder, make_temp_path

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_FIELDS = {
    "Content-Type": "text/html; charset=utf-8",
    "Transfer-Encoding": "chunked",
}


@dataclass(frozen=True)
class ArchiveConfig:
    """WARC writer options.

    HTTP bodies are encoded in chunks of `chunk_bytes`. Blocks larger than `segment_bytes` are split across
    continuation records.
    """

    segment_bytes: int = 1 << 20
    chunk_bytes: int = 4096
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 3


def write_archives(
    pages: DataFrame, folder: str, config: ArchiveConfig = ArchiveConfig()
) -> None:
    """Atomically write rows of `page_id, url, html` to `.warc.gz` files in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest page id is written as a response
    and the rest as revisit records. Null html becomes an empty payload, and a missing url is replaced with a URN.
    Duplicate rows produce identical records, which are deduplicated on read. Rows with a null id and any extra
    columns are dropped. Empty input produces a folder with no records.
    """
    spark = pages.sparkSession
    if Folder(spark, folder).exists():
        raise FileExistsError(folder)
    payloads = pages.where("page_id IS NOT NULL").selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    eligible = payloads.where(f"length(payload) >= {config.min_revisit_bytes}")
    duplicates = aggregate(
        eligible, ["content"], "count(*) AS n_rows", "min(page_id) AS first_id"
    ).where("n_rows > 1")
    payloads = attach(payloads, settle(duplicates), "content", "page_id", "left")

    def serialise(pages: Iterator[dict]) -> Iterator[dict]:
        return (
            {"line": _encode_gzip_line(record, config)}
            for page in pages
            for record in _generate_records(page, config)
        )

    # Spark's text writer commits each task exactly once on any file system, and writes string bytes without validation.
    staging_path = make_temp_path(folder)
    lines = map_rows(payloads, serialise, "line BINARY").selectExpr("string(line)")
    lines.write.text(staging_path, compression="none", lineSep="\0")
    for name in Folder(spark, staging_path).names():
        if name.endswith(".txt"):
            Folder(spark, f"{staging_path}/{name}").publish_as(
                f"{staging_path}/{name.removesuffix('.txt')}.warc.gz"
            )
    Folder(spark, staging_path).publish_as(folder)


def _encode_gzip_line(record: bytes, config: ArchiveConfig) -> bytes:
    """Compress a record as one gzip member, omitting the final NUL that the text writer adds as a line separator.

    A member ends with the most significant byte of its uncompressed size, which is zero below 16 MB. Larger
    members are followed by an empty member so that the last byte is still zero.
    """
    member = gzip.compress(record, config.compression_level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _record_id(page_id: int, content_hash: bytes, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{content_hash.hex()}/{segment_number}').urn}>"


def _generate_records(page: dict, config: ArchiveConfig) -> Iterator[bytes]:
    page_id = page["page_id"]
    content_hash = page["content"]
    http_header = format_header("HTTP/1.1 200 OK", _HTTP_FIELDS)
    common_fields = {
        "WARC-Date": config.date,
        "WARC-Target-URI": quote(page["url"] or f"urn:page:{page_id}", punctuation),
    }
    origin_id = _record_id(page_id, content_hash)
    response_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(page['payload'])}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["first_id"] not in (None, page_id):
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["first_id"], content_hash),
        }
        yield format_record(
            {**response_fields, "WARC-Type": "revisit", **revisit_fields}, http_header
        )
        return
    block = http_header + encode_chunked(page["payload"], config.chunk_bytes)
    if len(block) <= config.segment_bytes:
        yield format_record(response_fields, block)
        return
    yield format_record(
        {**response_fields, "WARC-Segment-Number": 1}, block[: config.segment_bytes]
    )
    for segment_number, offset in enumerate(
        range(config.segment_bytes, len(block), config.segment_bytes), 2
    ):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page_id, content_hash, segment_number),
            **common_fields,
        }
        fields |= {
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
        }
        if offset + config.segment_bytes >= len(block):
            fields["WARC-Segment-Total-Length"] = len(block)
        yield format_record(fields, block[offset : offset + config.segment_bytes])
