import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from tests.llm.corpus import frame, sorted_rows, table, with_extra_columns
from trailmill.llm import jobs
from trailmill.llm.warc_format import decode_chunked, format_record
from trailmill.llm.warc_reader import read_archives
from trailmill.llm.warc_writer import ArchiveConfig, write_archives

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\ntransfer-ENCODING: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEAD
    + b"5;name=value\r\nhello\r\nB\r\n wide world\r\n0\r\nTrailer: yes\r\n\r\n"
)


def reference_report(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append((page_id, len(payload), digest, *type_and_ref, None))
    return sorted_rows(rows)


def make_segment_records(
    record_id: str, total: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    blocks = [
        CHUNKED_RESPONSE[start : start + 9]
        for start in range(0, len(CHUNKED_RESPONSE), 9)
    ]
    segment_headers = [
        first_headers,
        *[continuation_headers] * (len(blocks) - 2),
        {**continuation_headers, "WARC-Segment-Total-Length": total},
    ]
    return [
        format_record({**headers, "WARC-Segment-Number": n + 1}, blocks[n])
        for n, headers in enumerate(segment_headers)
    ]


def test_sample_round_trip(spark, sample):
    pages = [tuple(page.values()) for page in table(sample, "pages")]
    assert sorted_rows(jobs.archive_pages(spark, sample)) == reference_report(pages)


def test_archives_edge_case_pages_and_many_duplicate_payloads(spark, tmp_path):
    # These synthetic pages mimic WARC record and HTTP chunk framing.
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/é\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0"),
    ]
    pages += [
        (4, "u", "ü€\nWARC/" * 300_000),
        (5, "u", "WARC/"),
        *((n, "u", "copy") for n in range(100, 10, -1)),
    ]
    pages_df = with_extra_columns(
        frame(spark, [*pages, (None, "u", "x")], PAGES_SCHEMA),
        "payload",
        "content",
        "first_id",
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted_rows(jobs.archive_pages(spark, str(tmp_path))) == reference_report(
        pages
    )


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, output):
    pages = [(1, "a", "WARC/\nWARC/" * 9), (1, "a", "WARC/\nWARC/" * 9), (2, "b", "é")]
    write_archives(
        frame(spark, pages, PAGES_SCHEMA),
        output,
        ArchiveConfig(segment_bytes=7, chunk_bytes=3),
    )
    assert sorted(
        row.payload.decode() for row in read_archives(spark, output).collect()
    ) == [pages[0][2], "é"]
    remaining = b"".join(path.read_bytes() for path in Path(output).glob("*.warc.gz"))
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        assert (
            decompressor.decompress(remaining).count(b"WARC/1.1\r\n") == 1
            and decompressor.eof
        )
        remaining = decompressor.unused_data
    with pytest.raises(FileExistsError):
        write_archives(frame(spark, pages, PAGES_SCHEMA), output)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # The corruption is synthetic.
    response_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    records = [
        *reversed(make_segment_records("sound")),
        make_segment_records("sound")[3],
        *make_segment_records("gap")[:2],
        *make_segment_records("gap")[3:],
        *make_segment_records("headless")[1:],
        *make_segment_records("endless")[:-1],
        *make_segment_records("miscounted", total=7),
        format_record(
            {**response_headers, "WARC-Record-ID": "unframed"},
            HTTP_HEAD + b"9\r\nshort\r\n",
        ),
        format_record(
            {
                **response_headers,
                "WARC-Record-ID": "altered",
                "WARC-Payload-Digest": f"sha1:{'A' * 32}",
            },
            CHUNKED_RESPONSE,
        ),
        format_record(
            {"WARC-Type": "resource", "WARC-Record-ID": "plain"}, b"\xff\x00"
        ),
        format_record({**response_headers, "WARC-Record-ID": "cut"}, CHUNKED_RESPONSE)[
            :-20
        ],
    ]
    for n in range(3):
        (tmp_path / f"{n}.warc.gz").write_bytes(gzip.compress(b"".join(records[n::3])))
    assert sorted_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "fault", "payload")
    ) == [
        ("altered", "digest", b"hello wide world"),
        ("cut", "truncated", None),
        ("endless", "segments", None),
        ("gap", "segments", None),
        ("headless", "segments", None),
        ("miscounted", "total_length", None),
        ("plain", None, b"\xff\x00"),
        ("sound", None, b"hello wide world"),
        ("unframed", "chunking", None),
    ]


def test_deduplicates_pages_regardless_of_size(spark, tmp_path):
    pages = [(1, "a", "x" * 100), (2, "b", "y" * 9000), (3, "c", "y" * 9000)]
    frame(spark, pages * 6, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted_rows(jobs.archive_pages(spark, str(tmp_path))) == reference_report(
        pages
    )


def test_corrupt_files_yield_valid_records_and_faults_in_single_scan(
    spark, tmp_path, capsys
):
    # The corruption is synthetic.
    def make_gzip_members(name: str) -> list[bytes]:
        block = b"".join(hashlib.sha256(b"%d" % n).digest() for n in range(5000))
        return [
            gzip.compress(format_record({"WARC-Record-ID": f"{name}{n}"}, block))
            for n in range(3)
        ]

    first, second, third = make_gzip_members("flipped")
    files = {
        "cut": b"".join(make_gzip_members("cut"))[:-100],
        "flipped": first
        + second[:900]
        + bytes([second[900] ^ 1])
        + second[901:]
        + third,
        "junk": b"no archive",
        "empty": b"",
        "padded": b"".join(make_gzip_members("padded")) + bytes(500),
    }
    for name, data in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(data)
    records = read_archives(spark, str(tmp_path))
    faults = {"cut2": "truncated", "flipped1": "truncated"}
    ids = [
        (name, f"{name}{n}") for name in ("cut", "flipped", "padded") for n in range(3)
    ]
    expected = [(name, record_id, faults.get(record_id)) for name, record_id in ids] + [
        ("junk", None, "truncated")
    ]
    archive_name_expr = r"regexp_extract(archive, r'(\w+)\.warc')"
    assert sorted_rows(
        records.selectExpr(archive_name_expr, "record_id", "fault")
    ) == sorted_rows(expected)
    records.explain()
    assert capsys.readouterr().out.count("FileScan") == 1


@pytest.mark.parametrize(
    "body", [b"", b"2\r\nabc\r\n0\r\n\r\n", b"1\r\na\r\n", b"-1\r\n", b"zz\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    assert decode_chunked(body) is None


def test_empty_table(spark, tmp_path):
    frame(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archive_pages(spark, str(tmp_path)).collect() == []
