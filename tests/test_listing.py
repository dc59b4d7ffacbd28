"""Tests for paginated folder listing. Object store client libraries are replaced with fakes."""

import sys
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.building import write_delivery_tree
from trailmill.sources import listing
from trailmill.sources.listing import Entry

OBJECTS = {
    "top/u/": 0,
    "top/u/a.plt": 5,
    "top/u/b.plt": 6,
    "top/u/sub/c.plt": 7,
    "top/u/z.plt": 8,
    "top/uv/d.plt": 9,
}


def collect_listing_batches(root: str, folder: str) -> list[list[tuple]]:
    batches = listing._list_folders(
        [pa.record_batch({"path": [folder]})], root, allowance=0
    )
    return [
        sorted(zip(*batch.to_pydict().values()))
        for batch in batches
        if not batch["size"].null_count
    ]


def paginate_objects(prefix: str, page_size: int) -> list[tuple[list[str], list[str]]]:
    """Return the keys and common prefixes for each page of a listing of OBJECTS."""
    path_parts = (
        key.removeprefix(prefix).partition("/")
        for key in OBJECTS
        if key.startswith(prefix)
    )
    entries = sorted(
        {(prefix + name + slash, bool(slash)) for name, slash, _ in path_parts}
    )
    pages = (
        entries[start : start + page_size]
        for start in range(0, len(entries), page_size)
    )
    return [
        (
            [key for key, is_prefix in page if not is_prefix],
            [key for key, is_prefix in page if is_prefix],
        )
        for page in pages
    ]


def test_large_remote_listing_keeps_one_page_in_memory_per_task(spark, monkeypatch):
    def make_pager(root: str):
        live_pages = []

        class Page(list):
            def __del__(self):
                live_pages.pop()

        def fetch_page(folder: str, offset: int) -> Page:
            if live_pages:
                raise MemoryError("The page before is still held")
            live_pages.append(offset)
            indices = range(offset, offset + 1000)
            return Page(
                Entry(str(n), n, n == 500 and folder.count("/") < 4) for n in indices
            )

        return lambda folder: (
            fetch_page(folder, offset)
            for offset in range(0, 200_000 if folder == "500" else 2000, 1000)
        )

    monkeypatch.setitem(listing.PAGERS, "paged", make_pager)
    entries_df = listing.list_tree(spark, "paged://bucket/top")
    totals = entries_df.selectExpr(
        "count(*)", "count(DISTINCT path)", "count_if(is_folder)", "max(length(path))"
    ).first()
    assert tuple(totals) == (210_000, 210_000, 5, len("500/" * 5 + "1999"))


@pytest.mark.parametrize("pager", [listing.mounted_pager, listing.arrow_pager])
def test_large_folder_is_listed_in_bounded_batches(tmp_path, monkeypatch, pager):
    write_delivery_tree(tmp_path, {f"{n}/": [] for n in range(25)})
    monkeypatch.setattr(listing, "PAGE_ENTRIES", 10)
    monkeypatch.setitem(listing.PAGERS, "file", pager)
    assert [
        len(batch) for batch in collect_listing_batches(f"file:{tmp_path}/Data", "")
    ] == [10, 10, 5]


@pytest.mark.parametrize("scheme", ["s3a", "gs"])
def test_object_store_listing_is_paginated(monkeypatch, scheme):
    def paginate(**request):
        assert (request["Bucket"], request["Delimiter"]) == ("bucket", "/")
        for keys, common_prefixes in paginate_objects(
            request["Prefix"], request["PaginationConfig"]["PageSize"]
        ):
            page = {"Contents": [{"Key": key, "Size": OBJECTS[key]} for key in keys]}
            yield page | (
                {"CommonPrefixes": [{"Prefix": key} for key in common_prefixes]}
                if common_prefixes
                else {}
            )

    def list_blobs(bucket, prefix, delimiter, page_size):
        assert (bucket, delimiter) == ("bucket", "/")
        pages = (
            type("Page", (list,), {"prefixes": common_prefixes})(
                SimpleNamespace(name=key, size=OBJECTS[key]) for key in keys
            )
            for keys, common_prefixes in paginate_objects(prefix, page_size)
        )
        return SimpleNamespace(pages=pages)

    s3 = SimpleNamespace(
        get_paginator=lambda operation: SimpleNamespace(paginate=paginate)
    )
    monkeypatch.setitem(
        sys.modules, "boto3", SimpleNamespace(client=lambda service: s3)
    )
    cloud_storage = SimpleNamespace(
        Client=lambda: SimpleNamespace(list_blobs=list_blobs)
    )
    monkeypatch.setitem(sys.modules, "google.cloud.storage", cloud_storage)
    monkeypatch.setattr(listing, "PAGE_ENTRIES", 2)
    expected = [
        [("u/a.plt", 5, False)],
        [("u/b.plt", 6, False), ("u/sub", 0, True)],
        [("u/z.plt", 8, False)],
    ]
    assert collect_listing_batches(f"{scheme}://bucket/top", "u") == expected
