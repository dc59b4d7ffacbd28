import pytest

from tests import awkward
from tests.building import (
    at,
    make_delivery_tables,
    format_label_line,
    make_track_file,
    write_delivery_tree,
)
from tests.comparison import assert_rows_equal
from trailmill.jobs import loading
from trailmill.sources import listing
from trailmill.sources.folder_tree import SPLIT_BYTES, read_folder_tree


@pytest.mark.parametrize("split_bytes", [SPLIT_BYTES, 57])
def test_reads_back_every_folder_and_line(spark, tmp_path, split_bytes):
    dataset = write_delivery_tree(
        tmp_path / "a b+100%ä", awkward.DELIVERY_FILES, awkward.LABELED_IDS
    )
    delivery = read_folder_tree(spark, dataset, split_bytes)
    for name, rows in make_delivery_tables(
        awkward.DELIVERY_FILES, awkward.LABELED_IDS
    ).items():
        assert_rows_equal(getattr(delivery, name), rows)


def test_handles_files_not_representable_as_tables(spark, tmp_path):
    dataset = write_delivery_tree(tmp_path, {"u/nothing.plt": []})
    content = "\n".join(make_track_file(1, 2)).encode()
    (tmp_path / "Data/outside_any_user.plt").write_bytes(content)
    (tmp_path / "Data/u/no_final_line_feed.plt").write_bytes(content)
    # Append synthetic bytes that are not valid UTF-8.
    (tmp_path / "Data/u/binary.plt").write_bytes(content + b"\xff\xfe\x00\n")
    assert_rows_equal(
        loading.track_file_report(spark, dataset),
        [
            ("u", "nothing.plt", "empty", 0, None, None),
            ("u", "no_final_line_feed.plt", "accepted", 2, at(1), at(2)),
            ("u", "binary.plt", "malformed", 2, None, None),
        ],
    )


def test_missing_dataset_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_folder_tree(spark, str(tmp_path))


def test_reads_users_labeled_ids_and_labels_without_listing_user_folders(
    spark, tmp_path, monkeypatch
):
    files = {
        "u/labels.txt": ["header", format_label_line(at(0), at(5), "bus")],
        "u/t.plt": make_track_file(1),
        "v/": [],
        "w/": [],
    }
    dataset = write_delivery_tree(tmp_path, files, ["u", "v"])
    mounted_pager = listing.mounted_pager

    def list_root_only(root, folder):
        if folder:
            raise PermissionError(folder)
        return mounted_pager(root)(folder)

    monkeypatch.setitem(
        listing.PAGERS, "file", lambda root: lambda folder: list_root_only(root, folder)
    )
    assert_rows_equal(
        loading.scan_labels(spark, dataset), [("u", 2, at(0), at(5), "bus")]
    )
    assert_rows_equal(
        loading.load_users(spark, dataset), [("u", True), ("v", True), ("w", False)]
    )
    with pytest.raises(Exception, match="PermissionError"):
        loading.scan_track_files(spark, dataset)
    monkeypatch.setitem(listing.PAGERS, "file", None)
    assert_rows_equal(loading.scan_labeled_ids(spark, dataset), [("u",), ("v",)])
