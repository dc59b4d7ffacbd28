import hashlib

import pytest

from tests.llm.corpus import make_documents_df, frame, sorted_rows, table
from trailmill.llm import merkle


def reference_root_hash(text: str | None) -> str:
    def digest(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += digest(f"p{line}")
        if not line or digest(f"p{line}")[0] in "01":
            sections.append("")
    return digest(
        "r" + "".join(digest(f"s{section}") for section in sections if section)
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark, small_sample):
    texts = [doc["text"] for doc in table(small_sample, "documents")]
    texts += [
        None,
        "",
        "\n",
        "a\nb",
        "a\nb",
        "a\n\nb",
        "a\nb\n",
        "a\r\nb",
        "b\na",
        "😀",
    ]
    texts.append("\n".join(map(str, range(10**5))))
    trees = merkle.with_tree(
        make_documents_df(
            spark,
            [(None, text) for text in texts],
            "tree",
            "leaves",
            "line",
            "n",
            "cuts",
        )
    )
    roots = [row.root for row in trees.select("tree.root").collect()]
    assert roots == [reference_root_hash(text) for text in texts]
    assert len(set(roots)) == len({text or "" for text in texts})


def test_similarity_is_fraction_of_text_in_shared_paragraphs(spark, capsys):
    long_text = "\n".join(f"{n:09}" for n in range(50_000))
    pairs = [
        ("a\nb", "a\nb"),
        (None, ""),
        ("a", "b"),
        ("", "a"),
        ("aaa\nb", "aaa\ncc"),
        ("a\nb", "b\na"),
    ]
    pairs_df = frame(
        spark, [*pairs, (long_text, long_text[:250_000])], "x STRING, y STRING"
    )
    trees = pairs_df.select(
        merkle.merkle_tree("x").alias("a"), merkle.merkle_tree("y").alias("b")
    )
    similarities = trees.select(merkle.tree_similarity("a", "b"))
    assert [row[0] for row in similarities.collect()] == pytest.approx(
        [1, 1, 0, 0, 6 / 10, 4 / 5, 2 / 3], abs=1e-4
    )
    similarities.explain()
    assert "Python" not in capsys.readouterr().out


def test_diff_locates_added_and_removed_paragraphs(spark):
    lines = [f"line {n}" for n in range(300)]
    edited = [*lines[:10], "inserted", *lines[10:200], "changed", *lines[201:]]
    before = [
        (1, "\n".join(lines)),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (5, "x\nx\nx"),
        (None, "a"),
    ]
    after = [(1, "\n".join(edited)), (2, "same"), (4, None), (5, "x\nx")]
    edits = merkle.diff_paragraphs(
        *(
            merkle.with_tree(make_documents_df(spark, rows, "change"))
            for rows in (before, after)
        )
    )
    assert sorted_rows(edits.drop("section")) == [
        (1, "added", 10, 8),
        (1, "added", 201, 7),
        (1, "removed", 200, 8),
        (3, "removed", 0, 4),
        (4, "added", 0, 0),
        (5, "removed", 2, 1),
    ]


def test_empty_table(spark):
    trees = merkle.with_tree(make_documents_df(spark, []))
    assert trees.collect() == merkle.diff_paragraphs(trees, trees).collect() == []
