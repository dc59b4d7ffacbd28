import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import frame, sorted_rows, table, with_extra_columns
from trailmill.llm import jobs
from trailmill.llm.manifest import (
    PROOF_TYPE,
    TreeConfig,
    build_manifest,
    compute_root_from_proof,
    find_missing_subtrees,
    verify_manifest,
)

SCHEMA = "id BIGINT, part STRING, text STRING"
FIELDS = ["id", "part", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(values) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(leaves: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the root hash and each leaf's inclusion proof, as `(before, after)` sibling hashes per level."""
    level, positions, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        groups = [
            level[start : start + fanout] for start in range(0, len(level), fanout)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, fanout) for position in positions)
        ):
            proof.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        level, positions = [digest(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return level[0], proofs


def reference_manifest(leaves: list[tuple], fanout: int = 8) -> list[tuple]:
    """Build `(key, partition, leaf, subroot, root, proof)` rows from `(key, partition, leaf)` rows."""
    partitions = defaultdict(list)
    for key, partition, leaf in sorted(
        leaves, key=lambda row: (row[0] is not None, row[0] or 0, row[2])
    ):
        partitions[partition].append((key, leaf))
    names = sorted(
        partitions, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        reference_merkle_tree([leaf for _, leaf in partitions[name]], fanout)
        for name in names
    ]
    root, upper_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (key, name, leaf, subroot, root, proof + upper_proof)
        for name, (subroot, proofs), upper_proof in zip(names, trees, upper_proofs)
        for (key, leaf), proof in zip(partitions[name], proofs)
    ]


def entries(manifest) -> list[tuple]:
    return sorted_rows(
        [(*row[:-1], [tuple(step) for step in row.proof]) for row in manifest.collect()]
    )


@pytest.mark.parametrize("shape", [TreeConfig(), TreeConfig(fanout=3, block_digits=2)])
def test_matches_reference_tree_at_level_boundaries(spark, shape, no_coalescing):
    rng = random.Random(1)
    sizes = {
        None: 3,
        "": 1,
        "B": 2,
        "a": 8,
        "b": 9,
        "c": 10,
        "d": 64,
        "é": 65,
        "\uffee": 82,
        "😀": 513,
    }
    rows = [
        (rng.randrange(-(10**12), 10**12), partition, f"t{n}")
        for partition, size in sizes.items()
        for n in range(size)
    ]
    rows += [
        (None, "odd", None),
        (None, "odd", ""),
        (1, "odd", "-"),
        (1, "odd", "é" * 500_000),
    ]
    rows += [(2, "odd", "x")] * 20
    rng.shuffle(rows)
    docs = with_extra_columns(
        frame(spark, rows, SCHEMA), "leaf", "rank", "tree", "hash", "below"
    )
    manifest = build_manifest(docs, "id", "part", FIELDS, keep=["leaf"], shape=shape)
    assert entries(manifest) == sorted_rows(
        reference_manifest(
            [(*row[:2], reference_leaf_hash(row)) for row in rows], shape.fanout
        )
    )
    assert manifest.where(compute_root_from_proof("leaf") != F.col("root")).isEmpty()
    assert find_missing_subtrees(manifest, manifest.first().root).isEmpty()


def test_single_leaf_is_root_and_empty_input_yields_empty_manifest(spark):
    leaf = reference_leaf_hash((7, "en", "x"))
    manifest = build_manifest(
        frame(spark, [(7, "en", "x")], SCHEMA), "id", "part", FIELDS
    )
    assert entries(manifest) == [(7, "en", leaf, leaf, leaf, [])]
    assert build_manifest(frame(spark, [], SCHEMA), "id", "part", FIELDS).isEmpty()
    with pytest.raises(ValueError):
        TreeConfig(fanout=1)


def test_verification_reports_status_per_key(spark):
    rows = [(n, "en", f"t{n}") for n in range(6)] + [(None, None, None)] * 2
    manifest = build_manifest(frame(spark, rows, SCHEMA), "id", "part", FIELDS)
    root = reference_manifest([(*row[:2], reference_leaf_hash(row)) for row in rows])[
        0
    ][4]
    # Simulate tampering: row 5 is rewritten together with its leaf hash in the manifest.
    modified_rows = [
        rows[0],
        (1, "en", "T1"),
        rows[3],
        rows[3],
        rows[4],
        (5, "en", "new"),
        (9, "en", "t9"),
        *rows[6:],
    ]
    forged_manifest = manifest.withColumn(
        "leaf", F.expr(f"IF(id = 5, '{reference_leaf_hash(modified_rows[5])}', leaf)")
    )
    statuses = dict(
        verify_manifest(
            frame(spark, modified_rows, SCHEMA), forged_manifest, root, "id", FIELDS
        ).collect()
    )
    expected_failures = {
        1: "changed",
        2: "missing",
        3: "unlisted",
        5: "forged",
        9: "unlisted",
    }
    assert statuses == {0: "intact", 4: "intact", None: "intact", **expected_failures}


def test_detects_dropped_manifest_rows_from_remaining_proofs(spark):
    leaves = [reference_leaf_hash([min(n, 20)]) for n in range(29)]
    root, proofs = reference_merkle_tree(leaves, 3)
    manifest_rows = list(zip(leaves, proofs))

    def collect_missing_subtrees(rows: list[tuple]) -> list[tuple]:
        manifest = with_extra_columns(
            frame(spark, rows, f"leaf STRING, proof {PROOF_TYPE}"), "place", "steps"
        )
        return sorted_rows(find_missing_subtrees(manifest, root))

    assert collect_missing_subtrees(manifest_rows) == []
    assert collect_missing_subtrees([]) == [([], root)]
    # Simulate tampering: a forged leaf, a null proof, and a leaf that pads its siblings to claim a duplicate's position.
    (before, after), *upper_proof = proofs[22]
    forged_rows = [
        (reference_leaf_hash(["new"]), proofs[4]),
        (leaves[4], None),
        (leaves[22], [([*before, ""], after), *upper_proof]),
    ]
    remaining_rows = [
        row for n, row in enumerate(manifest_rows) if n not in (4, *range(9, 18), 23)
    ]
    expected = [
        ([0, 0, 1, 1], leaves[4]),
        ([0, 1], reference_merkle_tree(leaves[9:18], 3)[0]),
        ([0, 2, 1, 2], leaves[23]),
    ]
    assert collect_missing_subtrees(remaining_rows + forged_rows) == sorted_rows(
        expected
    )


def test_sample_document_manifest_matches_reference(spark, sample, output):
    docs = table(sample, "documents")
    leaves = [
        (
            doc["doc_id"],
            doc["lang"],
            reference_leaf_hash(doc[name] for name in jobs.MANIFEST_FIELDS),
        )
        for doc in docs
    ]
    assert entries(jobs.document_manifest(spark, sample, output)) == sorted_rows(
        reference_manifest(leaves)
    )
