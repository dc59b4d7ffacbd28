"""Merkle manifest for a table: a single root hash over all rows, plus an inclusion proof for each row.

Each partition has a Merkle tree over its rows, and a top-level tree combines the partition roots (subroots).
The base-`fanout` digits of a leaf's rank encode its path. Each block of leaves is aggregated one digit at a time,
nesting the children in a struct, and then exploded to give every leaf its sibling hashes. Block roots become
the leaves of the next tier, whose proofs are passed down as one extra row in each block's aggregation.
This avoids joining or shuffling proofs per row, and no task holds more than one block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.spreading import scratch_space, settle
from trailmill.plans.frames import aggregate
from trailmill.plans.ranking import with_rank

# Sibling hashes to the left and right of the path, ordered from leaf to root.
PROOF_TYPE = "ARRAY<STRUCT<before: ARRAY<STRING>, after: ARRAY<STRING>>>"

_OUTPUT_COLUMNS = ("leaf", "subroot", "root", "proof")
_HEX_DIGITS = 64


@dataclass(frozen=True)
class TreeConfig:
    """Tree shape: up to `fanout` children per node. `block_digits` (levels per block) only affects performance."""

    fanout: int = 8
    block_digits: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_digits < 1:
            raise ValueError(
                "A tree needs a fanout of at least 2, and a block at least one digit"
            )

    @property
    def block_leaves(self) -> int:
        return self.fanout**self.block_digits


def leaf_hash(*fields: str | Column) -> Column:
    """Return the SHA-256 of the fields as strings, each encoded as `<UTF-8 byte length>:<value>`, or `-` if null."""
    string_cols = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded_cols = (
        F.coalesce(F.concat(F.octet_length(col), F.lit(":"), col), F.lit("-"))
        for col in string_cols
    )
    return F.sha2(F.concat(*encoded_cols), 256)


def compute_root_from_proof(leaf_col: str, proof_col: str = "proof") -> Column:
    """Recompute the root hash from a leaf hash and its inclusion proof."""
    parent_hash_sql = "sha2(concat_ws('', step.before, node, step.after), 256)"
    return F.expr(
        f"aggregate({proof_col}, {leaf_col}, (node, step) -> {parent_hash_sql})"
    )


def proof_digest(proof_col: str = "proof") -> Column:
    """Return the SHA-256 of all sibling hashes in a proof, ordered by level and then from left to right."""
    return F.expr(
        f"sha2(concat_ws('', transform({proof_col}, step -> concat_ws('', step.before, step.after))), 256)"
    )


def build_manifest(
    df: DataFrame,
    key_col: str,
    partition_col: str,
    fields: Sequence[str],
    keep: Sequence[str] = (),
    shape: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Return each row's key, partition and `keep` columns with its `leaf`, `subroot`, `root` and `proof`.

    A leaf is the `leaf_hash` of `fields`, which may be empty or of any length. Leaves are sorted by key within
    a partition, and subroots by the bytes of the partition value as a string, both ascending with nulls first.
    Each group of `fanout` nodes (the last may be smaller) is reduced to the SHA-256 of its concatenated hex
    digests until one node remains. Ties on key are broken by leaf hash, and each duplicate row gets its own leaf.
    Empty input returns no rows. Other columns are ignored, and output columns replace kept ones of the same name.
    """
    passthrough_cols = [
        name
        for name in dict.fromkeys([key_col, partition_col, *keep])
        if name not in _OUTPUT_COLUMNS
    ]
    leaves = df.select(
        F.coalesce(
            F.concat(F.lit(":"), F.col(partition_col).cast("string")), F.lit("")
        ).alias("tree"),
        F.col(key_col).alias("key"),
        leaf_hash(*fields).alias("hash"),
        F.monotonically_increasing_id().alias("copy"),
        F.struct(*passthrough_cols).alias("below"),
    )
    with scratch_space() as materialize_temp:
        nodes = with_rank(
            materialize_temp(leaves), ["key", "hash", "copy"], ["tree"]
        ).drop("key", "copy")
    proofs = _build_proofs(nodes, shape, partial(_build_subroot_proofs, shape=shape))
    return proofs.selectExpr("below.*", "hash AS leaf", "subroot", "root", "proof")


def verify_manifest(
    df: DataFrame, manifest: DataFrame, root: str, key_col: str, fields: Sequence[str]
) -> DataFrame:
    """Verify a table against its manifest and a trusted `root`, returning a `status` per key in either, including null.

    The status is 'forged' if a proof does not resolve to that root. Otherwise it is 'unlisted' if the table has rows
    not in the manifest, 'missing' for the reverse, 'changed' for both, and 'intact' for neither. Duplicates are counted.
    Proofs only establish inclusion: use `find_missing_subtrees` to detect rows deleted from both table and manifest.
    """
    manifest_leaves = manifest.select(
        key_col, "leaf", F.lit(-1), ~compute_root_from_proof("leaf").eqNullSafe(root)
    )
    table_leaves = df.select(key_col, leaf_hash(*fields), F.lit(1), F.lit(False))
    all_leaves = manifest_leaves.union(table_leaves).toDF(
        "key", "leaf", "n", "is_forged"
    )
    count_diffs = aggregate(
        all_leaves,
        ["key", "leaf"],
        "sum(n) AS surplus",
        "bool_or(is_forged) AS is_forged",
    )
    status_sql = """CASE WHEN bool_or(is_forged) THEN 'forged'
                     WHEN min(surplus) < 0 AND max(surplus) > 0 THEN 'changed'
                     WHEN min(surplus) < 0 THEN 'missing'
                     WHEN max(surplus) > 0 THEN 'unlisted'
                     ELSE 'intact' END"""
    return aggregate(count_diffs, ["key"], status_sql).toDF(key_col, "status")


def find_missing_subtrees(manifest: DataFrame, root: str) -> DataFrame:
    """Return `place, hash` for each maximal subtree of a trusted `root` with no valid leaf proof in the manifest.

    The result is empty if and only if the manifest is complete. Each proof lists the siblings along its path, so
    the remaining rows reveal the deleted ones. `place` is the path of 0-based child indices from the root, and the
    `hash` of a single row is its leaf hash. Forged and null proofs are ignored, and a duplicated proof does not
    cover another copy of its row. If there are no valid proofs, the root itself is returned with an empty `place`.
    """
    valid_proofs = manifest.where(compute_root_from_proof("leaf") == root).selectExpr(
        "reverse(proof) AS steps"
    )
    if valid_proofs.isEmpty():
        return manifest.sparkSession.sql(
            "SELECT CAST(array() AS ARRAY<BIGINT>) AS place, ? AS hash", [root]
        )
    # The root authenticates the concatenated sibling hashes, but not how a proof splits them into array elements.
    path_sql = f"transform(steps, step -> length(concat_ws('', step.before)) DIV {_HEX_DIGITS}) AS place"
    proof_steps = valid_proofs.selectExpr(
        path_sql, "posexplode(steps) AS (depth, step)"
    ).selectExpr(
        "slice(place, 1, depth) AS parent",
        "place[depth] AS child",
        f"concat_ws('', step.before, space({_HEX_DIGITS}), step.after) AS hashes",
    )
    nodes = aggregate(
        proof_steps,
        ["parent"],
        "collect_set(child) AS visited",
        "any_value(hashes) AS hashes",
    )
    unvisited_sql = f"explode(array_except(sequence(0L, length(hashes) DIV {_HEX_DIGITS} - 1), visited)) AS child"
    return nodes.selectExpr("parent", "hashes", unvisited_sql).selectExpr(
        "array_append(parent, child) AS place",
        f"substr(hashes, int(child) * {_HEX_DIGITS} + 1, {_HEX_DIGITS}) AS hash",
    )


def _build_proofs(
    nodes: DataFrame,
    shape: TreeConfig,
    build_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add `proof, subroot, root` to `tree, rank, n_ranked, hash, below`, using `build_root_proofs` for tree roots."""
    block_size = shape.block_leaves
    blocks = _aggregate_blocks(nodes.withColumn("below", F.lit(0)), shape)
    block_roots = settle(
        blocks.selectExpr(
            "tree",
            "block AS rank",
            f"(n_ranked - 1) DIV {block_size} + 1 AS n_ranked",
            "hash",
            "0 AS below",
        )
    )
    block_proofs = (
        build_root_proofs(block_roots)
        if block_roots.where("rank > 0").isEmpty()
        else _build_proofs(block_roots, shape, build_root_proofs)
    )
    proof_rows = block_proofs.selectExpr(
        "tree", f"rank * {block_size} AS rank", "struct(proof, subroot, root) AS above"
    )
    return _explode_blocks(
        _aggregate_blocks(
            nodes.unionByName(proof_rows, allowMissingColumns=True), shape, "above"
        ),
        shape,
    )


def _build_subroot_proofs(subroots: DataFrame, shape: TreeConfig) -> DataFrame:
    def build_root_proof(root: DataFrame) -> DataFrame:
        return root.selectExpr(
            "*",
            f"CAST(array() AS {PROOF_TYPE}) AS proof",
            "hash AS subroot",
            "hash AS root",
        )

    nodes = with_rank(
        subroots.selectExpr("tree AS below", "hash").withColumn("tree", F.lit("")),
        ["below"],
        ["tree"],
    )
    proofs = _build_proofs(nodes, shape, build_root_proof)
    return proofs.selectExpr(
        "below AS tree", "0L AS rank", "proof", "hash AS subroot", "root"
    )


def _aggregate_blocks(
    nodes: DataFrame, shape: TreeConfig, *passthrough_cols: str
) -> DataFrame:
    """Aggregate to one row per `tree, block`, with its `hash` and its nodes nested in `below`, in a single shuffle."""
    digit_cols = [f"digit_{level}" for level in range(shape.block_digits)]
    df = nodes.selectExpr(
        "*",
        f"rank DIV {shape.block_leaves} AS block",
        *(
            f"int(rank DIV {shape.fanout**level} % {shape.fanout}) AS {digit_col}"
            for level, digit_col in enumerate(digit_cols)
        ),
    ).repartition("tree", "block")
    for level, digit_col in enumerate(digit_cols):
        children_sql = f"collect_list(struct({digit_col} AS digit, hash, below)) FILTER (WHERE hash IS NOT NULL)"
        df = aggregate(
            df,
            ["tree", "block", *digit_cols[level + 1 :]],
            f"array_sort({children_sql}, (one, other) -> one.digit - other.digit) AS below",
            *(
                f"any_value({name}, true) AS {name}"
                for name in ("n_ranked", *passthrough_cols)
            ),
        ).selectExpr(
            "*",
            f"IF({_has_level(level, shape)}, sha2(concat_ws('', below.hash), 256), below[0].hash) hash",
        )
    return df


def _explode_blocks(blocks: DataFrame, shape: TreeConfig) -> DataFrame:
    """Explode the nested nodes top-down, prepending each child's sibling hashes to its parent's proof."""
    df = blocks.selectExpr("tree", "n_ranked", "block AS rank", "below", "above.*")
    shared_cols = ("tree", "n_ranked", "subroot", "root")
    step_sql = f"struct(slice(below.hash, 1, n) AS before, slice(below.hash, n + 2, {shape.fanout}) AS after)"
    for level in reversed(range(shape.block_digits)):
        proof_sql = (
            f"IF({_has_level(level, shape)}, concat(array({step_sql}), proof), proof)"
        )
        child_sql = f"struct(rank * {shape.fanout} + n AS rank, child.hash AS hash, child.below AS below, {proof_sql} AS proof)"
        df = df.selectExpr(
            *shared_cols, f"inline(transform(below, (child, n) -> {child_sql}))"
        )
    return df


def _has_level(level: int, shape: TreeConfig) -> str:
    """Return SQL testing whether a tree has multiple nodes at this level of its tier. A single node is not rehashed."""
    return f"n_ranked > {shape.fanout**level}"
