"""Near-duplicate detection with SimHash (Charikar, 2002), using anchor-point covering to find similar pairs."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trailmill.llm.arrays import (
    concat_string_bytes,
    hash_slices,
    concat_ranges,
    split_words,
    wrap_strings,
    iter_text_slices,
    with_text_columns,
)
from trailmill.llm.covering import Segment, choose_covering_code, find_spanning_edges
from trailmill.llm.spreading import attach, settle
from trailmill.plans.components import connected_components
from trailmill.plans.frames import aggregate
from trailmill.plans.skew import broadcast_if_small, get_shuffle_partitions


def with_fingerprint(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add or replace `fingerprint`, whose bits are those set in over half of the text's shingle hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased; every occurrence counts. A text shorter
    than `shingle_words` words is one shingle. A null, empty or blank text has the fingerprint 0.
    """
    return with_text_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint BIGINT",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for every `doc_id, text` row; other columns are ignored.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and each connected
    component is labeled with its lowest id. Texts are never truncated, and texts with no words are matched like
    any others. Duplicate rows are preserved, and rows with a null id are dropped. Empty input returns no rows.
    """
    valid_docs = docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    return group_fingerprints(
        settle(with_fingerprint(valid_docs, shingle_words).drop("text")), max_distance
    )


def group_fingerprints(
    rows: DataFrame, max_distance: int = 4, code: list[Segment] | None = None
) -> DataFrame:
    """Add `component_id` to materialized `doc_id, fingerprint` rows, searching each distinct fingerprint once."""
    distinct = aggregate(
        rows, ["fingerprint"], "min(doc_id) AS node", "count(*) AS n_rows"
    )
    distinct = settle(
        distinct.repartition(get_shuffle_partitions(rows.sparkSession), "node")
    )
    edges = find_spanning_edges(
        distinct,
        max_distance,
        code or choose_covering_code(max_distance, distinct.count()),
    )
    components = distinct.join(connected_components(settle(edges)), "node", "left")
    components = settle(
        components.selectExpr(
            "fingerprint", "n_rows", "coalesce(component, node) AS component_id"
        )
    )
    return attach(rows, components, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, for the lowest document id in each `find_near_duplicates` component.

    If several rows share that id, the one with the lowest text hash is kept. Only those rows are aggregated, and
    no other text is shuffled as long as the dropped and duplicate ids are few enough to broadcast.
    """
    components = find_near_duplicates(docs, shingle_words, max_distance)
    ids = aggregate(
        components,
        ["doc_id"],
        "count(*) > 1 AS repeats",
        "bool_or(doc_id = component_id) AS is_first",
    )
    affected = settle(ids.where("repeats OR NOT is_first"))
    n_affected, n_duplicate_ids = affected.selectExpr(
        "count(*)", "count_if(is_first)"
    ).first()
    unaffected = docs.where("doc_id IS NOT NULL").join(
        broadcast_if_small(affected, n_affected), "doc_id", "left_anti"
    )
    duplicates = docs.join(
        broadcast_if_small(affected.where("is_first"), n_duplicate_ids),
        "doc_id",
        "left_semi",
    )
    duplicates = duplicates.selectExpr("doc_id", "struct(*) AS doc")
    deduplicated = aggregate(
        duplicates, ["doc_id"], "min_by(doc, xxhash64(doc.text)) AS doc"
    )
    return unaffected.union(deduplicated.select("doc.*")).select(
        *(f"`{name}`" for name in docs.columns)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    votes = np.zeros((len(texts), 64), np.int64)
    for rows, chunk in iter_text_slices(texts, overlap=shingle_words - 1):
        votes[rows] += _compute_bit_votes(chunk, shingle_words)
    return [np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()]


def _compute_bit_votes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return, for each text and bit, the number of shingle hashes with that bit set minus the number without."""
    words = split_words(pc.ascii_lower(texts))
    data, offsets = concat_string_bytes(wrap_strings("", words.items, " "))
    length = np.minimum(words.sizes, shingle_words)
    n_shingles = np.where(length > 0, words.sizes - length + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    hashes = hash_slices(
        data, offsets[starts], offsets[starts + np.repeat(length, n_shingles)] - 1
    )

    # Counting the values of each byte is much cheaper than counting each bit.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bits_of_byte = (np.arange(256)[:, None] >> np.arange(8)) & 1
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ bits_of_byte
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(bit_counts) - n_shingles[:, None]
