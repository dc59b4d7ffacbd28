"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Chunks of equal length are interchangeable, so bin packing is planned on the length histogram, which has
at most `capacity` entries. Each chunk is then assigned a position from its rank among chunks of the same
length. The result matches a single pass over the whole corpus, regardless of its size or partitioning.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from trailmill.llm.spreading import settle, with_exclusive_prefix_sum
from trailmill.llm.tokens import with_token_columns
from trailmill.plans.frames import aggregate
from trailmill.plans.skew import broadcast_if_small


class Placement(NamedTuple):
    """Assignment of `n_pieces` equal-length chunks, from `first_rank`, to consecutive sequences at `first_offset`."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    vocabulary: str | None = None,
    *passthrough_cols: str,
) -> DataFrame:
    """Tokenize documents and split them into chunks, returning `doc_id, piece, start, length, ids`.

    Each document's token ids are followed by `end_id` and encoded as little-endian uint32. Any document longer
    than `capacity` is split into full-size chunks, of which only the first may be shorter. Null or empty text
    produces only `end_id`. Every row is treated as a document, including duplicates and rows with a null id.
    Other columns are dropped unless listed in `passthrough_cols`.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    chunk_fn = partial(_chunk_tokens, capacity=capacity, end_id=end_id)
    texts = docs.select("doc_id", "text", *passthrough_cols)
    tokenized = with_token_columns(
        texts, chunk_fn, "shortfall BIGINT, pieces ARRAY<BINARY>", vocabulary
    )
    start_sql = f"greatest(bigint(piece) * {capacity} - shortfall, 0) AS start"
    chunks = tokenized.selectExpr(
        "doc_id", "shortfall", "posexplode(pieces) AS (piece, ids)", *passthrough_cols
    )
    return chunks.selectExpr(
        "doc_id",
        "piece",
        start_sql,
        "length(ids) DIV 4 AS length",
        "ids",
        *passthrough_cols,
    )


def chunk_documents_with_duplicates(
    docs: DataFrame, capacity: int, end_id: int, vocabulary: str | None = None
) -> DataFrame:
    """Like `chunk_documents`, but tokenize rows with the same id and text once and number them from 0 in `copy`.

    Only rows with duplicate ids are grouped by text. `docs` is scanned three times, so it should be materialized.
    """
    docs = docs.select("doc_id", "text")
    duplicate_ids = (
        aggregate(docs, ["doc_id"], "count(*) AS n")
        .where("n > 1")
        .selectExpr("doc_id AS repeated_id")
    )
    duplicate_ids = settle(duplicate_ids)
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())
    join_condition = F.expr("doc_id <=> repeated_id")
    unique_docs = docs.join(duplicate_ids, join_condition, "left_anti").selectExpr(
        "*", "1L AS n_copies"
    )
    deduplicated = unique_docs.union(
        aggregate(
            docs.join(duplicate_ids, join_condition, "left_semi"),
            docs.columns,
            "count(*)",
        )
    )
    chunks = chunk_documents(deduplicated, capacity, end_id, vocabulary, "n_copies")
    return chunks.selectExpr(
        "* EXCEPT (n_copies)", "explode(sequence(0, n_copies - 1)) AS copy"
    )


def pack(chunks: DataFrame, capacity: int, n_epochs: int = 1) -> DataFrame:
    """Add or replace `sequence_id` and `offset` in rows of `doc_id, piece, length`, keeping all other columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of the same length are ordered
    by a hash of `doc_id`, `piece` and `copy` (if present), and each duplicate row gets its own position.
    Copies are assigned round-robin to `n_epochs` separately packed epochs, so up to that many copies never share
    a sequence. Empty input returns no rows. Raises ValueError if a length is not between 1 and `capacity`.
    """
    copy_sql = "copy" if "copy" in chunks.columns else "NULL"
    epoch_sql = f"pmod(nvl({copy_sql}, 0), {n_epochs}L)" if n_epochs > 1 else "0L"
    key_exprs = (
        "length",
        f"{epoch_sql} AS epoch",
        f"xxhash64(doc_id, piece, {copy_sql}) AS draw",
    )
    keyed_chunks = settle(
        chunks.drop("sequence_id", "offset").selectExpr(
            *key_exprs, "struct(*) AS original"
        )
    )
    length_counts = (
        keyed_chunks.groupBy(
            "epoch", F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)")
        )
        .count()
        .collect()
    )
    placements, n_sequences = [], 0
    for epoch in range(n_epochs):
        epoch_placements = plan_placements(
            {length: n for row_epoch, length, n in length_counts if row_epoch == epoch},
            capacity,
            n_sequences,
        )
        placements += [(epoch, *placement) for placement in epoch_placements]
        n_sequences = max(
            (p.first_sequence + p.n_pieces // p.per_sequence for p in epoch_placements),
            default=n_sequences,
        )
    column_names = ["epoch", *Placement._fields]
    columns = np.array(placements, np.int64).reshape(-1, len(column_names)).T
    plan = keyed_chunks.sparkSession.createDataFrame(
        pa.table(list(columns), column_names)
    )
    return (
        with_exclusive_prefix_sum(
            keyed_chunks, ["epoch", "length"], "draw", "1", "rank"
        )
        .join(broadcast_if_small(plan, len(placements)), ["epoch", "length"])
        .where("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            "original.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, its `ids`, and the `doc_ids` and `lengths` of its chunks in order."""
    sorted_chunks_sql = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    ids_sql = "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids"
    sequences = aggregate(packed_chunks, ["sequence_id"], sorted_chunks_sql)
    return sequences.selectExpr(
        "sequence_id", ids_sql, "parts.doc_id AS doc_ids", "parts.length AS lengths"
    )


def plan_placements(
    histogram: Mapping[int, int], capacity: int, first_sequence: int = 0
) -> list[Placement]:
    """Pair up chunks longer than a third of the capacity, then pack the rest using best-fit decreasing."""
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    plan = _PackingPlan(histogram, capacity, first_sequence)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        while plan.left[length]:
            candidates = (
                other
                for other in large_lengths
                if length + other <= capacity and plan.left[other] > (other == length)
            )
            plan.match(length, next(candidates, None))
    for length in lengths[len(large_lengths) :]:
        while plan.left[length]:
            plan.fit(length)
    return plan.placements


class _PackingPlan:
    """Bin-packing state. Consecutive sequences with the same layout are tracked together as one run."""

    def __init__(
        self, histogram: Mapping[int, int], capacity: int, first_sequence: int
    ):
        self.histogram = histogram
        self.capacity = capacity
        self.left = dict(histogram)
        self.placements: list[Placement] = []
        self.n_sequences = first_sequence
        self.runs_by_gap: list[list[range]] = [[] for _ in range(capacity + 1)]

    def match(self, length: int, paired_length: int | None) -> None:
        """Open as many sequences as the remaining counts allow, each with a large chunk and an optional paired chunk."""
        chunk_lengths = [length, paired_length] if paired_length else [length]
        run = self._open(
            min(
                self.left[chunk_length] // chunk_lengths.count(chunk_length)
                for chunk_length in chunk_lengths
            )
        )
        for chunk_length, offset in zip(chunk_lengths, (0, length)):
            self._place(chunk_length, run, 1, offset)
        self.runs_by_gap[self.capacity - sum(chunk_lengths)].append(run)

    def fit(self, length: int) -> None:
        """Place chunks in the smallest gaps that can hold them. A gap remains the best fit until no more chunks fit."""
        gap = next(
            (gap for gap in range(length, self.capacity) if self.runs_by_gap[gap]),
            self.capacity,
        )
        per_sequence = min(gap // length, self.left[length])
        n_needed = self.left[length] // per_sequence
        run = (
            self.runs_by_gap[gap].pop() if gap < self.capacity else self._open(n_needed)
        )
        if run[n_needed:]:
            self.runs_by_gap[gap].append(run[n_needed:])
        self._place(length, run[:n_needed], per_sequence, self.capacity - gap)
        self.runs_by_gap[gap - per_sequence * length].append(run[:n_needed])

    def _open(self, n_sequences: int) -> range:
        self.n_sequences += n_sequences
        return range(self.n_sequences - n_sequences, self.n_sequences)

    def _place(self, length: int, run: range, per_sequence: int, offset: int) -> None:
        first_rank = self.histogram[length] - self.left[length]
        n_chunks = len(run) * per_sequence
        self.placements.append(
            Placement(length, first_rank, n_chunks, run.start, per_sequence, offset)
        )
        self.left[length] -= n_chunks


def _chunk_tokens(tokens: RaggedArray, capacity: int, end_id: int) -> list:
    """Return each document's shortfall (the unused capacity of its first chunk) and its chunks."""
    ids = np.insert(tokens.items, tokens.bounds[1:], end_id).astype("<u4", copy=False)
    sizes = tokens.sizes + 1
    shortfall = -sizes % capacity
    n_chunks = (sizes + shortfall) // capacity
    end_offsets = np.repeat(
        sizes_to_offsets(sizes)[:-1] - shortfall, n_chunks
    ) + capacity * concat_ranges(np.ones_like(sizes), n_chunks)
    buffers = [
        None,
        pa.py_buffer((4 * np.r_[0, end_offsets]).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    chunks = pa.Array.from_buffers(pa.binary(), len(end_offsets), buffers)
    return [
        shortfall,
        pa.ListArray.from_arrays(sizes_to_offsets(n_chunks).astype(np.int32), chunks),
    ]
