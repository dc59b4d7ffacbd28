"""NumPy and Arrow helpers for code that runs on executors."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from trailmill.schemas import column_names

# Target text size per kernel call. Kernels use tens of bytes of memory per byte of input.
CHUNK_BYTES = 2 << 20

# Matches the seed of Spark's `xxhash64`, so Python and SQL produce the same hash for a string.
HASH_SEED = 42

_WORD_END_PATTERN = re.compile(rb"(?<=\S)\s")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Variable-length lists stored as flat values and offsets: list i is `items[bounds[i]:bounds[i + 1]]`."""

    items: pa.Array | np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each item."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + sizes[i])`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list to a float with `ufunc`, such as its sum or maximum. Empty lists return 0."""
    result = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=float)
    return result


def flatten_lists(lists: pa.ListArray) -> RaggedArray:
    return RaggedArray(
        lists.flatten(), sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    )


def split_words(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    non_empty = byte_lengths(tokens) > 0
    return (
        RaggedArray(tokens, offsets)
        if non_empty.all()
        else RaggedArray(tokens.filter(non_empty), sizes_to_offsets(non_empty)[offsets])
    )


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).fill_null(0).to_numpy()


def concat_string_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `strings` and their offsets. The input must not contain nulls."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings),
        pa.scalar("", strings.type),
    )
    return joined[0].as_buffer().to_pybytes(), sizes_to_offsets(byte_lengths(strings))


def wrap_strings(before: str, strings: pa.Array, after: str) -> pa.Array:
    before, after, separator = (
        pa.scalar(text, strings.type) for text in (before, after, "")
    )
    return pc.binary_join_element_wise(before, strings, after, separator)


def hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    hashes = [
        xxh64_intdigest(data[start:stop], HASH_SEED)
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.array(hashes, np.uint64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = concat_string_bytes(strings)
    return hash_slices(data, offsets[:-1], offsets[1:])


def hash_words(words: pa.Array) -> np.ndarray:
    """Like `hash_strings`, but hashes each distinct value once, which is faster for low-cardinality input."""
    encoded = words.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` symbols starting at each position, zero-padding the end of the input."""
    padded = np.r_[symbols.astype(np.uint64), np.zeros(length, np.uint64)]
    hashes = np.zeros(len(symbols), np.uint64)
    for offset in range(length):
        hashes += padded[offset : offset + len(symbols)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges, each with a total size below `limit` excluding its last item."""
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of roughly `CHUNK_BYTES` of text."""
    for batch in batches:
        for start, stop in chunk_by_size(byte_lengths(batch[column]), CHUNK_BYTES):
            yield batch[start:stop]


def iter_text_slices(
    texts: pa.Array, overlap: int = 0, cut: re.Pattern = _WORD_END_PATTERN
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield `(row_slice, texts)` pairs for a chunk, splitting an oversized last text into several slices.

    Only the last text in a chunk can be oversized. It is split at whitespace matched by `cut`, and each slice
    includes the first `overlap` words of the next. Every resulting slice has more than `overlap` words.
    """
    n_short = len(texts) - int(
        len(texts) > 0 and texts[-1].as_buffer().size > CHUNK_BYTES
    )
    if n_short or not len(texts):
        yield slice(0, n_short), texts[:n_short]
    if n_short == len(texts):
        return
    data = memoryview(texts[-1].as_buffer())
    start = 0
    last_row = slice(n_short, None)
    overlap_pattern = re.compile(rb"(?:\s++\S++){%d}(?=\s++\S)" % overlap)
    while (boundary := cut.search(data, start + CHUNK_BYTES)) and (
        overlap_match := overlap_pattern.match(data, boundary.start())
    ):
        yield last_row, pa.array([bytes(data[start : overlap_match.end()])], texts.type)
        start = boundary.start()
    yield last_row, pa.array([bytes(data[start:])], texts.type)


def iter_word_slices(
    texts: pa.Array, overlap: int = 0
) -> Iterator[tuple[slice, RaggedArray, int]]:
    """For each slice from `iter_text_slices`, yield its rows, its words and its word offset in the original text."""
    prev_rows, next_offset = None, 0
    for rows, text_slice in iter_text_slices(texts, overlap):
        words = split_words(text_slice)
        word_offset = next_offset if rows == prev_rows else 0
        yield rows, words, word_offset
        prev_rows = rows
        next_offset = word_offset + len(words.items) - overlap


def sanitize_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.expr("make_valid_utf8(coalesce(text, '')) AS text")


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise retain each allocator's peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_text_columns(
    docs: DataFrame, kernel: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns that `kernel` computes from `text`, replacing existing columns with the same names."""
    output_cols = column_names(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = (
                texts[start:stop]
                for start, stop in chunk_by_size(byte_lengths(texts), CHUNK_BYTES)
            )
            yield pa.concat_arrays(
                [
                    pa.StructArray.from_arrays(kernel(chunk), output_cols)
                    for chunk in chunks
                ]
            )
        release_memory()

    # Wrapping the UDF in a generator (`inline`) stops the optimizer from duplicating it in downstream filters.
    result_col = F.arrow_udf(compute, StructType.fromDDL(schema))(sanitize_text())
    return docs.drop(*output_cols).select("*", F.inline(F.array(result_col)))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_chunk = min(len(batch) * CHUNK_BYTES // max(batch.nbytes, 1), 1024) + 1
        for start in range(0, len(batch), rows_per_chunk):
            yield from batch[start : start + rows_per_chunk].to_pylist()


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func`, typically a parser or serializer."""
    return map_batches_to_rows(rows, lambda batches: func(iter_rows(batches)), schema)


def map_batches_to_rows(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and buffer its output rows into batches by byte size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in func(batches):
            buffer.append(row)
            n_bytes += sum(
                8 + len(value) if isinstance(value, str | bytes) else 8
                for value in row.values()
            )
            if n_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
        release_memory()

    return rows.mapInArrow(process_partition, schema)
