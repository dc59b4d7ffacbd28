"""Substring deduplication: keep each passage only in the first document that contains it."""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm import parcels, suffix_trees
from trailmill.llm.arrays import (
    CHUNK_BYTES,
    RaggedArray,
    byte_lengths,
    flatten_lists,
    chunk_by_size,
    sanitize_text,
)
from trailmill.llm.spreading import scratch_space, settle
from trailmill.llm.suffixes import (
    DOCUMENT_KEY,
    in_text_order,
    mark_windows,
    suffixes_of,
)
from trailmill.plans.frames import aggregate
from trailmill.plans.skew import get_shuffle_partitions

# Words per suffix group. Building a group's subtrees takes at most about 60 bytes per word.
GROUP_WORDS = 2_000_000

# Approximate amount of source text per partition of seeds and matches.
_PARTITION_BYTES = 8 << 20

_SPAN_SCHEMA = "doc_id BIGINT, version INT, start INT, n_words BIGINT, source_id BIGINT"
_REMOVAL_RESULT_TYPE = "STRUCT<kept: BINARY, n_words: BIGINT, n_removed: BIGINT>"
_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")
_WHITESPACE = re.compile(rb"\s*")
_SPACE_BEFORE_WORD = re.compile(rb"\s(?=\S)")


def find_repeats(
    docs: DataFrame, min_words: int = 13, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return `doc_id, version, start, n_words, source_id` for text spans duplicated in documents with lower ids.

    A span is a maximal run of words covered by matches of at least `min_words` words, and `source_id` is a
    document containing one of those matches. `start` is a zero-based word offset, and `version` is the `hash` of
    the text. `group_words` bounds per-task memory and does not affect the spans. `docs` is read several times,
    so it should be materialized.
    """
    if min_words < 1 or group_words < 1:
        raise ValueError("min_words and group_words must be positive")
    valid_docs = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), _text_version(), sanitize_text()
    )
    n_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_partitions = max(
        n_bytes // _PARTITION_BYTES, get_shuffle_partitions(docs.sparkSession)
    )
    marks = mark_windows(valid_docs, min_words, n_partitions)
    n_words = marks.selectExpr("coalesce(sum(n_words), 0)").first()[0]
    suffix_fn = partial(suffixes_of, min_words=min_words)
    groups = suffix_trees.group_by_first_word(
        valid_docs.join(marks, DOCUMENT_KEY), suffix_fn, n_words, group_words
    )
    with scratch_space() as materialize:
        groups = suffix_trees.split_oversized_groups(
            groups, min_words, group_words, materialize
        )
        matches = parcels.shuffle_payloads(
            suffix_trees.find_earlier_matches(groups, min_words, n_partitions)
        )
        return settle(matches.mapInArrow(_merge_spans, _SPAN_SCHEMA))


def remove_repeats(
    docs: DataFrame,
    min_words: int = 13,
    group_words: int = GROUP_WORDS,
    keep_spacing: bool = True,
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, and add or replace `n_words` and `n_removed`.

    Words are split on ASCII whitespace and compared exactly. Each word is removed with its trailing whitespace;
    all other text and columns are preserved. Duplicates are detected on the original input, in texts of any
    length, and repeats within one document are kept. Null, empty and short texts, and rows with a null id, are
    returned unchanged. Rows with the same id are not deduplicated against each other. Empty input returns no rows.

    If `keep_spacing` is false, every text, including null, becomes its remaining words joined by single spaces.
    """
    repeats = find_repeats(docs, min_words, group_words)
    doc_spans = aggregate(
        repeats,
        DOCUMENT_KEY,
        "sort_array(collect_list(struct(start, n_words))) AS cuts",
    )
    rows = docs.select("doc_id", _text_version(), F.struct("*").alias("original")).join(
        doc_spans, DOCUMENT_KEY, "left"
    )
    remove_udf = F.arrow_udf(
        lambda texts, spans: _remove_spans_batch(texts, spans, keep_spacing),
        _REMOVAL_RESULT_TYPE,
    )
    rows = rows.select(
        "original",
        F.inline(F.array(remove_udf(F.expr("binary(original.text)"), "cuts"))),
    )
    result = F.col("original").withField(
        "text", F.expr("coalesce(string(kept), original.text)")
    )
    result = result.withField("n_words", F.col("n_words")).withField(
        "n_removed", F.col("n_removed")
    )
    return rows.select(result.alias("result")).select("result.*")


def _text_version() -> Column:
    return F.hash("text").alias("version")


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge adjacent or overlapping matches within each document."""
    for matches in map(in_text_order, parcels.read_partitions(batches)):
        doc_starts = parcels.run_starts(matches["doc_id"], matches["version"])
        start = (
            RaggedArray(
                matches["start"], np.r_[doc_starts, len(matches["start"])]
            ).owners
            << 32
            | matches["start"]
        )
        stop = start + matches["n_words"]
        first = np.flatnonzero(start > np.r_[-1, np.maximum.accumulate(stop)[:-1]])
        yield pa.record_batch(
            {
                **{name: matches[name][first] for name in (*DOCUMENT_KEY, "start")},
                "n_words": np.maximum.reduceat(stop, first) - start[first],
                "source_id": np.minimum.reduceat(matches["source_id"], first),
            }
        )


def _remove_spans_batch(
    texts: pa.Array, cuts: pa.Array, keep_spacing: bool
) -> pa.Array:
    dtype = pa.struct(
        {"kept": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
    )
    chunks = []
    for first, last in chunk_by_size(byte_lengths(texts), CHUNK_BYTES):
        spans, offsets = flatten_lists(cuts[first:last])
        spans = list(zip(*(field.to_numpy().tolist() for field in spans.flatten())))
        rows = zip(texts[first:last].to_pylist(), offsets, offsets[1:])
        chunks.append(
            pa.array(
                [
                    _remove_spans(text or b"", spans[begin:end], keep_spacing)
                    for text, begin, end in rows
                ],
                dtype,
            )
        )
    return pa.concat_arrays(chunks)


def _remove_spans(
    text: bytes, spans: list[tuple[int, int]], keep_spacing: bool
) -> tuple[bytes | None, int, int]:
    """Return the remaining text (None to keep the original), the original word count and the removed word count."""
    if keep_spacing and not spans:
        return None, sum(len(chunk.split()) for chunk in _iter_text_slices(text)), 0
    split, separator = (
        (_WORD_AND_WHITESPACE.findall, b"") if keep_spacing else (bytes.split, b" ")
    )
    chunks = [_WHITESPACE.match(text)[0]] if keep_spacing else []
    pending_spans = spans[::-1]
    n_words = n_retained = cursor = 0
    for words in map(split, _iter_text_slices(text)):
        retained_words = []
        while pending_spans and pending_spans[-1][0] < n_words + len(words):
            start, span_length = pending_spans.pop()
            retained_words += words[cursor - n_words : start - n_words]
            cursor = start + span_length
        retained_words += words[cursor - n_words :]
        if retained_words:
            chunks.append(separator.join(retained_words))
        n_words = n_words + len(words)
        n_retained = n_retained + len(retained_words)
        cursor = max(cursor, n_words)
    return separator.join(chunks), n_words, n_words - n_retained


def _iter_text_slices(text: bytes) -> Iterator[bytes]:
    """Yield slices of about `CHUNK_BYTES`, splitting only at the start of a word."""
    start = 0
    while boundary := _SPACE_BEFORE_WORD.search(text, start + CHUNK_BYTES):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]
