"""Select the candidate suffixes that must be sorted to find repeats in a corpus.

Shuffling every suffix would multiply the size of the corpus. A maximal repeat can only start at a window of
words that occurs twice with different preceding words, and a cheap pass finds a superset of those windows.
Each window gets a seed (a minimizer): the lowest hash among its n-grams of half the window length. Equal
windows have equal seeds, and adjacent windows usually share one, so there are far fewer seeds than words.

- If a seed occurs once, its windows are unique.
- If all its occurrences have the same left context, its windows only continue repeats that started earlier.
- Otherwise each of its windows starts a suffix, which extends to the next unique window or the next suffix.

This classification depends only on a window's words, so all occurrences of a passage are split at the same
positions, and no repeat is lost.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from trailmill.llm import parcels
from trailmill.llm.arrays import (
    RaggedArray,
    iter_rows,
    sizes_to_offsets,
    map_batches_to_rows,
    concat_string_bytes,
    hash_ngrams,
    hash_words,
    map_rows,
    concat_ranges,
    wrap_strings,
    iter_text_chunks,
    iter_word_slices,
)
from trailmill.llm.spreading import scratch_space, settle
from trailmill.plans.skew import broadcast_if_small

# `version` distinguishes different texts that share an id.
DOCUMENT_KEY = ["doc_id", "version"]

# A mark is a run of possibly repeated windows: its start, its length, and whether the windows start suffixes.
_MARK_DTYPE = np.dtype(("<i4", 3))

_SEEDS_BETWEEN_MERGES = 1 << 20

_SEED_SCHEMA = "part BIGINT, n_rows BIGINT, summary BINARY, places BINARY"
_REPEATED_SEED_SCHEMA = "part BIGINT, n_rows BIGINT, verdict BINARY"
_MARKS_SCHEMA = "doc_id BIGINT, version INT, marks BINARY, n_words BIGINT"


def mark_windows(docs: DataFrame, min_words: int, n_partitions: int) -> DataFrame:
    """Return `doc_id, version, marks, n_words`: the possibly repeated windows and their estimated total suffix length.

    Each task pre-aggregates its seeds. The summaries are merged to find the repeated seeds, which are then joined
    back to the seed positions.
    """
    with scratch_space() as materialize:
        seeds = materialize(
            parcels.build_partition_payloads(
                docs,
                partial(_generate_seeds, min_words=min_words),
                "seed",
                n_partitions,
                _build_seed_payload,
                _SEED_SCHEMA,
            )
        )
        repeated_seeds = materialize(
            map_rows(
                parcels.shuffle_payloads(seeds.drop("places")),
                _find_repeated_seeds,
                _REPEATED_SEED_SCHEMA,
            )
        )
        marks = parcels.build_partition_payloads(
            _colocate_repeated_seeds(seeds, repeated_seeds),
            _filter_repeated_positions,
            "doc_id",
            n_partitions,
        )
        group_marks = partial(_group_marks_by_document, min_words=min_words)
        return settle(
            map_batches_to_rows(
                parcels.shuffle_payloads(marks), group_marks, _MARKS_SCHEMA
            )
        )


def suffixes_of(
    marked_texts: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield suffixes as batches of `doc_id, version, start, n_words, label, first_word`.

    `first_word` is the hash of the first word. Each word in a label is followed by a space.
    """
    for chunk in iter_text_chunks(marked_texts):
        mark_bytes, offsets = concat_string_bytes(chunk["marks"])
        doc_idx, start, n_windows = _get_suffix_ranges(
            RaggedArray(
                np.frombuffer(mark_bytes, _MARK_DTYPE), offsets // _MARK_DTYPE.itemsize
            )
        )
        n_words = n_windows + min_words - 1
        labels, first_word_hashes = _extract_labels(
            chunk["text"], doc_idx, start, start + n_words
        )
        yield pa.record_batch(
            {
                **{name: chunk[name].take(doc_idx) for name in DOCUMENT_KEY},
                "start": start.astype(np.int32),
                "n_words": n_words.astype(np.int32),
                "label": pa.array(labels, pa.binary()).view(pa.string()),
                "first_word": first_word_hashes,
            }
        )


def _get_suffix_ranges(marks: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start and window count of each suffix.

    A mark that does not start suffixes extends the suffix that immediately precedes it.
    """
    (start, n_windows, starts_suffix), doc_idx = marks.items.T, marks.owners
    is_contiguous = np.r_[
        False, (doc_idx[1:] == doc_idx[:-1]) & (start[1:] == (start + n_windows)[:-1])
    ]
    n_suffixes = np.where(starts_suffix, n_windows, ~is_contiguous)
    window_offsets = sizes_to_offsets(n_windows)
    return (
        np.repeat(doc_idx, n_suffixes),
        concat_ranges(start, n_suffixes),
        np.diff(
            concat_ranges(window_offsets[:-1], n_suffixes), append=window_offsets[-1]
        ),
    )


def _extract_labels(
    texts: pa.Array, doc_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Return the label and first-word hash of each word range. A label may span several slices."""
    labels = [b""] * len(doc_idx)
    first_word_hashes = np.zeros(len(doc_idx), np.uint64)
    for rows, words, word_offset in iter_word_slices(texts):
        label_idx = np.arange(
            *np.searchsorted(doc_idx, [rows.start, rows.start + len(words.sizes)])
        )
        label_idx = label_idx[
            (stop[label_idx] > word_offset)
            & (start[label_idx] < word_offset + len(words.items))
        ]
        local_start, local_stop = (
            words.bounds[doc_idx[label_idx] - rows.start]
            + bound[label_idx]
            - word_offset
            for bound in (start, stop)
        )
        first_word_hashes[label_idx[local_start >= 0]] = hash_words(
            words.items.take(local_start[local_start >= 0])
        )
        data, byte_offsets = concat_string_bytes(wrap_strings("", words.items, " "))
        for i, byte_start, byte_stop in zip(
            label_idx.tolist(),
            *(
                byte_offsets.take(word_idx, mode="clip").tolist()
                for word_idx in (local_start, local_stop)
            ),
        ):
            labels[i] += data[byte_start:byte_stop]
    return labels, first_word_hashes


def in_text_order(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    columns = {
        name: rows[name].to_numpy(zero_copy_only=False) for name in rows.column_names
    }
    order = np.lexsort([columns[name] for name in ("start", "version", "doc_id")])
    return {name: values[order] for name, values in columns.items()}


def _generate_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per run of windows that share a seed.

    `context` is a hash of the words before the seed, and `opens` is set when there are too few of them.

    Long texts are processed in slices. A seed at a slice boundary may start unnecessary suffixes, but it does so
    consistently at every occurrence.
    """
    seed_words = max(min_words // 2, 1)
    n_candidates = min_words - seed_words + 1
    slices = (
        (chunk, *word_slice)
        for chunk in iter_text_chunks(batches)
        for word_slice in iter_word_slices(chunk["text"], min_words - 1)
    )
    for chunk, rows, words, word_offset in slices:
        windows = concat_ranges(
            words.bounds[:-1], np.maximum(words.sizes - min_words + 1, 0)
        )
        if not len(windows):
            continue
        word_hashes = hash_words(words.items)
        ngram_hashes = hash_ngrams(word_hashes, seed_words).view(np.int64)
        seed_idx = (
            windows
            + sliding_window_view(ngram_hashes, n_candidates).argmin(axis=1)[windows]
        )
        run_starts = np.flatnonzero(np.diff(seed_idx, prepend=-1))
        seed_idx, doc_idx = seed_idx[run_starts], words.owners[windows[run_starts]]
        context = hash_ngrams(word_hashes, n_candidates).view(np.int64)[
            seed_idx - n_candidates
        ]
        yield pa.record_batch(
            {
                **{name: chunk[name][rows].take(doc_idx) for name in DOCUMENT_KEY},
                "start": (
                    windows[run_starts] - words.bounds[doc_idx] + word_offset
                ).astype(np.int32),
                "n_windows": np.diff(run_starts, append=len(windows)).astype(np.int32),
                "seed": ngram_hashes[seed_idx],
                "context": context,
                "opens": seed_idx - n_candidates < words.bounds[doc_idx],
                "repeats": np.zeros(len(run_starts), bool),
            }
        )


def _summarise_seeds(seeds: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate to one row per seed: one of its contexts, whether it `repeats`, and whether it starts suffixes (`opens`)."""
    order = np.argsort(seeds["seed"].to_numpy())
    seed, context, starts_suffix, is_repeated = (
        seeds[name].to_numpy(zero_copy_only=False)[order]
        for name in ("seed", "context", "opens", "repeats")
    )
    run_starts = parcels.run_starts(seed)
    counts = np.diff(run_starts, append=len(seed))
    starts_suffix = np.logical_or.reduceat(
        starts_suffix | (context != np.repeat(context[run_starts], counts)), run_starts
    )
    return pa.record_batch(
        {
            "seed": seed[run_starts],
            "context": context[run_starts],
            "opens": starts_suffix,
            "repeats": is_repeated[run_starts] | (counts > 1),
        }
    )


def _build_seed_payload(part: int, seeds: pa.RecordBatch) -> dict:
    positions = parcels.serialize_batch(
        seeds.select([*DOCUMENT_KEY, "start", "n_windows", "seed"])
    )
    return {
        "part": part,
        "n_rows": len(seeds),
        "summary": parcels.serialize_batch(_summarise_seeds(seeds)),
        "places": positions,
    }


def _find_repeated_seeds(summaries: Iterator[dict]) -> Iterator[dict]:
    for part, rows in groupby(summaries, itemgetter("part")):
        buffered, n_rows, n_unmerged = [], 0, 0
        for row in rows:
            buffered.append(parcels.deserialize_batch(row["summary"]))
            n_rows = n_rows + row["n_rows"]
            n_unmerged = n_unmerged + len(buffered[-1])
            if n_unmerged >= _SEEDS_BETWEEN_MERGES:
                buffered = [_summarise_seeds(pa.concat_batches(buffered))]
                n_unmerged = 0
        seeds = _summarise_seeds(pa.concat_batches(buffered))
        repeated_seeds = parcels.serialize_batch(
            seeds.select(["seed", "opens"]).filter(seeds["repeats"])
        )
        yield {"part": part, "n_rows": n_rows, "verdict": repeated_seeds}


def _colocate_repeated_seeds(seeds: DataFrame, repeated_seeds: DataFrame) -> DataFrame:
    """Shuffle so that each partition's repeated seeds are followed by its seed positions.

    A partition skewed by hot seeds is salted into buckets, each with its own copy of the repeated seeds.
    """
    n_partitions, mean_rows = repeated_seeds.selectExpr(
        "count(*)", "coalesce(ceil(avg(n_rows)), 1)"
    ).first()
    n_buckets_expr = f"ceil(n_rows / {2 * mean_rows})"
    positions = seeds.join(
        broadcast_if_small(
            repeated_seeds.selectExpr("part", f"{n_buckets_expr} AS n_lots"),
            n_partitions,
        ),
        "part",
    )
    positions = positions.selectExpr(
        "part", "pmod(xxhash64(places), n_lots) AS lot", "1 AS turn", "places AS parcel"
    )
    replicated_seeds = repeated_seeds.selectExpr(
        "part",
        f"explode(sequence(0, {n_buckets_expr} - 1)) AS lot",
        "0 AS turn",
        "verdict AS parcel",
    )
    return parcels.shuffle_payloads(
        replicated_seeds.unionByName(positions), ["part", "lot"], "turn"
    )


def _filter_repeated_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(iter_rows(batches), itemgetter("part", "lot")):
        payloads = (parcels.deserialize_batch(row["parcel"]) for row in rows)
        repeated_seeds = next(payloads)
        for positions in parcels.coalesce_batches(payloads):
            starts_suffix = repeated_seeds["opens"].take(
                pc.index_in(positions["seed"], repeated_seeds["seed"])
            )
            yield positions.drop_columns("seed").append_column(
                "opens", starts_suffix
            ).drop_null()


def _group_marks_by_document(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[dict]:
    for partition in map(in_text_order, parcels.read_partitions(batches)):
        distinct_idx = parcels.run_starts(
            partition["doc_id"], partition["version"], partition["start"]
        )
        doc_id = partition["doc_id"][distinct_idx]
        version = partition["version"][distinct_idx]
        marks = np.column_stack(
            [partition[name][distinct_idx] for name in ("start", "n_windows", "opens")]
        ).astype(_MARK_DTYPE.base)
        doc_starts = parcels.run_starts(doc_id, version)
        n_words = np.add.reduceat(
            marks[:, 1] * np.where(marks[:, 2], min_words, 1), doc_starts
        )
        for (start, stop), size in zip(
            pairwise([*doc_starts.tolist(), len(marks)]), n_words.tolist()
        ):
            doc_key = {"doc_id": int(doc_id[start]), "version": int(version[start])}
            yield {**doc_key, "marks": marks[start:stop].tobytes(), "n_words": size}
