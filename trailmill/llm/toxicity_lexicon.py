"""Learn a lexicon of abusive words and stems from labelled texts in any language."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trailmill.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    iter_text_chunks,
    iter_word_slices,
)
from trailmill.llm.spreading import settle
from trailmill.llm.toxicity_features import normalize_tokens, generate_candidate_cues
from trailmill.plans.frames import aggregate


class Lexicon(NamedTuple):
    cues: pa.Array
    cue_weights: np.ndarray


def learn_cues(examples: DataFrame, n_folds: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, then one from all folds, given materialized `text, label, fold` rows.

    Cues are selected on statistical evidence alone, regardless of their length or number. A cue's weight is a
    lower confidence bound on the toxic rate of the texts containing it, and must be more than a third of the way
    from the base rate to 1. The rate must also be significant after correcting for the number of candidates tested.
    """
    base_rate = examples.selectExpr(
        "(nvl(sum(label), 0) + 0.5D) / (count(*) + 1)"
    ).first()[0]
    counts = examples.mapInArrow(
        _count_cues, "cue STRING, fold BIGINT, n BIGINT, n_toxic BIGINT"
    )
    folds = range(n_folds + 1)
    out_of_fold_sums = (
        f"sum({column}) FILTER (WHERE fold != {fold}) AS {column}_{fold}"
        for fold in folds
        for column in ("n", "n_toxic")
    )
    candidates = settle(
        aggregate(counts, ["cue"], *out_of_fold_sums).where(f"n_{n_folds} > 2")
    )
    n_candidates = candidates.count()
    weight_exprs = ", ".join(
        _cue_weight_sql(f"n_{fold}", f"n_toxic_{fold}", base_rate, n_candidates)
        for fold in folds
    )
    selected_cues = (
        candidates.selectExpr(
            "cue", f"posexplode(array({weight_exprs})) AS (fold, weight)"
        )
        .where("weight > 0")
        .toArrow()
    )
    fold_tables = (selected_cues.filter(pc.field("fold") == fold) for fold in folds)
    return [
        Lexicon(table["cue"].combine_chunks(), table["weight"].to_numpy())
        for table in fold_tables
    ]


def _cue_weight_sql(n: str, n_toxic: str, base_rate: float, n_candidates: int) -> str:
    """Build SQL for the Wilson lower bound (z = 2), or null if it is too low or fails the Chernoff bound test."""
    n_clean = f"({n} - {n_toxic})"
    weight = f"({n_toxic} + 2 - 2 * sqrt({n_toxic} * {n_clean} / {n} + 1)) / ({n} + 4)"
    expected_rates = {n_toxic: base_rate, n_clean: 1 - base_rate}
    log_likelihood_ratio = " + ".join(
        f"nvl({count} * ln({count} / ({n} * {rate}D)), 0)"
        for count, rate in expected_rates.items()
    )
    return f"IF({weight} > {(1 + 2 * base_rate) / 3}D AND {log_likelihood_ratio} > {math.log1p(n_candidates)}D, {weight}, NULL)"


def _deduplicate_per_text(
    tokens: RaggedArray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, token value) pairs in ascending order."""
    pairs = np.sort((tokens.owners << 32 | values).ravel())
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _extract_vocabularies(texts: pa.Array) -> RaggedArray:
    """Return each text's words, possibly with duplicates. Long texts are deduplicated slice by slice."""
    parts = []
    for _, words, token_offset in iter_word_slices(texts):
        if token_offset:
            unique_words = pa.concat_arrays([parts.pop().items, words.items]).unique()
            words = RaggedArray(unique_words, sizes_to_offsets([len(unique_words)]))
        parts.append(words)
    sizes = np.concatenate([part.sizes for part in parts])
    return RaggedArray(
        pa.concat_arrays([part.items for part in parts]), sizes_to_offsets(sizes)
    )


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokens = _extract_vocabularies(chunk["text"])
        encoded_tokens = tokens.items.dictionary_encode()
        candidates = list(
            generate_candidate_cues(normalize_tokens(encoded_tokens.dictionary)[0])
        )
        cues = pa.concat_arrays(candidates).dictionary_encode()
        token_cue_ids, n_cues = cues.indices.to_numpy().reshape(
            len(candidates), len(candidates[0])
        ), len(cues.dictionary)
        text_idx, cue_ids = _deduplicate_per_text(
            tokens, token_cue_ids[:, encoded_tokens.indices.to_numpy()]
        )
        folds, is_toxic = (
            chunk["fold"].to_numpy()[text_idx],
            chunk["label"].to_numpy()[text_idx] == 1,
        )
        for fold in chunk["fold"].unique().to_pylist():
            n, n_toxic = (
                np.bincount(cue_ids[(folds == fold) & mask], minlength=n_cues)
                for mask in (True, is_toxic)
            )
            counts = {
                "cue": cues.dictionary,
                "fold": np.full(n_cues, fold),
                "n": n,
                "n_toxic": n_toxic,
            }
            yield pa.record_batch(counts).filter(n > 0)
