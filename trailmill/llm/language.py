"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., 2016)."""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_string_bytes,
    hash_ngrams,
    hash_strings,
    concat_ranges,
    sanitize_text,
    reduce_lists,
    split_words,
    wrap_strings,
    iter_text_chunks,
    iter_text_slices,
    with_text_columns,
)
from trailmill.llm.spreading import settle
from trailmill.plans.frames import aggregate
from trailmill.plans.skew import broadcast_if_small

UNDETERMINED = "und"

# Features are grouped by n-gram order. This sentinel order marks whole-word features.
_WORD_FEATURE_ORDER = 0

# Target text size per document bucket (`lot`), used when the model is too large to broadcast.
_LOT_BYTES = 16 << 20

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE"

# CSR layout: sorted feature hashes, offsets into the entries, and each entry's language index and gain.
_FeatureTable = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier based on per-language log frequencies of words and their character n-grams.

    `entries` is a materialized DataFrame of `n_order, feature, language, gain`. `feature` is a hash, `language` is
    an index into `languages`, and `gain` is the log frequency relative to the penalty for an unseen feature.
    """

    languages: list[str]
    entries: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, max_docs_per_language: int = 10_000, max_order: int = 4
    ) -> Self:
        """Train on the full text of `doc_id, text, lang` rows with a non-null `lang`. Rows are not deduplicated.

        Languages with more than `max_docs_per_language` rows are downsampled by a hash of `doc_id`.
        All words and n-grams in the sample are kept, with no pruning.
        """
        train_docs = _sample_per_language(docs, max_docs_per_language).select(
            "lang", sanitize_text()
        )
        word_counts = train_docs.mapInArrow(
            _count_words, "lang STRING, word STRING, n BIGINT"
        )
        word_counts = settle(aggregate(word_counts, ["lang", "word"], "sum(n) AS n"))
        count_ngrams = partial(_count_ngrams, max_order=max_order)
        ngram_counts = word_counts.mapInArrow(
            count_ngrams, "lang STRING, n_order BIGINT, feature BIGINT, n BIGINT"
        )
        ngram_counts = settle(
            aggregate(ngram_counts, ["lang", "n_order", "feature"], "sum(n) AS n")
        )
        counts = ngram_counts.unionByName(
            word_counts.selectExpr(
                "lang",
                f"{_WORD_FEATURE_ORDER} AS n_order",
                "xxhash64(word) AS feature",
                "n",
            )
        )

        totals = settle(
            aggregate(
                counts,
                ["lang", "n_order"],
                "sum(n) AS total",
                "min(n) / sum(n) AS rarest",
            )
        )
        languages = sorted(
            row.lang
            for row in totals.where(f"n_order = {_WORD_FEATURE_ORDER}").collect()
        )
        # Smoothing: an unseen feature gets one tenth of the lowest frequency observed for its order.
        baselines = totals.withColumns(
            {
                "unseen": F.expr(
                    "total * min(rarest) OVER (PARTITION BY n_order) / 10"
                ),
                "language": F.array_position(
                    F.lit(languages).cast("ARRAY<STRING>"), F.col("lang")
                )
                - 1,
            }
        )
        entries = counts.join(
            broadcast_if_small(baselines, len(languages) * (max_order + 1)),
            ["lang", "n_order"],
        )
        entries = entries.selectExpr(
            "tinyint(n_order)",
            "feature",
            "int(language)",
            "float(ln(n / unseen)) AS gain",
        )
        return cls(languages, settle(entries))

    def identify(
        self, docs: DataFrame, max_broadcast_entries: int = 3_000_000
    ) -> DataFrame:
        """Add or replace `lang_pred` and its confidence `score` (0 to 1), based only on each row's full `text`.

        Null texts and texts with no letters get `und` and 0, as do all texts if the model is empty. Ties are
        broken alphabetically by language. All rows and other columns are preserved. Models with more than
        `max_broadcast_entries` entries are joined instead of broadcast, with identical results.
        """
        if self.entries.count() > max_broadcast_entries:
            return _identify_in_batches(docs, self.languages, self.entries)
        model = docs.sparkSession.sparkContext.broadcast(
            (self.languages, _build_feature_tables(self.entries.toArrow()))
        )
        return with_text_columns(
            docs,
            lambda texts: _identify_languages(texts, *model.value),
            _PREDICTION_SCHEMA,
        )


def _identify_in_batches(
    docs: DataFrame, languages: list[str], entries: DataFrame
) -> DataFrame:
    """Bucket the documents, join each bucket's distinct features to the model, and score with the matching entries."""
    indexed_docs = settle(
        docs.drop("lang_pred", "score").selectExpr(
            "monotonically_increasing_id() AS row", "struct(*) doc"
        )
    )
    n_buckets = (
        indexed_docs.selectExpr(
            "nvl(sum(64 + nvl(octet_length(doc.text), 0)), 0)"
        ).first()[0]
        // _LOT_BYTES
        + 1
    )
    texts = indexed_docs.selectExpr(
        "row", "doc.text", f"pmod(xxhash64(row), {n_buckets}) AS lot"
    )
    buckets = texts.select("lot", "row", sanitize_text()).groupBy("lot")
    max_order = entries.selectExpr("max(n_order)").first()[0]

    def extract_bucket_features(bucket: pa.Table) -> pa.Table:
        token_chunks = (
            split_words(chunk["text"]).items.unique()
            for chunk in iter_text_chunks(bucket.to_batches())
        )
        word_chunks = [_extract_words(tokens).items for tokens in token_chunks]
        tables = []
        for order in range(max_order + 1):
            features = np.unique(
                np.concatenate(
                    [
                        np.unique(_extract_features(words, order).items)
                        for words in word_chunks
                    ]
                )
            )
            keys = {
                "lot": pa.repeat(bucket["lot"][0], len(features)),
                "n_order": pa.repeat(order, len(features)),
            }
            tables.append(pa.table({**keys, "feature": features}))
        return pa.concat_tables(tables)

    def predict(bucket: pa.Table, bucket_entries: pa.Table) -> pa.Table:
        tables = _build_feature_tables(bucket_entries)
        chunks = iter_text_chunks(bucket.to_batches())
        results = (
            [chunk["row"], *_identify_languages(chunk["text"], languages, tables)]
            for chunk in chunks
        )
        return pa.concat_tables(
            pa.table(columns, ["row", "lang_pred", "score"]) for columns in results
        )

    bucket_features = buckets.applyInArrow(
        extract_bucket_features, "lot BIGINT, n_order BIGINT, feature BIGINT"
    )
    matched_entries = bucket_features.join(entries, ["n_order", "feature"]).groupBy(
        "lot"
    )
    predictions = buckets.cogroup(matched_entries).applyInArrow(
        predict, f"row BIGINT, {_PREDICTION_SCHEMA}"
    )
    return indexed_docs.join(predictions, "row").select("doc.*", "lang_pred", "score")


def _sample_per_language(docs: DataFrame, max_docs: int) -> DataFrame:
    """Downsample each language to about `max_docs` rows, then enforce that as a hard limit.

    The limit is split across hash buckets so that no task has to rank an entire language.
    """
    labeled_docs = docs.where("lang IS NOT NULL").selectExpr(
        "lang", "text", "xxhash64(doc_id) AS draw"
    )
    doc_counts = settle(aggregate(labeled_docs, ["lang"], "count(*) AS n_docs"))
    sampled_docs = labeled_docs.join(
        broadcast_if_small(doc_counts, doc_counts.count()), "lang"
    ).where(f"pmod(draw, n_docs) < {max_docs}")
    n_buckets = math.isqrt(max_docs)
    rank_expr = f"row_number() OVER (PARTITION BY lang, pmod(hash(draw), {n_buckets}) ORDER BY draw) AS rank"
    return sampled_docs.selectExpr("*", rank_expr).where(
        f"n_docs <= {max_docs} OR rank <= {max_docs // n_buckets}"
    )


def _build_feature_tables(entries: pa.Table) -> dict[int, _FeatureTable]:
    tables = {}
    for order in entries["n_order"].unique().to_pylist():
        order_entries = entries.filter(pc.equal(entries["n_order"], order)).sort_by(
            "feature"
        )
        features, n_entries = np.unique(
            order_entries["feature"].to_numpy(), return_counts=True
        )
        tables[order] = (
            features,
            sizes_to_offsets(n_entries),
            order_entries["language"].to_numpy(),
            order_entries["gain"].to_numpy(),
        )
    return tables


def _extract_words(tokens: pa.Array) -> RaggedArray:
    """Split each token into lowercase words. Most tokens are a single word and skip the regex."""
    trimmed = pc.utf8_lower(pc.ascii_trim(tokens, string.punctuation))
    needs_regex = pc.invert(pc.utf8_is_alpha(trimmed))
    replacements = pc.replace_substring_regex(
        trimmed.filter(needs_regex), r"[^\pL\pM]+", " "
    )
    return split_words(pc.replace_with_mask(trimmed, needs_regex, replacements))


def _extract_features(words: pa.Array, order: int) -> RaggedArray:
    if order == _WORD_FEATURE_ORDER:
        return RaggedArray(
            hash_strings(words).view(np.int64), np.arange(len(words) + 1)
        )
    return _hash_char_ngrams(words, order)


def _hash_char_ngrams(words: pa.Array, order: int) -> RaggedArray:
    """Hash the character n-grams of each space-padded word. Unigrams are unpadded, as a lone space has no signal."""
    padded = wrap_strings(" ", words, " ") if order > 1 else words
    code_points = np.frombuffer(
        concat_string_bytes(padded)[0].decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    ngram_counts = np.maximum(lengths - order + 1, 0)
    hashes = hash_ngrams(code_points, order)[
        concat_ranges(sizes_to_offsets(lengths)[:-1], ngram_counts)
    ]
    return RaggedArray(hashes.view(np.int64), sizes_to_offsets(ngram_counts))


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    return (
        (lang, batch.filter(pc.equal(batch["lang"], lang)))
        for lang in batch["lang"].unique()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, docs in _group_by_language(batch):
            for chunk in iter_text_chunks([docs]):
                tokens, counts = (
                    split_words(chunk["text"]).items.value_counts().flatten()
                )
                words = _extract_words(tokens)
                counts = counts.take(words.owners)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "word": words.items,
                        "n": counts,
                    }
                )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, "word"):
        for lang, words in _group_by_language(chunk):
            for order in range(1, max_order + 1):
                ngrams = _hash_char_ngrams(words["word"], order)
                encoded = pa.array(ngrams.items).dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(),
                    np.repeat(words["n"].to_numpy(), ngrams.sizes),
                )
                keys = {
                    "lang": pa.repeat(lang, len(counts)),
                    "n_order": pa.repeat(order, len(counts)),
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "feature": encoded.dictionary,
                        "n": counts.astype(np.int64),
                    }
                )


def _identify_languages(
    texts: pa.Array, languages: list[str], tables: dict[int, _FeatureTable]
) -> list:
    if not languages:
        return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
    logits = np.zeros((len(texts), len(languages)))
    n_tokens = np.zeros(len(texts))
    for rows, text_slice in iter_text_slices(texts):
        tokens = split_words(text_slice)
        encoded = tokens.items.dictionary_encode()
        words = _extract_words(encoded.dictionary)
        token_idx = encoded.indices.to_numpy()
        for language_idx, gains in enumerate(
            _score_words(words.items, len(languages), tables).T
        ):
            token_gains = reduce_lists(np.add, gains, words.bounds)[token_idx]
            logits[rows, language_idx] += reduce_lists(
                np.add, token_gains, tokens.bounds
            )
        n_tokens[rows] += tokens.sizes
    # Words in a text are not independent, so scale by the square root of the token count to limit overconfidence.
    logits /= np.sqrt(np.maximum(n_tokens, 1))[:, None]
    confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    predictions = pa.array(languages).take(logits.argmax(axis=1))
    return [
        pc.if_else(has_letter, predictions, UNDETERMINED),
        pc.if_else(has_letter, confidence, 0.0),
    ]


def _score_words(
    words: pa.Array, n_languages: int, tables: dict[int, _FeatureTable]
) -> np.ndarray:
    """Return each word's gain per language.

    A word that is out of vocabulary in every language backs off to the mean gain of its longest known n-grams.
    """
    scores = np.zeros((len(words), n_languages), np.float32)
    unscored_idx = np.arange(len(words))
    for order in sorted(
        tables, key=lambda order: (order != _WORD_FEATURE_ORDER, -order)
    ):
        known_features, offsets, language_idx, gains = tables[order]
        features = _extract_features(words.take(unscored_idx), order)
        encoded = pa.array(features.items).dictionary_encode()
        feature_idx = np.searchsorted(
            known_features[:-1], encoded.dictionary.to_numpy()
        )[encoded.indices.to_numpy()]
        is_known = known_features[feature_idx] == features.items
        feature_idx = feature_idx[is_known]
        word_idx = features.owners[is_known]
        n_entries = offsets[feature_idx + 1] - offsets[feature_idx]
        n_known = np.bincount(word_idx, minlength=len(unscored_idx))
        entry_idx = concat_ranges(offsets[feature_idx], n_entries)
        flat_idx = (
            np.repeat(word_idx, n_entries) * n_languages + language_idx[entry_idx]
        )
        gain_sums = np.bincount(
            flat_idx, gains[entry_idx], len(unscored_idx) * n_languages
        ).reshape(-1, n_languages)
        scores[unscored_idx] = gain_sums / np.maximum(n_known, 1)[:, None]
        unscored_idx = unscored_idx[n_known == 0]
    return scores
