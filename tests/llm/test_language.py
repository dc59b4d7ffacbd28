import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from tests.llm.corpus import make_documents_df, frame, sorted_rows, table
from trailmill.llm import jobs, language
from trailmill.llm.language import LanguageIdentifier

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
TRAINING_ROWS = [
    ("the thing is nothing without thinking and singing", "en"),
    ("die zeitung und die meinung ohne richtung ding", "de"),
    ("это просто новая книга", "ru"),
    ("unlabelled words", None),
    (None, "fr"),
    ("12 34", "it"),
]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        frame(spark, [(None, *row) for row in TRAINING_ROWS], LABELLED_SCHEMA)
    )


def test_held_out_accuracy(spark, sample):
    labels = {doc["doc_id"]: doc["lang"] for doc in table(sample, "documents")}
    rows = jobs.document_languages(spark, sample).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in rows
        if row.held_out and row.lang_pred != "und"
    ]
    assert (
        len(rows) == len(labels)
        and len(is_correct) > 200
        and sum(is_correct) / len(is_correct) > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_prefers_known_words_and_backs_off_to_ngrams(spark, identifier):
    expected = {"DING": "de", "ringing": "en", "leitung": "de", "оотс": "ru", "z": "de"}
    predictions = identifier.identify(
        make_documents_df(spark, list(enumerate(expected)))
    )
    assert dict(predictions.select("text", "lang_pred").collect()) == expected


def test_edge_case_rows(spark, identifier):
    long_text = "the thing " * 100_000 + "die zeitung " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, "字"),
        (5, long_text),
        (6, "the"),
        (6, "the"),
        (None, "die"),
    ]
    predictions = (
        identifier.identify(
            make_documents_df(spark, rows, "score", "LANG_PRED", "word")
        )
        .drop("text")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "de",
        "de",
        "en",
        "en",
        "de",
    ]
    assert [row.score for row in predictions[:4]] == [0, 0, 0, pytest.approx(1 / 3)]
    assert list(predictions[0].asDict()) == ["doc_id", "word", "lang_pred", "score"]


def reference_features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[n : n + order] for n in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_predictions(
    training_docs: list[dict], texts: list[str]
) -> list[tuple[str, float]]:
    def extract_words(text: str) -> list[str]:
        return regex.findall(r"[\pL\pM]+", text.lower())

    languages = sorted({doc["lang"] for doc in training_docs})
    orders = (0, 4, 3, 2, 1)
    counts = defaultdict(Counter)
    for doc, order in ((doc, order) for doc in training_docs for order in orders):
        counts[order, doc["lang"]].update(
            feature
            for word in extract_words(doc["text"])
            for feature in reference_features(word, order)
        )
    log_ratios = {
        order: defaultdict(lambda: np.zeros(len(languages))) for order in orders
    }
    for order in orders:
        unseen_prob = (
            min(
                min(counts[order, lang].values()) / counts[order, lang].total()
                for lang in languages
            )
            / 10
        )
        for lang_index, lang in enumerate(languages):
            total = counts[order, lang].total()
            for feature, n in counts[order, lang].items():
                log_ratios[order][feature][lang_index] = math.log(
                    n / total / unseen_prob
                )
    predictions = []
    for text in texts:
        logits = np.zeros(len(languages))
        for word in extract_words(text):
            ratios_by_order = (
                [
                    log_ratios[n][feature]
                    for feature in reference_features(word, n)
                    if feature in log_ratios[n]
                ]
                for n in orders
            )
            logits += np.mean(
                next(filter(None, ratios_by_order), [0]), axis=0
            ) / math.sqrt(len(text.split()))
        predictions.append(
            (languages[logits.argmax()], 1 / np.exp(logits - logits.max()).sum())
        )
    return predictions


def test_broadcast_and_joined_models_match_reference_backoff(
    spark, small_sample, monkeypatch
):
    monkeypatch.setattr(language, "_LOT_BYTES", 10_000)
    docs = table(small_sample, "documents")
    model = LanguageIdentifier.fit(
        jobs.read(spark, small_sample, "documents").where("doc_id < 100")
    )
    texts = [
        " ".join(doc["text"].split()[: 1 + n % 3]) + " né" * (n % 2) + " x"
        for n, doc in enumerate(docs)
    ]
    expected = (
        reference_predictions([doc for doc in docs if doc["doc_id"] < 100], texts)
        + [("und", 0)] * 2
    )
    input_df = make_documents_df(
        spark, list(enumerate([*texts, None, "12"])), "row", "lot", "score"
    )
    broadcast, joined = (
        sorted(model.identify(input_df, limit).collect()) for limit in (10**6, 0)
    )
    assert broadcast == joined
    assert [row[-2:] for row in joined] == [
        (lang, pytest.approx(score, abs=1e-5)) for lang, score in expected
    ]


def test_training_sample_respects_max_docs_per_language(spark):
    words = ["".join(chr(97 + int(digit)) for digit in str(n)) for n in range(900)]
    docs = frame(
        spark,
        [(n, word, "de" if n < 10 else "en") for n, word in enumerate(words)],
        LABELLED_SCHEMA,
    )
    entries = LanguageIdentifier.fit(docs, max_docs_per_language=100).entries
    (_, n_german), (_, n_english) = sorted_rows(
        entries.where("n_order = 0").groupBy("language").count()
    )
    assert n_german == 10 and 60 < n_english <= 100


def test_held_out_labels_do_not_affect_predictions(spark, small_sample, tmp_path):
    docs = table(small_sample, "documents")
    relabelled = [
        {**doc, "lang": "xx"} if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2 else doc
        for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    before, after = (
        sorted_rows(jobs.document_languages(spark, str(directory)))
        for directory in (small_sample, tmp_path)
    )
    assert before == after


def test_empty_tables(spark, identifier):
    assert identifier.identify(make_documents_df(spark, [])).collect() == []
    untrained = LanguageIdentifier.fit(frame(spark, [], LABELLED_SCHEMA))
    assert untrained.identify(make_documents_df(spark, [(1, "the")])).first()[2:] == (
        "und",
        0,
    )
