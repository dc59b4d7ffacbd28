import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_documents_df, frame, sorted_rows, generate_text, table
from trailmill.llm import arrays, jobs, toxicity, toxicity_lexicon
from trailmill.llm.toxicity import ToxicityModel
from trailmill.llm.toxicity_features import (
    ABUSIVE_WORDS,
    FEATURES,
    SECOND_PERSON,
    measure,
)
from trailmill.llm.toxicity_lexicon import learn_cues

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def test_held_out_accuracy_and_calibration(spark, large_sample):
    true_labels = {row["doc_id"]: row["toxic"] for row in table(large_sample, "labels")}
    rows = [
        row
        for row in jobs.toxicity_scores(spark, large_sample).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    label, predicted, score = np.array(
        [(true_labels[row.doc_id], row.predicted, row.score) for row in rows]
    ).T
    assert label[predicted == 1].mean() > 0.85 and predicted[label == 1].mean() > 0.8
    assert np.square(score - label).mean() < 0.03


def test_features_match_hand_computed_values():
    # The insults are synthetic test data.
    texts = pa.array(["YOU are an 1d10t, zorbling!", "", "you", "m.o.r.o.n"])
    (rows,) = measure(
        texts, pa.array(ABUSIVE_WORDS), pa.array(["zorb"]), np.array([0.5])
    )
    sentence, empty, pronoun, insult = (
        dict(zip(FEATURES, row)) for row in rows.to_pylist()
    )
    assert sentence == pytest.approx(
        {
            **{
                "n_words": 5,
                "n_listed": 1,
                "listed_density": 0.2,
                "n_cues": 2,
                "cue_density": 0.4,
            },
            **{"strongest_cue": 1, "total_cue_weight": 1.5, "second_person_rate": 0.2},
            **{
                "second_person_proximity": 1 / 3,
                "capital_letter_rate": 3 / 27,
                "shouted_word_rate": 0.2,
            },
            **{
                "punctuation_rate": 2 / 27,
                "exclamation_rate": 1 / 27,
                "obfuscation_rate": 0.2,
                "n_obfuscated_cues": 1,
            },
        }
    )
    assert not any(empty.values())
    assert (
        pronoun["second_person_proximity"],
        insult["second_person_proximity"],
        insult["n_listed"],
    ) == (0, 0, 1)


def reference_features(text: str, cues: dict[str, float]) -> list[float]:
    tokens, normalized = text.split(), []
    stripped = [token.lower().strip(string.punctuation) for token in tokens]
    pattern = r"[a-z][013457!$@*]+[a-z]|^[013457][a-z]{3}|^([a-z][._*-]){2,}[a-z]$"
    obfuscated = [bool(re.search(pattern, word)) for word in stripped]
    for word, is_obfuscated in zip(stripped, obfuscated):
        normalized.append(
            word.translate(str.maketrans("013457!$@", "oieastisa", "._*-"))
            if is_obfuscated
            else word
        )
    learned_weights = [
        max((w for cue, w in cues.items() if f"{word} ".startswith(cue)), default=0)
        for word in normalized
    ]
    weights = [
        1 if word in ABUSIVE_WORDS else weight
        for word, weight in zip(normalized, learned_weights)
    ]
    cue_positions = [n for n, weight in enumerate(weights) if weight]
    pronoun_positions = [
        n for n, word in enumerate(normalized) if word in SECOND_PERSON
    ]
    n_listed = sum(word in ABUSIVE_WORDS for word in normalized)
    n_words = len(tokens) or 1
    n_bytes = len(text) or 1
    return [
        *(
            len(tokens),
            n_listed,
            n_listed / n_words,
            len(cue_positions),
            len(cue_positions) / n_words,
        ),
        *(max(weights, default=0), sum(weights), len(pronoun_positions) / n_words),
        max(
            (
                1 / abs(cue - pronoun)
                for cue in cue_positions
                for pronoun in pronoun_positions
            ),
            default=0,
        ),
        sum(map(str.isupper, text)) / n_bytes,
        sum(
            token.isupper() and len(word) > 2 for token, word in zip(tokens, normalized)
        )
        / n_words,
        *(
            sum(character in charset for character in text) / n_bytes
            for charset in (string.punctuation, "!?")
        ),
        *(sum(obfuscated) / n_words, sum(obfuscated[n] for n in cue_positions)),
    ]


def test_features_match_reference():
    # The insults are synthetic test data.
    words = "you YOU! du Toi, idiot IDIOT?! 1d10t m.o.r.o.n zorb z0rbling grak grakish OK a ... 42 fine (fine)".split()
    rng = random.Random(0)
    cues = {"zorb": 0.5, "zorbli": 0.7, "grak ": 0.6}
    texts = [
        rng.choice(" \n").join(rng.choices(words, k=rng.randrange(12)))
        for _ in range(500)
    ]
    (rows,) = measure(
        pa.array(texts),
        pa.array(ABUSIVE_WORDS),
        pa.array(list(cues)),
        np.array(list(cues.values())),
    )
    assert np.allclose(
        rows.to_pylist(), [reference_features(text, cues) for text in texts]
    )


def test_chunking_preserves_features_near_duplicate_keys_and_cues(monkeypatch):
    # The insults are synthetic test data.
    rng = random.Random(2)
    words = "you idiot Z0rb! fine fine fine OK ...".split()

    def compute_outputs(texts: pa.Array) -> tuple:
        (rows,) = measure(
            texts, pa.array(ABUSIVE_WORDS), pa.array(["zorb"]), np.array([0.5])
        )
        counts = toxicity_lexicon._count_cues(
            [pa.record_batch({"text": texts, "label": [0, 1], "fold": [0, 1]})]
        )
        cues = sorted(
            tuple(row.values()) for batch in counts for row in batch.to_pylist()
        )
        return (
            rows.to_pylist(),
            toxicity._compute_near_duplicate_keys(texts)[0].tolist(),
            cues,
        )

    for _ in range(100):
        texts = pa.array(
            [rng.choice(["", "you"]), " ".join(rng.choices(words, k=rng.randrange(25)))]
        )
        unchunked = compute_outputs(texts)
        with monkeypatch.context() as patch:
            patch.setattr(arrays, "CHUNK_BYTES", 8)
            assert compute_outputs(texts) == unchunked


def test_lexicons_are_uncapped_and_learned_out_of_fold(spark):
    # Synthetic insults: a large vocabulary in every toxic text, one very long word, and one unique to the last fold.
    insults = [*(f"{n:x}q" for n in range(0x20000, 0x26000)), "x" * 90]
    rows = [(" ".join(insults) + " lone" * (n % 2), 1, n % 2) for n in range(24)]
    examples = frame(
        spark,
        rows + [("fine", 0, n % 2) for n in range(200)],
        "text STRING, label INT, fold BIGINT",
    )
    lexicons = [set(lexicon.cues.to_pylist()) for lexicon in learn_cues(examples, 2)]
    assert all(
        len(cues) > len(insults) and f"{insults[-1]} " in cues and "fine " not in cues
        for cues in lexicons
    )
    assert ["lone " in cues for cues in lexicons] == [True, False, True]


def test_calibration_matches_pool_adjacent_violators(spark):
    rng, blocks = random.Random(1), []
    points = [
        (score, int(rng.random() < score**2))
        for score in (rng.random() for _ in range(200))
    ]
    for _, label in sorted([*points, (0, 0), (1, 1)]):
        blocks.append([label])
        while len(blocks) > 1 and np.mean(blocks[-2]) > np.mean(blocks[-1]):
            blocks[-2:] = [blocks[-2] + blocks[-1]]
    calibrator = toxicity._calibrate(
        frame(spark, points, "raw_score DOUBLE, label INT")
    )
    expected = [np.mean(block) for block in blocks for _ in block]
    assert [calibrator.predict(score) for score, _ in sorted(points)] == pytest.approx(
        expected[1:-1]
    )


def test_held_out_labels_do_not_affect_scores(spark, small_sample, tmp_path):
    labels = table(small_sample, "labels")
    flipped = [
        {**row, "toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)}
        for row in labels
    ]
    for name, rows in (
        ("labels", flipped),
        ("documents", table(small_sample, "documents")),
    ):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    before, after = (
        sorted_rows(jobs.toxicity_scores(spark, str(folder)))
        for folder in (small_sample, tmp_path)
    )
    assert before == after


def test_detects_learned_stem_in_edge_case_rows(spark):
    # Words with the stem "zorb" are synthetic insults.
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(rng, rng.randrange(5, 60))
            + f" zorb{'abcdefg'[n % 7]}" * (n % 4 == 0),
        )
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(302)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = ToxicityModel.fit(
        make_documents_df(spark, [*rows, rows[0], (301, None)]),
        frame(spark, labels, LABELS_SCHEMA),
        n_trees=5,
    )
    long_text = generate_text(rng, 400_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} Zorbqq!"),
        (5, "w1 zorbx"),
        (5, "w1 zorbx"),
        (None, "w1"),
    ]
    scored = (
        model.score(
            make_documents_df(
                spark, edge_cases, "features", "probability", "original", "score"
            )
        )
        .drop("text")
        .collect()
    )
    assert [round(row.score) for row in scored] == [0, 0, 0, 1, 1, 1, 0]
    assert scored[0].score == scored[1].score and scored[0][1:4] == ("extra",) * 3
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(n, 0) for n in range(20)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs = make_documents_df(spark, [(n, f"text {n}") for n in range(20)])
    scores = (
        ToxicityModel.fit(docs, frame(spark, labels, LABELS_SCHEMA), n_trees=2)
        .score(docs)
        .collect()
    )
    assert len(scores) == 20 and all(0 <= row.score < 0.5 for row in scores)
