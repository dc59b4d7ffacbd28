import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    Text,
    assert_matches_sql,
    make_documents_df,
    frame,
    sorted_rows,
    generate_text,
)
from trailmill.llm import (
    arrays,
    jobs,
    jobs_sql,
    parcels,
    repeats,
    suffix_trees,
    suffixes,
)


def reference_retained_words(rows: list[Text], min_words: int) -> list[tuple]:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(tokenized, reverse=True):
        first_doc_by_ngram |= {
            tuple(words[n : n + min_words]): doc_id
            for n in range(len(words) - min_words + 1)
        }
    results = []
    for doc_id, words in tokenized:
        starts = [
            n
            for n in range(len(words) - min_words + 1)
            if first_doc_by_ngram[tuple(words[n : n + min_words])] < doc_id
        ]
        removed = {n + offset for n in starts for offset in range(min_words)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [w for n, w in enumerate(words) if n not in removed],
            )
        )
    return sorted_rows(results)


def collect_retained_words(cleaned_df) -> list[tuple]:
    rows = cleaned_df.collect()
    return sorted_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
            for row in rows
        ]
    )


def test_sample_matches_sql(spark, sample):
    assert_matches_sql(
        jobs.repeated_passages(spark, sample),
        sample,
        jobs_sql.WORDS_OUTSIDE_EARLIER_WINDOWS,
    )


@pytest.mark.parametrize(
    ("min_words", "group_words", "fan_out"),
    [(13, 10**6, 512), (13, 1500, 512), (4, 10**6, 2), (1, 10**6, 512)],
)
def test_overlapping_and_nested_passages_match_brute_force(
    spark, monkeypatch, min_words, group_words, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    rng = random.Random(min_words)
    sources = [
        generate_text(rng, 90).split(),
        generate_text(rng, 90, vocabulary=2).split(),
        ["la", "la", "li"] * 30,
    ]

    def make_passage() -> str:
        start = rng.randrange(60)
        return (
            " ".join(rng.choice(sources)[start : start + rng.randrange(5, 40)])
            + " "
            + generate_text(rng, rng.randrange(3))
        )

    rows = [
        (doc_id, " ".join(make_passage() for _ in range(rng.randrange(5))))
        for doc_id in rng.sample(range(-99, 99), 70)
    ]
    rows += [(doc_id + 200, text) for doc_id, text in rows[:10]]
    cleaned_df = repeats.remove_repeats(
        make_documents_df(spark, rows), min_words, group_words
    )
    assert collect_retained_words(cleaned_df) == reference_retained_words(
        rows, min_words
    )


def test_edge_case_rows(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 13)
    other_text = generate_text(rng, 20)
    long_text = generate_text(rng, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{passage} {passage}"),
        (4, f" é\n{passage}\t\tend\n"),
        (5, passage.upper()),
    ]
    rows += [
        (6, long_text),
        (7, f"new {long_text}"),
        (7, f"new {long_text}"),
        (8, other_text),
        (8, f"{other_text} {passage}"),
        (9, "a b"),
    ]
    docs_df = make_documents_df(
        spark,
        [*rows, (None, passage)],
        "version",
        "cuts",
        "original",
        "kept",
        "n_words",
        "a.b",
    )
    cleaned_df = repeats.remove_repeats(docs_df)
    assert collect_retained_words(
        cleaned_df.where("doc_id IS NOT NULL")
    ) == reference_retained_words(rows, 13)
    texts = dict(
        cleaned_df.where("doc_id < 5 OR doc_id IS NULL")
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {
        1: None,
        2: "",
        3: f"{passage} {passage}",
        4: " é\nend\n",
        None: passage,
    }
    assert cleaned_df.columns == [*docs_df.columns, "n_removed"]


def test_finds_passages_at_every_offset_from_chunk_boundary(spark):
    word_bytes = 64
    boundary = arrays.CHUNK_BYTES // word_bytes
    words = [str(n).rjust(word_bytes - 1, "w") for n in range(2 * boundary + 100)]
    rows = [
        (0, " ".join(words)),
        (-1, " ".join(words[2 * boundary - 20 : 2 * boundary + 20])),
    ]
    rows += [
        (n, f"own{n} " + " ".join(words[boundary - n + 3 : boundary - n + 16]))
        for n in range(1, 20)
    ]
    assert collect_retained_words(
        repeats.remove_repeats(make_documents_df(spark, rows))
    ) == reference_retained_words(rows, 13)


def test_chunk_size_does_not_affect_seeds_suffixes_or_span_removal(monkeypatch):
    rng = random.Random(6)

    def compute_results(texts: list[str], spans: list[tuple], marks: bytes) -> tuple:
        input_batch = pa.record_batch(
            {"doc_id": [1, 2], "version": [0, 0], "text": texts, "marks": [b"", marks]}
        )
        runs = [
            run
            for batch in suffixes._generate_seeds([input_batch], 4)
            for run in batch.to_pylist()
        ]
        seeds = [
            (run["doc_id"], run["start"] + n, run["seed"])
            for run in runs
            for n in range(run["n_windows"])
        ]
        suffix_rows = [
            row
            for batch in suffixes.suffixes_of([input_batch], 4)
            for row in batch.to_pylist()
        ]
        return (
            seeds,
            suffix_rows,
            [
                repeats._remove_spans(texts[1].encode(), spans, keep_spacing)
                for keep_spacing in (False, True)
            ],
        )

    for _ in range(200):
        text = "".join(
            rng.choice([" ", "\n", " " * 30]) + rng.choice(["a", "é", "long" * 9])
            for _ in range(43)
        )
        boundaries = sorted(rng.sample(range(41), 8))
        spans = [
            (start, stop - start)
            for start, stop in zip(boundaries, boundaries[1:])
            if start == boundaries[0] or rng.random() < 0.6
        ]
        args = (
            ["a b c d e", text],
            spans,
            np.array([(*span, rng.random() < 0.3) for span in spans], "<i4").tobytes(),
        )
        expected = compute_results(*args)
        with monkeypatch.context() as patch:
            for module in (arrays, repeats):
                patch.setattr(module, "CHUNK_BYTES", 20)
            assert compute_results(*args) == expected


def test_repeat_is_reported_with_full_length_and_first_document(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 200)
    rows = [
        (5, passage),
        (7, f"{passage} {generate_text(rng, 30)}"),
        (9, f"{passage} {generate_text(rng, 30)}"),
    ]
    assert sorted_rows(
        repeats.find_repeats(make_documents_df(spark, rows)).drop("version")
    ) == [(7, 0, 200, 5), (9, 0, 200, 5)]


def test_prefixes_are_extended_until_groups_fit_size_limit(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 50)
    rows = [
        (n, 0, 0, 53, f"{passage} {generate_text(rng, 3, vocabulary=4)} ", 0)
        for n in range(200)
    ]
    suffixes_df = frame(
        spark,
        rows,
        "doc_id BIGINT, version INT, start INT, n_words INT, label STRING, first_word BIGINT",
    )
    groups = suffix_trees.group_by_first_word(
        suffixes_df, iter, 200 * 53, group_words=1000
    )
    sizes = (
        suffix_trees.split_oversized_groups(groups, 13, group_words=1000)
        .groupBy("part")
        .sum("size")
        .dropna()
        .collect()
    )
    assert max(size for _, size in sizes) <= 1000 < sum(size for _, size in sizes)


@pytest.mark.parametrize("shuffled", [False, True])
def test_snapshots_of_growing_text_need_logarithmic_passes(
    spark, monkeypatch, shuffled
):
    rng = random.Random(5)
    original_attach = suffix_trees.attach
    passes = []
    monkeypatch.setattr(
        suffix_trees,
        "attach",
        lambda *args: passes.append(args[2] == "part") or original_attach(*args),
    )
    words = generate_text(rng, 520).split()
    ids = rng.sample(range(500), 500) if shuffled else range(500)
    rows = [(doc_id, " ".join(words[: 15 + n])) for n, doc_id in enumerate(ids)]
    cleaned_df = repeats.remove_repeats(
        make_documents_df(spark, rows), group_words=20_000 if shuffled else 1000
    )
    assert collect_retained_words(cleaned_df) == reference_retained_words(rows, 13)
    assert 1 <= sum(passes) <= len(rows).bit_length()


def test_empty_table(spark):
    assert repeats.remove_repeats(make_documents_df(spark, [])).collect() == []
