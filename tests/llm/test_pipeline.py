import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.conftest import settings
from tests.llm.corpus import frame, sorted_rows, table, with_extra_columns
from tests.llm.test_packing import check_and_get_fill_levels, reference_pieces
from trailmill.llm.spreading import SMALL_BATCH_CONF, use_small_batches
from trailmill.plans.workspace import stage

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, small_sample
):
    rng = random.Random(0)
    words_by_lang = {"en": [], "de": []}
    for doc in table(small_sample, "documents"):
        words_by_lang.get(doc["lang"], []).extend(
            word for word in doc["text"].split() if word.isalpha()
        )

    def make_text(lang: str, n_words: int) -> str:
        return " ".join(rng.choices(words_by_lang[lang], k=n_words))

    clean_rows = [
        (n, f"{make_text(lang, 900)}\n", lang, f"src{n % 4}", 0)
        for n, lang in enumerate(["en", "de"] * 10)
    ]
    clean_rows.append((20, make_text("en", 100_000), "en", None, None))
    unique_text = make_text("en", 200)
    passage = " ".join(clean_rows[2][1].split()[100:160])
    injected_rows = [
        (30, None),
        (31, ""),
        (32, "12 34"),
        (33, clean_rows[0][1]),
        (34, f"{clean_rows[0][1]} the"),
    ]
    injected_rows += [
        (35, f"{passage} {unique_text}"),
        (36, passage),
        (None, make_text("en", 50)),
    ]
    rows = [
        *clean_rows,
        clean_rows[4],
        *((doc_id, text, None, "src0", 0) for doc_id, text in injected_rows),
    ]
    docs_df = with_extra_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "n_words",
        "domain",
        "epoch",
        "n_tokens",
        "rest",
    )

    results = []
    for _, transform in corpus_pipeline.STAGES:
        results.append(
            stage(transform(spark, results[-1] if results else docs_df, small_sample))
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    identified, deduplicated, repeats_removed, mixed, packed = (
        result.collect() for result in results
    )
    assert {row.doc_id for row in identified} == {*range(21), 33, 34, 35, 36, None}
    assert sorted(row.doc_id for row in deduplicated) == [*range(21), 35, 36]
    assert sorted_rows([row[:5] for row in repeats_removed]) == sorted_rows(
        [*clean_rows, (35, unique_text, "en", "src0", len(unique_text))]
    )
    assert (
        set(mixed) <= set(repeats_removed)
        and len(mixed) > len(set(mixed))
        and mixed[0][5:] == ("extra",) * 6
    )
    assert sorted_rows([row[:4] for row in packed]) == [
        row[:4] for row in reference_pieces([row[:2] for row in mixed], 1024)
    ]
    assert max(check_and_get_fill_levels(packed)) <= 1024
    expected_copies = {
        (row.doc_id, n) for row in mixed for n in range(mixed.count(row))
    }
    assert sorted((row.doc_id, row.copy) for row in packed if row.piece == 0) == sorted(
        expected_copies
    )


def test_run_restores_session_conf_and_keeps_only_latest_staged_output(
    spark, small_sample, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def record_inputs(spark, docs_df, sf_dir):
        use_small_batches(spark)
        input_paths.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("look back", record_inputs)] * 4)
    with settings(spark, dict.fromkeys(SMALL_BATCH_CONF, "12345678b")):
        assert corpus_pipeline.run(spark, small_sample).count() == len(
            table(small_sample, "documents")
        )
        assert {spark.conf.get(name) for name in SMALL_BATCH_CONF} == {"12345678b"}
    assert (
        exists_by_stage[-1] == [True, False, False, True]
        and not input_paths[-1].exists()
    )


def test_unlabelled_corpus_raises(spark):
    with pytest.raises(ValueError, match="No document has both a language and words"):
        corpus_pipeline.identify_languages(
            spark, frame(spark, [(1, "words", None, "src0", 5)], DOCUMENTS_SCHEMA), ""
        )


def test_empty_table(spark, tmp_path):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
