"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input columns, and all
accept an empty table. Texts are never truncated, and extra columns are passed through regardless of their
names. `run` leaves the session configuration unchanged. When called directly, stages whose results still need
Python evaluation switch the session to small Arrow batches, which bounds memory usage when writing them.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>
"""

import sys
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.llm import jobs, mixing, packing, repeats, simhash
from trailmill.llm.language import UNDETERMINED, LanguageIdentifier
from trailmill.llm.spreading import (
    scratch_space,
    settle,
    small_batches,
    use_small_batches,
)
from trailmill.session import start_session

MIN_LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the existing labels and overwrite `lang` with its prediction.

    Drops texts that are null, contain no letters, or have no language with a probability above 0.5 (e.g. a tie).
    Duplicate rows are preserved. Raises ValueError if some text contains letters but there is no labelled training text.
    """
    use_small_batches(spark)
    identifier = LanguageIdentifier.fit(docs)
    if (
        not identifier.languages
        and not docs.where(F.col("text").rlike(r"\pL")).isEmpty()
    ):
        raise ValueError("No document has both a language and words to learn it from")
    predictions = identifier.identify(_pack_columns(docs, "text"))
    confident = predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") > MIN_LANGUAGE_SCORE)
    )
    return _unpack_columns(confident, docs, text="text", lang="lang_pred")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster (4-word shingles, linked by a Hamming distance of at most 4).

    Among rows that share an id, the one with the lowest text hash is kept. Rows with a null id are dropped.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words that also occur in a document with a lower id, and update `n_chars`.

    Documents that lose all their words are dropped. Those that lose none, including null or empty ones, are unchanged.
    """
    use_small_batches(spark)
    cleaned = repeats.remove_repeats(
        _pack_columns(docs, "doc_id", "text"), min_words=13
    )
    retained = cleaned.where("n_removed = 0 OR n_removed < n_words")
    return _unpack_columns(
        retained,
        docs,
        text="text",
        n_chars="if(n_removed = 0, rest.n_chars, length(text))",
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a mixture using `jobs.RECIPE`, with one row per sampled document and epoch. Empty documents are dropped.

    Rows with equal or null ids tie in the seeded order, so within a source they are sampled or skipped together.
    """
    plan = mixing.plan_mixture(jobs.stage_token_counts(docs), jobs.RECIPE)
    candidates = jobs.with_domain(
        _pack_columns(docs.where("text != ''"), "doc_id", "text", "lang", "source")
    )
    return _unpack_columns(
        mixing.sample_mixture(candidates, plan, jobs.RECIPE), docs, text="text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack its chunks, with their token ids, into 1024-token sequences.

    `copy` is the zero-based index among a document's rows and identifies the epoch. Epochs are packed separately, so no
    sequence contains two copies of a document from a mixture. A null or empty text yields only the EOS token.
    """
    chunks = packing.chunk_documents_with_duplicates(
        docs, jobs.SEQUENCE_TOKENS, jobs.EOS_TOKEN_ID
    )
    return packing.pack(chunks, jobs.SEQUENCE_TOKENS, jobs.RECIPE.max_epochs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, writing each result as Parquet for the next to read.

    Each intermediate result is deleted once the next one has been written.
    """
    docs, (*upstream_stages, (_, final_stage)) = (
        jobs.read(spark, sf_dir, "documents"),
        STAGES,
    )
    with small_batches(spark), ExitStack() as scratch_stack:
        for _, stage in upstream_stages:
            with scratch_stack.pop_all():
                docs = scratch_stack.enter_context(scratch_space())(
                    stage(spark, docs, sf_dir)
                )
        return settle(final_stage(spark, docs, sf_dir))


def _pack_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns and nest all but `text` in a `rest` struct to avoid collisions with operator output."""
    return docs.selectExpr(*required_columns, "struct(* EXCEPT (text)) AS rest")


def _unpack_columns(rows: DataFrame, docs: DataFrame, **overrides: str) -> DataFrame:
    columns = (
        F.expr(overrides[name]) if name in overrides else F.col("rest")[name]
        for name in docs.columns
    )
    return rows.select(*columns).toDF(*docs.columns)


if __name__ == "__main__":
    source, output = sys.argv[1:]
    run(start_session("corpus pipeline"), source).write.parquet(output)
