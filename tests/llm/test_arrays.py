import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.test_packing import read_tokenizer_definition
from trailmill.llm import arrays, language, simhash, tokens
from trailmill.llm.arrays import CHUNK_BYTES, byte_lengths, with_text_columns
from trailmill.llm.spreading import SMALL_BATCH_CONF, settle


def test_kernel_chunks_are_bounded_and_results_align_with_rows(spark):
    def kernel(texts):
        sizes = byte_lengths(texts).astype(np.int64)
        return [sizes, np.full_like(sizes, sizes[:-1].sum())]

    size_expr = f"CASE WHEN id = 7 THEN {3 * CHUNK_BYTES} WHEN id % 5 > 0 THEN int(id) * 100 END"
    docs = spark.range(600, numPartitions=1).selectExpr(
        f"{size_expr} AS size", f"repeat('x', {size_expr}) AS text"
    )
    sizes_df = with_text_columns(
        docs, kernel, "n_bytes BIGINT, before_last BIGINT"
    ).drop("text")
    for rows in (sizes_df.collect(), settle(sizes_df).collect()):
        assert len(rows) == 600
        assert all(
            row.n_bytes == (row.size or 0) and row.before_last < CHUNK_BYTES
            for row in rows
        )


def test_slicing_long_text_does_not_change_results(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 500)
    rng = random.Random(0)
    encoder = tokens.Encoder(read_tokenizer_definition())
    word_hashes = np.sort(arrays.hash_strings(pa.array(["the", "é"])).view(np.int64))
    tables = {0: (word_hashes, np.arange(3), np.arange(2), np.array([1.0, 1.7]))}

    def compute_results(texts: pa.Array) -> tuple:
        ids, (_, scores) = encoder.encode(texts), language._identify_languages(
            texts, ["a", "b"], tables
        )
        exact_results = [
            *simhash._compute_fingerprints(texts, 4),
            *simhash._compute_fingerprints(texts, 1),
            ids.items,
            ids.bounds,
        ]
        return [values.tolist() for values in exact_results], scores.to_pylist()

    for _ in range(300):
        long_text = "".join(
            rng.choices(
                [*"    \n\t\u00a0.1é字", "the", "'s", " " * 12], k=rng.randrange(60)
            )
        )
        texts = pa.array(["é the", long_text][rng.randrange(2) :])
        exact_results, scores = compute_results(texts)
        with monkeypatch.context() as patch:
            patch.setattr(arrays, "CHUNK_BYTES", 8)
            assert compute_results(texts) == (exact_results, pytest.approx(scores))
    slices = [
        text_slice[0].as_py()
        for _, text_slice in arrays.iter_text_slices(
            pa.array(["word " * CHUNK_BYTES]), overlap=3
        )
    ]
    assert len(slices) == 5 and max(map(len, slices)) < CHUNK_BYTES + 20


def test_staging_uses_small_batches_and_restores_config(spark):
    def get_batch_sizes(batches):
        return (batch.from_pydict({"n_bytes": [batch.nbytes]}) for batch in batches)

    original_conf = [spark.conf.get(name) for name in SMALL_BATCH_CONF]
    docs = spark.range(2000, numPartitions=1).selectExpr("repeat('x', 10000) AS text")
    sizes = [
        row.n_bytes
        for row in settle(docs.mapInArrow(get_batch_sizes, "n_bytes BIGINT")).collect()
    ]
    assert sum(sizes) >= 20_000_000 and max(sizes) < 1.1 * CHUNK_BYTES
    assert [spark.conf.get(name) for name in SMALL_BATCH_CONF] == original_conf
