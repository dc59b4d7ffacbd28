import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    frame,
    sorted_rows,
    generate_text,
    table,
    with_extra_columns,
)
from trailmill.llm import jobs, packing, tokens


def read_tokenizer_definition(name: str = tokens.DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            pieces.append(
                (doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop]))
            )
    return sorted_rows(pieces)


def reference_fill_levels(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    fill_levels = []
    while large_lengths:
        fill_levels.append(large_lengths.pop(0))
        if paired_length := next(
            (n for n in large_lengths if fill_levels[-1] + n <= capacity), 0
        ):
            large_lengths.remove(paired_length)
            fill_levels[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit := max(
            (fill for fill in fill_levels if fill + length <= capacity), default=0
        ):
            fill_levels.remove(best_fit)
        fill_levels.append(best_fit + length)
    return sorted(fill_levels)


def check_and_get_fill_levels(rows: list) -> list[int]:
    fill_levels = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == fill_levels[row.sequence_id]
        fill_levels[row.sequence_id] += row.length
    return sorted(fill_levels.values())


@pytest.mark.parametrize("vocabulary", [tokens.DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@pytest.mark.parametrize("memo_bytes", [500, 10**8])
def test_per_word_encoding_matches_tokenizer(monkeypatch, vocabulary, memo_bytes):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", memo_bytes)
    rng = random.Random(0)
    fragments = [
        *"     \n\t\r\x1c\x85  　.'<1é字😀\0×",
        "the",
        "ing",
        "'s",
        "'ll",
        "́",
        "<|endoftext|>",
    ]
    encoder = tokens.Encoder(read_tokenizer_definition(vocabulary))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(vocabulary))
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(500)
        ]
        ids = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids.items, ids.bounds[1:-1])
        ] == expected


def test_histogram_based_plan_matches_sequential_packing():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.randrange(1, 40)
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(6)], k=rng.randrange(60)
        )
        fill_levels = Counter()
        for placement in packing.plan_placements(Counter(lengths), capacity):
            for n in range(placement.n_pieces):
                fill_levels[
                    placement.first_sequence + n // placement.per_sequence
                ] += placement.length
        assert sorted(fill_levels.values()) == reference_fill_levels(lengths, capacity)


def test_sample_is_chunked_correctly_and_packed_tightly(spark, sample):
    rows = jobs.packed_pieces(spark, sample).collect()
    texts = [(doc["doc_id"], doc["text"]) for doc in table(sample, "documents")]
    assert sorted_rows([row[:5] for row in rows]) == reference_pieces(texts, 1024)
    fill_levels = check_and_get_fill_levels(rows)
    assert fill_levels == reference_fill_levels([row.length for row in rows], 1024)
    assert sum(fill_levels) > 0.99 * 1024 * len(fill_levels)


def test_edge_case_rows(spark, tiny_limits):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (None, "b c"),
        *[(5, "d e f")] * 40,
    ]
    rows.append((6, generate_text(random.Random(2), 100_000)))
    pieces_df = packing.chunk_documents(
        make_documents_df(spark, rows, "pieces", "length"), 64, 2
    )
    packed_df = packing.pack(
        with_extra_columns(pieces_df, "rank", "draw", "offset", "original"), 64
    )
    actual = packed_df.collect()
    assert sorted_rows(
        [(*row[:4], zlib.crc32(row.ids)) for row in actual]
    ) == reference_pieces(rows, 64)
    assert max(check_and_get_fill_levels(actual)) == 64 and {
        row.rank for row in actual
    } == {"extra"}
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_each_epoch_is_packed_independently(spark):
    rows = [(n, " a" * n) for n in range(30) for _ in range(n % 3 + 1)]
    actual = packing.pack(
        packing.chunk_documents_with_duplicates(make_documents_df(spark, rows), 64, 2),
        64,
        n_epochs=3,
    ).collect()
    assert sorted_rows(
        [(*row[:4], zlib.crc32(row.ids)) for row in actual]
    ) == reference_pieces(rows, 64)
    assert len({(row.sequence_id, row.doc_id) for row in actual}) == len(rows)
    fill_levels = [
        fill
        for epoch in range(3)
        for fill in reference_fill_levels(
            [row.length for row in actual if row.copy == epoch], 64
        )
    ]
    assert check_and_get_fill_levels(actual) == sorted(fill_levels) and {
        row.sequence_id for row in actual
    } == set(range(len(fill_levels)))


def test_empty_table_and_oversized_piece(spark):
    assert (
        packing.pack(
            packing.chunk_documents(make_documents_df(spark, []), 8, 2), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        packing.pack(
            frame(spark, [(1, 0, 9)], "doc_id BIGINT, piece INT, length BIGINT"), 8
        )
