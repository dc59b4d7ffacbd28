import random
from functools import reduce
from operator import xor

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import make_documents_df, frame, sorted_rows, generate_text, table
from trailmill.llm import covering, jobs, simhash


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def reference_components(
    rows: list[tuple[int, int]], max_distance: int = 4
) -> list[int]:
    labels = np.array([row[0] for row in rows])
    fingerprints = np.array([row[1] for row in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def test_sample_matches_brute_force(spark, sample):
    rows = [
        (doc["doc_id"], reference_fingerprint(doc["text"]))
        for doc in table(sample, "documents")
    ]
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for (doc_id, bits), component_id in zip(rows, reference_components(rows))
    ]
    assert sorted_rows(jobs.near_duplicate_groups(spark, sample)) == sorted_rows(
        expected
    )


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 400_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "Ä b",
        "ä b",
        "a b c\vd\fe\rf",
        long_text,
        f"{long_text} more",
    ]
    rows = [*enumerate(texts), (3, "One")]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    expected = [
        (doc_id, to_signed_int64(bits), component_id)
        for (doc_id, bits), component_id in zip(
            fingerprints, reference_components(fingerprints)
        )
    ]
    docs_df = make_documents_df(
        spark, [*rows, (None, "One")], "fingerprint", "component_id", "_lot"
    )
    assert sorted_rows(simhash.find_near_duplicates(docs_df)) == sorted_rows(expected)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id", "fingerprint")) == [
        (n, "extra") for n in (0, 3, 5, 6, 7, 8)
    ]


def test_duplicate_doc_id_keeps_text_with_lowest_hash(spark):
    texts = [f"version {n}" for n in range(9)]
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(spark, [(1, text) for text in texts]).select("text", "doc_id")
    )
    assert sorted_rows(deduplicated_df) == [
        (
            min(
                texts,
                key=lambda text: to_signed_int64(xxh64_intdigest(text.encode(), 42)),
            ),
            1,
        )
    ]


def test_empty_table(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("max_distance", "n_segments"), [(4, 3), (4, 2), (7, 4)])
def test_chains_and_dense_cluster_match_brute_force(
    spark, tiny_limits, max_distance, n_segments
):
    rng = random.Random(n_segments)

    def flip_random_bits(bits: int, n_flips: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    fingerprints = [
        flip_random_bits(2**63 + 12345, rng.randrange(4)) for _ in range(60)
    ]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(
                fingerprints[-1], rng.choice([max_distance] * 4 + [max_distance + 1])
            )
        )
    rows = list(zip(rng.sample(range(-500, 500), len(fingerprints)), fingerprints))
    fingerprints_df = frame(
        spark,
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in rows],
        "doc_id BIGINT, fingerprint BIGINT",
    )
    actual_df = simhash.group_fingerprints(
        fingerprints_df,
        max_distance,
        covering.split_into_segments(max_distance, n_segments),
    )
    expected = dict(zip(dict(rows), reference_components(rows, max_distance)))
    assert dict(actual_df.select("doc_id", "component_id").collect()) == expected


def test_bit_string_probes_exactly_the_anchors_within_radius_plus_threshold():
    segment = covering.Segment(shift=0, width=9, threshold=1)
    syndromes = [
        reduce(xor, (segment.column(n) for n in range(9) if bits >> n & 1), 0)
        for bits in range(512)
    ]
    anchors = [bits for bits in range(512) if syndromes[bits] == 0]
    moves = list(segment.moves())
    for bits in range(512):
        probes = [
            (bits ^ flip_mask, is_primary)
            for syndrome, flip_mask, is_primary in moves
            if syndrome == syndromes[bits]
        ]
        (primary_anchor,) = [anchor for anchor, is_primary in probes if is_primary]
        assert primary_anchor in anchors and (primary_anchor ^ bits).bit_count() <= 1
        assert {anchor for anchor, _ in probes} == {
            anchor for anchor in anchors if (anchor ^ bits).bit_count() <= 2
        }


def test_large_corpora_get_more_anchors():
    assert [len(covering.choose_covering_code(4, n)) for n in (10**5, 10**10)] == [3, 2]
