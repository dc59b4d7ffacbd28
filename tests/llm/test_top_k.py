import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import assert_matches_sql, frame, sorted_rows, with_extra_columns
from trailmill.llm import jobs, jobs_sql, top_k


def reference_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted_rows(rows)


def make_vectors_df(spark, rows: list, element_type: str = "BIGINT"):
    return frame(spark, rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>")


def test_sample_matches_sql(spark, sample):
    assert_matches_sql(
        jobs.nearest_vectors(spark, sample), sample, jobs_sql.HIGHEST_INNER_PRODUCTS
    )


@pytest.mark.parametrize(
    ("largest", "block_cells"), [(2, 1500), (200, 10**6), (5 * 10**8, 10**6)]
)
def test_ties_tiling_and_scores_beyond_double_precision_match_brute_force(
    spark, largest, block_cells
):
    matrix = np.random.default_rng(largest).integers(-largest, largest, (900, 11))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    actual_df = top_k.top_k(
        make_vectors_df(spark, rows[::5]),
        make_vectors_df(spark, rows),
        4,
        block_cells=block_cells,
    )
    assert sorted_rows(actual_df) == reference_top_k(rows[::5], rows, 4)


def test_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [-1.0, 0.25, 8.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("inf")]),
        (None, [1.0]),
    ]
    vectors_df = with_extra_columns(
        make_vectors_df(spark, valid_rows * 2 + invalid_rows, "DOUBLE"),
        "score",
        "down",
        "rank",
    )
    assert sorted_rows(
        top_k.top_k(vectors_df, vectors_df, 5).selectExpr(
            "query_id", "rank", "vec_id", "int(score * 4)"
        )
    ) == [(*row[:3], row[3] * 4) for row in reference_top_k(valid_rows, valid_rows, 5)]


def test_large_magnitude_vectors_are_ranked_and_only_returned_scores_can_overflow(
    spark,
):
    extreme_rows = [
        (1, [1.2e7, 0.0]),
        (2, [-1e308, 0.0]),
        (3, [0.5, 1e308]),
        (4, [2.0**47 - 1, 1e30]),
        (5, [-1e-9, 3.0]),
    ]
    queries_df = make_vectors_df(spark, [(0, [1.0, 0.0])], "DOUBLE")
    candidates_df = make_vectors_df(spark, extreme_rows * 9, "DOUBLE")
    expected = [(4, 2**63 - 2**16), (1, 786_432_000_000), (3, 2**15), (5, -256)]
    assert sorted_rows(top_k.top_k(queries_df, candidates_df, 4, 8)) == [
        (0, rank, *row) for rank, row in enumerate(expected, 1)
    ]
    with pytest.raises(Exception, match="score of 0 and 2 does not fit"):
        top_k.top_k(queries_df, candidates_df, 5, 8).collect()
    cancelling_df = make_vectors_df(
        spark, [(1, [1e200, 1e200, 2.0]), (2, [1e200, -1e200, 3.0])], "DOUBLE"
    )
    assert sorted_rows(top_k.top_k(cancelling_df, cancelling_df, 1)) == [
        (1, 1, 2, 6.0),
        (2, 1, 1, 6.0),
    ]


def test_pruning_bounds_hold_for_large_magnitude_components():
    rng = np.random.default_rng(1)
    matrix = rng.integers(-9, 9, (400, 6)).astype(float)
    matrix[:20, :2] = [1, 0]
    matrix[20:, :2] = rng.choice(
        [0, -1e17, -1e160, -1e308], (380, 2), p=[0.7, 0.1, 0.1, 0.1]
    )
    block = pa.table({"vec_id": range(400), "embedding": list(matrix)})
    with np.errstate(all="ignore"):
        actual = top_k._search_tile(
            block[:20], block, k=3, width=6, n_steps=3, scale=1
        ).drop("excess")
    rows = [(n, [int(x) for x in row]) for n, row in enumerate(matrix)]
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_top_k(rows[:20], rows, 3)
    ]
    assert sorted_rows(list(zip(*actual.to_pydict().values()))) == sorted_rows(expected)


def test_empty_tables(spark):
    single_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert [
        top_k.top_k(*inputs, 3).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_bounds_prune_most_pairs_before_later_dimensions(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(100, 32))[np.arange(8000) % 100] + rng.normal(
        scale=0.1, size=(8000, 32)
    )
    block = pa.table(
        {
            "vec_id": range(8000),
            "embedding": list(matrix / np.linalg.norm(matrix, axis=1)[:, None]),
        }
    )
    steps = []
    original_products = top_k._Columns.products

    def spy_products(self, other, step, own_rows, other_rows):
        steps.extend([step] * len(own_rows))
        return original_products(self, other, step, own_rows, other_rows)

    monkeypatch.setattr(top_k._Columns, "products", spy_products)
    top_k._search_tile(block[:50], block, k=3, width=32, n_steps=8)
    assert steps.count(7) < steps.count(3) < 50 * 8000 / 16
