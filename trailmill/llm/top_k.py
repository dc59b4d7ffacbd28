"""Exact top-k search by branch and bound on vectors in columnar layout (de Vries et al., 2002).

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches one pair of
blocks (a tile). Inner products are accumulated a few dimensions at a time. The remaining dimensions contribute
at most the product of the two residual norms, so pairs that cannot reach the k-th best score are pruned early.
For unit vectors, ranking by inner product is equivalent to ranking by cosine or Euclidean distance.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trailmill.llm.arrays import flatten_lists, concat_ranges

# Number of vector components per block: 32 MB as doubles.
BLOCK_CELLS = 1 << 22

_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 2048
# Dense matrix products are faster than sparse pair lists until fewer than one pair in this many remains.
_COMPACTION_THRESHOLD = 16
# Bounds are relaxed by this fraction of the maximum possible score to allow for rounding errors.
_BOUND_TOLERANCE = 1e-9
# Integer sums are exact in double precision while the product of the two norms stays below this limit.
_EXACT_FLOAT_LIMIT = 2.0**52


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    fraction_bits: int | None = None,
    n_steps: int = 8,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return up to `k` candidates per query by highest inner product, as `query_id, rank, vec_id, score`.

    Both inputs need `vec_id, embedding`; other columns are ignored. With `fraction_bits`, each component x is
    quantized to `floor(x * 2^fraction_bits)`. Scores are exact longs if quantized or if both inputs hold integers,
    and doubles otherwise. Vectors of any magnitude are accepted; an error is raised only if a returned score
    overflows its type. Ties go to the lower id, and self-matches are excluded. Shorter vectors, including empty
    ones, are zero-padded. Duplicate rows count once, and an id with several vectors gets its best score. Rows
    with a null id, a null vector or a null or non-finite component are skipped. An empty input yields no rows.
    `n_steps` is the number of dimension blocks; like `block_cells`, it affects only performance.
    """
    if k < 1 or (fraction_bits or 0) < 0:
        raise ValueError("k must be positive, and fraction_bits not negative")
    is_integral = all(
        df.select("embedding").dtypes[0][1].endswith("int>")
        for df in (queries, candidates)
    )
    scale = (
        2 ** (fraction_bits or 0) if is_integral or fraction_bits is not None else None
    )
    queries, candidates = (
        _filter_valid_vectors(df, "BIGINT" if is_integral else "DOUBLE")
        for df in (queries, candidates)
    )
    (n_queries, query_width), (n_candidates, width) = (
        df.selectExpr("count(*)", "coalesce(max(size(embedding)), 0)").first()
        for df in (queries, candidates)
    )
    width = max(width, query_width, 1)
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(math.ceil(n_queries * width / block_cells), 1)
    n_candidate_blocks = max(
        math.ceil(n_candidates * width / block_cells),
        math.ceil(n_cores / n_query_blocks),
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        with np.errstate(over="ignore", invalid="ignore"):
            return _search_tile(query_block, candidate_block, k, width, n_steps, scale)

    tile_results = (
        _assign_tiles(queries, ("down", n_query_blocks), ("across", n_candidate_blocks))
        .groupBy("down", "across")
        .cogroup(
            _assign_tiles(
                candidates, ("across", n_candidate_blocks), ("down", n_query_blocks)
            ).groupBy("down", "across")
        )
        .applyInArrow(
            search,
            f"query_id BIGINT, vec_id BIGINT, score {'BIGINT' if scale else 'DOUBLE'}, excess BYTE",
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY excess DESC, score DESC, vec_id) AS rank"
    overflow_expr = "raise_error(concat('The score of ', query_id, ' and ', vec_id, ' does not fit its type'))"
    top_matches = tile_results.selectExpr("*", rank_expr).where(f"rank <= {k}")
    return top_matches.selectExpr(
        "query_id", "rank", "vec_id", f"IF(excess = 0, score, {overflow_expr}) AS score"
    )


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    """Keep rows with an id and finite components. Spark orders NaN above infinity, so it fails, as do nulls."""
    valid_vectors = vectors.where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    return valid_vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS ARRAY<{element_type}>) AS embedding",
    )


def _assign_tiles(
    vectors: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> DataFrame:
    """Hash-partition the vectors into blocks and replicate them for every block of the other input."""
    block_expr = f"int(pmod(xxhash64(vec_id), {hash_axis[1]})) AS {hash_axis[0]}"
    return vectors.selectExpr(
        "*",
        block_expr,
        f"explode(sequence(0, {replica_axis[1] - 1})) AS {replica_axis[0]}",
    )


class _Columns:
    """Vectors in columnar layout, sorted by id, with the residual norm from each dimension block (step) onward.

    Steps and norms are doubles and may be rounded or infinite. Scores are still exact when `scale` is set.
    """

    def __init__(self, block: pa.Table, width: int, n_steps: int, scale: int | None):
        block = block.sort_by("vec_id")
        vectors = flatten_lists(block["embedding"].combine_chunks())
        self.given = np.zeros((width, len(block)), vectors.items.type.to_pandas_dtype())
        self.given[
            concat_ranges(np.zeros(len(block), int), vectors.sizes), vectors.owners
        ] = vectors.items.to_numpy()
        self.ids = block["vec_id"].to_numpy()
        self.scale = scale
        self.steps = np.array_split(
            np.floor(self.given * float(scale)) if scale else self.given,
            min(n_steps, width),
        )
        squared_norms = [
            np.square(step, dtype=float).sum(axis=0) for step in self.steps
        ]
        self.remaining = np.sqrt(
            np.cumsum([np.zeros(len(block)), *squared_norms[::-1]], axis=0)
        )[::-1]

    def products(
        self, other: "_Columns", step: int, rows: np.ndarray, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the partial inner products of the given pairs over one dimension block."""
        return (self.steps[step][:, rows] * other.steps[step][:, other_rows]).sum(
            axis=0
        )

    def scores(
        self, other: "_Columns", rows: np.ndarray, other_rows: np.ndarray
    ) -> np.ndarray:
        """Score the given pairs, falling back to a wider type where doubles could overflow or lose precision."""
        scores = sum(
            self.products(other, step, rows, other_rows)
            for step in range(len(self.steps))
        )
        norm_products = self.remaining[0, rows] * other.remaining[0, other_rows]
        needs_upcast = (
            ~(norm_products < _EXACT_FLOAT_LIMIT)
            if self.scale
            else ~np.isfinite(scores)
        )
        if self.scale:
            scores = (
                np.where(needs_upcast, 0, scores)
                .astype(np.int64)
                .astype(object if needs_upcast.any() else np.int64)
            )
        if needs_upcast.any():
            scores[needs_upcast] = (
                self._widened(rows[needs_upcast])
                * other._widened(other_rows[needs_upcast])
            ).sum(axis=0)
        return scores

    def _widened(self, rows: np.ndarray) -> np.ndarray:
        if not self.scale:
            return self.given[:, rows].astype(np.longdouble)
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        return np.frompyfunc(lambda x: math.floor(Fraction(x) * self.scale), 1, 1)(
            self.given[:, unique_rows]
        )[:, inverse]


def _search_tile(
    query_block: pa.Table,
    candidate_block: pa.Table,
    k: int,
    width: int,
    n_steps: int,
    scale: int | None = None,
) -> pa.Table:
    """Return each query's top `k` candidates in one tile. `excess` is the sign of an overflowing score, else 0."""
    queries, candidates = (
        _Columns(block, width, n_steps, scale)
        for block in (query_block, candidate_block)
    )
    limits = np.iinfo(np.int64) if scale else np.finfo(float)
    batch_results = [(queries.ids[:0], candidates.ids[:0], np.zeros(0, np.int64))]
    for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        rows = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries.ids)))
        query_idx, vec_id, score = _search_block(queries, rows, candidates, k)
        batch_results.append((queries.ids[query_idx], vec_id, score))
    query_id, vec_id, score, _ = _select_top_k(
        *map(np.concatenate, zip(*batch_results)), k
    )
    overflow_sign = (score > limits.max).astype(np.int8) - (score < limits.min)
    score = np.where(overflow_sign, 0, score).astype(limits.dtype)
    return pa.table(
        {
            "query_id": query_id,
            "vec_id": vec_id,
            "score": score,
            "excess": overflow_sign,
        }
    )


def _search_block(
    queries: _Columns, rows: np.ndarray, candidates: _Columns, k: int
) -> list[np.ndarray]:
    """Return the top `k` candidates for a batch of queries, pruning against the running k-th best score."""
    top_matches = [rows[:0], candidates.ids[:0], np.zeros(0, np.int64)]
    thresholds, start = np.full(len(rows), -np.inf), 0
    while start < len(candidates.ids):
        # Start with small batches, because nothing can be pruned until there is a threshold.
        stop = min(
            start + min(max(start, 4 * k), _CANDIDATE_BATCH_SIZE), len(candidates.ids)
        )
        query_idx, candidate_idx = _prune_candidates(
            queries, rows, candidates, slice(start, stop), thresholds
        )
        batch_matches = [
            query_idx,
            candidates.ids[candidate_idx],
            queries.scores(candidates, query_idx, candidate_idx),
        ]
        *top_matches, rank = _select_top_k(
            *map(np.concatenate, zip(top_matches, batch_matches)), k
        )
        # A lower threshold is always safe, so scores near the limits of a double are rounded down.
        kth_scores = top_matches[2][rank == k]
        thresholds[top_matches[0][rank == k] - rows[0]] = np.where(
            kth_scores < -1e300, -np.inf, np.minimum(kth_scores, 1e300)
        )
        start = stop
    return top_matches


def _prune_candidates(
    queries: _Columns,
    rows: np.ndarray,
    candidates: _Columns,
    batch: slice,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop self-matches and pairs whose upper bound falls below the query's threshold. NaN bounds never prune."""
    thresholds = (
        thresholds
        - _BOUND_TOLERANCE
        * queries.remaining[0, rows]
        * candidates.remaining[0, batch].max()
    )
    partial_scores, n_steps = 0, len(queries.steps)
    for n_done in range(1, n_steps + 1):
        partial_scores = (
            partial_scores
            + queries.steps[n_done - 1][:, rows].T
            @ candidates.steps[n_done - 1][:, batch]
        )
        active = ~(
            partial_scores
            + np.outer(
                queries.remaining[n_done, rows], candidates.remaining[n_done, batch]
            )
            < thresholds[:, None]
        )
        if np.count_nonzero(active) * _COMPACTION_THRESHOLD < active.size:
            break
    row, column = np.nonzero(active)
    query_idx = rows[row]
    candidate_idx = column + batch.start
    margin = partial_scores[row, column] - thresholds[row]
    for step in range(n_done, n_steps):
        margin += queries.products(candidates, step, query_idx, candidate_idx)
        active = ~(
            margin
            + queries.remaining[step + 1, query_idx]
            * candidates.remaining[step + 1, candidate_idx]
            < 0
        )
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        margin = margin[active]
    ids_differ = queries.ids[query_idx] != candidates.ids[candidate_idx]
    return query_idx[ids_differ], candidate_idx[ids_differ]


def _select_top_k(
    query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the top `k` distinct ids per query, with their scores and ranks."""
    pair_order = np.lexsort((-score, vec_id, query))
    is_first = np.ones(len(query), bool)
    is_first[1:] = (np.diff(query[pair_order]) != 0) | (
        np.diff(vec_id[pair_order]) != 0
    )
    indices = pair_order[is_first]
    indices = indices[np.lexsort((-score[indices], query[indices]))]
    rank = np.arange(1, len(indices) + 1) - np.searchsorted(
        query[indices], query[indices]
    )
    indices = indices[rank <= k]
    return [query[indices], vec_id[indices], score[indices], rank[rank <= k]]
