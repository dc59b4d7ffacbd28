"""Vectorized NumPy processing of many small, sorted groups.

`applyInPandas` builds a DataFrame and makes a Python call for every group, and that overhead dominates
when groups have only a few dozen rows. Here, each call receives an entire Arrow batch of complete groups.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Kernel = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    kernel: Kernel,
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply `kernel(batch, bounds)` to batches of sorted groups, where group i is `batch[bounds[i]:bounds[i + 1]]`.

    Keys must be numeric, and the caller must first split any group that is too large for one task. Set
    `n_partitions` if the kernel is compute-heavy relative to its input size.
    """

    def apply_kernel(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(chunks)
        return kernel(batch, _find_group_bounds(batch, keys))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_chunks = []
        for batch in batches:
            last_group_start = _find_group_bounds(batch, keys)[-2]
            if last_group_start > 0:
                yield apply_kernel([*pending_chunks, batch.slice(0, last_group_start)])
                pending_chunks = []
            pending_chunks.append(batch.slice(last_group_start))
        if pending_chunks:
            yield apply_kernel(pending_chunks)

    partitioned_df = (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )
    return partitioned_df.sortWithinPartitions(*keys, order_by).mapInArrow(
        process_partition, schema
    )


def _find_group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.r_[0, np.flatnonzero(key_changed) + 1, batch.num_rows]
