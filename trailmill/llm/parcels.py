"""Batched shuffle for rows that are too numerous and too small to shuffle individually.

Each task sorts its rows by target partition and emits one serialized Arrow batch (a payload) per partition. Spark
still performs the shuffle, but on thousands of times fewer rows. With very many partitions, payloads would shrink
to single rows, so the shuffle then runs in multiple stages that each narrow the target range, as in a radix sort.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.llm.arrays import iter_rows, map_batches_to_rows, hash_ngrams
from trailmill.plans.skew import get_shuffle_partitions

PAYLOAD_SCHEMA = "part BIGINT, parcel BINARY"

# Bytes a task sorts at a time, and the maximum number of partitions it splits them into.
_COALESCE_BYTES = 16 << 20
MAX_FAN_OUT = 512

# A partition's payloads need not be co-located between stages, so they are salted across many buckets.
_BUCKETS_PER_TASK = 8

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def deserialize_batch(parcel: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        parcel, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to produce fewer, larger payloads."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _COALESCE_BYTES:
            merged = pa.concat_batches(buffered)
            buffered = []
            n_bytes = 0
            yield merged
    if buffered:
        yield pa.concat_batches(buffered)


def coalesce_by_partition(
    payloads: Iterable[dict],
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Coalesce consecutive payloads of the same partition, yielding each batch with the group's first payload."""
    for _, group in groupby(payloads, itemgetter("part")):
        first = next(group)
        yield from (
            (first, batch)
            for batch in coalesce_batches(
                deserialize_batch(row["parcel"]) for row in chain([first], group)
            )
        )


def partition_batch(
    rows: pa.RecordBatch, keys: np.ndarray, n_partitions: int, stride: int = 1
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Hash-partition rows by 64-bit key, yielding one batch per range of `stride` partitions. Preserves row order."""
    partition_ids = (hash_ngrams(keys, 1) >> 24) % n_partitions // stride
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(n_partitions)), kind="stable"
    )
    rows = rows.take(order)
    partition_ids = partition_ids[order]
    for start, stop in pairwise(
        [*run_starts(partition_ids).tolist(), len(partition_ids)]
    ):
        yield int(partition_ids[start]), rows[start:stop]


def plain_parcel(part: int, rows: pa.RecordBatch) -> dict:
    return {"part": part, "parcel": serialize_batch(rows)}


def build_partition_payloads(
    df: DataFrame,
    transform: BatchTransform,
    key: str,
    n_partitions: int,
    build_payload: Callable[[int, pa.RecordBatch], dict] = plain_parcel,
    schema: str = PAYLOAD_SCHEMA,
) -> DataFrame:
    """Apply `transform` to each task's batches and partition the output by `key` into payloads for `shuffle_payloads`."""

    def emit_payloads(
        batches: Iterator[pa.RecordBatch], is_serialized: bool, stride: int
    ) -> Iterator[dict]:
        coalesced = (
            (batch for _, batch in coalesce_by_partition(iter_rows(batches)))
            if is_serialized
            else coalesce_batches(transform(batches))
        )
        for batch in coalesced:
            for part, rows in partition_batch(
                batch, batch[key].to_numpy(), n_partitions, stride
            ):
                yield (
                    build_payload(part, rows)
                    if stride == 1
                    else plain_parcel(part, rows)
                )

    n_stages = max(math.ceil(math.log(n_partitions, MAX_FAN_OUT)), 1)
    fan_out = math.ceil(n_partitions ** (1 / n_stages))
    n_tasks = get_shuffle_partitions(df.sparkSession)
    for stage in range(1, n_stages):
        stride = fan_out ** (n_stages - stage)
        stage_payloads = map_batches_to_rows(
            df,
            partial(emit_payloads, is_serialized=stage > 1, stride=stride),
            PAYLOAD_SCHEMA,
        )
        salt_sql = f"pmod(xxhash64(parcel), {math.ceil(_BUCKETS_PER_TASK * n_tasks * stride / n_partitions)}) AS lot"
        df = shuffle_payloads(stage_payloads.selectExpr("*", salt_sql), ["part", "lot"])
    return map_batches_to_rows(
        df, partial(emit_payloads, is_serialized=n_stages > 1, stride=1), schema
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_run_start)


def shuffle_payloads(
    payloads: DataFrame, keys: Sequence[str] = ("part",), *order: str
) -> DataFrame:
    """Co-locate payloads by `keys`. Partitions are assigned to tasks round-robin, which balances better than hashing."""
    n_tasks = get_shuffle_partitions(payloads.sparkSession)
    task_sql = " + ".join([keys[0], *(f"hash({key})" for key in keys[1:])])
    repartitioned = payloads.repartitionById(
        n_tasks, F.expr(f"int(pmod({task_sql}, {n_tasks}))")
    )
    return repartitioned.sortWithinPartitions(*keys, *order)


def read_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per partition shuffled to this task. The producer must keep partitions small enough for memory."""
    for _, payloads in groupby(iter_rows(batches), itemgetter("part")):
        yield pa.concat_batches([deserialize_batch(row["parcel"]) for row in payloads])
