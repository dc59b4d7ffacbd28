"""Tests for the shared query plan helpers against pure-Python reference implementations."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.conftest import settings
from trailmill.operators.tracks import tracks
from trailmill.plans import skew, workspace
from trailmill.plans.components import connected_components
from trailmill.plans.medians import aggregate_with_median
from trailmill.plans.sequences import SLICE_COLUMN, OrderedGroups
from trailmill.sources import batches


def make_skewed_rows() -> list[tuple[str, int, int | None]]:
    rng = random.Random(0)
    keys = ["hot"] * 150 + ["warm"] * 31 + ["a", "b", "b", "c", "c", "c"]
    rng.shuffle(keys)
    return [
        (key, position, rng.choice([None] * 20 + [1, 2, 3]))
        for position, key in enumerate(keys)
    ]


def reference_scan(rows: list[tuple]) -> list[tuple]:
    values = [row[2] for row in rows]
    running_totals = accumulate(value or 0 for value in values)
    return [
        (
            *row,
            next(filter(None, reversed(values[:n])), None),
            next(filter(None, values[n + 1 :]), None),
            total,
        )
        for n, (row, total) in enumerate(zip(rows, running_totals))
    ]


def apply_scan(groups: OrderedGroups) -> OrderedGroups:
    return (
        groups.with_previous(before="value")
        .with_next(after="value")
        .with_running_sum(total="nvl(value, 0)")
    )


def test_per_group_scan_matches_reference(spark, either_plan):
    rows = make_skewed_rows()
    df = spark.createDataFrame(rows, "key STRING, position INT, value INT")
    expected = [
        row
        for key in {row[0] for row in rows}
        for row in reference_scan([row for row in rows if row[0] == key])
    ]
    assert_rows_equal(
        apply_scan(OrderedGroups.per_group(df, ["key"], ["position"])).rows, expected
    )


def test_whole_table_scan_matches_reference_across_slices(spark, no_coalescing):
    ordered_table = OrderedGroups.whole_table(
        spark.createDataFrame(
            make_skewed_rows(), "key STRING, position INT, value INT"
        ),
        ["position"],
    )
    assert ordered_table.slices.select(SLICE_COLUMN).distinct().count() > 1
    assert_rows_equal(
        apply_scan(ordered_table).rows, reference_scan(make_skewed_rows())
    )


def test_only_hot_keys_are_sliced_and_slice_size_is_bounded(spark, tiny_limits):
    df = spark.createDataFrame(
        make_skewed_rows(), "key STRING, position INT, value INT"
    )
    slice_sizes = (
        OrderedGroups.per_group(df, ["key"], ["position"])
        .slices.groupBy("key", SLICE_COLUMN)
        .count()
        .collect()
    )
    assert {row.key for row in slice_sizes} == {"hot", "warm"}
    assert max(row["count"] for row in slice_sizes) <= 2 * skew.get_max_group_rows(
        spark
    )


def test_medians_match_reference(spark, either_plan):
    rng = random.Random(1)
    groups = {
        "odd": range(41),
        "even": range(40),
        "tied": [1] * 20 + [5] * 20,
        "small": [3, 8],
        "mixed": rng.choices(range(9), k=60),
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key STRING, value INT",
    )
    assert_rows_equal(
        aggregate_with_median(
            df, ["key"], "count(*) AS n", median_of="value", name="middle"
        ),
        [
            (key, len(values), float(statistics.median(values)))
            for key, values in groups.items()
        ],
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, tiny_limits):
    left_df = spark.createDataFrame(
        [(min(n, 3), n) for n in range(200)], "key INT, a INT"
    )
    right_df = spark.createDataFrame([(n % 5, n) for n in range(20)], "key INT, b INT")
    joined_df = skew.salted_join(left_df, right_df, ["key"], "a > b")
    assert_rows_equal(
        joined_df,
        [tuple(row) for row in left_df.join(right_df, "key").where("a > b").collect()],
    )
    assert (
        joined_df.where("key = 3").select(F.spark_partition_id()).distinct().count() > 1
    )


def test_connected_components_on_long_chains_and_star_graphs(spark, either_plan):
    rng = random.Random(2)
    nodes = rng.sample(range(1000), 260)
    chain_nodes = nodes[:120]
    star_nodes = nodes[120:200]
    other_nodes = nodes[200:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((star_nodes[0], node) for node in star_nodes),
        *((rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(40)),
    ]
    rng.shuffle(edges)
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(spark.createDataFrame(edges, "a INT, b INT"))
    assert_rows_equal(
        components_df,
        [(node, min(members)) for node, members in component_by_node.items()],
    )


def test_intermediate_results_are_staged_in_configured_scratch_folder(spark):
    scratch_root = Path(spark.conf.get(workspace.SCRATCH_FOLDER_SETTING))
    assert Path(urlparse(workspace.get_scratch_folder(spark)).path).is_relative_to(
        scratch_root
    )
    assert Path(
        urlparse(workspace.stage(spark.range(3)).inputFiles()[0]).path
    ).is_relative_to(scratch_root)


def test_cluster_requires_configured_scratch_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.SCRATCH_FOLDER_SETTING):
        workspace.get_scratch_folder(cluster_session)


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_FACTOR", 2)
    table = batches.UpsertTable(
        batches.BatchTable(spark, output, "key STRING, value INT"), ["key"]
    )
    expected = {}
    assert_rows_equal(table.rows(), [])
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"b": None}, {}, {"c": 3, "a": 4}, {"c": 5}]
    ):
        table.upsert(
            batch_id, spark.createDataFrame(changes.items(), table.changes.schema)
        )
        table.upsert(
            batch_id, spark.createDataFrame([("replayed", 0)], table.changes.schema)
        )
        expected |= changes
        assert_rows_equal(table.rows(), list(expected.items()))
    assert {Path(file).parent.name for file in table.rows().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_long_track_is_sliced_regardless_of_compression_ratio(spark, output):
    spark.range(50_000, numPartitions=1).selectExpr(
        "1 AS activity_id", "id"
    ).write.parquet(output)
    with settings(spark, {skew.MAX_GROUP_ROWS_SETTING: "49999"}):
        assert tracks(spark.read.parquet(output)).is_sliced
    assert not tracks(spark.read.parquet(output)).is_sliced


def test_outputs_are_stored_outside_scratch_folder(spark):
    assert not workspace.make_output_path(spark, "tables").startswith(
        workspace.get_scratch_folder(spark)
    )
    with workspace.temporary_stage(spark.range(3)) as staged_df:
        (staging_folder,) = {
            Path(urlparse(file).path).parent for file in staged_df.inputFiles()
        }
        assert staged_df.count() == 3 and staging_folder.parent == Path(
            urlparse(workspace.get_scratch_folder(spark)).path
        )
    assert not staging_folder.exists() and staging_folder.parent.exists()
