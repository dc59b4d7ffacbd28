from pyspark.sql import functions as F

from trailmill.llm import parcels
from trailmill.llm.spreading import attach, with_exclusive_prefix_sum


def test_skewed_join_keeps_all_rows_and_splits_hot_key_across_tasks(spark, tiny_limits):
    df = spark.range(3000).selectExpr("id", "if(id < 2700, -1, id) AS key")
    key_stats_df = (
        df.where("key != 2999")
        .groupBy("key")
        .agg(F.expr("count(*) AS n_rows"), F.expr("min(id) AS first"))
    )
    joined = (
        attach(df, key_stats_df, "key", "id", "left")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = {n: 0 if n < 2700 else n for n in range(2999)} | {2999: None}
    assert len(joined) == 3000 and {row.id: row.first for row in joined} == expected
    assert len({row.task for row in joined if row.key == -1}) > 2


def test_prefix_sums_follow_sort_key_within_each_group(spark, tiny_limits):
    df = spark.range(500).selectExpr(
        "id % 2 AS key", "xxhash64(id) AS draw", "id % 7 AS value"
    )
    totals = {0: 0, 1: 0}
    for row in sorted(
        with_exclusive_prefix_sum(df, ["key"], "draw", "value", "before").collect(),
        key=lambda row: row.draw,
    ):
        assert row.before == totals[row.key]
        totals[row.key] += row.value
    assert sum(totals.values()) == sum(n % 7 for n in range(500))


def test_multi_hop_shuffle_preserves_partitioning_with_fewer_payloads(
    spark, monkeypatch
):
    def run_shuffle() -> tuple[list, int]:
        payloads = parcels.build_partition_payloads(
            spark.range(5000, numPartitions=30), iter, "id", 100
        ).collect()
        return sorted(
            (row.part, n)
            for row in payloads
            for n in parcels.deserialize_batch(row.parcel)["id"].to_pylist()
        ), len(payloads)

    direct_rows, n_direct_payloads = run_shuffle()
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 5)
    multi_hop_rows, n_multi_hop_payloads = run_shuffle()
    assert (
        multi_hop_rows == direct_rows
        and len(direct_rows) == 5000
        and n_multi_hop_payloads < n_direct_payloads / 5
    )
