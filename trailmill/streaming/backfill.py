"""Replay historical data through a streaming job to populate its tables and state before it goes live."""

from pyspark.sql import DataFrame

from trailmill.functions.clock import seconds
from trailmill.sources.filesystem import Folder, make_temp_path
from trailmill.streaming.job import StreamJob

# Arrival-order expression for each input table. Track files arrive in any order but are never split across batches.
ARRIVAL_ORDER = {
    "fix_feed": seconds("received_at"),
    "trackpoints": "id",
    "track_lines": "xxhash64(user_dir, file_name)",
}


def get_landing_folder(job: StreamJob) -> str:
    """Return a backfilled job's landing directory. New files added there continue the same stream."""
    return f"{job.location}/landing"


def backfill(job: StreamJob, historical_df: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay historical rows in arrival order, in batches of similar size, and return the job's result.

    The job stops after each batch and resumes from its checkpoint for the next. Spark processes files by
    modification time, so publishing one batch at a time is what preserves their order.
    """
    landing_path = get_landing_folder(job)
    if Folder(job.spark, landing_path).exists():
        raise FileExistsError(f"{job.location} has been backfilled before")
    order_expr = f"double({ARRIVAL_ORDER[job.input_table]})"
    quantiles = ", ".join(f"{i / n_batches}D" for i in range(1, n_batches + 1))
    bounds = historical_df.selectExpr(
        f"percentile_approx({order_expr}, array({quantiles}), 1000)"
    ).first()[0] or [0.0]
    partition_expr = " + ".join(f"int({order_expr} > {bound}D)" for bound in bounds)

    staging_path = make_temp_path(landing_path)
    historical_df.selectExpr("*", f"{partition_expr} AS part").write.parquet(
        staging_path, partitionBy="part"
    )
    for batch_index in range(n_batches):
        partition_dir = Folder(job.spark, f"{staging_path}/part={batch_index}")
        if partition_dir.exists():
            partition_dir.publish_as(f"{landing_path}/backfill-{batch_index}")
            job.start(job.landing(landing_path)).awaitTermination()
    return job.result()
