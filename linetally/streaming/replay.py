"""Run a streaming job on an input directory, or replay a historical table through it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, percentile_approx

from linetally.sources.file_streams import GLOB_LIKE_NAMES
from linetally.sources.tables import read_table, stream_table
from linetally.storage.filesystem import Location
from linetally.storage.partitions import FAST_WRITE_OPTIONS
from linetally.storage.scratch import scratch_path, temporary_path

REPLAY_RUNS = 3

_ARRIVAL_ORDER_EXPRS = {
    "usage_history": "record_id",
    "landing_files": "unix_date(date(modified_at))",
}

StreamJob = Callable[[DataFrame, str], DataFrame]


def feed(
    spark: SparkSession, input_dir: str, table: str, job: StreamJob, output_path: str
) -> DataFrame:
    """Run ``job(stream, output_path)`` on the new files in a directory.

    Files with glob-like names are processed first, one per batch. The remaining files are then
    batched as usual.
    """
    if Location(spark, f"{input_dir}/{GLOB_LIKE_NAMES}").has_matches():
        job(stream_table(spark, input_dir, table, singly=GLOB_LIKE_NAMES), output_path)
    return job(stream_table(spark, input_dir, table), output_path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: StreamJob,
    num_runs: int = REPLAY_RUNS,
) -> DataFrame:
    """Stream a whole table through ``job(stream, output_path)`` and return the final result.

    The rows are copied into ``num_runs`` roughly equal chunks in arrival order. The job is started
    once per chunk, so it resumes from its checkpoint just as it does between daily runs.
    """
    source_df = read_table(spark, data_dir, table)
    output_path = scratch_path(spark, "stream")
    arrival_order = coalesce(expr(_ARRIVAL_ORDER_EXPRS[table]), lit(0))
    quantiles = [run / num_runs for run in range(1, num_runs + 1)]
    boundaries = (
        source_df.agg(percentile_approx(arrival_order, quantiles)).first()[0] or []
    )
    chunk_id = sum(
        ((arrival_order > boundary).cast("int") for boundary in boundaries[:-1]), lit(0)
    )
    with temporary_path(spark, table) as temp_dir:
        staging_dir = f"{temp_dir}/held"
        input_dir = f"{temp_dir}/inbox"
        source_df.withColumn("lot", chunk_id).write.options(
            **FAST_WRITE_OPTIONS
        ).partitionBy("lot").parquet(staging_dir)
        Location(spark, input_dir).make_folder()
        for run in range(num_runs):
            Location(spark, f"{staging_dir}/lot={run}").make_folder()
            Location(spark, f"{staging_dir}/lot={run}").move_to(f"{input_dir}/{run}")
            result = job(stream_table(spark, f"{input_dir}/*", table), output_path)
    return result
