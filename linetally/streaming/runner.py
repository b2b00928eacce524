"""Run streams with the ``availableNow`` trigger, with each batch taking effect exactly once.

Records can arrive arbitrarily late, so no watermark could safely evict streaming state. Spark's
state store therefore holds only one row per poll. Per-date and per-service state is kept in the
job's output table, where each batch reads and rewrites only the affected time partitions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from linetally.storage.merge_table import MergeFunction, MergeTable, upsert_by_key
from linetally.storage.scratch import temporary_table

BatchHandler = Callable[[DataFrame, int], None]


def run_available_now(
    stream: DataFrame, output_path: str, batch_handler: BatchHandler
) -> None:
    """Pass all new batches to ``batch_handler``, then stop.

    The last batch may be replayed after an interruption.
    """
    _build_stream_writer(stream, output_path, batch_handler).start().awaitTermination()


def merge_available_now(
    stream: DataFrame, table: MergeTable, merge_fn: MergeFunction
) -> DataFrame:
    """Merge all new batches of a stateless stream into a table, and return the table."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_table(batch) as staged_batch:
            table.merge(
                f"stream-{batch_id}", staged_batch, merge_fn, forget_earlier=True
            )

    run_available_now(stream, table.path, merge_batch)
    return table.read()


def upsert_available_now(
    aggregated_stream: DataFrame, table: MergeTable, *keys: str
) -> DataFrame:
    """Upsert the changed rows of a small streaming aggregate into a table, and return the table."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = f"stream-{batch_id}"
        if not table.merge(
            batch_name, batch, upsert_by_key(*keys), forget_earlier=True
        ):
            # The batch is already committed, but the state store only advances if it is consumed.
            batch.write.format("noop").mode("append").save()

    _build_stream_writer(aggregated_stream, table.path, upsert_batch).outputMode(
        "update"
    ).start().awaitTermination()
    return table.read()


def _build_stream_writer(
    stream: DataFrame, output_path: str, batch_handler: BatchHandler
) -> DataStreamWriter:
    return (
        stream.writeStream.foreachBatch(batch_handler)
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(availableNow=True)
    )
