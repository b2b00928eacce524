"""Process Arrow batches with NumPy in chunks to limit per-task memory usage."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from linetally.llm.arrays import run_start_mask, lengths_to_offsets, run_offsets

Batches = Iterator[pa.RecordBatch]

MAX_CHUNK_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 64


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. A text over the limit gets its own slice."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield slice(start, end)
        start = end


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_CHUNK_BYTES
) -> Batches:
    """Split batches into chunks based on the byte size of the ``text`` column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    texts: Column | str,
    result_type: str,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to text chunks in an Arrow UDF, evaluated once per row even when reused."""

    def process_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in iter_chunk_slices(array, max_bytes):
                yield func(array[row_slice])

    # Mark the UDF nondeterministic so the optimiser does not inline it into each downstream filter.
    return arrow_udf(process_chunks, result_type).asNondeterministic()(texts)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of groups, as an ``applyInArrow`` variant for many small groups.

    ``func`` receives a batch of complete groups and their offsets. ``key`` must be a non-null
    integer column. The caller must bound the group size.
    """

    def process_groups(batches: Batches) -> Batches:
        pending_batches = []
        for batch in batches:
            batch = pa.concat_batches([*pending_batches, batch])
            offsets = run_offsets(run_start_mask(batch[key].to_numpy()))[:-1]
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
            pending_batches = [batch.take(np.arange(offsets[-1], len(batch)))]
        for batch in pending_batches:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(process_groups, schema)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
