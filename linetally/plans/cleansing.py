"""Cleanse the raw usage history into a records table and a rejects table."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from linetally.functions.hours import daily_volume
from linetally.functions.numbers import all_finite
from linetally.functions.paths import parse_direction
from linetally.layout import RECORD_MEASURES
from linetally.operators.columns import with_columns_barrier
from linetally.operators.records import with_direction_speeds
from linetally.operators.repeats import split_duplicate_candidates
from linetally.sources.tables import read_table
from linetally.storage.scratch import materialise, scratch_path

KEPT = "kept"

_RECORD_ID_KEY = ["record_id", "direction"]
_DEDUP_KEY = ["direction", "repaired_id", "usage_day", *RECORD_MEASURES]
_OUTCOME_COLUMNS = ["usage_day", "outcome", "kept_record_id", "volume_mb"]


def cleanse_history(history: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the ``records`` and ``rejects`` tables and read back each record's outcome.

    The outcome is ``invalid``, ``undated`` (no valid date even after repair), ``duplicate`` (same
    non-empty service ID, direction, day and measures as an earlier record) or ``kept``. Rejects
    retain their original values.

    Only candidate duplicates, by ID or content, are shuffled. The trade-off is that the history is
    scanned several times, so it must not change during the run or be one of the output tables.
    """
    classified = _classify_records(history)
    is_kept = col("outcome") == KEPT
    records = classified.filter(is_kept).withColumn("service_id", col("repaired_id"))
    tables = {
        "records": records.select(
            *_RECORD_ID_KEY, "service_id", *_OUTCOME_COLUMNS, *RECORD_MEASURES
        ),
        "rejects": classified.filter(~is_kept).select(
            *history.columns, *_DEDUP_KEY[:2], *_OUTCOME_COLUMNS
        ),
    }

    def write_and_read_back(name: str, service_id_col: str) -> DataFrame:
        tables[name].write.parquet(f"{output_path}/{name}", mode="overwrite")
        stored = history.sparkSession.read.parquet(f"{output_path}/{name}")
        return stored.select(*_RECORD_ID_KEY, service_id_col, *_OUTCOME_COLUMNS)

    return write_and_read_back("records", "service_id").union(
        write_and_read_back("rejects", "repaired_id")
    )


def usage_history_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the history and return each record's repaired service ID, date and outcome."""
    history = read_table(spark, data_dir, "usage_history")
    return cleanse_history(history, scratch_path(spark, "cleansed"))


def _classify_records(history: DataFrame) -> DataFrame:
    unique, candidates = split_duplicate_candidates(
        _repair_records(history), ["record_id"], _DEDUP_KEY
    )
    records = unique.unionByName(
        _with_original_ids(candidates), allowMissingColumns=True
    )
    original_id = coalesce("original_id", "record_id")
    error = when(isnull("volume_mb"), "invalid").when(isnull("usage_day"), "undated")
    outcome = error.when(col("original_id") != col("record_id"), "duplicate").otherwise(
        KEPT
    )
    return records.withColumns(
        {"outcome": outcome, "kept_record_id": when(error.isNull(), original_id)}
    )


def _with_original_ids(candidates: DataFrame) -> DataFrame:
    """Deduplicate by record ID and point content duplicates to the earliest via ``original_id``."""
    records = materialise(candidates.dropDuplicates(["record_id"]))
    duplicate_groups = materialise(
        records.filter(
            "volume_mb IS NOT NULL AND usage_day IS NOT NULL AND repaired_id != ''"
        )
        .groupBy(struct(*_DEDUP_KEY).alias("content"))
        .agg(
            F.min(struct("loaded_at", "record_id")).alias("first"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return materialise(
        records.withColumn("content", struct(*_DEDUP_KEY))
        .join(duplicate_groups, "content", "left")
        .select(*records.columns, col("first.record_id").alias("original_id"))
    )


def _repair_records(history: DataFrame) -> DataFrame:
    records = with_direction_speeds(
        with_columns_barrier(history, direction=parse_direction("file_name"))
    )
    is_valid = col("direction").isNotNull() & all_finite(RECORD_MEASURES)
    volume = when(is_valid, daily_volume())
    records = with_columns_barrier(records, usage_day=_repaired_day(), volume_mb=volume)
    # Repair the ID last so that filters for bad records are applied before the Python UDF runs.
    return records.withColumn("repaired_id", _repaired_id())


def _repaired_id() -> Column:
    """Normalise the service ID. Only the few non-ASCII IDs need Python, for NFKC normalisation."""

    @arrow_udf("string")
    def normalise_nfkc(ids: pa.Array) -> pa.Array:
        encoded = ids.dictionary_encode()
        values = [
            unicodedata.normalize("NFKC", text)
            for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(values, pa.string()).take(encoded.indices)

    raw = col("service_id")
    normalised = coalesce(
        normalise_nfkc(when(octet_length(raw) > length(raw), raw)), raw
    )
    return upper(btrim(coalesce(normalised, lit("")), lit(" \t'\"")))


def _repaired_day() -> Column:
    text = trim("usage_date")
    dmy_pattern = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"
    has_known_format = text.rlike(dmy_pattern) | text.rlike(
        r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    )
    return when(
        has_known_format, regexp_replace(text, dmy_pattern, "$3-$2-$1").try_cast("date")
    )
