"""Test that cleansing shuffles only candidate duplicates and still compares them by value."""

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from linetally.layout import HOURS_PER_DAY
from linetally.plans.cleansing import cleanse_history
from tests.compare import values
from tests.feed import make_dataframe, make_history_row


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file in the local session, keyed by file name."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    file_names = [
        path.name
        for local_dir in disk_manager.localDirsString()
        for path in Path(local_dir).glob("*/shuffle_*.data")
    ]
    return {name: disk_manager.getFile(name).length() for name in file_names}


def test_unique_records_are_not_shuffled(spark, tmp_path):
    volumes = np.random.default_rng(1).random((5000, HOURS_PER_DAY))
    rows = [
        make_history_row(record_id=n, mb=hourly_mb)
        for n, hourly_mb in enumerate(volumes.tolist())
    ]
    history_df = make_dataframe(
        spark, "usage_history", [*rows, rows[3], rows[7] | {"record_id": 5000}]
    )
    existing_files = get_shuffle_file_sizes(spark)
    cleansed_df = cleanse_history(history_df, str(tmp_path))
    shuffle_bytes = sum(
        size
        for name, size in get_shuffle_file_sizes(spark).items()
        if name not in existing_files
    )
    assert shuffle_bytes < volumes.nbytes / 4
    assert cleansed_df.count() == 5001
    assert values(
        cleansed_df.filter("outcome != 'kept'"), "record_id", "kept_record_id"
    ) == [(5000, 7)]


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(0).cast("bigint"))
    rows = [
        make_history_row(record_id=n, mb=mb) for n, mb in enumerate([1.0, 2.0, 1.0])
    ]
    cleansed_df = cleanse_history(
        make_dataframe(spark, "usage_history", rows), str(tmp_path)
    )
    assert values(cleansed_df, "record_id", "outcome", "kept_record_id") == [
        (0, "kept", 0),
        (1, "kept", 1),
        (2, "duplicate", 0),
    ]


def test_returns_one_row_per_record_id_regardless_of_outcome(spark, tmp_path):
    repeated_rows = [
        make_history_row(record_id=1, peak=float("nan")),
        make_history_row(record_id=2, on="soon"),
        make_history_row(None, record_id=3),
        make_history_row(record_id=4),
        make_history_row(record_id=5),
    ]
    conflicting_rows = [make_history_row(record_id=6, mb=mb) for mb in (2.0, 3.0)]
    cleansed_df = cleanse_history(
        make_dataframe(spark, "usage_history", repeated_rows * 2 + conflicting_rows),
        str(tmp_path),
    )
    assert values(cleansed_df, "record_id", "outcome") == [
        (1, "invalid"),
        (2, "undated"),
        (3, "kept"),
        (4, "kept"),
        (5, "duplicate"),
        (6, "kept"),
    ]
