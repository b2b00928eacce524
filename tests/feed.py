"""Builders for small test feeds. All IDs and values in the tests are synthetic."""

from datetime import date, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from linetally.layout import (
    FIELDS,
    RECORD_SPEEDS,
    VOLUME_FIELDS,
    directional_column_name,
)
from linetally.operators.records import filter_dated, get_valid_records
from linetally.sources.tables import SCHEMAS

HEADER = ",".join(FIELDS).upper()
UL_NAME = "AAA1_IPV4_UL_2024_01_01_000000000000.csv"
DL_NAME = "AAA1_IPV4_DL_2024_01_01_000000000000.csv"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_record_ids = count(1)


def day(day_number):
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(day_number - 1)


def make_history_row(
    service="S1", on=1, direction="DL", peak=900.0, offpeak=1000.0, mb=1.0, **columns
):
    """Build a ``usage_history`` row.

    ``on`` is a day number or a raw date string. ``mb`` is a single volume used for every hour, or a
    list of 24 hourly volumes.
    """
    volumes = mb if isinstance(mb, list) else [mb] * 24
    speed_columns = (
        directional_column_name(speed, direction) for speed in RECORD_SPEEDS
    )
    return {
        "record_id": next(_record_ids),
        "file_name": UL_NAME if direction == "UL" else DL_NAME,
        "loaded_at": datetime(2024, 1, 2, 11, 20),
        "service_id": service,
        "usage_date": f"{day(on):%d/%m/%Y}" if isinstance(on, int) else on,
        **dict(zip(speed_columns, (peak, offpeak), strict=True)),
        **dict(zip(VOLUME_FIELDS, volumes, strict=True)),
        **columns,
    }


def make_csv_line(
    service="S1",
    usage_date="01/01/2024",
    speeds=(4000, 3000, 400, 300),
    mb=1,
    **overrides,
):
    """Build a CSV line for a usage file. Keyword arguments override fields by name."""
    volumes = mb if isinstance(mb, list) else [mb] * 24
    values = dict(
        zip(
            FIELDS, [service, usage_date, "x", "x", "x", *speeds, *volumes], strict=True
        )
    )
    return ",".join(map(str, (values | overrides).values()))


def make_file_rows(path, lines, header=HEADER):
    """Build the ``usage_lines`` rows for one file."""
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate([header, *lines], 1)
    ]


def write_csv(path, lines, header=HEADER, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in [header, *lines]).encode())
    return path


def make_arrow_table(table_name, rows):
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder, **rows_by_table):
    """Write all five tables, empty where no rows are given, and return their folder."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_valid_records(spark, rows):
    """Build a DataFrame of the valid history records that have a parseable usage date."""
    return filter_dated(get_valid_records(make_dataframe(spark, "usage_history", rows)))
