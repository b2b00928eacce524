"""Data quality reports for inconsistently formatted dates and service IDs.

The summaries use raw values without normalisation, so each variant counts as a distinct date or
service. These reports show data producers what to fix and how much data is affected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    regexp_extract,
    translate,
    upper,
)

from linetally.functions.dates import parse_day
from linetally.operators.records import RECORDS_SQL, filter_has_service_id
from linetally.sources.tables import read_valid_records

_DAY_FIRST_PATTERN = "([0-9]{1,2})[-./]([0-9]{1,2})[-./]([1-9][0-9]{3})"
_YEAR_FIRST_PATTERN = "([1-9][0-9]{3})[-./]([0-9]{1,2})[-./]([0-9]{1,2})"

# Printable ASCII characters and their full-width equivalents.
_ASCII_CHARS = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH_CHARS = "".join(map(chr, range(0xFF01, 0xFF5F)))
# Unicode whitespace, control and format characters, and ASCII and typographic quotes.
_TRIM_CHARS_PATTERN = r"""[\p{Z}\p{Cc}\p{Cf}\p{Pi}\p{Pf}"']"""


def find_malformed_dates(records: DataFrame) -> DataFrame:
    """Find ``usage_date`` values that are not valid ``dd/MM/yyyy`` and infer the intended date.

    ``meant_day`` is parsed leniently, allowing surrounding whitespace, single-digit days and
    months, other separators and year-first order. It is null if lenient parsing also fails.
    """

    def extract_date(pattern: str, *ymd_groups: int) -> Column:
        parts = (
            regexp_extract("usage_date", rf"^\s*{pattern}\s*\z", n) for n in ymd_groups
        )
        return concat_ws("-", *parts).try_cast("date")

    inferred_date = coalesce(
        extract_date(_DAY_FIRST_PATTERN, 3, 2, 1),
        extract_date(_YEAR_FIRST_PATTERN, 1, 2, 3),
    )
    return (
        records.filter(parse_day().isNull())
        .groupBy("direction", "usage_date")
        .agg(
            inferred_date.alias("meant_day"),
            count("*").alias("records"),
            F.sum("volume_mb").alias("volume_mb"),
        )
    )


def find_id_variants(records: DataFrame) -> DataFrame:
    """Find service IDs that differ only in case, character width, padding or quotes."""
    half_width_id = translate("service_id", _FULL_WIDTH_CHARS, _ASCII_CHARS)
    normalised_id = upper(
        regexp_extract(
            half_width_id,
            f"(?s)^{_TRIM_CHARS_PATTERN}*+(.*)(?<!{_TRIM_CHARS_PATTERN})",
            1,
        )
    )
    id_counts = (
        filter_has_service_id(records)
        .groupBy("service_id")
        .agg(normalised_id.alias("plain_id"), count("*").alias("records"))
    )
    variant_groups = (
        id_counts.groupBy("plain_id")
        .agg(count("*").alias("spellings"), F.sum("records").alias("all_records"))
        .filter(col("spellings") > 1)
    )
    share = (col("records") / col("all_records")).alias("record_share")
    return id_counts.join(variant_groups, "plain_id").select(
        *id_counts.columns, "spellings", share
    )


def misspelled_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the records excluded from daily reports by raw date string and inferred date."""
    return find_malformed_dates(read_valid_records(spark, data_dir))


def service_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report variants of the same service ID, which inflate the distinct service count."""
    return find_id_variants(read_valid_records(spark, data_dir))


MALFORMED_DATES_SQL = rf"""
WITH {RECORDS_SQL},
tidied AS (
    SELECT *, translate(regexp_replace(usage_date, '^\s+|\s+$', '', 'g'), '.-', '//') AS text
    FROM valid WHERE usage_day IS NULL
)
SELECT direction, usage_date,
       CASE WHEN regexp_full_match(text, '{_DAY_FIRST_PATTERN}') THEN try_strptime(text, '%d/%m/%Y')
            WHEN regexp_full_match(text, '{_YEAR_FIRST_PATTERN}') THEN try_strptime(text, '%Y/%m/%d')
       END::DATE AS meant_day,
       count(*) AS records, sum(volume) AS volume_mb
FROM tidied
GROUP BY ALL
"""

SERVICE_ID_VARIANTS_SQL = rf"""
WITH {RECORDS_SQL},
ids AS (
    SELECT service_id,
           upper(regexp_replace(
               array_to_string([if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c)
                                FOR c IN regexp_extract_all(service_id, '(?s).')], ''),
               '^[\pZ\pC"''«»‘’“”]+|[\pZ\pC"''«»‘’“”]+$', '', 'g')) AS plain_id,
           count(*) AS records
    FROM valid WHERE service_id <> '' GROUP BY service_id
)
SELECT *, count(*) OVER same AS spellings, records / sum(records) OVER same AS record_share
FROM ids
WINDOW same AS (PARTITION BY plain_id)
QUALIFY spellings > 1
"""
