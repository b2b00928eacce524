"""Classify files as uploads or downloads from their content to detect misnamed files.

A logistic regression predicts the direction from a record's volume, hourly profile and speed
fields. A single record is a weak signal, but the mean score over a file's lines is reliable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, when

from linetally.functions.numbers import all_finite
from linetally.functions.paths import parse_direction
from linetally.layout import DL, MEASURE_FIELDS, UL, VOLUME_FIELDS
from linetally.models.logistic import fit_probability
from linetally.operators.columns import filter_with_barrier
from linetally.operators.lines import filter_data_lines, parse_lines
from linetally.sources.tables import read_table, read_valid_records
from linetally.storage.scratch import materialise

HOURS_PER_FEATURE = 3

_SPEED_FIELDS = [field for field in MEASURE_FIELDS if field not in VOLUME_FIELDS]
_EXPRESSIONS = [
    *(
        " + ".join(
            f"log1p(abs({hour}))" for hour in VOLUME_FIELDS[start:][:HOURS_PER_FEATURE]
        )
        for start in range(0, len(VOLUME_FIELDS), HOURS_PER_FEATURE)
    ),
    *(
        f"if(abs({speed}) < double('inf'), log1p(abs({speed})), 0D)"
        for speed in _SPEED_FIELDS
    ),
    *(f"if(abs({speed}) < double('inf'), 1D, 0D)" for speed in _SPEED_FIELDS),
]
_FEATURES = {f"feature_{index}": sql for index, sql in enumerate(_EXPRESSIONS)}


def score_file_directions(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Train on the history only, then score each file from its lines with 24 finite volumes."""
    features = [f"{sql} AS {name}" for name, sql in _FEATURES.items()]
    examples = materialise(
        history.selectExpr(f"direction = '{UL}' AS is_upload", *features)
    )
    upload_probability = fit_probability(examples, list(_FEATURES), "is_upload")
    usable_lines = filter_with_barrier(parse_lines(lines), all_finite(VOLUME_FIELDS))
    return (
        usable_lines.selectExpr("file_path", *features)
        .groupBy("file_path")
        .agg(
            count("*").alias("usable_lines"),
            parse_direction("file_path").alias("named_direction"),
            avg(upload_probability).alias("ul_score"),
        )
        .withColumn("content_direction", when(col("ul_score") >= 0.5, UL).otherwise(DL))
        .withColumn(
            "misnamed", expr("named_direction IS DISTINCT FROM content_direction")
        )
    )


def file_direction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each landed file's direction from its content and flag mismatches with its name."""
    lines = filter_data_lines(read_table(spark, data_dir, "usage_lines"))
    return score_file_directions(lines, read_valid_records(spark, data_dir))
