"""Structured Streaming file source settings for ingesting every file exactly once."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

MAX_BATCH_BYTES = 2**40
# Spark rereads the whole batch for each file name containing glob metacharacters, e.g. x[1].
GLOB_LIKE_NAMES = r"*[\[\]\{\}\*\?\\]*"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader with the ``maxFileAge`` limit effectively disabled.

    By default, Spark ignores files more than a week older than the newest file it has seen.
    """
    return spark.readStream.option("maxFileAge", "36500d")
