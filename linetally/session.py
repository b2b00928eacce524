"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession


def build_session(app_name: str = "linetally") -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
