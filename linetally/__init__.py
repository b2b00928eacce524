"""Daily summaries, delivery handling and analysis of per-service broadband usage feeds on Spark."""

__version__ = "0.1.0"
