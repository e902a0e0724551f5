"""Load, clean, reshape, rank, chart and model large tables on Apache Spark."""

__version__ = "0.1.0"
