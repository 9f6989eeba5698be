"""A health-insurance claims lakehouse on Apache Spark, from raw CSV feeds to reports."""

__version__ = "0.1.0"
