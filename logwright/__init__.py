"""Application log analytics on Spark: ingest JSON logs, maintain summary tables, run analytical queries."""

__version__ = "0.1.0"
