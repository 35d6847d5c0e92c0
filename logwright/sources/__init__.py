"""Data sources and sinks: landing directories, Parquet data directories and the store."""
