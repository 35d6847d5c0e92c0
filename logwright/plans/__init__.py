"""Predefined pipelines over a snapshot: a directory with one Parquet file or directory per table.

Every plan is a function ``(spark, data_dir) -> DataFrame`` that passes the snapshot's tables to an
analysis, job, stream or model. The snapshot is read-only: a plan that writes gets its own store in
the shared directory. ``sql/`` contains a DuckDB reference query for each plan with exact results.
"""
