"""Reporting on and recovery of lines that fail validation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwright.functions.outcomes import percent
from logwright.functions.repairs import repaired
from logwright.operators.validation import is_valid, parse_lines
from logwright.sources.tables import RECORD_COLUMNS

Repair = Callable[[Column], Column]


def rejection_counts(lines: DataFrame) -> DataFrame:
    """Count rejected lines by shipped date and reason, with their percentage of all lines shipped that day."""
    grouped = parse_lines(lines).groupBy(
        F.to_date("shipped_at").alias("shipped_date"), "reason"
    )
    counts = grouped.agg(
        F.count("*").alias("line_count"), F.min("line_id").alias("example_line_id")
    )
    share = percent(
        F.col("line_count"),
        F.sum("line_count").over(Window.partitionBy("shipped_date")),
    )
    return counts.withColumn("share_percent", share).filter(F.col("reason").isNotNull())


def parse_repaired(rejected: DataFrame, repair: Repair = repaired) -> DataFrame:
    """Parse and validate ``repair(raw_text)``, preserving the input columns in the ``rejected`` struct."""
    return parse_lines(
        rejected.select(
            F.struct("*").alias("rejected"),
            repair(F.col("raw_text")).alias("line_text"),
        )
    )


def repairable_lines(lines: DataFrame, repair: Repair = repaired) -> DataFrame:
    """Return the records that ``repair`` can recover from rejected lines, with the original rejection ``reason``."""
    rejected = (
        parse_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("line_id", "raw_text", "reason")
    )
    recovered = parse_repaired(rejected, repair).filter(is_valid())
    return recovered.select("rejected.line_id", "rejected.reason", *RECORD_COLUMNS)
