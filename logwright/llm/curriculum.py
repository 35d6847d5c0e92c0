"""Curriculum mixing of sources with time-varying weights, using DataFrame functions only.

A source's schedule gives its weight at equally spaced knots from the start of training (time 0) to the
end (time 1), with linear interpolation. The total integral determines the source's share of the budget,
and the integral up to a given time determines its cumulative word count. Documents repeat each epoch in
a seeded random order, and each is positioned at the time when that count reaches the document's midpoint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwright.functions.arrays import let
from logwright.llm.addresses import AddressedRows
from logwright.llm.documents import (
    unique_row_tag,
    num_salt_buckets,
    document_struct,
    text_or_empty,
    word_count,
)
from logwright.operators.ordering import with_running_aggregates
from logwright.session import materialize_as_parquet


def mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the full rows of ``docs`` in training order, once per position from ``assign_positions``.

    Positions are computed from sizes and row addresses only; the text is joined back at the end.
    """
    addressed = AddressedRows(docs)
    positioned = materialize_as_parquet(
        assign_positions(
            measure_documents(addressed.docs, addressed.address, seed),
            schedules,
            budget_share,
            max_epochs,
        )
    )
    positioned = positioned.select(
        F.col("document").alias("address"), "source", "size", "positions"
    )
    joined = addressed.docs.select(addressed.address, document_struct()).join(
        positioned.hint("merge"), "address"
    )
    return sort_by_training_order(joined).select("document.*")


def measure_documents(docs: DataFrame, document: Column, seed: int = 0) -> DataFrame:
    """Return each row's ``source``, ``size`` in words (0 for null), random ``draw`` and small ``document`` payload.

    Duplicate rows are numbered and rehashed with their occurrence number. This spreads them across the sort
    order and across tasks while keeping the ``draw`` values independent of the table's partitioning.
    """
    size = word_count(text_or_empty()).alias("size")
    sort_key = F.xxhash64("doc_id", text_or_empty(), F.lit(seed)).alias("draw")
    df = materialize_as_parquet(
        docs.select(
            document.alias("document"), "source", size, sort_key, unique_row_tag()
        )
    )
    numbered = with_running_aggregates(
        df.withColumn("copies", F.lit(1)), ["source", "draw"], "tag", {"copies": F.sum}
    )
    salted_key = F.when(
        F.col("copies_so_far") > 1, F.xxhash64("draw", "copies_so_far")
    ).otherwise(F.col("draw"))
    return materialize_as_parquet(
        numbered.select("document", "source", "size", salted_key.alias("draw"))
    )


def assign_positions(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` in words, and the row's ``positions`` in training time.

    ``schedules`` has one row per ``source`` (null is a valid source), with a ``schedule`` of two or more
    non-negative weights. Unscheduled sources get no budget. The budget is ``budget_share`` times the total
    word count. Each source is capped at ``max_epochs`` epochs, and the excess is redistributed to the others.

    Documents are never split, so a source misses its target by at most half a document. Empty or unselected
    documents have no positions. Duplicate rows count as separate documents. Empty input gives empty output.
    """
    # Bucket each source by the leading bits of the sort key, so no single task sorts a whole skewed source.
    bucket = F.shiftright(
        "draw", 64 - num_salt_buckets(doc_sizes.sparkSession).bit_length()
    )
    # Match the materialized key's type exactly so the join and the window below share one shuffle.
    bucketed = doc_sizes.withColumn(
        "stretch",
        F.struct("source", bucket).cast("struct<source: string, number: long>"),
    )
    buckets = materialize_as_parquet(
        bucketed.groupBy("stretch").agg(F.sum("size").alias("words"))
    )
    buckets = buckets.withColumn("origin", F.struct("stretch.source"))

    sources = buckets.groupBy("origin").agg(F.sum("words").alias("source_size"))
    sources = materialize_as_parquet(
        sources.join(_integrate_schedules(schedules), "origin", "left").fillna(
            0.0, ["weight"]
        )
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("origin").orderBy("stretch.number")
    ) - F.col("words")
    targets = _allocate_budget(sources, budget_share, max_epochs)
    buckets = buckets.withColumn("earlier", bucket_offset).join(targets, "origin")

    window = (
        Window.partitionBy("stretch")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint = F.col("earlier") + F.sum("size").over(window) - F.col("size") / 2
    epoch_midpoints = F.array(
        *[F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs)]
    )
    within_budget = F.filter(
        epoch_midpoints, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        within_budget,
        lambda offset: _invert_schedule_integral(
            offset / F.col("target") * F.col("weight")
        ),
    )
    positioned = bucketed.join(buckets.hint("merge"), "stretch").withColumn(
        "middle", midpoint
    )
    return positioned.select(
        *doc_sizes.columns, "source_size", "target", positions.alias("positions")
    )


def sort_by_training_order(positioned: DataFrame) -> DataFrame:
    """Return one row per document occurrence, with its ``epoch`` and ``position``, globally sorted by position."""
    exploded = positioned.select(
        "document",
        "source",
        "size",
        F.posexplode_outer("positions").alias("epoch", "position"),
    )
    return exploded.filter(F.col("position").isNotNull()).orderBy("position", "source")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each schedule and add its cumulative integral per knot (``demand``) and total integral (``weight``)."""
    weights = F.col("schedule").cast("array<double>")
    is_valid = (F.size(weights) > 1) & F.forall(
        weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    is_unique = F.count("*").over(Window.partitionBy("source")) == 1
    error = F.raise_error(
        "each source needs one schedule of two or more finite weights, none negative"
    )
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    validated = schedules.select(
        source_key,
        F.when(is_valid & is_unique, weights).otherwise(error).alias("schedule"),
    )
    schedule = F.col("schedule")
    num_segments = F.size("schedule") - 1

    def add_trapezoid(acc: Column, end: Column) -> Column:
        return F.array_append(
            acc, acc[end - 1] + (schedule[end - 1] + schedule[end]) / (2 * num_segments)
        )

    integrals = F.aggregate(
        F.sequence(F.lit(1), num_segments), F.array(F.lit(0.0)), add_trapezoid
    )
    return validated.withColumn("demand", integrals).withColumn(
        "weight", F.element_at("demand", -1)
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until no more reach their cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = (size * max_epochs).cast("double")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size) * budget_share
            - F.sum(F.when(is_capped, size).otherwise(0)) * max_epochs,
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _invert_schedule_integral(target_area: Column) -> Column:
    """Return the time at which the integral of the row's ``schedule`` reaches ``target_area``, which must be > 0."""
    schedule = F.col("schedule")
    integrals = F.col("demand")
    num_segments = F.size("schedule") - 1

    def solve_in_segment(segment: Column) -> Column:
        start = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        area = (target_area - integrals[segment]) * num_segments
        # Solve start * x + slope * x**2 / 2 = area, using the form that also holds for zero slope.
        fraction = (
            2
            * area
            / (start + F.sqrt(F.greatest(start * start + 2 * slope * area, F.lit(0.0))))
        )
        return (segment + fraction) / num_segments

    return let(
        F.size(F.filter(integrals, lambda integral: integral < target_area)) - 1,
        solve_in_segment,
    )
