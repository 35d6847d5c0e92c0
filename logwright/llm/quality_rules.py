"""Quality rules: two fixed thresholds, and robust outlier detection per language and source.

Document statistics are transformed so that typical texts follow a roughly elliptical distribution. It is
fitted per language and source with the minimum covariance determinant (MCD) estimator, so low-quality
documents cannot skew the estimate. Documents far from the distribution are rejected. Everything runs as
DataFrame functions; the texts are read once and never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.functions.arrays import let
from logwright.llm.documents import WORD, unique_row_tag, text_or_empty
from logwright.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from logwright.operators.lookup import Lookup
from logwright.session import materialize_as_parquet

# Maps each feature expression to its resolution: the scale at which differences are negligible.
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.14,
    "sqrt(n_repeat_words / n_words)": 0.14,
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source`` and counts over its full text. Counts are 0 for null text.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated trigram.
    """
    text = text_or_empty()
    parsed = docs.select(
        "doc_id",
        "lang",
        "source",
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.col("n_capitals"),
    }
    return parsed.select(
        "doc_id",
        "lang",
        "source",
        *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def judge_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    rarity: float = 1e-7,
    min_group: int = 30,
) -> DataFrame:
    """Return each row's ``text_statistics`` with ``base_failed``, ``kept`` and the Mahalanobis ``distance``.

    A document fails the base rules if it is null, empty or shorter than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are repeated. The rest are kept unless their distance has a tail
    probability below ``rarity`` for normally distributed data. Real texts have heavier tails, so keep
    ``rarity`` very small.

    A null language or source forms its own group. A source with fewer than ``min_group`` passing documents
    in a language falls back to the language-level estimate. If that group is also too small, or the base
    rules fail, the distance is null. Duplicate rows are counted separately. Empty input returns no rows.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    stats = text_statistics(docs)
    rows = materialize_as_parquet(stats.select("*", unique_row_tag()))
    rows = rows.withColumn(
        "base_failed", (F.col("n_words") < max(min_words, 1)) | too_repetitive
    )
    rows = rows.withColumn(
        "x", F.when(~F.col("base_failed"), F.array(*map(F.expr, _FEATURES)))
    )

    sources = F.array(F.col("source").cast("string"))
    group_keys = [
        F.struct("lang", F.slice(sources, 1, length).alias("sources"))
        for length in (1, 0)
    ]
    points = rows.filter(~F.col("base_failed")).select(
        F.explode(F.array(*group_keys)).alias("group"), "x", "tag"
    )
    estimates = fit_mcd(points, list(_FEATURES.values()))
    estimates = Lookup(
        estimates.filter(F.col("rows") >= min_group).drop("rows"), "group"
    )

    scored = rows.withColumn("distance", F.lit(None).cast("double"))
    for group_key in group_keys:
        joined = estimates.join(scored.withColumn("group", group_key), spread_by="tag")
        distance = F.coalesce("distance", F.sqrt(squared_distance(len(_FEATURES))))
        scored = joined.withColumn("distance", distance).select(*scored.columns)
    is_outlier = (
        F.col("distance") > chi_square_quantile(1 - rarity, len(_FEATURES)) ** 0.5
    )
    is_kept = ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    return scored.select(
        *stats.columns, "base_failed", is_kept.alias("kept"), "distance"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram, in O(n log n) time.

    Sorting hashes with the position packed into the low bits finds candidates cheaply. Sorting only
    those candidates by their text then rules out hash collisions, so the result is exact.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(3)]

    def pack_hash_and_position(pos: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(pos)).cast("long"), 32) + pos

    def resolve_trigram(candidate: Column) -> Column:
        pos = candidate.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("run"), pos.alias("place")
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), pack_hash_and_position
    )
    candidates = _keep_duplicates(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    positions = _keep_duplicates(
        F.transform(candidates, resolve_trigram), lambda trigram: trigram["run"]
    )["place"]
    covered = F.array_distinct(
        F.flatten(F.transform(positions, lambda pos: F.array(pos, pos + 1, pos + 2)))
    )
    return F.when(F.size(words) > 3, F.size(covered)).otherwise(0)


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. ``key`` must be the items' leading sort key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return let(F.sort_array(items), filter_adjacent_duplicates)
