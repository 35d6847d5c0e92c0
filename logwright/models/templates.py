"""Mine log templates from free-text messages.

Masking ids still leaves variable words, as in ``served parcels call`` and ``served tariffs call``.
They are detected by counting, across the distinct masked lines, the variants at one position while the
other words stay the same. There are no pairwise line comparisons, and the cost scales with the number
of distinct lines rather than rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.functions.arrays import let
from logwright.functions.text import fingerprint
from logwright.operators.lookup import Lookup
from logwright.session import materialize, materialize_as_parquet

WILDCARD = "<*>"

# An optionally signed number or id, including multi-part values such as addresses, times and UUIDs.
_TOKEN_WITH_DIGIT = r"\p{Alpha}*+[0-9]\p{Alnum}*+"
_VALUE_PATTERN = rf"(?<!\p{{Alnum}})-?{_TOKEN_WITH_DIGIT}(?:[-.:]{_TOKEN_WITH_DIGIT})*+"

# Temporary separator between ``name=`` and its value during mining. Lines contain no other tabs by then.
_SOFT_BREAK = "\t "

# Minimum number of non-wildcard words that a template must keep.
_MIN_FIXED_WORDS = 2


def assign_templates(logs: DataFrame, min_variants: int = 4) -> DataFrame:
    """Return one row per log row with its ``template`` and the template's hash, ``template_id``.

    A word is variable if at least ``min_variants`` distinct words occur at its position. Templates are
    lowercased with whitespace collapsed. Line templates are deduplicated within a multi-line message,
    so stack traces of any depth share a template. A null or blank message gets the empty template.
    """
    masked = F.regexp_replace(
        F.lower(F.coalesce("message", F.lit(""))), _VALUE_PATTERN, WILDCARD
    )
    messages = materialize_as_parquet(
        logs.select("id", masked.alias("masked"))
    ).withColumn("shape", fingerprint("masked"))
    lines = materialize(_extract_lines(messages.select("shape", "masked").distinct()))

    draft_lookup = Lookup(
        _mask_rare_words(lines.select("line_key", "line").distinct(), min_variants),
        "line_key",
    )
    template_lookup = Lookup(
        _merge_variants(draft_lookup.table.select("draft").distinct(), min_variants),
        "draft",
    )
    line_templates = template_lookup.join(
        draft_lookup.join(lines, spread_by="shape"), spread_by="shape"
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "template")))[
        "template"
    ]
    templates = line_templates.groupBy("shape").agg(
        F.array_join(F.array_distinct(sorted_lines), "\n").alias("template")
    )
    with_template = (
        Lookup(templates, "shape")
        .join(messages, spread_by="id")
        .fillna({"template": ""})
    )
    return with_template.select(
        "id", F.xxhash64("template").alias("template_id"), "template"
    )


def _extract_lines(messages: DataFrame) -> DataFrame:
    """Split each masked message into distinct lines with whitespace collapsed. ``name=`` becomes a separate word."""

    def normalize_line(line: Column) -> Column:
        return F.regexp_replace(
            F.trim(F.regexp_replace(line, r"\s+", " ")), r"(?<=\w=)(?=\S)", _SOFT_BREAK
        )

    distinct_lines = F.array_remove(
        F.array_distinct(F.transform(F.split("masked", r"[\r\n]+"), normalize_line)), ""
    )
    lines = messages.select(
        "shape", F.posexplode(distinct_lines).alias("line_no", "line")
    )
    return lines.withColumn("line_key", fingerprint("line"))


def _mask_rare_words(lines: DataFrame, min_variants: int) -> DataFrame:
    """Build each line's ``draft`` by masking words whose support at their position is far below the line's median.

    This detects several variables at once, even if no two lines differ in just one of them.
    """
    tokenized = lines.select(
        "line_key", F.split("line", " ").alias("words")
    ).withColumn("length", F.size("words"))
    words = tokenized.select(
        "line_key", "length", F.posexplode("words").alias("place", "word")
    )
    join_keys = ["length", "place", "word"]
    support_lookup = Lookup(
        words.groupBy(*join_keys)
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") > 1),
        *join_keys,
    )
    with_support = (
        support_lookup.join(words, spread_by="line_key")
        .fillna({"support": 1})
        .groupBy("line_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word", "support"))).alias(
                "items"
            )
        )
    )

    def build_draft(sorted_supports: Column) -> Column:
        median = F.get(sorted_supports, ((F.size(sorted_supports) - 1) / 2).cast("int"))
        return F.transform(
            "items",
            lambda item: F.when(
                item["support"] * min_variants <= median, WILDCARD
            ).otherwise(item["word"]),
        )

    supports = F.sort_array(
        F.filter("items", lambda item: item["word"] != WILDCARD)["support"]
    )
    return with_support.select("line_key", let(supports, build_draft).alias("draft"))


def _merge_variants(drafts: DataFrame, min_variants: int) -> DataFrame:
    """Map each ``draft`` to its ``template``, masking one variable word per iteration until none remain."""
    patterns = drafts.select(
        "draft", fingerprint("draft").alias("key"), F.col("draft").alias("words")
    )
    while True:
        candidates = _wildcard_candidates(patterns)
        contexts = candidates.groupBy("context").agg(
            F.count_distinct("word").alias("variants"),
            F.bool_or(F.col("word") == WILDCARD).alias("is_open"),
        )
        is_variable = F.col("variants") >= F.when(F.col("is_open"), 2).otherwise(
            min_variants
        )
        variable_contexts = Lookup(contexts.filter(is_variable), "context")
        if not variable_contexts.row_count:
            return patterns.select(
                "draft",
                F.replace(F.array_join("words", " "), F.lit(_SOFT_BREAK)).alias(
                    "template"
                ),
            )
        matches = variable_contexts.join(
            candidates.filter(F.col("word") != WILDCARD), spread_by="key", how="inner"
        )
        best_positions = matches.groupBy("key").agg(
            F.max_by("place", F.struct("is_open", "variants", "place")).alias("place")
        )
        masked_words = F.transform(
            "words",
            lambda word, i: F.when(i == F.col("place"), WILDCARD).otherwise(word),
        )
        patterns = materialize_as_parquet(
            patterns.join(best_positions, "key", "left").select(
                "draft", "key", masked_words.alias("words")
            )
        )


def _wildcard_candidates(patterns: DataFrame) -> DataFrame:
    """Return one row per potentially variable word. ``context`` hashes all the other words and their positions."""
    hashes = F.transform("words", lambda word, i: F.xxhash64(word, i))
    summarised = patterns.withColumns(
        {
            "all_words": F.aggregate(
                hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
            ),
            "fixed_words": F.size(F.array_remove("words", WILDCARD)),
        }
    )
    words = summarised.select(
        "key", "all_words", "fixed_words", F.posexplode("words").alias("place", "word")
    )
    context = F.xxhash64(
        F.col("all_words").bitwiseXOR(F.xxhash64("word", "place")), "place"
    ).alias("context")
    remaining_fixed_words = F.col("fixed_words") - (F.col("word") != WILDCARD).cast(
        "int"
    )
    return words.filter(remaining_fixed_words >= _MIN_FIXED_WORDS).select(
        "key", "place", "word", context
    )
