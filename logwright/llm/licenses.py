"""License detection by n-gram matching and diagonal voting.

Each document's word n-grams are hashed and joined to an index of template n-grams. A hit votes for its
diagonal: the word offset at which the template would start. An inserted or deleted word shifts later
hits to a neighbouring diagonal, so nearby diagonals are merged. Each merged span is then verified
against the template by word-level edit distance.

Each hit carries an excerpt of the surrounding words, so the full texts are never shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwright.llm.documents import (
    document_key,
    lower_ascii,
    unique_row_tag,
    text_or_empty,
    word_count,
)
from logwright.llm.license_templates import NAMES, NOTICES, Template
from logwright.operators.lookup import Lookup
from logwright.session import materialize_as_parquet

# Matches anything but ASCII separators. Java tests listed characters in a bitmap, far faster than several ranges.
WORD = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# These limits bound the size of the broadcast template index. Split a long license into one template per paragraph.
MAX_TEMPLATES = 2000
MAX_TEMPLATE_WORDS = 250

_RULES_SCHEMA = "template int, label string, words array<string>, width int, edits int, min_votes int, min_similarity double"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NAMES + NOTICES,
    ngram_size: int = 3,
) -> DataFrame:
    """Return a row per verified span: ``key``, ``template`` (index), ``label``, ``start``, ``end``, ``similarity``.

    Words are runs of letters and digits, with ASCII letters lowercased. Word offsets are zero-based and ``end``
    is exclusive. Null or empty texts have no spans, and spans from duplicate rows are deduplicated.
    """
    ngrams, rules, widths = _build_template_index(
        docs.sparkSession, templates, ngram_size
    )
    spans = _merge_diagonals(_count_diagonal_votes(docs, ngrams, widths)).join(
        F.broadcast(rules), "template"
    )
    span_words = F.slice(
        "best.excerpt",
        F.col("start") - F.col("best.excerpt_start") + 1,
        F.col("end") - F.col("start"),
    )
    verified = spans.filter(F.col("votes") >= F.col("min_votes")).withColumn(
        "similarity", _edit_similarity(span_words)
    )
    verified = verified.filter(F.col("similarity") >= F.col("min_similarity"))
    return verified.select("key", "template", "label", "start", "end", "similarity")


def license_report(
    docs: DataFrame,
    names: Sequence[Template] = NAMES,
    notices: Sequence[Template] = NOTICES,
) -> DataFrame:
    """Summarise matches for each row of ``docs``, including duplicates and null ids. Empty input gives empty output.

    ``n_base`` counts the matches of ``names``, ``first_word`` and ``last_word`` are their first and last start
    offsets (null if none), and ``base_labels`` lists their labels. ``labels`` also includes ``notices`` matches;
    both lists are sorted and comma-separated. ``score`` is the highest similarity of any span, or 0.
    """
    is_name = F.col("template") < len(names)
    start = F.when(is_name, F.col("start").cast("long"))
    matches = find_licenses(docs, [*names, *notices]).groupBy("key")
    matches = matches.agg(
        F.count(start).alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        F.array_join(
            F.sort_array(F.collect_set(F.when(is_name, F.col("label")))), ","
        ).alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("similarity").alias("score"),
    )
    word_counts = materialize_as_parquet(
        docs.select(
            document_key(),
            unique_row_tag(),
            "doc_id",
            word_count(text_or_empty(), WORD).alias("n_words"),
        )
    )
    report = (
        Lookup(matches, "key").join(word_counts, spread_by="tag").drop("key", "tag")
    )
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the hashed template n-grams, the match rules for each template, and the distinct n-gram widths."""
    if not 0 < len(templates) <= MAX_TEMPLATES:
        raise ValueError(f"give between 1 and {MAX_TEMPLATES} templates")
    rows = []
    for index, template in enumerate(templates):
        words = re.findall(WORD, template.text.encode().lower().decode())
        if (
            not 0 < len(words) <= MAX_TEMPLATE_WORDS
            or not 0.5 <= template.min_similarity <= 1
        ):
            raise ValueError(
                f"{template.label} needs 1 to {MAX_TEMPLATE_WORDS} words and a similarity of 0.5 to 1"
            )
        width = min(ngram_size, len(words))
        max_edits = int(round(len(words) / template.min_similarity - len(words), 6))
        # Each edit invalidates at most ``width`` n-grams.
        min_votes = len(words) - width + 1 - width * max_edits
        rows.append(
            (
                index,
                template.label,
                words,
                width,
                max_edits,
                min_votes,
                float(template.min_similarity),
            )
        )
    rules = spark.createDataFrame(rows, _RULES_SCHEMA)
    widths = sorted({width for _, _, _, width, *_ in rows})
    ngrams = _explode_ngrams(rules, widths).select(
        "gram",
        "template",
        "edits",
        F.col("place").alias("offset"),
        F.size("words").alias("length"),
    )
    return ngrams, rules, widths


def _explode_ngrams(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into n-grams of ``width`` words, with the start offset as ``place`` and hash as ``gram``."""
    words = F.col("words")
    offset = F.col("place")
    width = F.col("width")
    offsets = F.when(
        F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)
    )
    hashes = [
        F.when(width == n, F.xxhash64(*[words[offset + i] for i in range(n)]))
        for n in widths
    ]
    return df.withColumn("place", F.explode(offsets)).withColumn(
        "gram", F.coalesce(*hashes, F.lit(0))
    )


def _count_diagonal_votes(
    docs: DataFrame, ngrams: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count the hits per diagonal, keeping an excerpt that covers the template's span plus its allowed edits."""
    tokenized = docs.select(
        document_key(),
        F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(WORD), 0).alias(
            "words"
        ),
    )
    hits = _explode_ngrams(
        tokenized.withColumn("width", F.explode(F.lit(widths))), widths
    ).join(F.broadcast(ngrams), "gram")
    diagonal = F.col("place") - F.col("offset")
    excerpt_start = F.greatest(diagonal - F.col("edits"), F.lit(0))
    excerpt = F.slice("words", excerpt_start + 1, F.col("length") + 2 * F.col("edits"))
    hits = hits.withColumns(
        {"diagonal": diagonal, "excerpt_start": excerpt_start, "excerpt": excerpt}
    )
    return hits.groupBy("key", "template", "edits", "diagonal", "excerpt_start").agg(
        F.size(F.collect_set("offset")).alias("votes"),
        F.min("place").alias("start"),
        F.max(F.col("place") + F.col("width")).alias("end"),
        F.first("length").alias("length"),
        F.first("excerpt").alias("excerpt"),
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge diagonals into spans when they are within the template's maximum edit distance of each other.

    A span runs from the template start implied by its first hit to the template end implied by its last.
    Hits that jump back by over half the template start a new occurrence, which a template with a low
    similarity threshold would otherwise merge into the previous span.
    """
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    diagonal_gap = F.col("diagonal") - F.lag("diagonal").over(window)
    word_gap = F.col("start") - F.lag("end").over(window)
    is_new_occurrence = (word_gap >= 0) & (
        2 * (diagonal_gap - word_gap) > F.col("length")
    )
    is_new_band = (diagonal_gap > F.col("edits")) | is_new_occurrence
    bands = votes.withColumn("band", F.count_if(is_new_band).over(window)).groupBy(
        "key", "template", "band"
    )
    spans = bands.agg(
        F.sum("votes").alias("votes"),
        F.min_by("diagonal", F.struct("start", -F.col("votes"), "diagonal")).alias(
            "start"
        ),
        F.max_by(
            F.col("diagonal") + F.col("length"), F.struct("end", "votes", "diagonal")
        ).alias("end"),
        F.max(F.struct("votes", "excerpt_start", "excerpt")).alias("best"),
    )
    start = F.greatest("start", "best.excerpt_start")
    end = F.least("end", F.col("best.excerpt_start") + F.size("best.excerpt"))
    return spans.withColumns({"start": start, "end": F.greatest(start, end)})


def _edit_similarity(span_words: Column) -> Column:
    """Return 1 minus the normalised word-level edit distance between ``span_words`` and the template's ``words``."""

    def encode_as_chars(words: Column) -> Column:
        # Map each word to one character so levenshtein counts word edits. Words not in the template share one.
        return F.array_join(
            F.transform(
                words, lambda word: F.char(F.array_position("words", word) + 1)
            ),
            "",
        )

    max_length = F.greatest(F.size(span_words), F.size("words"))
    return (
        max_length
        - F.levenshtein(encode_as_chars(span_words), encode_as_chars(F.col("words")))
    ) / max_length
