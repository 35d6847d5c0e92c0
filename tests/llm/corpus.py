"""Small test corpora. All texts are synthetic, including the low-quality samples and license notices."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import arrow_table

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_NAMES = (
    "key document size salt score kept label metadata bucket group draw position shard path row row_no words a.b "
    "address block bitmap keeper"
).split()

_SYLLABLES = [
    "th",
    "er",
    "on",
    "an",
    "re",
    "he",
    "in",
    "ed",
    "é",
    "st",
    "ing",
    "ly",
    "ble",
    "ción",
]


def words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 4)))
        for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    """Generate ``count`` words of text with twelve words per sentence and three sentences per line."""
    tokens = words(random, count)
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(random: Random, count: int) -> str:
    """Generate low-quality text that is all caps, symbol-heavy, or pipe-delimited like a navigation menu."""
    tokens = words(random, count)
    return random.choice(
        ["!! ".join(tokens).upper(), "### ".join(tokens), " | ".join(tokens)]
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows and add the ``CLASHING_NAMES`` columns."""
    docs = spark.createDataFrame(arrow_table(COLUMNS, rows))
    return docs.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate texts, rows and IDs."""
    random = Random(1)
    long_text = prose(random, 30_000)
    duplicate_text = prose(random, 70)
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\n\x0b\x0c\r", "en", None),
        (4, "One", "en", "web"),
        (5, "ÄÖ x y 😀 \x00 İK", "de", "books"),
        (6, long_text, "en", "web"),
        (7, long_text[:-1] + "!", "en", "web"),
        (8, duplicate_text, "en", "books"),
        (8, duplicate_text, "en", "books"),
        (9, prose(random, 60), "en", "books"),
        (9, prose(random, 60), "en", "books"),
        (None, prose(random, 80), "en", "web"),
        (None, "one", None, None),
        (-10, long_text, "fr", "Web"),
    ]
