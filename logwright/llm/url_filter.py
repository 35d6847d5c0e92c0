"""URL filtering with allow and block rules, falling back to gradient-boosted trees when no rule matches.

The trees use only lexical URL features (lengths, depth, digits, entropy and query parameters) and the
block rates of labelled URLs with the same host suffixes. Everything runs as DataFrame functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions.arrays import let
from logwright.llm.boosting import BoostedTrees, fit_trees
from logwright.llm.documents import bounded_sample, lower_ascii
from logwright.operators.lookup import Lookup
from logwright.session import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIX_LABELS = (1, 2, 3)
_FOLDS = 5
_PRIOR_URLS = 10


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, rule)`` pairs. Read long lists from a file instead."""
    rows = F.array(*[F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules])
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<verdict: string, rule: string>>"))
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host`` and ``path`` with the matching ``rule`` and its ``verdict``.

    A ``rule`` is a host and a path prefix, such as ``example.org/es/``. It matches that host and its
    subdomains. The longest match takes precedence, and ties resolve to block. If no rule matches, both
    ``rule`` and ``verdict`` are null.

    The host follows the first ``://`` and is ASCII-lowercased. A null URL, or one without ``://``, has an
    empty host and path. Duplicate rows are preserved, and empty input returns no rows.
    """
    rule_host = F.substring_index("rule", "/", 1)
    prefix = F.substr("rule", F.length(rule_host) + 1)
    invalid_verdict_error = F.raise_error(
        f"a rule's verdict must be {ALLOW} or {BLOCK}"
    )
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        invalid_verdict_error
    )
    candidate = F.struct(
        F.length("rule").alias("length"),
        verdict.alias("verdict"),
        "rule",
        prefix.alias("prefix"),
    )
    rules_by_host = rules.filter(rule_host != "").groupBy(
        lower_ascii(rule_host).alias("suffix")
    )
    rules_by_host = Lookup(
        rules_by_host.agg(F.collect_set(candidate).alias("choices")), "suffix"
    )
    suffix_depths = (
        rules_by_host.table.select(F.size(F.split("suffix", r"\.")))
        .distinct()
        .collect()
    )

    no_match = F.lit(None).cast(
        rules_by_host.table.schema["choices"].dataType.elementType
    )
    df = pages.select(
        "page_id",
        "url",
        _host().alias("host"),
        _url_part(2).alias("path"),
        no_match.alias("best"),
    )
    for (labels,) in sorted(suffix_depths):
        with_candidates = rules_by_host.join(
            df.withColumn("suffix", _host_suffix(labels)), spread_by="page_id"
        )
        matching_rules = F.filter(
            "choices", lambda rule: F.col("path").startswith(rule["prefix"])
        )
        df = with_candidates.withColumn(
            "best", F.greatest("best", F.array_max(matching_rules))
        ).select(*df.columns)
    return df.select("page_id", "url", "host", "path", "best.rule", "best.verdict")


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier consisting of host suffix statistics and the gradient-boosted trees trained with them."""

    suffixes: Lookup
    trees: BoostedTrees

    def judge(self, rule_results: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the block probability ``score`` to the output of ``apply_rules`` and fill in any null ``verdict``."""
        scored = _with_features(rule_results, self.suffixes, "page_id").withColumn(
            "score", self.trees.probability()
        )
        verdict = F.coalesce(
            "verdict", F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
        )
        return scored.withColumn("verdict", verdict).select(
            *rule_results.columns, "score"
        )


def train_url_model(
    labelled: DataFrame, max_examples: int = 200_000, **boosting_params: float
) -> UrlModel:
    """Train a model on rows of ``url`` and ``verdict``, ignoring null verdicts. With no labels, it allows all URLs.

    Examples are deduplicated by URL and verdict. The suffix statistics use all of them, and the trees are
    fitted on a hash-based sample of at most ``max_examples``. ``boosting_params`` are passed to ``fit_trees``.
    """
    examples = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
    examples = materialize_as_parquet(
        examples.select(
            _url().alias("url"), (F.col("verdict") == BLOCK).alias("label")
        ).distinct()
    )
    examples = examples.withColumn("host", _host())
    suffix_stats = Lookup(_suffix_statistics(examples), "suffix")
    sample = bounded_sample(examples, max_examples, "url", "label")
    return UrlModel(
        suffix_stats,
        fit_trees(_with_features(sample, suffix_stats, "url"), **boosting_params),
    )


def _url() -> Column:
    return F.coalesce(F.col("url").cast("string"), F.lit(""))


def _url_part(group: int) -> Column:
    return F.regexp_extract(_url(), _URL_PATTERN, group)


def _host() -> Column:
    return lower_ascii(_url_part(1))


def _host_suffix(labels: int) -> Column:
    return F.substring_index("host", ".", -labels)


def _fold() -> Column:
    return F.pmod(F.hash(_url()), F.lit(_FOLDS))


def _suffix_statistics(examples: DataFrame) -> DataFrame:
    """Compute out-of-fold counts of labelled ``urls`` and ``blocked`` URLs for each host suffix and fold.

    Excluding a URL's own fold prevents its label from leaking into its features.
    """
    suffixes = F.array_distinct(F.array(*map(_host_suffix, _SUFFIX_LABELS)))
    exploded = examples.select(
        F.explode(suffixes).alias("suffix"), _fold().alias("fold"), "label"
    )
    out_of_fold = [F.col("fold") != fold for fold in range(_FOLDS)]
    return exploded.groupBy("suffix").agg(
        F.array(*map(F.count_if, out_of_fold)).alias("urls"),
        F.array(
            *[F.count_if(condition & F.col("label")) for condition in out_of_fold]
        ).alias("blocked"),
    )


def _with_features(df: DataFrame, suffix_stats: Lookup, spread_by: str) -> DataFrame:
    """Add a ``features`` array to a DataFrame with ``url`` and ``host`` columns."""
    url = _url()
    host = F.col("host")
    path = _url_part(2)
    query = _url_part(3)
    lexical_features = [
        *map(F.length, (url, host, path, query)),
        F.regexp_count(path, F.lit("[^/]+")),
        F.regexp_count(host, F.lit("[^.]+")),
        F.regexp_count(host, F.lit("-")),
        F.regexp_count(query, F.lit("[^&;]+")),
        F.length(F.regexp_extract(path, r"\.(\w{1,8})\z", 1)),
        _digit_ratio(url),
        _digit_ratio(host),
        entropy(url),
        entropy(path),
    ]
    df = df.withColumn("features", F.array(*lexical_features).cast("array<double>"))
    for labels in _SUFFIX_LABELS:
        with_counts = suffix_stats.join(
            df.withColumn("suffix", _host_suffix(labels)), spread_by
        )
        url_count, blocked_count = (
            F.coalesce(F.col(name)[_fold()], F.lit(0)) for name in ("urls", "blocked")
        )
        suffix_features = F.array(
            F.log1p(url_count),
            (blocked_count + _PRIOR_URLS / 2) / (url_count + _PRIOR_URLS),
        )
        df = with_counts.withColumn(
            "features", F.concat("features", suffix_features)
        ).select(*df.columns)
    return df


def _digit_ratio(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1))


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, counting characters by their run lengths after sorting."""

    def compute_entropy(sorted_chars: Column) -> Column:
        run_ends = F.transform(
            sorted_chars,
            lambda char, i: F.when(~char.eqNullSafe(F.get(sorted_chars, i + 1)), i + 1),
        )

        def add_run(state: Column, run_end: Column) -> Column:
            probability = (run_end - state[0]) / F.size(sorted_chars)
            return F.array(
                run_end.cast("double"), state[1] - probability * F.log2(probability)
            )

        return F.aggregate(F.array_compact(run_ends), F.lit([0.0, 0.0]), add_run)[1]

    return let(F.sort_array(F.split(text, "")), compute_entropy)
