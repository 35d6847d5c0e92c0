"""Infer a standard log level for rows with a non-standard one, whose errors the summaries miss."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.functions.outcomes import has_standard_level
from logwright.functions.text import fingerprint, mask_ids
from logwright.operators.lookup import Lookup
from logwright.session import materialize_and_measure

# Feature hashing keeps the model at this size regardless of vocabulary size.
_NUM_HASH_FEATURES = 1 << 16

_SMOOTHING = 0.01
_FALLBACK_LEVEL = "INFO"


@dataclass(frozen=True)
class LogLevelModel:
    """A Naive Bayes classifier over message tokens, status code and log-scale response time bucket."""

    levels: list[str]
    classifier: NaiveBayesModel | None

    @classmethod
    def fit(cls, logs: DataFrame) -> "LogLevelModel":
        """Train on the rows with a standard level. Rows that differ only in ids form one weighted example."""
        examples = (
            logs.filter(has_standard_level())
            .groupBy("log_level", _feature_text())
            .count()
        )
        examples, metrics = materialize_and_measure(
            examples, levels=F.collect_set("log_level")
        )
        levels = sorted(metrics["levels"]) or [_FALLBACK_LEVEL]
        if len(levels) == 1:
            return cls(levels, None)
        labelled = examples.withColumn(
            "label", F.array_position(F.lit(levels), F.col("log_level")) - 1
        )
        estimator = NaiveBayes(
            smoothing=_SMOOTHING,
            weightCol="count",
            rawPredictionCol="",
            probabilityCol="",
        )
        return cls(levels, estimator.fit(_with_features(labelled)))

    def predict(self, logs: DataFrame) -> DataFrame:
        """Add ``inferred_level`` regardless of the logged level. Rows that differ only in ids are classified once."""
        if self.classifier is None:
            return logs.withColumn("inferred_level", F.lit(self.levels[0]))
        df = logs.select("*", _feature_text())
        predictions = self.classifier.transform(
            _with_features(df.select("evidence").distinct())
        )
        level = F.lit(self.levels)[F.col("prediction").cast("int")].alias(
            "inferred_level"
        )
        join_key = fingerprint("evidence").alias("case")
        level_lookup = Lookup(predictions.select(join_key, level), "case")
        return level_lookup.join(
            df.select(*logs.columns, join_key), spread_by="id"
        ).drop("case")


def _feature_text() -> Column:
    """Concatenate all model inputs into one string of space-separated tokens."""
    status_token = F.concat(F.lit("status_"), F.col("status_code"))
    latency_token = F.concat(F.lit("took_"), F.floor(F.log2("response_time_ms")))
    return F.concat_ws(
        " ", status_token, latency_token, mask_ids(F.col("message"))
    ).alias("evidence")


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed token ``features``. Term counts are binary, so that a long stack trace does not dominate."""
    tokens = F.regexp_extract_all(F.lower("evidence"), F.lit(r"[\p{L}\p{N}_]+"), 0)
    hashing_tf = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("clues", tokens))
