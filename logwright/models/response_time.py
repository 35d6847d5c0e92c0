"""Predict each request's expected response time, so that slow requests can be detected."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.functions import text
from logwright.functions.outcomes import is_error
from logwright.operators.lookup import Lookup
from logwright.session import materialize_and_measure

# Each feature group is fitted to the residuals of the earlier ones. Coarse groups come first, so that
# an unseen service or route still gets the effects learned for its request type.
_STAGES = (("action",), ("is_error", "hour"), ("service",), ("service", "route"))
_FEATURES = ("service", "route", "action", "is_error", "hour")

# Shrink each effect towards zero by adding this many pseudo-requests with a zero residual.
_PRIOR_REQUESTS = 2


@dataclass(frozen=True)
class ResponseTimeModel:
    """An additive model of ``ln(1 + response_time_ms)``, so effects are multiplicative on the original scale."""

    intercept: float
    effects: list[Lookup]

    @classmethod
    def fit(cls, logs: DataFrame) -> "ResponseTimeModel":
        """Train on rows with a non-negative response time, aggregated by feature combination in a single scan."""
        groups = (
            _with_features(logs.filter(F.col("response_time_ms") >= 0))
            .groupBy(*_FEATURES)
            .agg(
                F.count("*").alias("requests"),
                F.avg(F.log1p("response_time_ms")).alias("mean"),
            )
            .withColumn("kind", F.xxhash64(*_FEATURES))
        )
        requests, mean = F.col("requests"), F.col("mean")
        groups, metrics = materialize_and_measure(
            groups, intercept=F.sum(mean * requests) / F.sum(requests)
        )
        intercept = metrics["intercept"] or 0.0

        effect = F.sum((mean - F.col("estimate")) * requests) / (
            F.sum(requests) + _PRIOR_REQUESTS
        )
        groups = groups.withColumn("estimate", F.lit(intercept))
        effects = []
        for features in _STAGES:
            effects.append(
                Lookup(groups.groupBy(*features).agg(effect.alias("effect")), *features)
            )
            groups = _add_effect(groups, effects[-1], spread_by="kind")
        return cls(intercept, effects)

    def predict(self, logs: DataFrame) -> DataFrame:
        """Add ``predicted_ms``. Feature values not seen in training have no effect."""
        df = _with_features(logs).withColumn("estimate", F.lit(self.intercept))
        for effect_lookup in self.effects:
            df = _add_effect(df, effect_lookup, spread_by="id")
        return df.select(
            *logs.columns,
            F.expm1(F.greatest("estimate", F.lit(0.0))).alias("predicted_ms")
        )


def _with_features(logs: DataFrame) -> DataFrame:
    """Add the model's feature columns.

    ``route`` is the lowercased path with ids masked and surrounding slashes and spaces trimmed;
    ``action`` is its last segment.
    """
    path = F.btrim(
        F.substring_index(F.coalesce("endpoint", F.lit("")), "?", 1), F.lit("/ ")
    )
    with_route = logs.withColumn("route", text.mask_ids(F.lower(path)))
    return with_route.withColumns(
        {
            "action": F.substring_index("route", "/", -1),
            "is_error": is_error(),
            "hour": F.hour("log_time"),
        }
    )


def _add_effect(df: DataFrame, effect_lookup: Lookup, spread_by: str) -> DataFrame:
    estimate = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
    return (
        effect_lookup.join(df, spread_by)
        .withColumn("estimate", estimate)
        .drop("effect")
    )
