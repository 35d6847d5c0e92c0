"""Error propagation between services and root cause ranking for incidents.

An onset is the time at which a service begins to fail. Errors are taken to propagate from a leader to
a follower if the follower's onsets come after the leader's more often than expected by chance. Each
connected component of linked onsets is one incident, so unrelated concurrent failures stay separate.
Timestamps are not corrected for clock skew: a service with a wrong clock appears to fail independently.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwright.analytics.incidents import (
    INCIDENT_ERROR_RATE_DENOMINATOR,
    has_high_error_rate,
)
from logwright.functions.clock import (
    DAY,
    MINUTE,
    QUARTER_HOUR,
    SECOND,
    time_bucket,
    time_bucket_start,
)
from logwright.functions.outcomes import is_error, traffic_counts
from logwright.functions.rollup import sum_columns
from logwright.models.propagation import learn_paths
from logwright.operators.components import connected_components
from logwright.operators.intervals import with_chain_start
from logwright.operators.ordering import top_per_group
from logwright.session import materialize, materialize_and_measure

# Failing quarter hours separated by at most this many non-failing ones belong to the same failure.
_MAX_GAP_QUARTER_HOURS = 1


def error_propagation(logs: DataFrame) -> DataFrame:
    """Return the error propagation paths, from ``leader`` to ``follower``.

    ``confidence`` is the fraction of the follower's failures explained by the leader's, smoothed
    downwards for followers with few failures.
    """
    count = F.size("spreads").cast("bigint")
    total_lag = F.aggregate(
        "spreads", F.lit(0.0), lambda acc, event: acc + event["to"] - event["from"]
    )
    return learn_paths(*_find_failure_onsets(logs)).select(
        "leader",
        "follower",
        count.alias("spread_count"),
        "confidence",
        (total_lag / count).alias("avg_lag_seconds"),
    )


def rank_incident_causes(logs: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` most likely root causes of each incident, which is identified by its first onset.

    A service is a likely root cause if no known path explains its onset, and its own paths explain
    other onsets. ``origin_probability`` sums to 1 over all of an incident's onsets.
    """
    onsets, observed_duration = _find_failure_onsets(logs)
    edges = materialize(
        learn_paths(onsets, observed_duration)
        .select("leader", "follower", "confidence", F.inline("spreads"))
        .select(
            _node("from", "leader").alias("a"),
            _node("to", "follower").alias("b"),
            "confidence",
        )
    )
    nodes = materialize(
        onsets.withColumn("node", _node("second", "service"))
        .join(connected_components(edges), "node", "left")
        .join(_compute_root_cause_scores(edges), "node", "left")
        .withColumn("incident", F.coalesce("root", "node"))
        .fillna({"score": 1.0})
    )
    totals = nodes.groupBy("incident").agg(
        F.count("*").alias("onset_count"), F.sum("score").alias("total_score")
    )
    top_causes = top_per_group(
        nodes, ["incident"], limit, F.desc(F.round("score", 9)), "node"
    )
    return top_causes.join(totals, "incident").select(
        time_bucket_start(F.col("incident.second"), SECOND).alias(
            "incident_started_at"
        ),
        F.col("incident.service").alias("first_service"),
        "onset_count",
        F.col("row_no").alias("cause_rank"),
        "service",
        time_bucket_start(F.col("second"), SECOND).alias("onset_at"),
        "error_count",
        "spread_from",
        (F.col("score") / F.col("total_score")).alias("origin_probability"),
    )


def _find_failure_onsets(logs: DataFrame) -> tuple[DataFrame, timedelta]:
    """Return the failure onsets and the total duration of the days with at least one onset.

    Each row holds a failure's ``service``, first ``second`` and ``error_count``.
    """
    failing_quarters = _quarter_hours_with_change_point(logs).filter(
        has_high_error_rate()
    )
    failures = with_chain_start(
        failing_quarters,
        ["service"],
        "quarter",
        "quarter",
        max_gap=_MAX_GAP_QUARTER_HOURS + 1,
    )
    onsets = failures.groupBy("service", "chain_start").agg(
        F.min("second").alias("second"), *sum_columns("error_count")
    )
    day_count = F.size(F.collect_set(F.floor(F.col("second") / (DAY // SECOND))))
    onsets, metrics = materialize_and_measure(
        onsets.drop("chain_start"), days=day_count
    )
    return onsets, max(metrics["days"], 1) * DAY


def _quarter_hours_with_change_point(logs: DataFrame) -> DataFrame:
    """Aggregate by service and quarter hour, adding the candidate failure onset as ``second``.

    A busy service always has background errors, so the first error is uninformative. The onset is where the
    cumulative excess of errors is lowest (a CUSUM change point), in this quarter hour or the previous one.
    """
    first_error = time_bucket(
        F.min(F.when(is_error(), F.col("log_time"))), SECOND
    ).alias("second")
    minutes = logs.groupBy(
        "service", time_bucket("log_time", MINUTE).alias("minute")
    ).agg(*traffic_counts(), first_error)
    excess = F.col("error_count") * INCIDENT_ERROR_RATE_DENOMINATOR - F.col(
        "total_requests"
    )
    previous_cusum = (
        F.sum(excess).over(Window.partitionBy("service").orderBy("minute")) - excess
    )
    quarters = (
        minutes.withColumn(
            "turn", F.when(F.col("error_count") > 0, F.struct(previous_cusum, "second"))
        )
        .groupBy(
            "service",
            F.floor(F.col("minute") / (QUARTER_HOUR // MINUTE)).alias("quarter"),
        )
        .agg(*sum_columns("total_requests", "error_count"), F.min("turn").alias("turn"))
    )
    lookback_window = (
        Window.partitionBy("service").orderBy("quarter").rangeBetween(-1, 0)
    )
    return quarters.withColumn("second", F.min("turn").over(lookback_window)["second"])


def _compute_root_cause_scores(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``score`` and most likely source service, ``spread_from``."""
    confidence = F.col("confidence")
    outgoing = edges.select(F.col("a").alias("node"), confidence.alias("explains"))
    incoming = edges.select(
        F.col("b").alias("node"), confidence, F.col("a.service").alias("leader")
    )
    node_edges = outgoing.unionByName(incoming, allowMissingColumns=True).fillna(0.0)
    return node_edges.groupBy("node").agg(
        (F.product(1 - confidence) * (1 + F.sum("explains"))).alias("score"),
        F.max(F.struct(confidence, "leader"))["leader"].alias("spread_from"),
    )


def _node(second_column: str, service_column: str) -> Column:
    return F.struct(
        F.col(second_column).alias("second"), F.col(service_column).alias("service")
    )
