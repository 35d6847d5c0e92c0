"""Cluster endpoints with similar behaviour, so that alert thresholds can be set per cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.functions.outcomes import has_endpoint, is_error
from logwright.session import materialize_and_measure

# Differences beyond this many decimals are floating-point noise from summation order.
_DECIMALS = 10

# Accept a fit if no cluster is empty and the within-cluster variance is at most this fraction of the total.
_ACCEPTABLE_COST_RATIO = 0.5
_MAX_INITIALIZATIONS = 5


def cluster_endpoints(
    logs: DataFrame, clusters: int = 5, min_requests: int = 10
) -> DataFrame:
    """Return each endpoint's request count, latency, error rate and ``cluster_no``; 1 is the busiest cluster.

    K-means runs on standardised features, with one row per endpoint. If it converges to a poor local
    optimum, it is restarted with a different seed.
    """
    requests = logs.filter(has_endpoint() & (F.col("response_time_ms") >= 0))
    profiles = requests.groupBy("endpoint").agg(
        F.count("*").alias("request_count"),
        F.avg(F.log1p("response_time_ms")).alias("mean_log_ms"),
        F.avg(is_error().cast("int")).alias("error_share"),
    )
    features = [F.log("request_count"), F.col("mean_log_ms"), F.col("error_share")]
    profiles, metrics = materialize_and_measure(
        profiles.filter(F.col("request_count") >= min_requests),
        count=F.count("*"),
        means=F.array(*map(F.avg, features)),
        deviations=F.array(*map(F.stddev_pop, features)),
    )
    scaled_features = [
        F.round((feature - mean) / stddev, _DECIMALS)
        for feature, mean, stddev in zip(
            features, metrics["means"], metrics["deviations"]
        )
        if round(stddev or 0, _DECIMALS)
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_no", F.lit(1))
    return _with_cluster_no(
        profiles,
        scaled_features,
        clusters,
        total_variance=metrics["count"] * len(scaled_features),
    )


def _with_cluster_no(
    profiles: DataFrame, features: list[Column], clusters: int, total_variance: int
) -> DataFrame:
    points = profiles.withColumn("features", array_to_vector(F.array(*features)))
    attempts = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(k=clusters, seed=seed, maxIter=100, tol=0.005).fit(points)
        empty_clusters = clusters - sum(size > 0 for size in model.summary.clusterSizes)
        attempts.append((empty_clusters, model.summary.trainingCost, seed, model))
        if (
            not empty_clusters
            and model.summary.trainingCost <= _ACCEPTABLE_COST_RATIO * total_variance
        ):
            break
    *_, best_model = min(attempts)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    ranks = [
        sorted(centroids, reverse=True).index(centroid) + 1 for centroid in centroids
    ]
    return best_model.transform(points).select(
        *profiles.columns, F.lit(ranks)[F.col("prediction")].alias("cluster_no")
    )
