"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame functions.

Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator" (1999).
A concentration step (C-step) refits the mean and covariance to the fraction of a group closest to the
current estimate, which lowers the determinant. C-steps run from two initial estimates, and the result
with the lower determinant is selected.

Every step processes all rows. It pre-aggregates their moments into narrow distance bins before the
shuffle, then selects bins in order of increasing distance, giving the last one a fractional weight.
This avoids sorting the rows of a skewed group or collecting them in a single task.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwright.operators.lookup import Lookup
from logwright.session import materialize_as_parquet

_BINS_PER_DOUBLING = 16
_TOLERANCE = 0.01


def fit_mcd(
    points: DataFrame,
    resolution: Sequence[float],
    support: float = 0.6,
    max_steps: int = 8,
) -> DataFrame:
    """Return one row per ``group`` with its row count (``rows``), robust ``centre`` and ``precision`` matrix.

    Each point is an array ``x`` of doubles; a ``tag`` column that varies within a group is used for salting.
    The estimate uses the fraction ``support`` of each group and is scaled for consistency with normal data.
    The square of each coordinate's ``resolution`` is added to its variance. This keeps the matrix invertible
    when most points in a group are identical, and prevents smaller differences from counting as outliers.

    Iteration stops when the mean log determinant decreases by less than 0.01, or after ``max_steps``.
    """
    if not 0.5 <= support < 1 or min(resolution) <= 0 or max_steps < 1:
        raise ValueError(
            "support must be from 0.5 to below 1, and resolutions and max_steps positive"
        )
    dimensions = len(resolution)
    estimates = _invert_covariance(_initial_estimates(points, dimensions), resolution)
    points_per_start = points.withColumn("start", F.explode(F.lit([0, 1])))
    mean_log_det = math.inf
    for _ in range(max_steps):
        with_estimates = Lookup(estimates, "group", "start").join(
            points_per_start, spread_by="tag", how="inner"
        )
        estimates = materialize_as_parquet(
            _invert_covariance(
                _concentration_step(with_estimates, dimensions, support), resolution
            )
        )
        prev_log_det, (mean_log_det,) = (
            mean_log_det,
            estimates.agg(
                F.sum(F.col("log_det") * F.col("rows")) / F.sum("rows")
            ).first(),
        )
        if mean_log_det is None or prev_log_det - mean_log_det < _TOLERANCE:
            break
    best = estimates.groupBy("group").agg(
        F.min(F.struct("log_det", "rows", "centre", "covariance")).alias("best")
    )
    consistency_factor = support / _chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    covariance = F.transform(
        "best.covariance", lambda entry: entry * consistency_factor
    ).alias("covariance")
    scaled = _invert_covariance(
        best.select("group", "best.rows", "best.centre", covariance), resolution
    )
    return scaled.select("group", "rows", "centre", "precision")


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``centre`` under ``precision``."""
    terms = [
        f"{1 + (i != j)} * precision[{i * dimensions + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in _upper_triangle(dimensions)
    ]
    return F.expr(f"abs({' + '.join(terms)})")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Approximate a chi-square quantile using the cube-root transformation of Wilson and Hilferty (1931)."""
    return (
        degrees_of_freedom
        * _wilson_hilferty_distribution(degrees_of_freedom).inv_cdf(probability) ** 3
    )


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    return _wilson_hilferty_distribution(degrees_of_freedom).cdf(
        (value / degrees_of_freedom) ** (1 / 3)
    )


def _wilson_hilferty_distribution(degrees_of_freedom: int) -> NormalDist:
    return NormalDist(
        1 - 2 / (9 * degrees_of_freedom), math.sqrt(2 / (9 * degrees_of_freedom))
    )


def _upper_triangle(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i, dimensions)]


def _moments(dimensions: int) -> dict[str, str]:
    """Return the SQL expressions to average for the first and second moments, keyed by column name."""
    first_moments = {f"m{i}": f"x[{i}]" for i in range(dimensions)}
    return first_moments | {
        f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle(dimensions)
    }


def _estimates_from_moments(dimensions: int) -> list[Column]:
    """Compute the ``centre`` and row-major ``covariance`` from the averaged moment columns."""
    axes = range(dimensions)
    entries = [f"m{min(i, j)}_{max(i, j)} - m{i} * m{j}" for i in axes for j in axes]
    return [
        F.array(*[f"m{i}" for i in axes]).alias("centre"),
        F.expr(f"array({', '.join(entries)}) AS covariance"),
    ]


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Return two estimates per group: the empirical mean and covariance, and the medians with zero covariance.

    Regularisation later turns the zero covariance into a diagonal matrix of the squared resolutions.
    """
    averages = [
        F.expr(f"avg({moment}) AS {name}")
        for name, moment in _moments(dimensions).items()
    ]
    medians = F.array(
        *[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(dimensions)]
    )
    group_stats = points.groupBy("group").agg(*averages, medians.alias("medians"))
    median_estimate = F.struct(
        F.col("medians").alias("centre"),
        F.array_repeat(F.lit(0.0), dimensions**2).alias("covariance"),
    )
    estimates = F.posexplode(
        F.array(F.struct(*_estimates_from_moments(dimensions)), median_estimate)
    ).alias("start", "estimate")
    return group_stats.select("group", estimates).select("group", "start", "estimate.*")


def _concentration_step(
    with_estimates: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Refit the estimates to the fraction ``support`` of each group that is closest to its current centre."""
    moments = _moments(dimensions)
    distance_bin = F.floor(
        F.log2(squared_distance(dimensions) + 0.1) * _BINS_PER_DOUBLING
    ).alias("ring")
    sums = [F.expr(f"sum({moment}) AS {name}") for name, moment in moments.items()]
    bins = with_estimates.groupBy("group", "start", distance_bin).agg(
        F.count("*").alias("members"), *sums
    )

    group_window = Window.partitionBy("group", "start")
    support_size = F.ceil(F.sum("members").over(group_window) * support)
    preceding_count = F.sum("members").over(group_window.orderBy("ring")) - F.col(
        "members"
    )
    bins = bins.withColumn(
        "part",
        F.least(
            F.greatest((support_size - preceding_count) / F.col("members"), F.lit(0)),
            F.lit(1),
        ),
    )
    averages = [
        F.expr(f"sum(part * {name}) / sum(part * members) AS {name}")
        for name in moments
    ]
    support_moments = bins.groupBy("group", "start").agg(
        F.sum("members").alias("rows"), *averages
    )
    return support_moments.select(
        "group", "start", "rows", *_estimates_from_moments(dimensions)
    )


def _invert_covariance(estimates: DataFrame, resolution: Sequence[float]) -> DataFrame:
    """Add the ``precision`` and ``log_det`` of the regularised covariance using Gauss-Jordan elimination."""
    size = len(resolution)
    ridge = F.lit(
        [
            float(step**2 * (i == j))
            for i, step in enumerate(resolution)
            for j in range(size)
        ]
    )

    def eliminate(state: Column, k: Column) -> Column:
        matrix = state["precision"]
        pivot = matrix[k * size + k]

        def update_entry(entry: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            reduced_entry = entry - matrix[i * size + k] * matrix[k * size + j] / pivot
            scaled_entry = (
                F.when(i == j, 1).when(i == k, entry).otherwise(-entry) / pivot
            )
            return F.when((i == k) | (j == k), scaled_entry).otherwise(reduced_entry)

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(matrix, update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    regularised = F.struct(
        F.zip_with("covariance", ridge, lambda entry, ridge_term: entry + ridge_term),
        F.lit(0.0),
    )
    initial_state = regularised.cast(
        "struct<precision: array<double>, log_det: double>"
    )
    solved = F.aggregate(F.lit(list(range(size))), initial_state, eliminate)
    return estimates.withColumn("solved", solved).select(*estimates.columns, "solved.*")
