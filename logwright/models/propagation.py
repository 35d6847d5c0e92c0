"""Learn error propagation paths between services from failure onsets.

A pair of services is a path if it passes two tests. First, the follower's onsets must come after the
leader's more often than the leader's failure rate explains. Second, the leader must stand out from
concurrently failing services, either by failing early each time or by leading with a consistent lag.
The more services usually fail concurrently, the stronger this evidence must be.

Every pair that ever failed within the maximum lag is tested. Each service is assigned to one tile, and
each tile pair receives the onsets of either tile that are close in time to an onset of the other. One
group therefore holds all propagation events of a service pair, and emits only the pairs that pass.
The number of comparisons is still quadratic in the size of an outage.
"""

from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logwright.functions.clock import DAY, SECOND
from logwright.operators.lookup import Lookup
from logwright.operators.overlap import with_popularity
from logwright.session import materialize, add_package_to_worker_path

# Maximum delay between a failure and another one that it triggers.
MAX_LAG = timedelta(minutes=30)

# A path needs at least this many propagation events, and this lift over the count expected by chance.
MIN_OCCURRENCES = 2
MIN_LIFT = 5

# Limit on the expected number of false positive paths within one group of concurrently failing services.
MAX_EXPECTED_FALSE_PATHS = 0.01

# Pseudocount added to the fleet size, so that three services out of three do not count as a mass outage.
_PRIOR_SERVICES = 10

_LAG_SECONDS = MAX_LAG // SECOND

_PROPAGATION_TYPE = pa.struct({"from": pa.int64(), "to": pa.int64()})
_PATH_SCHEMA = pa.schema(
    {
        "leader": pa.string(),
        "follower": pa.string(),
        "spreads": pa.list_(_PROPAGATION_TYPE),
        "confidence": pa.float64(),
    }
)


def learn_paths(
    onsets: DataFrame, observed_duration: timedelta, tile_size: int = 256
) -> DataFrame:
    """Return one row per propagation path, with ``leader``, ``follower``, ``confidence`` and ``spreads``.

    ``spreads`` lists the propagation events, each with its ``from`` and ``to`` onset time in seconds.
    ``onsets`` has the ``service`` and first ``second`` of each failure, and is read more than once.
    The result does not depend on ``tile_size``.
    """
    tile_lookup = Lookup(_assign_tiles(onsets, tile_size), "service")
    tiled_onsets = tile_lookup.join(
        onsets.select("service", "second"), spread_by="second", how="inner"
    )
    replicated = _replicate_to_tile_pairs(
        materialize(_with_neighbor_counts(tiled_onsets))
    )

    fleet_size = tile_lookup.row_count + _PRIOR_SERVICES
    lag_fraction = MAX_LAG / observed_duration
    # Set the partition count explicitly: Spark sizes tasks by input size, which greatly understates the work here.
    num_partitions = int(onsets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    add_package_to_worker_path(onsets.sparkSession)
    tile_pairs = replicated.repartition(
        num_partitions, "leader_tile", "follower_tile"
    ).groupBy("leader_tile", "follower_tile")
    return tile_pairs.applyInArrow(
        lambda group: _find_tile_pair_paths(group, fleet_size, lag_fraction),
        from_arrow_schema(_PATH_SCHEMA),
    )


def _assign_tiles(onsets: DataFrame, tile_size: int) -> DataFrame:
    """Return each ``service`` that failed often enough for a path, with its number of ``failures`` and its ``tile``.

    A tile has about ``tile_size`` services that first failed on the same day, so short-lived services
    appear in few tile pairs.
    """
    first_day = F.floor(F.min("second") / (DAY // SECOND)).alias("item")
    services = onsets.groupBy("service").agg(F.count("*").alias("failures"), first_day)
    candidates = services.where(F.col("failures") >= MIN_OCCURRENCES).withColumn(
        "owner", F.col("service")
    )
    salt = F.pmod(F.xxhash64("service"), F.ceil(F.col("popularity") / tile_size))
    return with_popularity(candidates).select(
        "service", "failures", F.xxhash64("item", salt).alias("tile")
    )


def _with_neighbor_counts(onsets: DataFrame) -> DataFrame:
    """Count other onsets within the maximum lag of each one: on either side (``around``) and up to it (``earlier``).

    Both counts include simultaneous onsets.
    """
    bucket = _lag_bucket(F.col("second"))
    onset_counts = (
        onsets.groupBy("second")
        .count()
        .withColumn("near", F.explode(F.sequence(bucket - 1, bucket + 1)))
    )

    def count_neighbors(max_offset: int) -> Column:
        return (
            F.sum("count").over(
                Window.partitionBy("near")
                .orderBy("second")
                .rangeBetween(-_LAG_SECONDS, max_offset)
            )
            - 1
        )

    neighbor_counts = onset_counts.withColumns(
        {"earlier": count_neighbors(0), "around": count_neighbors(_LAG_SECONDS)}
    )
    neighbor_counts = neighbor_counts.where(F.col("near") == bucket).select(
        "second", "earlier", "around"
    )
    return Lookup(neighbor_counts, "second").join(onsets, spread_by="service")


def _replicate_to_tile_pairs(onsets: DataFrame) -> DataFrame:
    """Replicate each onset to its candidate (``leader_tile``, ``follower_tile``) pairs; ``leads`` gives its role."""
    onsets = onsets.withColumn("slot", _lag_bucket(F.col("second")))
    tile = F.col("tile")
    offset = F.col("step")
    # A follower's onset falls in the same lag bucket as its leader's, or in the next one.
    nearby_tiles = onsets.select(
        tile, "slot", F.explode(F.lit([-1, 0, 1])).alias("step")
    )
    nearby_tiles = nearby_tiles.groupBy((F.col("slot") + offset).alias("slot")).agg(
        F.collect_set(F.when(offset >= 0, tile)).alias("before"),
        F.collect_set(F.when(offset <= 0, tile)).alias("after"),
    )
    onsets = Lookup(nearby_tiles, "slot").join(onsets, spread_by="service")
    onset_columns = ["service", "second", "failures", "earlier", "around"]
    leader_onsets = onsets.select(*onset_columns, F.lit(True), tile, F.explode("after"))
    follower_onsets = onsets.select(
        *onset_columns, F.lit(False), F.explode("before"), tile
    )
    return leader_onsets.union(follower_onsets).toDF(
        *onset_columns, "leads", "leader_tile", "follower_tile"
    )


def _find_tile_pair_paths(
    onsets: pa.Table, fleet_size: int, lag_fraction: float
) -> pa.Table:
    """Return the paths from one tile to another. ``lag_fraction`` is ``MAX_LAG`` divided by the observed duration."""
    onsets = onsets.sort_by(
        [("leads", "descending"), ("service", "ascending"), ("second", "ascending")]
    )
    is_leader, seconds, failure_counts, earlier_counts, neighbor_counts = (
        onsets[name].to_numpy()
        for name in ("leads", "second", "failures", "earlier", "around")
    )
    service_names = onsets["service"].combine_chunks()
    service_ids = service_names.dictionary_encode().indices.to_numpy()
    candidate_rows = np.flatnonzero(~is_leader)

    batches = []
    for start, end in pairwise(_run_bounds(service_ids[is_leader])):
        preceding_rows = (
            start + np.searchsorted(seconds[start:end], seconds[candidate_rows]) - 1
        )
        is_within_lag = (preceding_rows >= start) & (
            seconds[candidate_rows] - seconds[preceding_rows] <= _LAG_SECONDS
        )
        src_rows = preceding_rows[is_within_lag]
        dst_rows = candidate_rows[is_within_lag]
        bounds = _run_bounds(service_ids[dst_rows])
        occurrences = np.diff(bounds)
        follower_rows = dst_rows[bounds[:-1]]
        expected_occurrences = failure_counts[follower_rows] * (
            failure_counts[start] * lag_fraction
        )
        is_frequent = occurrences >= np.maximum(
            MIN_OCCURRENCES, MIN_LIFT * expected_occurrences
        )
        expected_false_paths = _expected_false_positives(
            seconds[dst_rows] - seconds[src_rows],
            earlier_counts[src_rows],
            neighbor_counts[src_rows],
            bounds,
            fleet_size,
        )
        is_path = (
            is_frequent
            & (expected_false_paths < MAX_EXPECTED_FALSE_PATHS)
            & (service_ids[follower_rows] != service_ids[start])
        )
        if is_path.any():
            on_path = np.repeat(is_path, occurrences)
            events = pa.StructArray.from_arrays(
                [seconds[src_rows[on_path]], seconds[dst_rows[on_path]]],
                fields=[*_PROPAGATION_TYPE],
            )
            columns = {
                "leader": pa.repeat(service_names[start], is_path.sum()),
                "follower": service_names.take(follower_rows[is_path]),
                "spreads": pa.ListArray.from_arrays(
                    np.append(0, occurrences[is_path].cumsum()), events
                ),
                "confidence": (occurrences / (failure_counts[follower_rows] + 1))[
                    is_path
                ],
            }
            batches.append(pa.RecordBatch.from_pydict(columns, _PATH_SCHEMA))
    return pa.Table.from_batches(batches, _PATH_SCHEMA).combine_chunks()


def _expected_false_positives(
    lags: np.ndarray,
    earlier_counts: np.ndarray,
    neighbor_counts: np.ndarray,
    bounds: np.ndarray,
    fleet_size: int,
) -> np.ndarray:
    """Estimate, for each service pair, how many other pairs would show equally strong evidence by chance.

    The other pairs come from the services expected to fail alongside all of its propagation events.
    Consecutive ``bounds`` delimit each pair's events. Both counts are taken at the leader's onset.
    """
    starts, occurrences = bounds[:-1], np.diff(bounds)
    concurrent_services = fleet_size * np.multiply.reduceat(
        (neighbor_counts - 1) / fleet_size, starts
    )
    max_lag = np.maximum.reduceat(lags, starts)
    min_lag = np.minimum.reduceat(lags, starts)
    p_consistent_lag = ((max_lag - min_lag + 1) / max_lag) ** (occurrences - 1)
    p_early_onset = (
        np.maximum.reduceat((earlier_counts + 1) / (neighbor_counts + 1), starts)
        ** occurrences
    )
    return (
        concurrent_services
        * (concurrent_services - 1)
        * np.minimum(p_consistent_lag, p_early_onset)
    )


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal, non-negative values, followed by the end of the last run."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-1))


def _lag_bucket(second: Column) -> Column:
    return F.floor(second / _LAG_SECONDS)
