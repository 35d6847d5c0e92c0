"""Registry that maps each report name to its source table and transformation."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from logwright.analytics import (
    dependencies,
    errors,
    incidents,
    latency,
    messages,
    metrics,
    quality,
    sketches,
    traffic,
)
from logwright.models import anomalies, endpoint_clusters, incident_causes, templates
from logwright.sources.store import Store
from logwright.sources.tables import (
    DAILY_ERROR_COUNTS,
    ENDPOINT_LATENCY,
    SERVICE_HEALTH,
    STAGING,
    Table,
)

REPORTS: dict[str, tuple[Table, Callable[[DataFrame], DataFrame]]] = {
    "daily-errors": (DAILY_ERROR_COUNTS, metrics.error_metrics),
    "top-error-services": (DAILY_ERROR_COUNTS, metrics.top_error_services),
    "endpoint-latency": (ENDPOINT_LATENCY, metrics.latency_report),
    "slowest-endpoints": (ENDPOINT_LATENCY, metrics.slowest_endpoints),
    "health-today": (SERVICE_HEALTH, metrics.health_report),
    "error-budget": (SERVICE_HEALTH, metrics.error_budget_burn),
    "constraints": (STAGING, quality.check_constraints),
    "outcome-overlap": (STAGING, quality.outcome_overlap),
    "ingestion-lag": (STAGING, quality.ingestion_lag),
    "rolling-error-rate": (STAGING, errors.rolling_error_rate),
    "error-spikes": (STAGING, errors.error_spike_days),
    "top-failing-endpoints": (STAGING, errors.top_failing_endpoints),
    "frequent-errors": (STAGING, sketches.frequent_error_endpoints),
    "error-signatures": (STAGING, messages.error_signatures),
    "incidents": (STAGING, incidents.incident_windows),
    "time-to-recovery": (STAGING, incidents.time_to_recovery),
    "silences": (STAGING, incidents.service_silences),
    "co-failing-services": (STAGING, incidents.co_failing_services),
    "failure-families": (STAGING, incidents.failure_families),
    "dependencies": (STAGING, dependencies.service_dependencies),
    "latency-percentiles": (STAGING, latency.latency_percentiles),
    "latency-histogram": (STAGING, latency.latency_histogram),
    "latency-regressions": (STAGING, latency.latency_regressions),
    "latency-baseline": (STAGING, latency.clipped_latency_baseline),
    "route-latency": (STAGING, latency.route_latency),
    "slowest-requests": (STAGING, latency.slowest_requests),
    "health-rollup": (STAGING, traffic.health_rollup),
    "status-codes": (STAGING, traffic.status_code_breakdown),
    "hourly-load": (STAGING, traffic.hourly_load_profile),
    "peak-concurrency": (STAGING, traffic.peak_concurrency),
    "distinct-endpoints": (STAGING, sketches.distinct_endpoints),
    "endpoint-clusters": (STAGING, endpoint_clusters.cluster_endpoints),
    "message-templates": (STAGING, templates.assign_templates),
    "anomalous-hours": (STAGING, anomalies.score_hours),
    "error-propagation": (STAGING, incident_causes.error_propagation),
    "incident-causes": (STAGING, incident_causes.rank_incident_causes),
}


def build_report(store: Store, name: str) -> DataFrame:
    """Build the named report from the store's latest commit, using default parameters."""
    table, transform = REPORTS[name]
    return transform(store.read(table))
