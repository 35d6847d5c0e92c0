"""Roll back a bad load from staging and the summary tables."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.analytics import summaries
from logwright.functions.clock import utc_now, timestamp_ntz_lit
from logwright.jobs.progress import reserve_ids
from logwright.jobs.refresh import read_staged_days
from logwright.session import run_concurrently
from logwright.sources.store import Store
from logwright.sources.tables import (
    DAILY_ERROR_COUNTS,
    ENDPOINT_LATENCY,
    SERVICE_HEALTH,
    STAGING,
    Table,
)

log = logging.getLogger(__name__)


def roll_back_load(
    store: Store, start: datetime, end: datetime, now: datetime | None = None
) -> int:
    """Delete staged rows with an ingestion time in ``[start, end)`` and return the number deleted.

    Affected summary rows are recomputed or, unlike in a refresh, deleted if no source rows remain.
    All four tables are updated in one commit, and only the affected staging partitions are rewritten.
    The archive and the live and derived tables are unchanged. ``LOADED_FILES`` is also unchanged,
    which prevents the next load from reingesting the same files.
    """
    ingested_at = F.col("ingestion_time")
    is_removed = (
        ingested_at.isNotNull()
        & (ingested_at >= timestamp_ntz_lit(start))
        & (ingested_at < timestamp_ntz_lit(end))
    )
    with store.transaction() as transaction:
        counts_by_day = dict(
            transaction.read(STAGING)
            .filter(is_removed)
            .groupBy("log_date")
            .count()
            .collect()
        )
        if not counts_by_day:
            return 0
        days = set(counts_by_day)
        affected_logs = transaction.read(STAGING, days)

        def recompute_summary(
            table: Table, summarize: Callable[[DataFrame], DataFrame], logs: DataFrame
        ) -> None:
            join_keys = list(table.key)
            affected_keys = summarize(affected_logs.filter(is_removed)).select(
                *join_keys
            )
            recomputed = summarize(logs.filter(~is_removed)).join(
                affected_keys, join_keys, "left_semi"
            )
            transaction.replace(
                table,
                transaction.read(table)
                .join(affected_keys, join_keys, "left_anti")
                .unionByName(recomputed),
            )

        reserve_ids(transaction)
        summarize_latency = partial(summaries.endpoint_latency, now=now or utc_now())
        run_concurrently(
            store.spark,
            lambda: transaction.replace_days(
                STAGING, days, affected_logs.filter(~is_removed)
            ),
            lambda: recompute_summary(
                DAILY_ERROR_COUNTS,
                summaries.daily_error_counts,
                read_staged_days(transaction, days),
            ),
            lambda: recompute_summary(
                SERVICE_HEALTH,
                summaries.service_health,
                read_staged_days(transaction, days),
            ),
            lambda: recompute_summary(
                ENDPOINT_LATENCY, summarize_latency, read_staged_days(transaction)
            ),
        )
    log.info("took back %d rows of %d days", sum(counts_by_day.values()), len(days))
    return sum(counts_by_day.values())
