"""An exactly-once ``foreachBatch`` sink that writes to a store."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logwright.sources.store import Store, Transaction

BatchStep = Callable[[Transaction, DataFrame], object]


def start(
    df: DataFrame,
    store: Store,
    name: str,
    handler: BatchStep,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler`` on every micro-batch of ``df``, resuming from the checkpoint for ``name``.

    The batch id is committed atomically with the batch's changes, so replaying a batch after a crash
    is idempotent.
    """
    marker_name = f"{name}.last_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction() as transaction:
            last_batch_id = transaction.mark(marker_name)
            if last_batch_id is None or batch_id > last_batch_id:
                handler(transaction, batch)
                transaction.set_mark(marker_name, batch_id)
            elif batch_id == last_batch_id:
                # Force evaluation: Spark commits a batch's state only if the batch is computed.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint of {name} is older than the store: batch {batch_id} after {last_batch_id}"
                )

    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", store.checkpoint_folder(name)
    )
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()
