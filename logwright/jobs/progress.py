"""Checkpoints for incremental processing, based on staging ids that increase with every load."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwright.sources.store import Transaction
from logwright.sources.tables import STAGING, Table


def last_id(transaction: Transaction) -> int:
    """Return the staging high-water mark: no existing id exceeds it, and all future ids will."""
    checkpoint = transaction.mark(_checkpoint_key(STAGING))
    if checkpoint is not None:
        return checkpoint
    if not transaction.folder_count(STAGING):
        return 0
    return transaction.read(STAGING).agg(F.max("id")).first()[0] or 0


def set_last_id(transaction: Transaction, last_id: int) -> None:
    transaction.set_mark(_checkpoint_key(STAGING), last_id)


def reserve_ids(transaction: Transaction) -> None:
    """Persist the high-water mark. Call before deleting staged rows so that their ids are never reused."""
    if transaction.mark(_checkpoint_key(STAGING)) is None:
        set_last_id(transaction, last_id(transaction))


def advance_checkpoint(transaction: Transaction, table: Table) -> Column:
    """Return a filter for staged rows not yet processed for ``table``, and advance its checkpoint on commit."""
    last_processed_id = transaction.mark(_checkpoint_key(table))
    transaction.set_mark(_checkpoint_key(table), last_id(transaction))
    return F.lit(True) if last_processed_id is None else F.col("id") > last_processed_id


def _checkpoint_key(table: Table) -> str:
    return f"{table.name}.last_id"
