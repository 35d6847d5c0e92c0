"""Select rows by storage location, so that filter results can be applied without shuffling document text.

A row's address is its Parquet file path and row index. Addresses are unique even for duplicate rows and
stable across task retries. Sets of addresses are packed into bitmaps, using one bit per row.
"""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.llm.documents import document_struct
from logwright.operators.lookup import Lookup
from logwright.session import materialize_as_parquet

# Each Spark bitmap covers a block of 2 ** 15 rows.
_BLOCK_BITS = 15


class AddressedRows:
    """A ``docs`` DataFrame with an ``address`` expression: a struct of ``file`` and ``row`` identifying each row.

    A Parquet scan is used directly, with or without filters. Any other input is first materialized to
    the shared directory, as is a scan whose rows have been duplicated by a join or explode.
    """

    def __init__(self, docs: DataFrame):
        self.docs = (
            docs if _has_unique_addresses(docs) else materialize_as_parquet(docs)
        )
        self.address = _address(self.docs)

    def only(self, addresses: DataFrame) -> DataFrame:
        """Return all columns of the rows whose ``address`` appears in ``addresses``."""
        return filter_by_address(
            self.docs.select(self.address, document_struct()), addresses
        ).select("document.*")


def filter_by_address(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``addresses`` on ``address``. Duplicates in ``addresses`` have no effect.

    The bitmaps are joined through a ``Lookup``, so no rows are shuffled if they fit the broadcast limit.
    Otherwise the rows are shuffled once, by block, which avoids skew regardless of their content.
    """
    bitmaps = addresses.groupBy(_block_key()).agg(
        F.bitmap_construct_agg(_bit_position()).alias("bitmap")
    )
    joined = Lookup(bitmaps, "block").join(
        df.select("*", _block_key()), spread_by="block", how="inner"
    )
    byte = F.conv(
        F.hex(F.substr("bitmap", F.shiftright(_bit_position(), 3) + 1, F.lit(1))),
        16,
        10,
    ).cast("int")
    return joined.filter(F.bit_get(byte, _bit_position() % 8) == 1).select(*df.columns)


def _address(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("address")


def _has_unique_addresses(docs: DataFrame) -> bool:
    """Check whether every row has a unique address. For a plain scan, this reads no data columns."""
    with suppress(AnalysisException):
        blocks = docs.select(_address(docs)).groupBy(_block_key())
        duplicate_counts = blocks.agg(
            (
                F.count("*") - F.bitmap_count(F.bitmap_construct_agg(_bit_position()))
            ).alias("shared")
        )
        return duplicate_counts.filter(F.col("shared") > 0).isEmpty()
    return False


def _block_key() -> Column:
    return F.concat_ws(
        "#", "address.file", F.shiftright("address.row", _BLOCK_BITS)
    ).alias("block")


def _bit_position() -> Column:
    return F.col("address.row").bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")
