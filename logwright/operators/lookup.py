"""Many-to-one joins for skewed data, where a single join key may account for a third of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.session import materialize_and_measure

BROADCAST_LIMIT_SETTING = "spark.logwright.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20


class Lookup:
    """A lookup table that is materialized and measured once.

    The table is broadcast if it fits within ``spark.logwright.broadcastLimitBytes``. Otherwise the join
    is salted. Each lookup row is replicated only for the salt values that occur with its key, so rare
    keys add no overhead. The trade-off is a second scan of the left side's key columns.
    """

    def __init__(self, table: DataFrame, *keys: str):
        conf = table.sparkSession.conf
        row_bytes = F.octet_length(F.to_json(F.struct(*table.columns)))
        self.table, metrics = materialize_and_measure(
            table, rows=F.count("*"), size=F.sum(row_bytes)
        )
        self.row_count = metrics["rows"]
        self._keys = list(keys)
        self._salts = int(conf.get("spark.sql.shuffle.partitions")) * 4
        broadcast_limit = int(
            conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        )
        self._is_small = (metrics["size"] or 0) <= broadcast_limit

    def join(self, df: DataFrame, spread_by: str, how: str = "left") -> DataFrame:
        """Join ``df`` (left side) on the keys. The salt is a hash of ``spread_by``, which should vary within a key."""
        if self._is_small:
            return df.join(F.broadcast(self.table), self._keys, how)
        salted = df.withColumn(
            "salt", F.pmod(F.xxhash64(spread_by), F.lit(self._salts))
        )
        replicated = (
            salted.select(*self._keys, "salt")
            .distinct()
            .join(self.table.hint("merge"), self._keys)
        )
        return salted.join(replicated.hint("merge"), [*self._keys, "salt"], how).drop(
            "salt"
        )
