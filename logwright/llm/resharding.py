"""Reshard Parquet files using minimum-cost flow, moving as few bytes as the new capacities allow.

A sharded corpus is described by a manifest: one row per file with its ``path``, ``shard``, ``rows``,
``bytes`` and ``first_slot`` (its row offset within the shard). It can be saved like any other table.

Spark computes the file sizes, a flow over the shard totals determines how many bytes each old shard sends
to each new one, and those transfers are mapped to blocks of consecutive rows. Only files that lose a row
are rewritten, by tasks that read them and write directly to the new shards. Other files stay in place and
are listed in the new manifest. Nothing is deleted, so the old manifest remains valid.

The manifest and blocks are joined via ``Lookup``, so no text is shuffled unless they exceed the broadcast limit.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logwright.llm.documents import document_struct
from logwright.llm.flow import min_cost_max_flow
from logwright.operators.lookup import Lookup
from logwright.operators.ordering import number_rows, with_running_aggregates
from logwright.session import materialize_as_parquet

# Caps the paths passed to the reader and the shards in the flow graph. Allows 128 TiB in files of 128 MiB.
MAX_FILES = 1 << 20
ROW_OVERHEAD = 8

_MANIFEST_COLUMNS = ["path", "shard", "rows", "bytes"]


class Transfer(NamedTuple):
    old_shard: int
    new_shard: int
    bytes: int


class Shards:
    """A sharded corpus: a ``manifest`` of files containing documents with the given ``schema``."""

    def __init__(self, manifest: DataFrame, schema: StructType):
        if manifest.count() > MAX_FILES:
            raise ValueError(
                f"a manifest may list {MAX_FILES} files; merge small ones first"
            )
        self.manifest = manifest
        self.schema = schema

    @classmethod
    def from_files(cls, spark: SparkSession, path: str) -> "Shards":
        """Create one shard per non-empty Parquet file under ``path``, numbered in path order."""
        docs = spark.read.parquet(path, recursiveFileLookup=True, mergeSchema=True)
        files = number_rows(
            materialize_as_parquet(_compute_file_stats(docs)), "path"
        ).withColumn("shard", (F.col("row_no") - 1).cast("int"))
        return cls(_assign_slots(files), docs.schema)

    def read(self) -> DataFrame:
        """Return each row as a ``document`` struct with its ``size``, ``shard`` and ``slot`` (contiguous from 0)."""
        return self._rows.select("shard", "slot", "size", "document")

    def reshard(
        self,
        capacities: Sequence[int],
        output_dir: str,
        sites: Mapping[int, str] | None = None,
    ) -> "Shards":
        """Redistribute rows in proportion to ``capacities``, writing changed files to a new ``output_dir``.

        A row's size is the UTF-8 byte length of its text (0 if null) plus ``ROW_OVERHEAD``. Rows are never
        split, so each block boundary is off by at most half a row. Every row, including duplicates, ends up
        in exactly one shard with all its columns. An empty corpus produces an empty manifest.
        """
        sizes = dict(self.manifest.groupBy("shard").agg(F.sum("bytes")).collect())
        blocks = materialize_as_parquet(
            self._blocks(
                plan_transfers(
                    sizes,
                    allocate_proportionally(sum(sizes.values()), capacities),
                    sites,
                )
            )
        )
        affected_files = (
            blocks.filter(F.col("new_shard") != F.col("shard"))
            .select("path")
            .distinct()
        )

        # Keep each file's rows together; otherwise every task would write a small file to every shard.
        rows = Lookup(blocks, "path").join(
            _with_file_location(self._scan(affected_files)),
            spread_by="path",
            how="inner",
        )
        rows = rows.filter(F.col("row").between(F.col("first_row"), F.col("last_row")))
        partition_col = "shard"
        while partition_col in map(str.lower, self.schema.names):
            partition_col += "_"
        sorted_rows = rows.select(
            "document", "path", "row", F.col("new_shard").alias(partition_col)
        )
        sorted_rows = sorted_rows.sortWithinPartitions(
            partition_col, "path", "row"
        ).select("document.*", partition_col)
        sorted_rows.write.partitionBy(partition_col).parquet(output_dir)

        new_files = _compute_file_stats(
            rows.sparkSession.read.schema(self.schema).parquet(
                output_dir, recursiveFileLookup=True
            )
        )
        new_files = new_files.withColumn(
            "shard", F.regexp_extract("path", r"=(\d+)/[^/]+$", 1).cast("int")
        )
        unchanged_files = self.manifest.join(affected_files, "path", "left_anti")
        return Shards(
            _assign_slots(
                unchanged_files.unionByName(new_files, allowMissingColumns=True)
            ),
            self.schema,
        )

    @cached_property
    def _rows(self) -> DataFrame:
        rows = Lookup(self.manifest, "path").join(
            _with_file_location(self._scan(self.manifest)), spread_by="row", how="inner"
        )
        return rows.withColumn("slot", F.col("first_slot") + F.col("row"))

    def _scan(self, files: DataFrame) -> DataFrame:
        paths = [
            re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file.path))
            for file in files.select("path").collect()
        ]
        return files.sparkSession.read.schema(self.schema).parquet(
            *sorted(paths), recursiveFileLookup=True
        )

    def _blocks(self, transfers: Sequence[Transfer]) -> DataFrame:
        """Return the row range (``first_row`` to ``last_row``) that each file sends to each ``new_shard``.

        An old shard's transfers cover consecutive byte ranges, and each row is assigned by its midpoint.
        The number of blocks is therefore at most the number of files plus the number of transfers.
        """
        bin_size = max((transfer.bytes for transfer in transfers), default=1)
        offsets, ranges = defaultdict(int), []
        for old_shard, new_shard, num_bytes in transfers:
            start, end = offsets[old_shard], offsets[old_shard] + num_bytes
            offsets[old_shard] = end
            ranges += [
                (old_shard, bin_id, start, end, new_shard)
                for bin_id in range(start // bin_size, end // bin_size + 1)
            ]
        ranges = self.manifest.sparkSession.createDataFrame(
            ranges, "shard int, zone long, start long, end long, new_shard int"
        )
        rows = materialize_as_parquet(
            self._rows.select("shard", "path", "row", "size", "slot")
        )
        # A chunk size near the square root of the largest shard's row count keeps chunks both small and few.
        (max_rows,) = self.manifest.agg(
            F.max(F.col("first_slot") + F.col("rows"))
        ).first()
        rows = with_running_aggregates(
            rows,
            ["shard"],
            "slot",
            {"size": F.sum},
            chunk_bits=(max_rows or 0).bit_length() // 2 + 1,
        )
        rows = rows.withColumn("middle", F.expr("size_so_far - size div 2"))
        rows = rows.withColumn("zone", F.expr(f"middle div {bin_size}"))
        rows = Lookup(ranges, "shard", "zone").join(rows, spread_by="slot", how="inner")
        assigned_rows = rows.filter(
            (F.col("middle") >= F.col("start")) & (F.col("middle") < F.col("end"))
        )
        return assigned_rows.groupBy("path", "shard", "new_shard").agg(
            F.min("row").alias("first_row"), F.max("row").alias("last_row")
        )


def allocate_proportionally(total: int, capacities: Sequence[int]) -> list[int]:
    """Return integers proportional to ``capacities`` that sum to ``total``."""
    if (
        not 0 < len(capacities) <= MAX_FILES
        or min(capacities) < 0
        or not any(capacities)
    ):
        raise ValueError(
            f"give 1 to {MAX_FILES} capacities, none negative and not all zero"
        )
    prefix_sums = list(accumulate(capacities, initial=0))
    return [
        end - start
        for start, end in pairwise(
            total * prefix_sum // prefix_sums[-1] for prefix_sum in prefix_sums
        )
    ]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    sites: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Plan transfers that fit old shards of the given ``sizes`` into ``capacities`` while moving the fewest bytes.

    Bytes that stay in their shard are included as that shard's first transfer. If ``sites`` maps shards
    to storage locations, the plan also minimizes cross-site traffic.
    """
    total = sum(sizes.values())
    if total > sum(capacities):
        raise ValueError("the new shards are too small for the old ones")
    get_site = (sites or {}).get
    # Route transfers through hub nodes to keep the graph linear, not quadratic, in the number of shards.
    edges = []
    for shard, size in sorted(sizes.items()):
        edges += [
            ("source", ("old", shard), size, 0),
            (("old", shard), ("leaving", get_site(shard)), size, 1),
        ]
    for shard, capacity in enumerate(capacities):
        edges += [
            (("old", shard), ("new", shard), capacity, 0),
            (("new", shard), "sink", capacity, 0),
        ]
        edges += [(("arriving", get_site(shard)), ("new", shard), capacity, 0)]
    for site in dict.fromkeys(map(get_site, [*sorted(sizes), *range(len(capacities))])):
        edges += [(("leaving", site), ("arriving", site), total, 0)]
        edges += [
            (("leaving", site), "between sites", total, 1),
            ("between sites", ("arriving", site), total, 0),
        ]
    paths = min_cost_max_flow(edges, "source", "sink")
    transfers = [
        Transfer(old, new, num_bytes)
        for (_, (_, old), *_, (_, new), _), num_bytes in paths
    ]
    return sorted(
        transfers, key=lambda t: (t.old_shard, t.new_shard != t.old_shard, t.new_shard)
    )


def _row_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def _with_file_location(docs: DataFrame) -> DataFrame:
    """Return each ``document`` in a file scan with its ``size``, file ``path`` and ``row`` index within the file."""
    metadata = docs.metadataColumn("_metadata")
    size = _row_size(F.col("text")).alias("size")
    return docs.select(
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("row"),
        size,
        document_struct(),
    )


def _compute_file_stats(docs: DataFrame) -> DataFrame:
    return (
        _with_file_location(docs)
        .groupBy("path")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    )


def _assign_slots(files: DataFrame) -> DataFrame:
    """Build a manifest from ``files``. Within a shard, files with existing slots come first and keep their order."""
    existing_order = (
        [F.col("first_slot").asc_nulls_last()] if "first_slot" in files.columns else []
    )
    first_slot = F.sum("rows").over(
        Window.partitionBy("shard").orderBy(*existing_order, "path")
    ) - F.col("rows")
    return materialize_as_parquet(
        files.select(*_MANIFEST_COLUMNS, first_slot.alias("first_slot"))
    )
