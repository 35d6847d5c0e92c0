"""A directory of Parquet tables with atomic multi-table commits.

A load must write staging rows, quarantine rows and its record of loaded files atomically, and
readers must never see a partially written summary. Each job therefore writes to a hidden folder
and then publishes it with a single rename::

    <root>/commit=0000000007/_version.json
    <root>/commit=0000000007/write=append-0/table=staging_logs/log_date=2025-04-13/*.parquet

``_version.json`` is the manifest: it lists every table's folders as of that commit, along with the
jobs' progress markers. Published files are immutable, which gives readers snapshot isolation. The
file system must support atomic directory renames, as HDFS and POSIX systems do.

Spark reads and writes all data; this module only tracks which folders belong to each version.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logwright.functions.clock import log_date_in
from logwright.sources.filesystem import FileSystem
from logwright.sources.parquet import read_parquet, stream_parquet
from logwright.sources.tables import Table

_VERSION_FILE = "_version.json"
_COMMIT_PREFIX = "commit="
_PENDING_PREFIX = "_pending-"
_CLAIMS_FOLDER = "_claims"
_DAY_PARTITION_PREFIX = "/log_date="


class ConflictError(RuntimeError):
    """A concurrent job modified the same data first. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Version:
    """A snapshot of the store at one commit. ``attached`` keeps each table's external path, even after a rewrite."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    attached: dict[str, str] = field(default_factory=dict)

    def folders_of(self, table: Table) -> list[str]:
        return self.folders.get(table.name, [])


class Store:
    """The tables under one root folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self._known_claim = 0

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit. The result is empty if nothing has been written yet."""
        return self.read_folders(table, self.latest().folders_of(table))

    def stream(self, table: Table, **options: str) -> DataFrame:
        """Stream a log table's attached data and all appends. Rewritten rows are not emitted again."""
        append_glob = f"{self.root}/{_COMMIT_PREFIX}*/write=append-*/table={table.name}"
        paths = filter(None, [append_glob, self.latest().attached.get(table.name)])
        # Disable partition discovery, since a stream may start before any folder exists.
        streams = [
            stream_parquet(
                self.spark, path, table, recursiveFileLookup="true", **options
            )
            for path in paths
        ]
        return reduce(DataFrame.unionByName, streams)

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/_checkpoints/{stream_name}"

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits when the block succeeds and rolls back on error."""
        transaction = Transaction(self)
        try:
            yield transaction
            transaction.commit()
        except Exception:
            transaction.discard()
            raise

    def latest(self) -> Version:
        """Return the latest committed version, using O(log n) existence checks for n commits."""
        last_claim = self._last_claim()
        folder = f"{self.root}/{_commit_name(last_claim)}"
        if not self.files.exists(folder):
            folder = self.files.last_matching(f"{self.root}/{_COMMIT_PREFIX}*")
        if folder is None:
            return Version()
        return Version(**json.loads(self.files.read_text(f"{folder}/{_VERSION_FILE}")))

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        dfs = [
            read_parquet(self.spark, path, table)
            for path in folders
            if _is_attached(path)
        ]
        managed_paths = [
            f"{self.root}/{folder}" for folder in folders if not _is_attached(folder)
        ]
        if managed_paths:
            options = {"basePath": self.root} if table.by_day else {}
            df = (
                self.spark.read.schema(table.schema)
                .options(**options)
                .parquet(*managed_paths)
            )
            dfs.append(df.select(*table.columns))
        df = reduce(DataFrame.unionByName, dfs) if dfs else table.empty(self.spark)
        return (
            table.conform(table.merge(df)) if table.merge and len(folders) > 1 else df
        )

    def unused_folders(self) -> list[str]:
        """List folders the latest commit does not reference, including uncommitted writes, for manual cleanup.

        The store does not delete them, since only the operator knows whether an in-flight job, a reader
        of an older version or a lagging stream still needs them.
        """
        commits = self.files.matching(
            f"{self.root}/{{{_COMMIT_PREFIX},{_PENDING_PREFIX}}}*"
        )
        data_folders = _data_folders(
            self.files, f"{self.root}/{_COMMIT_PREFIX}*/write=*/table=*"
        )
        latest = self.latest()
        used = {
            f"{self.root}/{folder}"
            for folders in latest.folders.values()
            for folder in folders
        }
        live = {
            f"{self.root}/{_commit_name(latest.number)}",
            *map(_commit_folder, used),
        }
        return sorted(
            {*commits} - live
            | {folder for folder in data_folders if _commit_folder(folder) in live}
            - used
        )

    def _last_claim(self) -> int:
        """Return the highest commit number claimed by any job. Unlike commits, claims are never deleted."""
        number, step = self._known_claim, 1
        while step:
            if self.files.exists(f"{self.root}/{_CLAIMS_FOLDER}/{number + step}"):
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._known_claim = number
        return number


class Transaction:
    """A set of changes committed atomically. Reads see the snapshot taken when the transaction started."""

    def __init__(self, store: Store):
        self.store = store
        self._start = store.latest()
        self._pending = f"{store.root}/{_PENDING_PREFIX}{uuid.uuid4().hex}"
        self._write_numbers = count()
        self._folders: dict[Table, list[str]] = {}
        self._marks: dict[str, int] = {}
        self._attached: dict[str, str] = {}

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``days``. Other partitions are pruned before file listing."""
        folders = self._start.folders_of(table)
        if days is None:
            return self.store.read_folders(table, folders)
        selected = [
            folder
            for folder in folders
            if _is_attached(folder) or _parse_partition_date(folder) in days
        ]
        return self.store.read_folders(table, selected).filter(log_date_in(days))

    def folder_count(self, table: Table) -> int:
        return len(self._start.folders_of(table))

    def folders_per_day(self, table: Table) -> Counter[date]:
        folders = self._start.folders_of(table)
        return Counter(
            _parse_partition_date(folder)
            for folder in folders
            if not _is_attached(folder)
        )

    def files(self, table: Table) -> DataFrame:
        """Return the ``folder``, ``log_date`` and ``length`` of each data file, excluding attached files."""
        paths = [
            f"{self.store.root}/{folder}"
            for folder in self._start.folders_of(table)
            if not _is_attached(folder)
        ]
        folder = F.regexp_extract("path", f".*/({_COMMIT_PREFIX}.*)/", 1)
        day = F.regexp_extract(folder, f"{_DAY_PARTITION_PREFIX}(.*)", 1).try_cast(
            "date"
        )
        files_df = self.store.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
        return files_df.select(folder.alias("folder"), day.alias("log_date"), "length")

    def mark(self, name: str) -> int | None:
        return self._start.marks.get(name)

    def set_mark(self, name: str, value: int) -> None:
        self._marks[name] = value

    def create(self, *tables: Table) -> None:
        """Create the tables if they do not exist."""
        for table in tables:
            if table.name not in self._start.folders:
                self._folders.setdefault(table, [])

    def attach(self, table: Table, path: str) -> None:
        """Register external Parquet data as the initial contents of an empty table, without copying it."""
        if self._folders_of(table):
            raise ValueError(f"{table.name} already has rows")
        fs = FileSystem(self.store.spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(path)
        self._attached[table.name] = fs.qualified(path)
        self._folders[table] = [self._attached[table.name]]

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` to the table and return the number of rows written."""
        return self._write(table, df, "append")

    def append_split(self, df: DataFrame, routes: dict[Table, Column]) -> DataFrame:
        """Append each row to the first table whose condition it meets, if any, in a single pass.

        All columns are written, without repartitioning. The returned DataFrame reads from the
        written files, so reporting on it does not recompute the input.
        """
        folder = self._new_folder("append")
        table_cases = [
            F.when(condition, table.name) for table, condition in routes.items()
        ]
        routed = df.withColumn("table", F.coalesce(*table_cases, F.lit("none")))
        sort_columns = [name for table in routes for name in table.sort_by]
        routed.sortWithinPartitions("table", "log_date", *sort_columns).write.parquet(
            folder, partitionBy=["table", "log_date"]
        )
        for table in routes:
            self._add(table, folder)
        return (
            self.store.spark.read.schema(routed.schema)
            .parquet(folder)
            .select(*df.columns)
        )

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        self._folders[table] = []
        return self._write(table, df, "rewrite")

    def replace_days(self, table: Table, days: Collection[date], df: DataFrame) -> int:
        """Overwrite the given date partitions with ``df`` and return the number of rows written."""
        self.drop_days(table, days)
        return self._write(table, df, "rewrite")

    def rewrite_folders(
        self, table: Table, folders: Collection[str], repartition_key: Column
    ) -> None:
        """Rewrite the given folders, co-locating rows with the same date and ``repartition_key`` in one file."""
        df = self.store.read_folders(table, sorted(folders))
        self._folders[table] = sorted(set(self._folders_of(table)) - set(folders))
        self._write(table, df, "rewrite", repartition_key)

    def drop_days(self, table: Table, days: Collection[date]) -> None:
        """Drop the given date partitions without rewriting the others.

        Attached data is not partitioned by date, so its remaining rows are copied into date partitions.
        """
        folders = self._folders_of(table)
        self._folders[table] = [
            path
            for path in folders
            if not _is_attached(path) and _parse_partition_date(path) not in days
        ]
        if attached := list(filter(_is_attached, folders)):
            self._write(
                table,
                self.store.read_folders(table, attached).filter(~log_date_in(days)),
                "rewrite",
            )

    def commit(self) -> None:
        """Commit with optimistic concurrency control, rebasing the changes onto any concurrent commits."""
        fs = self.store.files
        while self._folders or self._marks:
            version = self._on_top_of(self.store.latest())
            fs.write_text(
                f"{self._pending}/{_VERSION_FILE}",
                json.dumps(asdict(version), indent=1),
            )
            fs.make_folder(f"{self.store.root}/{_CLAIMS_FOLDER}/{version.number}")
            if fs.rename_if_absent(
                self._pending, f"{self.store.root}/{_commit_name(version.number)}"
            ):
                return
        self.discard()

    def discard(self) -> None:
        """Delete this transaction's pending folder."""
        self.store.files.remove(self._pending)

    def _on_top_of(self, latest: Version) -> Version:
        number = latest.number + 1
        folders = dict(latest.folders)
        conflicts = [
            name for name in self._marks if latest.marks.get(name) != self.mark(name)
        ]
        for table, target in self._folders.items():
            base = set(self._start.folders_of(table))
            current = set(latest.folders_of(table))
            dropped, added = base - set(target), set(target) - base
            # Appends conflict with concurrent writes only if they could violate the table's unique key.
            if not dropped <= current or (table.key and current != base):
                conflicts.append(table.name)
            published = {
                folder.replace(self._pending, _commit_name(number)) for folder in added
            }
            folders[table.name] = sorted((current - dropped) | published)
        if conflicts:
            raise ConflictError(
                f"changed by another job in the meantime: {', '.join(conflicts)}"
            )
        return Version(
            number,
            folders,
            latest.marks | self._marks,
            latest.attached | self._attached,
        )

    def _folders_of(self, table: Table) -> list[str]:
        return self._folders.get(table, self._start.folders_of(table))

    def _new_folder(self, write_mode: str) -> str:
        return f"{self._pending}/write={write_mode}-{next(self._write_numbers)}"

    def _add(self, table: Table, folder: str) -> None:
        if written := _data_folders(self.store.files, f"{folder}/table={table.name}"):
            self._folders[table] = self._folders_of(table) + written

    def _write(
        self,
        table: Table,
        df: DataFrame,
        write_mode: str,
        repartition_key: Column | None = None,
    ) -> int:
        partition_columns = ["log_date"] if table.by_day else []
        df = table.conform(df)
        if repartition_key is not None:
            df = df.repartition(*partition_columns, repartition_key)
        elif table.by_day:
            df = rebalance_by_day(df)
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows"))
        if partition_columns or table.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *table.sort_by)
        folder = self._new_folder(write_mode)
        df.write.parquet(f"{folder}/table={table.name}", partitionBy=partition_columns)
        row_count = observation.get["rows"]
        if row_count:
            self._add(table, folder)
        return row_count


def rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by ``log_date`` before writing, to avoid small files and split skewed dates across tasks."""
    return df.hint("rebalance", "log_date")


def _commit_name(number: int) -> str:
    return f"{_COMMIT_PREFIX}{number:010d}"


def _commit_folder(folder: str) -> str:
    return folder.rpartition("/write=")[0]


def _is_attached(folder: str) -> bool:
    return "/write=" not in folder


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition(_DAY_PARTITION_PREFIX)[2])


def _data_folders(fs: FileSystem, table_glob: str) -> list[str]:
    """List the leaf Parquet folders: those matching the glob, or their date partitions."""
    partitions = fs.matching(f"{table_glob}{_DAY_PARTITION_PREFIX}*")
    partition_parents = {
        folder.rpartition(_DAY_PARTITION_PREFIX)[0] for folder in partitions
    }
    return partitions + [
        folder for folder in fs.matching(table_glob) if folder not in partition_parents
    ]
