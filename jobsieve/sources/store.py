"""A Parquet table store with atomic multi-table commits.

A job writes new data folders, then one small, numbered commit file that lists every table's
folders. Readers use the latest commit file, so they never see output from a failed or running job,
and nothing is overwritten or deleted. A plain folder of ``<table>.parquet`` files is treated as a
store with no commits yet.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    col,
    expr,
    greatest,
    lit,
    struct,
)

from jobsieve.schemas import Table
from jobsieve.sources.folders import Folder
from jobsieve.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Writes are incremental until a table has this many folders; the next write compacts it.
MAX_FOLDERS = 64
# Target bucket size for hash-partitioned tables, unless the config key fixes the bucket count.
BUCKET_BYTES = 128 * 2**20
BUCKETS_CONF_KEY = "spark.jobsieve.buckets"
# Full rewrites of hash-partitioned tables with up to this many buckets skip the shuffle.
DEFAULT_NUM_BUCKETS = 16

# Selects a subset of a table's rows using filters, semi joins or anti joins.
RowSelector = Callable[[DataFrame], DataFrame]

# A row's physical position: its file, its 64-row block, and its bit in that block's bitmap.
_ROW_POSITION_EXPRS = {
    "_file": "xxhash64(_metadata.file_path)",
    "_run": "_metadata.row_index DIV 64",
    "_bit": "shiftleft(1L, int(_metadata.row_index % 64))",
}


class CommitConflictError(RuntimeError):
    """Another job committed first. None of this job's writes are visible; retry the job."""


class Store:
    """A collection of versioned tables under ``root``.

    A table that was never written here is read from ``inputs``, whose path is recorded for later
    readers. Such a table is copied on first write, unless the store is an ``overlay``, which
    stores only the changes and requires ``inputs`` to remain unmodified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inputs: str | None = None,
        *,
        overlay: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.inputs = inputs and Folder(spark, inputs).path
        self.overlay = overlay

    @classmethod
    def scratch(cls, spark: SparkSession, inputs: str | None = None) -> Store:
        """Create a temporary overlay store on top of ``inputs``, leaving that folder unmodified."""
        return cls(spark, new_scratch_path(spark, "store"), inputs, overlay=True)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self)

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits all writes on exit, or none if the block raises."""
        transaction = Transaction(self)
        yield transaction
        transaction.commit()

    def checkpoint_location(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming query that writes to this store."""
        return f"{self.folder.path}/_checkpoints/{stream_name}"

    def newest_version(self) -> int:
        """Return the latest commit version, or 0 if none. Versions are consecutive from 1."""
        version, step = 0, 1
        while step:
            if self.folder.exists(_commit_file_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Snapshot:
    """A consistent view of a store at one version, isolated from later commits."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.version = store.newest_version()
        self._store = store
        self._state = {"inputs": None, "tables": {}, "layouts": {}, "notes": {}}
        if self.version:
            self._state |= json.loads(
                store.folder.read_text(_commit_file_path(self.version))
            )
        if store.inputs not in (None, store.folder.path):
            self._state["inputs"] = store.inputs

    @property
    def notes(self) -> dict:
        """Small metadata values committed with the tables, such as a review sheet's path."""
        return self._state["notes"]

    def read(
        self,
        table: Table,
        *,
        bookkeeping: bool = False,
        near: DataFrame | None = None,
        latest: bool = False,
    ) -> DataFrame:
        """Read a table with its declared schema. A missing table is read as empty.

        ``bookkeeping`` includes internal columns and rows that are normally hidden. ``near`` and
        ``latest`` are best-effort partition pruning hints: ``near`` may skip partitions that none
        of its rows map to, and ``latest`` may skip all but the last partition.
        """
        partition_filter = self._wanted(table, near, latest)
        scan_filter = (
            partition_filter if bookkeeping else partition_filter & expr(table.shown)
        )
        current_df = self._current(
            table,
            self._scan(table, self._all_folders(table), scan_filter),
            partition_filter,
        )
        return current_df.selectExpr(
            *(table.stored_types if bookkeeping else table.types)
        )

    def fetch(
        self,
        table: Table,
        selector: RowSelector = lambda rows: rows,
        *,
        bookkeeping: bool = False,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows of ``read`` selected by ``selector``, for rows too wide to shuffle.

        The selector runs eagerly on only the columns it needs, and its result is materialized as a
        bitmap with one bit per row. Spark can broadcast that even when the keys are far too large.
        """
        partition_filter = self._wanted(table, near)
        scan_filter = (
            partition_filter if bookkeeping else partition_filter & expr(table.shown)
        )
        stored_df = self._scan(
            table, self._all_folders(table), scan_filter, placed=True
        )
        selected_df = selector(self._current(table, stored_df, partition_filter))
        blocks_df = selected_df.groupBy("_file", "_run").agg(bit_or("_bit"))
        bitmaps_df = materialize(
            blocks_df.toDF("_marked_file", "_marked_run", "_marks")
        )
        join_condition = expr(
            "_file = _marked_file AND _run = _marked_run AND (_bit & _marks) <> 0"
        )
        matched_df = stored_df.join(bitmaps_df, join_condition, "left_semi")
        return matched_df.selectExpr(
            *(table.stored_types if bookkeeping else table.types)
        )

    def holds(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return bool(self.folders(table)["base"])

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return a table's ``base`` folders and its ``changes`` folders, oldest change first."""
        manifest = self._state["tables"].get(table.name)
        if manifest is None and self._state["inputs"]:
            return self._inputs.folders(table)
        if manifest is None:
            unversioned_path = f"{table.name}.parquet"
            manifest = {
                "base": (
                    [unversioned_path]
                    if self._store.folder.exists(unversioned_path)
                    else []
                ),
                "changes": [],
            }
        return {
            part: [self.locate(folder) for folder in manifest[part]]
            for part in manifest
        }

    def locate(self, folder: str) -> str:
        """Resolve a folder's full path. Commits list a store's own folders relative to its root."""
        return folder if ":/" in folder else f"{self._store.folder.path}/{folder}"

    def unused_folders(self) -> list[str]:
        """List folders from earlier, failed or running jobs not referenced by this snapshot."""
        state_json = json.dumps(self._state)
        root = self.locate("")
        version_folders = self._store.folder.glob("*/version=*")
        return [
            folder
            for folder in version_folders
            if folder.removeprefix(root) not in state_json
        ]

    @cached_property
    def _inputs(self) -> Snapshot:
        return open_tables(self.spark, self._state["inputs"])

    def _all_folders(self, table: Table) -> list[str]:
        return [
            folder for folders in self.folders(table).values() for folder in folders
        ]

    def _written_partitions(self, table: Table) -> list[int]:
        listings = (
            self._store.folder.glob(f"{folder}/part=*")
            for folder in self._all_folders(table)
        )
        return [
            int(path.rpartition("=")[2]) for listing in listings for path in listing
        ]

    def _is_divided(self, table: Table) -> bool:
        """Return whether this store writes the table to multiple partitions."""
        layout = self._state["layouts"].get(table.name)
        return bool(
            layout
            and table.partition
            and (layout["buckets"] > 1 or not table.is_hashed)
        )

    def _partition(self, table: Table) -> Column:
        partition_expr = table.partition.format(**self._state["layouts"][table.name])
        return expr(f"int(nvl({partition_expr}, 0))")

    def _wanted(
        self, table: Table, near: DataFrame | None, latest: bool = False
    ) -> Column:
        """Build the partition pruning predicate for a read."""
        if not (table.derived or self.holds(table)):
            log.warning(
                "%s has no table %s; it is read as empty", self.locate(""), table.name
            )
        partition_filter = lit(True)
        if near is not None and self._is_divided(table):
            common_columns = [name for name in near.columns if name in table.types]
            typed_df = near.selectExpr(
                *(f"CAST({c} AS {table.types[c]}) AS {c}" for c in common_columns)
            )
            partitions = typed_df.select(self._partition(table)).distinct().collect()
            partition_filter = col("part").isin(
                [partition for (partition,) in partitions]
            )
        if latest and (existing_partitions := self._written_partitions(table)):
            partition_filter &= col("part") == max(existing_partitions)
        return partition_filter

    def _current(
        self, table: Table, rows: DataFrame, partition_filter: Column
    ) -> DataFrame:
        """Drop rows superseded by a later change in partitions matching ``partition_filter``."""
        change_folders = self.folders(table)["changes"]
        if not change_folders:
            return rows
        ordered_versions = lit([folder.rpartition("=")[2] for folder in change_folders])
        version_rank = array_position(ordered_versions, col("version"))
        changes_df = self._scan(table, change_folders, partition_filter)
        changes_df = changes_df.select(
            struct(*table.key, version_rank.alias("age")).alias("later")
        )
        key_conditions = [col(name) == col("later")[name] for name in table.key]
        return rows.join(
            changes_df, [*key_conditions, version_rank < col("later.age")], "left_anti"
        )

    def _scan(
        self,
        table: Table,
        folders: list[str],
        condition: Column | str = "true",
        *,
        placed: bool = False,
    ) -> DataFrame:
        """Scan the stored columns and ``version``. ``condition`` filters only versioned folders.

        ``placed`` adds the physical row position columns.
        """
        position_exprs = _ROW_POSITION_EXPRS if placed else {}
        ddl = f"{table.stored_ddl}, version string"
        columns = [
            *table.stored_types,
            *(f"{sql} AS {name}" for name, sql in position_exprs.items()),
        ]
        scans = []
        for base_path, paths in groupby(
            folders, lambda folder: folder.rpartition("/version=")[0]
        ):
            if base_path:
                reader = self.spark.read.schema(f"{ddl}, part int").option(
                    "basePath", base_path
                )
                scans.append(
                    reader.parquet(*paths)
                    .where(condition)
                    .selectExpr(*columns, "version")
                )
            else:
                reader = self.spark.read.schema(table.stored_ddl).option(
                    "recursiveFileLookup", True
                )
                scans.append(
                    reader.parquet(*paths).selectExpr(*columns, "'' AS version")
                )
        if not scans:
            empty_df = self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{ddl}>>)) LIMIT 0"
            )
            return empty_df.selectExpr(
                "*", *(f"0L AS {name}" for name in position_exprs)
            )
        return reduce(DataFrame.union, scans)


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to others until commit."""

    def replace(
        self, table: Table, rows: DataFrame, **partition_columns: Column
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written rows.

        ``partition_columns`` are additional columns to partition the output files by.
        """
        layout = self._layout(table)
        layout.update(buckets=self._buckets_for(layout["bytes"]), bytes=0)
        skip_rebalance = (
            table.is_hashed
            and layout["buckets"] <= DEFAULT_NUM_BUCKETS
            and not partition_columns
        )
        folder = self._write(table, rows, partition_columns, gather=not skip_rebalance)
        self._list(table, {"base": [folder], "changes": []})
        return self._scan(table, [folder]).selectExpr(*table.types)

    def append(
        self, table: Table, rows: DataFrame, **partition_columns: Column
    ) -> DataFrame:
        """Append ``rows``, which are assumed to be new, and return the written rows."""
        if self._takes_another_folder(table):
            return self._add("base", table, rows, partition_columns)
        rows = materialize(_conform_to_schema(rows, table))
        self.replace(
            table, self.read(table, bookkeeping=True).union(rows), **partition_columns
        )
        return rows.selectExpr(*table.types)

    def upsert(
        self, table: Table, rows: DataFrame, **partition_columns: Column
    ) -> DataFrame:
        """Insert or replace ``rows`` by the table's key and return the written rows."""
        if not self.holds(table):
            return self.replace(table, rows, **partition_columns)
        if self._takes_another_folder(table):
            return self._add("changes", table, rows, partition_columns)
        rows = _conform_to_schema(rows, table)
        unchanged_df = self.fetch(
            table,
            lambda stored_df: stored_df.join(rows, list(table.key), "left_anti"),
            bookkeeping=True,
        )
        self.replace(table, unchanged_df.unionByName(rows), **partition_columns)
        return rows.selectExpr(*table.types)

    def highest_id(self, table: Table) -> int | None:
        """Return the maximum key. It is cached in ``notes``, so each folder is read only once."""
        folders = self._all_folders(table)
        cache_entry = self.notes.get(
            f"highest_id_of_{table.name}", {"id": None, "covers": []}
        )
        new_folders = [
            folder
            for folder in folders
            if posixpath.basename(folder) not in cache_entry["covers"]
        ]
        max_id_df = self._scan(table, new_folders).agg(
            greatest(F.max(*table.key), lit(cache_entry["id"]))
        )
        cache_entry = {
            "id": max_id_df.first()[0],
            "covers": list(map(posixpath.basename, folders)),
        }
        self.notes[f"highest_id_of_{table.name}"] = cache_entry
        return cache_entry["id"]

    def mirror(self, source: Table, target: Table) -> None:
        """Incrementally sync ``target``, a copy of ``source`` columns that upserts never change.

        Only folders added since the last call are read, so an upserted row is appended again. The
        target is rebuilt if the source was rewritten or is in inputs that may have been modified.
        """
        note_key = f"{target.name}_covers"
        folders = self._all_folders(source)
        synced_folders = set(self.notes.get(note_key, []))
        is_immutable = self._store.overlay or all(
            folder.startswith(self.locate("")) for folder in folders
        )
        if not (synced_folders and synced_folders <= set(folders) and is_immutable):
            self.replace(target, self.read(source))
        elif new_folders := [
            folder for folder in folders if folder not in synced_folders
        ]:
            self.append(target, self._scan(source, new_folders, source.shown))
        self.notes[note_key] = folders

    def new_folder(self, name: str) -> str:
        """Return a relative path under ``name`` that is unique across jobs and attempts."""
        return f"{name}/version={self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self) -> None:
        """Commit the writes, or raise if another job has committed since this transaction began."""
        commit_path = _commit_file_path(self.version + 1)
        if not self._store.folder.create(
            commit_path, json.dumps(self._state, indent=1)
        ):
            raise CommitConflictError(
                f"another job has published version {self.version + 1}"
            )

    def _takes_another_folder(self, table: Table) -> bool:
        """Return False if a table has too many folders, too few buckets or needs copy-on-write."""
        folders = self._all_folders(table)
        external_folders = [
            folder for folder in folders if not folder.startswith(self.locate(""))
        ]
        allow_external = self._store.overlay and not any(
            "/version=" in folder for folder in external_folders
        )
        layout = self._layout(table)
        needs_rebucketing = (
            table.is_hashed
            and self._buckets_for(layout["bytes"]) > 4 * layout["buckets"]
        )
        return (
            len(folders) < MAX_FOLDERS
            and not needs_rebucketing
            and (allow_external or not external_folders)
        )

    def _layout(self, table: Table) -> dict[str, int]:
        """Return a table's size in ``bytes`` and its number of hash ``buckets``."""
        layouts = self._state["layouts"]
        if table.name not in layouts:
            size = sum(
                Folder(self.spark, folder).size() for folder in self._all_folders(table)
            )
            layouts[table.name] = {"bytes": size, "buckets": self._buckets_for(size)}
        return layouts[table.name]

    def _buckets_for(self, size: int) -> int:
        return int(
            self.spark.conf.get(BUCKETS_CONF_KEY, None) or size // BUCKET_BYTES + 1
        )

    def _add(
        self,
        part: str,
        table: Table,
        rows: DataFrame,
        partition_columns: dict[str, Column],
    ) -> DataFrame:
        folders = self.folders(table)
        folders[part].append(self._write(table, rows, partition_columns))
        self._list(table, folders)
        return self._scan(table, folders[part][-1:]).selectExpr(*table.types)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        partition_columns: dict[str, Column],
        *,
        gather: bool = True,
    ) -> str:
        folder = self.locate(self.new_folder(table.name))
        rows = _conform_to_schema(rows, table)
        if partition_columns or self._is_divided(table):
            partition_columns = partition_columns | (
                {"part": self._partition(table)} if table.partition else {}
            )
            rows = rows.withColumns(partition_columns)
            if table.order:
                rows = rows.sortWithinPartitions(*partition_columns, *table.order)
            elif gather:
                # Without rebalancing, every task would write a small file to every partition.
                rows = rows.hint("rebalance", *partition_columns)
        rows.write.parquet(folder, partitionBy=list(partition_columns))
        self._layout(table)["bytes"] += Folder(self.spark, folder).size()
        return folder

    def _list(self, table: Table, folders: dict[str, list[str]]) -> None:
        root = self.locate("")
        self._state["tables"][table.name] = {
            part: [folder.removeprefix(root) for folder in folders[part]]
            for part in folders
        }


def open_tables(spark: SparkSession, folder: str) -> Snapshot:
    """Open a store, or a plain folder of ``<table>.parquet`` files, for reading."""
    store = Store(spark, folder)
    if not store.folder.exists():
        raise FileNotFoundError(store.folder.path)
    return store.snapshot()


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a single consistent snapshot of ``folder``."""
    snapshot = open_tables(spark, folder)
    return [snapshot.read(table) for table in tables]


def _conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    missing_columns = set(table.bookkeeping) - set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({'NULL' if name in missing_columns else name} AS {sql_type}) AS {name}"
            for name, sql_type in table.stored_types.items()
        )
    )


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:08d}.json"
