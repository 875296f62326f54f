"""File-based tables with atomic, multi-table transactions.

Spark cannot update a Parquet table in place or overwrite one that it is reading. Every write
therefore goes to a new directory, and a small versioned JSON manifest lists the directories that
make up each table. A change becomes visible when its manifest is committed. The manifest also
stores progress markers (``marks``), which let a job commit its progress atomically with its data.

    <location>/_manifests/000000000042.json
    <location>/<table>/<write>/[part=<value>/]part-*.parquet
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial, reduce
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.model import CHANGE_TYPE, Table
from vaultloom.session import collect_bounded, run_in_parallel, configure_session
from vaultloom.sources.files import HadoopFileSystem
from vaultloom.sources.formats import read_files, write_files

PARTITION_FOLDER = "part"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_TYPES = {
    "timestamp_ntz": datetime.fromisoformat,
    "date": date.fromisoformat,
    "int": int,
    "bigint": int,
    "string": str,
    "boolean": lambda label: label.lower() == "true",
}


class MissingTableError(LookupError):
    """The table does not exist. It is not treated as empty, because missing rows imply deletes."""


class ConcurrentWriteError(RuntimeError):
    """Another job modified the same table or marker first. Nothing was committed; retry the job."""


class Part(NamedTuple):
    """A directory of data files belonging to a table.

    If ``partition`` is None, it may contain rows from any partition. Rows in ``dropped`` partitions
    are filtered out on read.
    """

    path: str
    partition: str | None = None
    attached: bool = False
    dropped: tuple[str, ...] = ()


@dataclass
class Manifest:
    version: int = 0
    parts: dict[str, list[Part]] = field(default_factory=dict)
    last_writes: dict[str, str] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> Manifest:
        manifest = cls(**json.loads(text))
        for name, parts in manifest.parts.items():
            manifest.parts[name] = [
                Part(*fields, tuple(dropped)) for *fields, dropped in parts
            ]
        return manifest

    def copy(self) -> Manifest:
        return Manifest(
            self.version, dict(self.parts), dict(self.last_writes), dict(self.marks)
        )


class View:
    """A snapshot of all tables at one manifest version, isolated from later commits."""

    def __init__(self, spark: SparkSession, manifest: Manifest) -> None:
        self.spark = spark
        self.manifest = manifest

    @property
    def marks(self) -> dict[str, Any]:
        return self.manifest.marks

    def has(self, table: Table) -> bool:
        return table.name in self.manifest.parts

    def parts(self, table: Table) -> list[Part]:
        if not self.has(table):
            raise MissingTableError(table.name)
        return self.manifest.parts[table.name]

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Other partitions are pruned before file listing."""
        parts = self.parts(table)
        if partitions is not None:
            partitions = set(partitions)
            parts = [
                part
                for part in parts
                if _may_contain_partitions(table, part, partitions)
            ]
        return self.read_parts(table, parts, partitions)

    def partitions(self, table: Table) -> list:
        """Return the sorted partition values. Only unlabeled parts, such as attached files, are scanned."""
        parts = self.parts(table)
        values = _parse_partition_values(table, [part.partition for part in parts])
        if unlabeled_parts := [part for part in parts if part.partition is None]:
            values_df = (
                self.read_parts(table, unlabeled_parts)
                .selectExpr(f"{table.partition_by} AS value")
                .dropna()
                .distinct()
            )
            values |= {
                row.value
                for row in collect_bounded(values_df, f"partitions of {table.name}")
            }
        return sorted(values)

    def changes(self, table: Table) -> DataFrame:
        """Return the rows inserted or updated by the table's last write, with their change type."""
        paths = [part.path for part in self.last_written(table)]
        df = read_files(
            self.spark,
            paths,
            f"{table.schema}, {CHANGE_TYPE} string",
            table.file_format,
        )
        return df.filter(F.col(CHANGE_TYPE).isNotNull())

    def last_written(self, table: Table) -> list[Part]:
        write_dir = self.manifest.last_writes.get(table.name)
        return [
            part
            for part in self.parts(table)
            if write_dir and part.path.startswith(write_dir)
        ]

    def last_written_partitions(self, table: Table) -> list:
        return sorted(
            _parse_partition_values(
                table, [part.partition for part in self.last_written(table)]
            )
        )

    def read_parts(
        self, table: Table, parts: list[Part], partitions: Collection | None = None
    ) -> DataFrame:
        def read_paths(*paths: str) -> DataFrame:
            return read_files(self.spark, list(paths), table.schema, table.file_format)

        unfiltered_paths, scans = [], []
        for part in parts:
            if not part.attached and (
                part.partition is not None or table.partition_by is None
            ):
                unfiltered_paths.append(part.path)
                continue
            df = read_paths(part.path).selectExpr(*table.columns)
            if part.dropped:
                df = df.filter(~_build_partition_filter(table, part.dropped))
            scans.append(
                df
                if partitions is None
                else df.filter(_build_partition_filter(table, partitions))
            )
        if unfiltered_paths or not scans:
            scans.append(read_paths(*unfiltered_paths))
        return reduce(DataFrame.union, scans)


class Transaction(View):
    """A view that reads its own uncommitted writes. Threads may share it if they use different tables."""

    def __init__(self, warehouse: Warehouse, manifest: Manifest) -> None:
        super().__init__(warehouse.spark, manifest)
        self._warehouse = warehouse

    def create(self, *tables: Table) -> None:
        """Create each table, empty, if it does not already exist."""
        for table in tables:
            self.manifest.parts.setdefault(table.name, [])

    def attach(self, table: Table, path: str) -> None:
        """Register external files as the table's data. They are never copied or modified."""
        self.manifest.parts[table.name] = [
            Part(HadoopFileSystem(self.spark, path).qualified(path), attached=True)
        ]

    def truncate(self, table: Table) -> None:
        self.manifest.parts[table.name] = []

    def append(self, table: Table, rows: DataFrame) -> None:
        self.replace(table, rows, partitions=())

    def append_any(self, table: Table, rows: DataFrame) -> None:
        """Like ``append``, but add no part to the table if ``rows`` is empty."""
        self.append(table, rows)
        if self.read_parts(table, new_parts := self.last_written(table)).isEmpty():
            self.discard(table, new_parts)

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection | None = None
    ) -> None:
        """Overwrite the table, or only the given partitions. Rows in other partitions are appended."""
        write_dir, new_parts = self._write(table, rows)
        if partitions is None or not self.has(table):
            self.truncate(table)
        elif partitions:
            self.drop(table, partitions)
        self.manifest.parts[table.name] = self.parts(table) + new_parts
        self.manifest.last_writes[table.name] = write_dir

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables in parallel."""
        run_in_parallel(
            self.spark,
            *[partial(self.replace, table, df) for table, df in dfs_by_table.items()],
        )

    def drop(self, table: Table, partitions: Collection) -> None:
        """Drop partitions from the table. Metadata-only: no files are read, written or deleted."""
        values = set(partitions)
        labels = {str(value) for value in partitions}
        self.manifest.parts[table.name] = [
            (
                part._replace(dropped=tuple(sorted({*part.dropped, *labels})))
                if part.partition is None
                else part
            )
            for part in self.parts(table)
            if part.partition is None
            or not _may_contain_partitions(table, part, values)
        ]

    def discard(self, table: Table, parts: Collection[Part]) -> None:
        """Remove the given parts from the manifest without deleting their files."""
        removed_parts = set(parts)
        self.manifest.parts[table.name] = [
            part for part in self.parts(table) if part not in removed_parts
        ]

    def merge(self, table: Table, parts: Collection[Part]) -> None:
        """Compact the given parts into evenly sized files without changing the table's data."""
        _, new_parts = self._write(
            table, self.read_parts(table, list(parts)).hint("rebalance")
        )
        self.discard(table, parts)
        self.manifest.parts[table.name] = self.parts(table) + new_parts

    def _write(self, table: Table, rows: DataFrame) -> tuple[str, list[Part]]:
        write_dir = f"{self._warehouse.location}/{table.name}/{uuid4().hex}"
        columns = [
            f"cast(`{name}` as {type_}) as `{name}`"
            for name, type_ in table.types.items()
        ]
        if CHANGE_TYPE in rows.columns:
            columns.append(CHANGE_TYPE)
        if table.partition_by is None:
            write_files(rows.selectExpr(*columns), write_dir, table.file_format)
            return write_dir, [Part(write_dir)]
        columns.append(f"cast({table.partition_by} as string) as {PARTITION_FOLDER}")
        write_files(
            rows.selectExpr(*columns), write_dir, table.file_format, PARTITION_FOLDER
        )
        dir_names = self._warehouse.files.names(f"{write_dir}/{PARTITION_FOLDER}=*")
        return write_dir, [
            Part(f"{write_dir}/{name}", _parse_partition_label(name))
            for name in dir_names
        ]


class Warehouse:
    """A set of tables under one root location, on any file system shared by all executors."""

    _publishing = threading.Lock()

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = configure_session(spark)
        self.files = HadoopFileSystem(spark, location)
        self.location = self.files.qualified(location)
        self._seen_version = 0

    def view(self, version: int | None = None) -> View:
        """Return a snapshot of the warehouse at the given version, or the latest by default."""
        return View(self.spark, self._manifest(version))

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        return self.view().read(table, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes and progress markers atomically. Commit nothing if it raises."""
        base_manifest = self._manifest()
        transaction = Transaction(self, base_manifest.copy())
        yield transaction
        if transaction.manifest != base_manifest:
            self._publish(base_manifest, transaction.manifest)

    def obsolete_folders(self) -> list[str]:
        """List directories the latest manifest does not reference: overwritten data and failed writes.

        The warehouse never deletes files. Call this while no job is writing, and delete the
        directories once no reader holds an older view. Purged rows remain in storage until then.
        """
        manifest, obsolete_dirs = self._manifest(), []
        for table_name, parts in manifest.parts.items():
            referenced_paths = {part.path for part in parts}
            for write_id in self.files.names(f"{self.location}/{table_name}/*"):
                write_dir = f"{self.location}/{table_name}/{write_id}"
                partition_dirs = [
                    f"{write_dir}/{name}"
                    for name in self.files.names(f"{write_dir}/{PARTITION_FOLDER}=*")
                ]
                if referenced_paths.intersection(partition_dirs):
                    obsolete_dirs += [
                        path for path in partition_dirs if path not in referenced_paths
                    ]
                elif write_dir not in referenced_paths:
                    obsolete_dirs.append(write_dir)
        return obsolete_dirs

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = self._seen_version, 1
        while step:
            if self.files.exists(self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen_version = version
        return version

    def _manifest(self, version: int | None = None) -> Manifest:
        version = self._newest_version() if version is None else version
        return (
            Manifest.parse(self.files.read_text(self._manifest_path(version)))
            if version
            else Manifest()
        )

    def _publish(self, base: Manifest, updated: Manifest) -> None:
        with self._publishing:
            while True:
                latest = self._manifest()
                latest.version += 1
                _merge_changes(base.parts, updated.parts, latest.parts)
                _merge_changes(
                    base.last_writes, updated.last_writes, latest.last_writes
                )
                _merge_changes(base.marks, updated.marks, latest.marks)
                if self.files.publish_text(
                    self._manifest_path(latest.version), json.dumps(vars(latest))
                ):
                    return


def _merge_changes(base: dict, updated: dict, latest: dict) -> None:
    """Apply the diff from ``base`` to ``updated`` onto ``latest``, raising on a write conflict."""
    for name in base.keys() | updated.keys():
        if base.get(name) == updated.get(name):
            continue
        if base.get(name) != latest.get(name):
            raise ConcurrentWriteError(name)
        if name in updated:
            latest[name] = updated[name]
        else:
            del latest[name]


def _parse_partition_label(dir_name: str) -> str | None:
    label = unquote(dir_name.removeprefix(f"{PARTITION_FOLDER}="))
    return None if label == NULL_PARTITION else label


def _parse_partition_values(table: Table, labels: Collection[str | None]) -> set:
    parse = PARTITION_TYPES[table.partition_type]
    return {parse(label) for label in labels if label is not None}


def _may_contain_partitions(table: Table, part: Part, partitions: set) -> bool:
    if part.partition is None:
        return not partitions <= _parse_partition_values(table, part.dropped)
    return _parse_partition_values(table, [part.partition]) <= partitions


def _build_partition_filter(table: Table, partitions: Collection) -> Column:
    partition_col = F.expr(table.partition_by)
    return partition_col.isNotNull() & partition_col.isin(
        [F.lit(str(value)).cast(table.partition_type) for value in partitions]
    )
