"""Parquet tables with atomic, snapshot-based commits.

Plain Parquet has no transactions, so a load never modifies existing files. It writes each table's
new rows to ``ROOT/TABLE/load_id=ID`` and then commits by writing a numbered marker to
``ROOT/_finished`` that lists the active folders. Readers use only the latest commit marker, so
partial loads are invisible and past loads never require a directory listing.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopfloor.operators.joins import union_all
from shopfloor.schema import TableSpec
from shopfloor.sources import files
from shopfloor.sources.tables import empty_table

_log = logging.getLogger(__name__)


class WriteMode(Enum):
    """How a load's rows are combined with a table's existing rows."""

    APPEND = auto()
    REPLACE = auto()
    REPLACE_PARTITIONS = auto()


@dataclass(frozen=True, eq=False)
class StoredTable(TableSpec):
    change: WriteMode


@dataclass(frozen=True)
class Snapshot:
    """The contents of a commit marker: the committed load count and each table's active folders."""

    loads: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)

    def __contains__(self, table: TableSpec) -> bool:
        return table.name in self.folders

    def __getitem__(self, table: TableSpec) -> list[str]:
        return self.folders.get(table.name, [])


def with_version_flags(df: DataFrame, in_earlier: bool, in_current: bool) -> DataFrame:
    """Add ``in_earlier`` and ``in_current`` to flag which table versions contain the rows."""
    return df.withColumns(
        {"in_earlier": lit(in_earlier), "in_current": lit(in_current)}
    )


class Store:
    """Versioned tables under one root folder. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._seen = Snapshot()
        self._written: dict[str, list[StoredTable]] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, using exponential search over the gapless marker numbers."""
        latest_version, step = self._seen.loads, 1
        while step:
            if files.exists(self.spark, self._marker(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version > self._seen.loads:
            self._seen = self.snapshot_after(latest_version)
        return self._seen

    def snapshot_after(self, version: int) -> Snapshot:
        """Return the snapshot as of ``version``, the number of committed loads."""
        if not version:
            return Snapshot()
        return Snapshot(
            **json.loads(files.read_text(self.spark, self._marker(version)))
        )

    def new_load_id(self) -> str:
        """Return the next load number, with a random suffix to distinguish retries."""
        return f"{self.snapshot().loads + 1:09d}-{uuid.uuid4().hex[:8]}"

    def new_folder(self, table: StoredTable, load_id: str) -> str:
        """Register a table as part of a load and return its output path."""
        self._written.setdefault(load_id, []).append(table)
        return f"{self.root}/{table.name}/load_id={load_id}"

    def write(
        self, table: StoredTable, load_id: str, df: DataFrame, *partition_by: str
    ) -> None:
        """Write a load's rows to a table. They stay invisible until the load is committed."""
        df.write.partitionBy(*partition_by).parquet(self.new_folder(table, load_id))

    def written(self, table: StoredTable, load_id: str) -> DataFrame:
        """Read the rows that a load wrote to a table, whether or not it is committed."""
        return self.read(table, [f"load_id={load_id}"])

    def finish(
        self, load_id: str, removed_folders: Collection[tuple[TableSpec, str]] = ()
    ) -> None:
        """Commit the load atomically, dropping ``removed_folders`` from the tables it wrote."""
        base_snapshot = self.snapshot()
        if int(load_id.partition("-")[0]) != base_snapshot.loads + 1:
            raise RuntimeError(
                f"another load finished in {self.root} while {load_id} was running"
            )
        folders = dict(base_snapshot.folders)
        for table in self._written.pop(load_id, []):
            retained = [
                folder
                for folder in base_snapshot[table]
                if (table, folder) not in removed_folders
            ]
            folders[table.name] = self._folders_after(
                table, retained, f"load_id={load_id}"
            )
        new_snapshot = Snapshot(base_snapshot.loads + 1, folders)
        files.write_text(
            self.spark,
            self._marker(new_snapshot.loads),
            json.dumps(asdict(new_snapshot)),
        )
        _log.info("finished load %s in %s", load_id, self.root)

    def read(self, table: TableSpec, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the given folders of a table, by default the active ones. Folders are immutable."""
        folders = self.snapshot()[table] if folders is None else folders
        if not folders:
            return empty_table(self.spark, table)
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.option("basePath", base_path).schema(table.schema)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            table.columns
        )

    def read_with_earlier(
        self, table: TableSpec, earlier_snapshot: Snapshot
    ) -> DataFrame:
        """Read each row of the current and earlier snapshots once, flagged by ``with_version_flags``."""
        old = set(earlier_snapshot[table])
        new = set(self.snapshot()[table])
        folder_groups = [
            (old & new, True, True),
            (old - new, True, False),
            (new - old, False, True),
        ]
        return union_all(
            with_version_flags(self.read(table, sorted(folders)), *flags)
            for folders, *flags in folder_groups
        )

    def unused_folders(self, table: TableSpec) -> list[str]:
        """List the table's folders from superseded or uncommitted loads.

        They are never deleted automatically, as only the operator knows when no job still uses them.
        """
        base_path = f"{self.root}/{table.name}"
        in_use = {folder.split("/")[0] for folder in self.snapshot()[table]}
        return [
            f"{base_path}/{name}"
            for name in self.partitions_in(base_path)
            if name not in in_use
        ]

    def partitions_in(self, path: str) -> list[str]:
        """List the ``column=value`` partition folders under ``path``."""
        return files.names_in(self.spark, path, "*=*")

    def _folders_after(
        self, table: StoredTable, retained: list[str], load_folder: str
    ) -> list[str]:
        if table.change is WriteMode.REPLACE:
            return [load_folder]
        if table.change is WriteMode.APPEND:
            return [*retained, load_folder]
        partitions = self.partitions_in(f"{self.root}/{table.name}/{load_folder}")
        unchanged = [
            folder for folder in retained if folder.split("/")[1] not in partitions
        ]
        return unchanged + [f"{load_folder}/{partition}" for partition in partitions]

    def _marker(self, version: int) -> str:
        return f"{self.root}/_finished/{version:09d}.json"
