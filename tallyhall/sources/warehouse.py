"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new directory, and a numbered JSON manifest lists the directories of each table.
A commit ends by creating the next manifest, so readers never see a partial commit and an interrupted
job has no visible effect. Files are never modified or deleted, which also keeps earlier versions
readable. A warehouse supports only one writer at a time.
"""

import copy
import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tallyhall.plans.membership import KeySet
from tallyhall.session import run_concurrently
from tallyhall.sources.files import Location

# Change types that `Commit.merge` applies to the stored row with the same key.
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

FOLDERS_PER_PACK = 100
DATA_FOLDER = re.compile(r".*/v(?P<version>\d+)-[0-9a-f]{12}")


class Version:
    """A snapshot of the warehouse's tables and job progress markers as of one commit."""

    def __init__(
        self,
        spark: SparkSession,
        number: int,
        tables: dict[str, dict],
        marks: dict[str, int],
    ):
        self.spark = spark
        self.number = number
        self.tables = tables
        self.marks = marks

    def has(self, table: str) -> bool:
        """Return whether the table exists in this version."""
        return table in self.tables

    def has_applied(self, job: str, batch_id: int) -> bool:
        """Return whether ``job`` has already applied this batch."""
        return job in self.marks and batch_id <= self.marks[job]

    def read(
        self, table: str, key_filter: KeySet | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered by the keys in ``key_filter`` and the ``where`` predicate.

        Both filters also apply to the revision scan, so they may only use columns that no merge changes for a key.
        """
        if not self.has(table):
            raise KeyError(
                f"The warehouse has no table {table!r} in version {self.number}."
            )
        return self._current(
            table, self.tables[table]["folders"], key_filter, where
        ).drop("_version")

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(table)

    def _current(
        self,
        table: str,
        folders: Sequence[str],
        key_filter: KeySet | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the given directories of a table, excluding rows superseded by a later update or delete."""
        metadata = self.tables[table]
        df = self._scan(table, folders, where)
        df = key_filter.select_from_files(df) if key_filter else df
        if not metadata["revisions"]:
            return df
        revisions = self._scan(table, metadata["revisions"], where)
        revisions = key_filter.thin(revisions) if key_filter else revisions
        key_condition = " AND ".join(
            f"old.{key} <=> new.{key}" for key in metadata["key"]
        )
        is_superseded = expr(
            f"{key_condition} AND coalesce(old._version, 0) < new._version"
        )
        return df.alias("old").join(revisions.alias("new"), is_superseded, "left_anti")

    def _scan(
        self, table: str, folders: Sequence[str], where: Column | None
    ) -> DataFrame:
        stored_schema = StructType.fromJson(self.tables[table]["schema"]).add(
            "_version", "integer"
        )
        df = (
            self.spark.read.schema(stored_schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )
        return df if where is None else df.filter(where)


class Commit(Version):
    """An uncommitted version that reads its own writes. Different tables may be written concurrently."""

    def __init__(self, base: Version, root: Location):
        super().__init__(
            base.spark, base.number + 1, copy.deepcopy(base.tables), dict(base.marks)
        )
        self._base = base
        self._root = str(root)

    def has_changes(self) -> bool:
        """Return whether any table or progress marker differs from the base version."""
        return (self.tables, self.marks) != (self._base.tables, self._base.marks)

    def finish_batch(self, job: str, batch_id: int) -> None:
        """Record that ``job`` has applied a batch, and incrementally compact the modified tables if needed."""
        self.marks[job] = batch_id
        for table, metadata in self.tables.items():
            if metadata != self._base.tables.get(table):
                self._pack(table)

    def create(
        self, table: str, schema: StructType | str, from_path: str | None = None
    ) -> None:
        """Create a table if it does not exist, either empty or referencing existing Parquet files in place."""
        if not self.has(table):
            metadata = self._entry(
                table, StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            metadata["folders"] = (
                [str(Location(self.spark, from_path))] if from_path else []
            )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored table."""
        self.tables.pop(table, None)
        self.append(table, df)
        return self.read(table)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Mapping[str, Column] | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Append ``df``, optionally partitioned by expressions. The table must never be a merge target."""
        partition_by = dict(partition_by or {})
        metadata = self._entry(table, df.schema)
        path = self._new_folder(table)
        writer = df.withColumns(partition_by).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.partitionBy(*partition_by).parquet(path)
        metadata["folders"].append(path)

    def merge(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Insert, update or delete by ``key`` according to the ``change`` column, and return the stored changes.

        Uses merge-on-read: only the changes are written, and reads filter out superseded rows. The ``sorted_by``
        columns enable data skipping. Each table supports one merge per commit.
        """
        metadata = self._entry(table, df.drop("change").schema)
        path = self._new_folder(table)
        versioned_df = df.withColumn("_version", lit(self.number)).sortWithinPartitions(
            "change", *sorted_by
        )
        versioned_df.write.partitionBy("change").parquet(path)

        def list_partitions(*change_types: str) -> list[str]:
            partitions = [
                f"{path}/change={change_type}" for change_type in change_types
            ]
            return [
                partition
                for partition in partitions
                if Location(self.spark, partition).exists()
            ]

        metadata["key"] = list(key)
        metadata["folders"] += list_partitions(INSERT, UPDATE)
        metadata["revisions"] += list_partitions(UPDATE, DELETE)
        return self.spark.read.schema(df.schema).parquet(path)

    def compact(self, table: str) -> None:
        """Rewrite a table into one directory without superseded rows, so that reading it is a plain scan."""
        self.replace(table, self.read(table))

    def _pack(self, table: str) -> None:
        """Compact the current rows of small batches into one directory once enough batches have accumulated.

        Skips the table's first directory and previously compacted ones, so the cost does not grow with its history.
        """
        metadata = self.tables[table]
        for kind in ("folders", "revisions"):
            num_compacted = metadata.get(f"settled_{kind}", 1)
            if len(metadata[kind]) - num_compacted >= FOLDERS_PER_PACK:
                path = self._new_folder(table)
                self._current(table, metadata[kind][num_compacted:]).write.parquet(path)
                metadata[kind][num_compacted:], metadata[f"settled_{kind}"] = [
                    path
                ], num_compacted + 1

    def _new_folder(self, table: str) -> str:
        return f"{self._root}/{table}/v{self.number}-{uuid.uuid4().hex[:12]}"

    def _entry(self, table: str, schema: StructType) -> dict:
        metadata = self.tables.setdefault(
            table, {"schema": schema.jsonValue(), "folders": [], "revisions": []}
        )
        stored_schema = StructType.fromJson(metadata["schema"])
        if stored_schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"Table {table!r} holds {stored_schema.simpleString()}, not {schema.simpleString()}."
            )
        return metadata


class Warehouse:
    """A set of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def version(self, number: int | None = None) -> Version:
        """Load a version by number, defaulting to the latest. Version 0 is empty."""
        number = self._latest_number() if number is None else number
        manifest = (
            json.loads(self._manifest(number).read_text())
            if number
            else {"tables": {}, "marks": {}}
        )
        return Version(self.spark, number, manifest["tables"], manifest["marks"])

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest version."""
        return self.version().read(table)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a commit whose writes and progress markers are published atomically if the block succeeds."""
        base = self.version()
        pending = Commit(base, self.root)
        yield pending
        if pending.has_changes():
            self._manifest(pending.number).create_with(
                json.dumps({"tables": pending.tables, "marks": pending.marks})
            )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own commit and return the stored table."""
        with self.commit() as commit:
            return commit.replace(table, df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently in one commit and return the stored tables."""
        with self.commit() as commit:
            stored_dfs = run_concurrently(
                self.spark,
                [partial(commit.replace, *table) for table in tables.items()],
            )
        return dict(zip(tables, stored_dfs))

    def unused_folders(self, versions_kept: int = 1) -> list[str]:
        """List the data directories that no retained version references, for a retention policy to expire.

        Includes directories orphaned by interrupted jobs, but not those of a commit that may still be in progress.
        """
        latest = self._latest_number()
        retained_versions = [
            self.version(number)
            for number in range(latest, 0, -1)[: max(versions_kept, 1)]
        ]
        entries = [
            entry for version in retained_versions for entry in version.tables.values()
        ]
        used_paths = {
            path.split("/change=")[0]
            for entry in entries
            for path in entry["folders"] + entry["revisions"]
        }
        path_matches = filter(
            None, map(DATA_FOLDER.fullmatch, self.root.matching("*/v*-*"))
        )
        return [
            match[0]
            for match in path_matches
            if int(match["version"]) <= latest and match[0] not in used_paths
        ]

    def stream_checkpoint(self, job: str) -> str:
        """Return a streaming job's checkpoint path, under the warehouse root so that it stays with the data."""
        return str(self.root / f"_streams/{job}")

    def _manifest(self, number: int) -> Location:
        return self.root / f"_versions/{number:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest consecutively numbered manifest by exponential search, avoiding an ever-growing listing."""
        number, step = 0, 1
        while step:
            if self._manifest(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        return number
