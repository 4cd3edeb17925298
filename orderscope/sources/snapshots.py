"""Atomic commits across multiple Parquet tables.

Spark writes every table to a new directory. A versioned manifest, written last, lists the
directories that make up the new snapshot. Readers use the latest manifest, so they never see the
output of a failed or interrupted job, and a running query keeps the snapshot it started with.
"""

import itertools
import json
import posixpath
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderscope.frames import Frames, run_concurrently
from orderscope.operators.heavy_hitters import common_values
from orderscope.operators.joins import find_hot_keys
from orderscope.operators.traits import TableMetadata, with_table_metadata
from orderscope.sources.bucketing import Bucketing
from orderscope.sources.files import Folder, parquet_writer

# Number of appended parts in one generation that are compacted into a single part of the next.
PARTS_PER_MERGE = 16

_PART_COLUMN = "part"


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


class NothingPublishedError(LookupError):
    """Raised when a store is read before its first commit."""


class Snapshot(Mapping[str, DataFrame]):
    """An immutable version of a store: its tables by name, and commit metadata in `notes`."""

    def __init__(
        self, store: "Store", version: int, layout: Mapping, notes: Mapping[str, Any]
    ):
        self.store = store
        self.version = version
        self.layout = layout
        self.notes = notes
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def __contains__(self, table: object) -> bool:
        return table in self.layout

    def __iter__(self) -> Iterator[str]:
        return iter(self.layout)

    def __len__(self) -> int:
        return len(self.layout)

    def parts(self, table: str) -> dict[str, str]:
        """Map each part of a table to its directory. A rewritten part gets a new directory."""
        return dict(self.layout[table]["parts"]) if table in self else {}

    def bucketing(self, table: str) -> Bucketing | None:
        manifest_entry = self.layout[table]
        return (
            Bucketing(*manifest_entry["bucketing"])
            if "bucketing" in manifest_entry
            else None
        )

    def read_parts(self, table: str, parts: Collection[str]) -> DataFrame:
        """Read the given parts of a table without opening any other files."""
        schema = StructType.fromJson(self.layout[table]["schema"])
        paths = [
            f"{self.store.location}/{directory}"
            for part, directory in self.parts(table).items()
            if part in parts
        ]
        return self.store.spark.read.schema(schema).parquet(*paths)

    def _open(self, table: str) -> DataFrame:
        """Read a table, ignoring its bucketing if a single task would read all rows of a hot key."""
        manifest_entry = self.layout[table]
        heavy_hitters = manifest_entry.get("common_values", {})
        df = with_table_metadata(
            self.read_parts(table, manifest_entry["parts"]),
            TableMetadata(None, heavy_hitters),
        )
        bucketing = self.bucketing(table)
        if not bucketing or find_hot_keys(df, bucketing.column):
            return df
        path = f"{self.store.location}/{manifest_entry['parts']['all']}"
        bucketed_df = bucketing.read(self.store.spark, df.schema, path)
        return with_table_metadata(
            bucketed_df, TableMetadata(bucketing.column, heavy_hitters)
        )


class Draft(Snapshot):
    """The next version of a store, visible only to its writer until `commit`."""

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows` and return the stored table."""
        self._record(table, rows, {"all": self._write(table, rows)})
        return self[table]

    def replace_bucketed(
        self, table: str, bucketed_df: DataFrame, bucketing: Bucketing
    ) -> None:
        """Overwrite a table with rows already partitioned according to `bucketing`."""
        directory = self._new_directory(table)
        bucketing.write(bucketed_df, f"{self.store.location}/{directory}")
        self._record(table, bucketed_df, {"all": directory}, bucketing=bucketing)

    def sketch(self, table: str, columns: Sequence[str]) -> None:
        """Record the columns' heavy hitters in the manifest so readers need not scan for hot keys.

        Like the bucketing metadata, these statistics are dropped when the table next changes.
        """
        heavy_hitters = common_values(
            self.read_parts(table, self.parts(table)), columns
        )
        self._describe(table, {**self.layout[table], "common_values": heavy_hitters})

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to a table as a new part and return the stored part.

        Older parts are compacted as they accumulate. Both the part count and write amplification
        grow only logarithmically with the number of appends.
        """
        for generation in itertools.count():
            generation_parts = [
                part for part in self.parts(table) if part.startswith(f"{generation}:")
            ]
            if len(generation_parts) < PARTS_PER_MERGE:
                break
            self._add_part(
                table,
                self.read_parts(table, generation_parts),
                generation + 1,
                replaced=generation_parts,
            )
        return self._add_part(table, rows, generation=0)

    def replace_parts(
        self,
        table: str,
        rows: DataFrame,
        part: Column,
        replaced: Collection[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite the `replaced` parts with `rows`, partitioned by the `part` expression.

        A replaced part with no remaining rows is dropped. Partition values must be valid in file
        names. Without `rebalance` there is no shuffle, and each task writes a file for every
        partition value in its input.
        """
        labeled_df = rows.withColumn(_PART_COLUMN, part)
        if rebalance:
            # Rebalancing puts each small part in one file and spreads a large one over many tasks.
            labeled_df = labeled_df.hint("rebalance", _PART_COLUMN)
        directory = self._write(table, labeled_df, _PART_COLUMN)
        parts = {
            name: path
            for name, path in self.parts(table).items()
            if name not in replaced
        }
        output_dir = Folder(self.store.spark, f"{self.store.location}/{directory}")
        for name in output_dir.names(f"{_PART_COLUMN}=*"):
            parts[name.removeprefix(f"{_PART_COLUMN}=")] = f"{directory}/{name}"
        self._record(table, rows, parts)

    def commit(self, **notes: Any) -> Snapshot:
        """Commit the transaction. Raises `FileExistsError` if another writer committed first."""
        manifest = json.dumps({"tables": self.layout, "notes": notes}, sort_keys=True)
        self.store.manifests.create_text(_manifest_name(self.version), manifest)
        return Snapshot(self.store, self.version, self.layout, notes)

    def _add_part(
        self,
        table: str,
        rows: DataFrame,
        generation: int,
        replaced: Collection[str] = (),
    ) -> DataFrame:
        directory = self._write(table, rows)
        part = f"{generation}:{directory}"
        retained_parts = {
            name: path
            for name, path in self.parts(table).items()
            if name not in replaced
        }
        self._record(table, rows, {**retained_parts, part: directory})
        return self.read_parts(table, [part])

    def _new_directory(self, table: str) -> str:
        return f"{table}/{self.version}-{uuid.uuid4().hex}"

    def _write(self, table: str, rows: DataFrame, *partition_by: str) -> str:
        directory = self._new_directory(table)
        path = f"{self.store.location}/{directory}"
        parquet_writer(rows).partitionBy(*partition_by).parquet(path)
        return directory

    def _record(
        self, table: str, rows: DataFrame, parts: Mapping[str, str], **metadata: Any
    ) -> None:
        self._describe(
            table, {"schema": rows.schema.jsonValue(), "parts": parts, **metadata}
        )

    def _describe(self, table: str, description: Mapping[str, Any]) -> None:
        self.layout[table] = description
        self._opened.pop(table, None)


class Store:
    """A directory of tables that are committed atomically, by one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self.manifests = Folder(spark, f"{location}/manifests")
        self._last_seen = 0

    def latest(self) -> Snapshot:
        """Return the latest snapshot, or an empty one with version 0 before the first commit."""
        version = self._last_seen = self._latest_version()
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.manifests.read_text(_manifest_name(version)))
        return Snapshot(self, version, manifest["tables"], manifest["notes"])

    def _latest_version(self) -> int:
        """Return the latest committed version.

        Manifests are listed once. Versions are consecutive, so newer ones are found by probing.
        """
        version = self._last_seen
        if version == 0 and (name := self.manifests.last_name("*.json")):
            version = int(name.removesuffix(".json"))
        while self.manifests.has(_manifest_name(version + 1)):
            version += 1
        return version

    def read(self) -> Snapshot:
        """Return the latest snapshot. Raises `NothingPublishedError` before the first commit."""
        snapshot = self.latest()
        if snapshot.version == 0:
            raise NothingPublishedError(
                f"Nothing has been published in {self.location}"
            )
        return snapshot

    def draft(self) -> Draft:
        """Begin a transaction based on the latest snapshot."""
        snapshot = self.latest()
        return Draft(self, snapshot.version + 1, dict(snapshot.layout), snapshot.notes)

    def publish(self, tables: Frames) -> Snapshot:
        """Replace everything in the store with `tables` in a single commit."""
        transaction = Draft(self, self.latest().version + 1, {}, {})
        run_concurrently(
            self.spark, tables, lambda name: transaction.replace(name, tables[name])
        )
        return transaction.commit()

    def superseded_directories(self) -> list[str]:
        """List the unreferenced directories left by older snapshots and failed jobs.

        They can be deleted once no reader is using those snapshots.
        """
        snapshot = self.latest()
        root = Folder(self.spark, self.location)
        referenced_dirs = {
            directory
            for table in snapshot
            for directory in snapshot.parts(table).values()
        }
        parent_dirs = {posixpath.dirname(directory) for directory in referenced_dirs}
        candidates = []
        for directory in root.names("*/[0-9]*-*"):
            # A directory with a later version belongs to a transaction that may still commit.
            if int(posixpath.basename(directory).partition("-")[0]) <= snapshot.version:
                has_referenced_parts = directory in parent_dirs
                candidates += (
                    root.names(f"{directory}/{_PART_COLUMN}=*")
                    if has_referenced_parts
                    else [directory]
                )
        return [
            f"{self.location}/{directory}"
            for directory in candidates
            if directory not in referenced_dirs
        ]
