"""A store of named Parquet tables that follows the write-audit-publish pattern.

Spark cannot replace several tables atomically or overwrite one that it is still reading. A job therefore
writes each result to a new Parquet folder and commits by adding a small manifest that maps tables to
folders. Readers see all of a job's changes or none of them, and published data is never overwritten.
A location supports one writer at a time. Tables that do not need to be published together belong in
Spark's catalog; see ``starloom.sources.catalog``.
"""

import bisect
import json
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from datetime import timedelta
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from starloom.errors import ConcurrentWriteError, TableNotFoundError
from starloom.operators.frames import column_named, empty_table, require_columns, stack
from starloom.operators.joins import join_lookup, filter_by_keys
from starloom.runtime import filesystem
from starloom.runtime.scratch import scratch_scope

# Once a table has this many small folders, the next append or merge compacts them into one.
SMALL_FOLDER_COUNT = 16
SMALL_FOLDER_BYTES = 64 * 1024 * 1024

# IDs and surrogate keys make up most of a large table, and zstd compresses them much better than Spark's default.
COMPRESSION = "zstd"


class Part(TypedDict):
    """The output of one write: its relative folder, its size and, if a merge rewrote some files, the remaining ones."""

    folder: str
    bytes: int
    files: list[str] | None


class Snapshot:
    """A point-in-time view of a location's tables and the job metadata (``notes``) published with them."""

    def __init__(self, spark: SparkSession, location: str, state: dict):
        self.spark = spark
        self.location = location
        self.notes: dict = state["notes"]
        self._tables: dict = state["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return the table names in alphabetical order."""
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        """Return the table's declared schema."""
        return StructType.fromJson(self._entry(name)["schema"])

    def paths(self, name: str) -> list[str]:
        """Return the table's Parquet folder and file paths, for use by external tools."""
        return self._paths(self._entry(name)["parts"])

    def read(self, name: str) -> DataFrame:
        """Read the table as of this snapshot. Later commits do not affect the result."""
        return self._scan(self.schema(name), self.paths(name))

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise TableNotFoundError(f"there is no table {name} in {self.location}")
        return self._tables[name]

    def _paths(self, parts: Iterable[Part]) -> list[str]:
        return [
            f"{self.location}/{part['folder']}/{file}"
            for part in parts
            for file in part["files"] or [""]
        ]

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )


class Draft(Snapshot):
    """A job's unpublished changes, which it can read back. Different tables may be written from different threads."""

    def __init__(self, spark: SparkSession, location: str, state: dict):
        super().__init__(spark, location, state)
        self.written: list[filesystem.OwnedFolder] = []

    def declare(
        self, name: str, schema: StructType | str, order_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table, replacing any existing one. Added rows are range-partitioned by ``order_by``."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._tables[name] = {
            "schema": schema.toNullable().jsonValue(),
            "parts": [],
            "order_by": list(order_by),
        }

    def replace(self, name: str, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Create or replace a table with the schema and rows of ``df``."""
        part = self._write(name, df, order_by)
        self.declare(name, df.schema, order_by)
        self._tables[name]["parts"] = [part]

    def replace_unless(self, name: str, df: DataFrame, error_column: str) -> DataFrame:
        """Replace the table with rows whose ``error_column`` is null and return the rejected rows, in a single pass."""
        folder = self.new_folder(name)
        path = f"{self.location}/{folder}"
        flagged_df = df.withColumn("kept", col(error_column).isNull())
        flagged_df.write.partitionBy("kept").parquet(path, compression=COMPRESSION)
        has_valid, has_rejected = (
            filesystem.exists(self.spark, f"{path}/kept={flag}")
            for flag in ("true", "false")
        )
        self.declare(name, df.drop(error_column).schema)
        self._tables[name]["parts"] = (
            [self._part(f"{folder}/kept=true")] if has_valid else []
        )
        return self._scan(df.schema, [f"{path}/kept=false"] if has_rejected else [])

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows by column name, creating the table if needed. Missing columns are filled with null."""
        self.merge(name, add=df)

    def merge(
        self,
        name: str,
        *,
        remove: Sequence[DataFrame] = (),
        add: DataFrame | None = None,
    ) -> None:
        """Delete rows matching any key DataFrame in ``remove``, using its columns as join keys, then insert ``add``.

        Apart from compaction, only files with matching rows are rewritten. The keys must be stored or materialized.
        """
        if name not in self and add is not None:
            self.declare(name, add.schema)
        schema = self.schema(name)
        unchanged_parts, parts_to_rewrite = self._divide(name, remove)
        df = self._scan(schema, self._paths(parts_to_rewrite))
        for keys_df in remove if parts_to_rewrite else ():
            df = join_lookup(df, keys_df, keys_df.columns, "left_anti")
        if add is not None:
            require_columns(schema.names, add.columns, name)
            df = stack(
                [
                    df,
                    add.select(
                        [column_named(c).cast(schema[c].dataType) for c in add.columns]
                    ),
                ]
            )
        if parts_to_rewrite or add is not None:
            order_by = (
                self._order_to_restore(name, parts_to_rewrite)
                if add is None
                else self._entry(name).get("order_by")
            )
            self._tables[name]["parts"] = [
                *unchanged_parts,
                self._write(name, df, order_by),
            ]

    def update(
        self, name: str, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the files that contain rows matching ``keys_df`` by applying ``transform``.

        ``keys_df`` must be stored or materialized. ``transform`` also receives non-matching rows and must pass them
        through. It must not modify the table's sort columns, so that rows stay clustered without another sort.
        """
        schema = self.schema(name)
        unchanged_parts, parts_to_rewrite = self._divide(name, [keys_df])
        if parts_to_rewrite:
            updated_df = transform(
                self._scan(schema, self._paths(parts_to_rewrite))
            ).to(schema)
            self._tables[name]["parts"] = [
                *unchanged_parts,
                self._write(
                    name, updated_df, self._order_to_restore(name, parts_to_rewrite)
                ),
            ]

    def add_columns(self, name: str, columns_ddl: str) -> None:
        """Add columns from a DDL string without rewriting any files. The new columns are null in existing rows."""
        extended_schema = StructType(
            [*self.schema(name), *StructType.fromDDL(columns_ddl)]
        )
        self._tables[name]["schema"] = extended_schema.jsonValue()

    def unpublish(self, *names: str) -> None:
        """Drop these tables from the draft, if present, so they are not published."""
        for name in names:
            self._tables.pop(name, None)

    def new_folder(self, name: str) -> str:
        """Return a new folder path relative to the location. The folder is deleted if the draft is abandoned."""
        folder = filesystem.OwnedFolder(self.spark, f"{self.location}/{name}", "write")
        self.written.append(folder)
        return f"{name}/{folder.name}"

    def abandon(self) -> None:
        """Remove the folders that this draft wrote."""
        for folder in self.written:
            folder.discard()

    def _part(self, folder: str) -> Part:
        return Part(
            folder=folder,
            bytes=filesystem.get_folder_size(self.spark, f"{self.location}/{folder}"),
            files=None,
        )

    def _write(self, name: str, df: DataFrame, order_by: Sequence[str] | None) -> Part:
        folder = self.new_folder(name)
        if order_by:
            # Break ties by source partition ID so that a skewed key stays spread across many tasks.
            df = (
                df.withColumn("_origin", spark_partition_id())
                .orderBy(*order_by, "_origin")
                .drop("_origin")
            )
        df.write.parquet(f"{self.location}/{folder}", compression=COMPRESSION)
        return self._part(folder)

    def _order_to_restore(
        self, name: str, parts_to_rewrite: Sequence[Part]
    ) -> Sequence[str] | None:
        """Return the table's sort columns if the rewrite spans several parts, otherwise None.

        Files from a single write are already range-partitioned, while ranges from different writes overlap.
        """
        return self._tables[name].get("order_by") if len(parts_to_rewrite) > 1 else None

    def _divide(
        self, name: str, remove: Sequence[DataFrame]
    ) -> tuple[list[Part], list[Part]]:
        """Split a table's parts into those a merge leaves unchanged and those it rewrites."""
        parts = self._tables[name]["parts"]
        small_parts = [part for part in parts if part["bytes"] < SMALL_FOLDER_BYTES]
        parts_to_rewrite = small_parts if len(small_parts) >= SMALL_FOLDER_COUNT else []
        parts_to_scan = [part for part in parts if part not in parts_to_rewrite]
        if not (remove and parts_to_scan):
            return parts_to_scan, parts_to_rewrite
        df = self._scan(self.schema(name), self._paths(parts_to_scan))
        df_with_path = df.withColumn("_path", col("_metadata.file_path"))
        matched_paths = stack(
            filter_by_keys(df_with_path, keys_df).select("_path") for keys_df in remove
        )
        matched_files = _group_files_by_folder(
            name, [path for (path,) in matched_paths.distinct().collect()]
        )
        scanned_files = _group_files_by_folder(name, df.inputFiles())
        unchanged_parts = []
        for part in parts_to_scan:
            files_to_rewrite = matched_files.get(part["folder"], set())
            remaining_files = (
                scanned_files.get(part["folder"], set()) - files_to_rewrite
            )
            if files_to_rewrite:
                parts_to_rewrite.append(
                    {**part, "files": sorted(files_to_rewrite)}
                    if remaining_files
                    else part
                )
            if remaining_files:
                unchanged_parts.append(
                    {**part, "files": sorted(remaining_files)}
                    if files_to_rewrite
                    else part
                )
        return unchanged_parts, parts_to_rewrite


def _group_files_by_folder(
    table_name: str, paths: Iterable[str]
) -> dict[str, set[str]]:
    files_by_folder: dict[str, set[str]] = {}
    for path in paths:
        folder, _, file = path[path.rindex("/write-") :].rpartition("/")
        files_by_folder.setdefault(table_name + folder, set()).add(file)
    return files_by_folder


class TableStore:
    """The published tables at one storage location.

    Folders written by this instance are deleted once they have been unreferenced for ``retention``, so
    that a stream does not fill the disk. Folders written by other runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        retention: timedelta = timedelta(days=1),
    ):
        self.spark = spark
        self.location = filesystem.qualified(spark, location)
        self._retention = retention
        self._manifests_seen = 0
        self._own_folders: dict[filesystem.OwnedFolder, float | None] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot."""
        _, manifest = self._latest()
        return Snapshot(self.spark, self.location, manifest["published"])

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(name)

    @contextmanager
    def edit(self, *, job: str | None = None, publish: bool = True) -> Iterator[Draft]:
        """Open a draft that is published when the block exits, or rolled back if the block raises.

        With ``publish=False`` the draft is staged durably under the name ``job`` but is not visible to
        readers, and the next edit with that name resumes from it. Publishing anything else in between
        invalidates the staged draft.
        """
        next_version, manifest = self._latest()
        published = manifest["published"]
        drafts = manifest["drafts"]
        base_state = drafts.get(job, published)
        state = deepcopy(base_state)
        draft = Draft(self.spark, self.location, state)
        try:
            with scratch_scope(self.spark):
                yield draft
        except BaseException:
            draft.abandon()
            raise
        if state == (published if publish else base_state):
            return
        new_manifest = (
            {"published": state, "drafts": {}}
            if publish
            else {**manifest, "drafts": {**drafts, job: state}}
        )
        manifest_text = json.dumps(new_manifest)
        if not filesystem.write_text_if_absent(
            self.spark, self._manifest_path(next_version), manifest_text
        ):
            draft.abandon()
            raise ConcurrentWriteError(
                f"another job has published to {self.location} meanwhile"
            )
        self._own_folders.update(dict.fromkeys(draft.written))
        self._expire_own_folders(manifest_text)

    def _expire_own_folders(self, manifest_text: str) -> None:
        now = time.monotonic()
        for folder, unused_since in list(self._own_folders.items()):
            if unused_since is None:
                self._own_folders[folder] = (
                    None if folder.name in manifest_text else now
                )
            elif now - unused_since >= self._retention.total_seconds():
                folder.discard()
                del self._own_folders[folder]

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:010d}.json"

    def _latest(self) -> tuple[int, dict]:
        """Return the manifest count and the latest manifest.

        Versions are contiguous, so an exponential search finds the latest without listing the directory.
        """

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest_path(version))

        known_count, offset = self._manifests_seen, 0
        while not is_missing(known_count + offset):
            offset = 2 * offset + 1
        count = self._manifests_seen = known_count + bisect.bisect_left(
            range(known_count, known_count + offset), True, key=is_missing
        )
        if not count:
            return 0, {"published": {"tables": {}, "notes": {}}, "drafts": {}}
        return count, json.loads(
            filesystem.read_text(self.spark, self._manifest_path(count - 1))
        )
