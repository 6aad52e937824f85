"""A folder of Parquet tables that are updated together atomically, one load at a time.

Each load writes to its own folders and commits by writing a manifest, which lists the folders that make up
every table as of that load::

    dim_taxon/load-00000001-<source>-attempt-1/part-*.parquet
    _loads/00000001.started
    _loads/00000001.json

Readers use the latest manifest. They never see a partial load, a failed load leaves the tables
unchanged, and a load can read the same table that it replaces. Loads must not run concurrently.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bonebed.schema import Table, cast_exprs, to_ddl, quoted
from bonebed.sources import files

# Once a table has this many folders, the next append compacts the small ones.
MOST_FOLDERS = 32


@dataclass(frozen=True)
class LoadManifest:
    """Metadata for a committed load: its number, its source, and the folders of each table."""

    number: int = 0
    source: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)


class Warehouse:
    """The declared ``tables`` under ``root``. All tables are empty before the first load."""

    def __init__(self, spark: SparkSession, root: str, tables: Iterable[Table]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = {table.name: table for table in tables}

    def last_receipt(self) -> LoadManifest:
        """Return the latest manifest. Load numbers have no gaps, so a binary search avoids listing them all."""

        def is_missing(load_number: int) -> bool:
            return not files.exists(self.spark, self.marker(load_number, "json"))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(range(1, upper_bound), True, key=is_missing)
        return self.receipt(latest_number) if latest_number else LoadManifest()

    def receipt(self, load_number: int) -> LoadManifest:
        return LoadManifest(
            **json.loads(files.read_text(self.spark, self.marker(load_number, "json")))
        )

    def has_unfinished_load(self) -> bool:
        """Return whether a load has started but not committed, because it is still running or has failed."""
        return files.exists(
            self.spark, self.marker(self.last_receipt().number + 1, "started")
        )

    def read(self, name: str) -> DataFrame:
        """Read one table as of the latest committed load."""
        return self.read_folders(name, self.last_receipt().folders.get(name, []))

    def read_all(self) -> dict[str, DataFrame]:
        """Read a consistent snapshot of all tables as of the latest committed load."""
        folders = self.last_receipt().folders
        return {
            name: self.read_folders(name, folders.get(name, [])) for name in self.tables
        }

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the rows of a table that are stored in the given folders."""
        table = self.tables[name]
        paths = [self.path_of(folder) for folder in folders]
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {quoted(column)}"
                for column, dtype in table.types.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(to_ddl(table.types))
        if not table.partition_by:
            return reader.parquet(*paths)
        return reduce(DataFrame.unionByName, map(reader.parquet, paths)).select(
            table.columns
        )

    def start_load(self, source: str | None = None) -> Load:
        """Start the next load.

        ``source`` identifies the input and must be safe to use in a folder name. Retrying with the same
        source after a failure reuses the tables that the failed attempt had fully written.
        """
        load = Load(self, self.last_receipt(), source or uuid.uuid4().hex)
        start_marker = self.marker(load.number, "started")
        if not files.exists(self.spark, start_marker):
            files.write_text(self.spark, start_marker, load.source)
        return load

    def adopt(
        self,
        paths: Mapping[str, Sequence[str]],
        computed: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Shallow-clone external Parquet tables into this warehouse, and write any ``computed`` tables.

        No external data is copied, since loads only write new folders here. The external files must stay in place.
        """
        if missing := [
            path
            for folders in paths.values()
            for path in folders
            if not files.exists(self.spark, path)
        ]:
            raise FileNotFoundError(", ".join(missing))
        load = self.start_load()
        load.folders.update(
            {
                name: [files.qualify_path(self.spark, path) for path in paths[name]]
                for name in paths
            }
        )
        for name, df in (computed or {}).items():
            load.replace(name, df)
        load.finish()

    def unused_folders(self, keep: int = 0) -> list[str]:
        """List the folders not referenced by the latest load or the ``keep`` loads before it.

        Archive them only while no load is running.
        """
        latest_number = self.last_receipt().number
        manifests = map(
            self.receipt, range(max(latest_number - keep, 1), latest_number + 1)
        )
        referenced = {
            folder
            for manifest in manifests
            for folders in manifest.folders.values()
            for folder in folders
        }
        all_folders = [
            f"{name}/{folder}"
            for name in self.tables
            for folder in files.list_matching_names(
                self.spark, self.path_of(name), "*-attempt-*"
            )
        ]
        return [
            self.path_of(folder) for folder in all_folders if folder not in referenced
        ]

    def path_of(self, folder: str) -> str:
        """Resolve a manifest entry to a path. Internal folders are relative to the root so a warehouse can be moved."""
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def marker(self, load_number: int, kind: str) -> str:
        return f"{self.root}/_loads/{load_number:08d}.{kind}"


class Load:
    """A set of changes to a warehouse, at most one per table, that ``finish`` commits atomically."""

    def __init__(self, warehouse: Warehouse, previous: LoadManifest, source: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.previous = previous
        self.number = previous.number + 1
        self.source = source
        self.folders = dict(previous.folders)

    def before(self, name: str) -> DataFrame:
        """Read a table as of the start of this load."""
        return self.warehouse.read_folders(name, self.previous.folders.get(name, []))

    def written(self) -> dict[str, DataFrame]:
        """Return the new rows of each table that this load has fully written, in this or an earlier attempt."""
        folders = {
            name: self._attempts(name, "load")[0] for name in self.warehouse.tables
        }
        return {
            name: self.warehouse.read_folders(name, [folder])
            for name, folder in folders.items()
            if folder
        }

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, and return them as written."""
        self.folders[name] = [self._write(name, rows, "load")]
        return self.warehouse.read_folders(name, self.folders[name])

    def append(
        self,
        name: str,
        rows: DataFrame,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows to a table. ``condense`` may drop superseded rows during compaction."""
        folders = list(self.previous.folders.get(name, []))
        if len(folders) >= MOST_FOLDERS:
            folders, small_folders = self._large_and_small(folders)
            merged_df = self.warehouse.read_folders(name, small_folders)
            folders.append(
                self._write(
                    name, condense(merged_df) if condense else merged_df, "merge"
                )
            )
        self.folders[name] = [*folders, self._write(name, rows, "load")]

    def finish(self) -> None:
        manifest = json.dumps(
            asdict(LoadManifest(self.number, self.source, self.folders)),
            indent=1,
            sort_keys=True,
        )
        files.write_text(
            self.spark, self.warehouse.marker(self.number, "json"), manifest
        )

    def _large_and_small(self, folders: list[str]) -> tuple[list[str], list[str]]:
        """Split the folders into those to keep and those to compact.

        To limit write amplification, an old folder is kept while it is larger than all later ones combined.
        """
        sizes = [
            files.size_in_bytes(self.spark, self.warehouse.path_of(folder))
            for folder in folders
        ]
        split_index = 0
        while split_index < len(folders) - 2 and sizes[split_index] > sum(
            sizes[split_index + 1 :]
        ):
            split_index += 1
        return folders[:split_index], folders[split_index:]

    def _attempts(self, name: str, step: str) -> tuple[str | None, str]:
        """Return the folder of this load's successful write to the table, if any, and one for the next attempt."""
        parent = self.warehouse.path_of(name)
        prefix = f"{step}-{self.number:08d}-{self.source}-attempt-"
        attempts = files.list_matching_names(self.spark, parent, f"{prefix}*")
        completed = (
            f"{name}/{entry}"
            for entry in attempts
            if files.exists(self.spark, f"{parent}/{entry}/_SUCCESS")
        )
        return next(completed, None), f"{name}/{prefix}{len(attempts) + 1}"

    def _write(self, name: str, rows: DataFrame, step: str) -> str:
        completed_folder, new_folder = self._attempts(name, step)
        if completed_folder:
            return completed_folder
        table = self.warehouse.tables[name]
        rows = rows.selectExpr(*cast_exprs(table.types))
        if table.sort_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            self.warehouse.path_of(new_folder), partitionBy=list(table.partition_by)
        )
        return new_folder
