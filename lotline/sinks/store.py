"""Output folders with atomic multi-table commits.

Each commit writes plain Parquet to a new subfolder and then adds a small JSON manifest listing the
folders of every table. Readers use the latest manifest, so an interrupted job never exposes partial
output, and a forced rerun keeps the old result readable until the new one is complete. A failed or
interrupted commit rolls back the folders it created; nothing else is ever deleted. Only one job may
write to a folder at a time.

A partitioned table has one folder per partition. Reads can prune partitions, and a revision rewrites
only the affected ones, so the manifest does not grow with a table's history.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.operators.skew import sparse_lookup
from lotline.paths import SharedPath
from lotline.runtime import run_concurrently, scratch_folder

_COMMITS_FOLDER = "_commits"
_PARTITION_COLUMN = "_partition"


class OutputExistsError(FileExistsError):
    """Raised when the output already exists and ``force`` is not set."""


class Partitioned(NamedTuple):
    """Rows to write partitioned by the integer SQL expression ``by``, sorted by ``order`` within each partition."""

    rows: DataFrame
    by: str
    order: Sequence[Column] = ()


class Revision(NamedTuple):
    """A change set for a partitioned table: delete rows whose ``key`` is in ``removed``, then insert ``added``.

    Rows in ``removed`` must match the stored values of the columns that determine their partition.
    """

    key: str
    removed: DataFrame
    added: DataFrame


class Store:
    """The named tables and metadata (``notes``) in one output folder, as of its latest commit."""

    def __init__(self, spark: SparkSession, folder: str):
        if not folder:
            raise ValueError("an output folder is required")
        self.spark = spark
        self.root = SharedPath(spark, folder)
        self._records = self.root / _COMMITS_FOLDER
        manifest_names = [
            name for name in self._records.names() if name.endswith(".json")
        ]
        manifest = (
            json.loads((self._records / manifest_names[-1]).read_text())
            if manifest_names
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    @classmethod
    def create(cls, spark: SparkSession, folder: str, force: bool = False) -> "Store":
        """Create an empty store. With ``force``, its first commit supersedes any existing output."""
        store = cls(spark, folder)
        if not force and store.root.names():
            raise OutputExistsError(
                f"{store.root.uri} already holds output; use force to replace it"
            )
        store.notes, store._tables = {}, {}
        return store

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create an empty store in the cluster's shared scratch space."""
        return cls(spark, scratch_folder(spark, purpose))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(
        self, name: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's Parquet folder URIs, optionally limited to the given ``partitions``."""
        if name not in self:
            raise KeyError(f"{self.root.uri} holds no committed table {name!r}")
        folders = self._tables[name]["folders"]
        if partitions is not None and self._tables[name].get("by"):
            partition_names = {
                f"{_PARTITION_COLUMN}={partition_id}" for partition_id in partitions
            }
            folders = [
                folder
                for folder in folders
                if folder.rpartition("/")[2] in partition_names
            ]
        return [f"{self.root.uri}/{folder}" for folder in folders]

    def read(
        self, name: str, *other_names: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of one or more tables with the same schema. Later commits do not affect the result.

        With ``partitions``, the other folders of a partitioned table are neither listed nor opened.
        """
        folders = [
            folder
            for table in (name, *other_names)
            for folder in self.folders(table, partitions)
        ]
        return self.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        ).parquet(*folders)

    def attempt(self) -> str:
        """Generate a unique folder name for an attempt at the next commit."""
        return f"v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def commit(
        self,
        replace: Mapping[str, DataFrame | Partitioned] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
        pre_commit_hook: Callable[[], None] = lambda: None,
        revise: Mapping[str, Revision] | None = None,
    ) -> "Store":
        """Atomically replace tables, append to unpartitioned tables, revise partitioned tables and update notes.

        ``pre_commit_hook`` runs between writing the data and the manifest, and can raise to abort the commit.
        """
        to_write = {**(replace or {}), **(append or {})}
        retained_folders = {
            name: self._tables[name]["folders"] for name in append or () if name in self
        }
        revisions = run_concurrently(
            self.spark,
            [partial(self._revised, *item) for item in (revise or {}).items()],
        )
        for name, (table, folders) in zip(revise or {}, revisions):
            to_write[name], retained_folders[name] = table, folders

        version = self.version + 1
        attempt_id = self.attempt()
        with ExitStack() as rollback_stack:
            for name in to_write:
                rollback_stack.enter_context(
                    (self.root / f"{name}/{attempt_id}").claimed()
                )
            write_tasks = [
                partial(
                    self._write,
                    table,
                    f"{name}/{attempt_id}",
                    retained_folders.get(name, []),
                )
                for name, table in to_write.items()
            ]
            tables = self._tables | dict(
                zip(to_write, run_concurrently(self.spark, write_tasks))
            )
            pre_commit_hook()
        manifest = {
            "version": version,
            "notes": self.notes | dict(notes or {}),
            "tables": tables,
        }
        (self._records / f"{version:09d}.json").create(json.dumps(manifest))
        self.version, self.notes, self._tables = version, manifest["notes"], tables
        return self

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Commit one table and read it back."""
        return self.commit({name: df}).read(name)

    def _write(
        self, table: DataFrame | Partitioned, folder: str, retained_folders: list[str]
    ) -> dict:
        """Write a table to a new folder and return its manifest entry."""
        path = self.root / folder
        if isinstance(table, DataFrame):
            table.write.parquet(path.uri, mode="append")
            return {
                "folders": [*retained_folders, folder],
                "schema": table.schema.jsonValue(),
            }
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        rebalanced = table.rows.withColumn(_PARTITION_COLUMN, F.expr(table.by)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced.sortWithinPartitions(_PARTITION_COLUMN, *table.order).write.parquet(
            path.uri, "append", _PARTITION_COLUMN
        )
        new_folders = [
            f"{folder}/{name}"
            for name in path.names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            "folders": retained_folders + new_folders,
            "schema": table.rows.schema.jsonValue(),
            "by": table.by,
        }

    def _revised(self, name: str, revision: Revision) -> tuple[Partitioned, list[str]]:
        """Return the new contents of the partitions affected by a revision, and the unaffected partitions' folders."""
        key, removed, added = revision
        partition_expr = self._tables[name]["by"]
        affected_ids = [
            partition_id
            for (partition_id,) in removed.selectExpr(partition_expr)
            .union(added.selectExpr(partition_expr))
            .distinct()
            .collect()
        ]
        existing_df = self.read(name, partitions=affected_ids)
        replaced_folders = set(self.folders(name, affected_ids))
        revised_df = (
            sparse_lookup(existing_df, removed, key, "left_anti")
            .unionByName(added)
            .select(existing_df.columns)
        )
        retained_folders = [
            folder
            for folder in self._tables[name]["folders"]
            if f"{self.root.uri}/{folder}" not in replaced_folders
        ]
        return Partitioned(revised_df, partition_expr), retained_folders
