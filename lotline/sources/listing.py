"""Distributed recursive file listing that handles skewed folder trees.

Each task traverses an entry up to a request limit and returns the entries it has not visited. These are
repartitioned, so neither a deep branch nor a large folder is left to a single task. The names in one folder
are listed sequentially. On a mounted file system each file size costs a request, and those are distributed too.
"""

import os
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lotline.kernels.batches import flat_map_rows
from lotline.paths import task_file_system
from lotline.runtime import checkpoint_with_count

REQUESTS_PER_ENTRY = 1000

# A null size marks an entry that has not been visited yet.
_ENTRY_SCHEMA = "path string, is_folder boolean, size bigint"


def list_tree(
    spark: SparkSession, uri: str, max_requests: int = REQUESTS_PER_ENTRY
) -> DataFrame:
    """List the relative ``path`` and ``size`` of every file under a folder. ``max_requests`` never affects the result.

    Symlinks are followed. Broken symlinks and empty folders produce no rows.
    """
    pending = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "true AS is_folder", "bigint(NULL) AS size"
    )
    file_dfs = []
    while True:
        expanded = flat_map_rows(
            pending, partial(_walk_breadth_first, uri, 1), _ENTRY_SCHEMA
        )
        repartitioned = expanded.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        traversed = flat_map_rows(
            repartitioned,
            partial(_walk_breadth_first, uri, max_requests),
            _ENTRY_SCHEMA,
        )
        entries, pending_count = checkpoint_with_count(traversed, "size IS NULL")
        file_dfs.append(entries.filter("size IS NOT NULL").drop("is_folder"))
        if not pending_count:
            return reduce(DataFrame.union, file_dfs)
        pending = entries.filter("size IS NULL").repartition(
            spark.sparkContext.defaultParallelism, "path"
        )


def _walk_breadth_first(uri: str, request_budget: int, start: dict) -> Iterator[dict]:
    """Walk breadth-first from ``start`` within the request budget, yielding files found and unvisited entries."""
    if start["size"] is not None:
        yield start
        return
    file_system, root = task_file_system(uri)
    listings = deque([[start]])
    while listings:
        for entry in listings.popleft():
            if entry["size"] is not None or not request_budget:
                yield entry
                continue
            request_budget -= 1
            if entry["is_folder"]:
                listings.append(_list_entries(file_system, root, entry["path"]))
            elif (info := file_system.get_file_info(f"{root}/{entry['path']}")).is_file:
                yield entry | {"size": info.size}


def _list_entries(file_system: fs.FileSystem, root: str, folder: str) -> Iterator[dict]:
    """Yield a folder's direct children. Only remote stores include file sizes in the listing."""
    folder_path, prefix = (f"{root}/{folder}", f"{folder}/") if folder else (root, "")
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder_path) as entries:
            yield from (
                {"path": prefix + entry.name, "is_folder": entry.is_dir(), "size": None}
                for entry in entries
            )
    else:
        for info in file_system.get_file_info(fs.FileSelector(folder_path)):
            yield {
                "path": prefix + info.base_name,
                "is_folder": info.type == fs.FileType.Directory,
                "size": info.size,
            }
