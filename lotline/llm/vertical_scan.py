"""Exact top-k inner product search within score windows, using column-wise branch and bound.

A block of vectors is stored as one column per dimension. Each probe (query vector) scans the columns in descending
order of its components' magnitude. Per-column minima and maxima, along with the maximum row norm, bound the
contribution of the remaining dimensions, and rows that cannot reach the top k of any window are pruned from the
candidate bitmap. The few remaining rows end up with exact scores (de Vries, Mamoulis, Nes and Kersten, "Efficient
k-NN search on vertically decomposed data", 2002). Some promising rows are fully scored first to establish an early
pruning threshold.

A probe-row pair only becomes a Spark row if it is in its block's top k. Row blocks and probe groups are written to
shared storage, and each task streams one group against one block. This avoids replicating either side in a shuffle,
broadcasting it or loading it fully into memory, and keeps task retries cheap. Rows are scanned in waves of increasing
size, and each window is narrowed to scores that would improve on its current matches. As a result, a wave yields
only a few rows per window, regardless of how many blocks it has.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.kernels.contraction import coalesce_batches
from lotline.llm.frames import materialize, uniform
from lotline.llm.vectors import to_matrix
from lotline.paths import SharedPath, task_file_system
from lotline.runtime import scratch_folder

BLOCK_ROWS = 100_000
PROBES_PER_GROUP = 20_000
SCORE_BOUND = 1 << 61

_WAVE_GROWTH = 16
_ROWS_PER_BATCH = 4096
# Loading a block costs about as much as scanning it for this many probes.
_MIN_PROBES = 64
# Above this many tiles, each task processes several tiles sequentially.
_MAX_TASKS = 200_000
_MIN_STEP = 8
# Above this fraction of candidate rows, a contiguous column scan is cheaper than an indexed gather.
_DENSE_SHARE = 1 / 8
# Contiguous scans use chunks that fit in the CPU cache.
_CHUNK_ROWS = 6144
# Approximate number of rows fully scored up front for each match requested per window.
_PILOTS = 6
_MATCH_SCHEMA = {
    "probe_id": "bigint",
    "window_id": "bigint",
    "vec_id": "bigint",
    "score": "bigint",
}
_WINDOW_KEY = ["probe_id", "window_id"]

Spans = list[tuple[int, int]]


class _TileLayout(NamedTuple):
    """Paths and counts of a wave's row blocks and probe groups. Each (block, group) pair is one tile."""

    row_folder: str
    blocks: int
    probe_folder: str
    groups: int


class ColumnBlock:
    """A block of vectors stored as one array per dimension, with their ``ids`` and ``labels``, sorted by label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, labels))
        self.ids = ids[order]
        self.labels = labels[order]
        self.width = vectors.shape[1]
        self._extremes = np.stack([vectors.min(axis=0), vectors.max(axis=0)], axis=1)
        self._longest_squared = int(np.vecdot(vectors, vectors).max())
        self._columns = {
            np.int32: np.ascontiguousarray(vectors.astype(np.int32)[order].T)
        }
        # Bounds tighten only after the large components are read, so each step scans half the remaining dimensions.
        self._steps = [0]
        while (offset := self._steps[-1]) < self.width:
            self._steps.append(
                min(offset + max((self.width - offset) // 2, _MIN_STEP), self.width)
            )

    def candidates(
        self, probe: np.ndarray, eligible: np.ndarray, windows: Spans, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and exact scores of ``eligible`` candidates, including each window's top ``count`` rows."""
        dim_order = np.argsort(-np.abs(probe), kind="stable")
        dim_bounds = np.sort(
            probe[dim_order, None] * self._extremes[dim_order], axis=1
        ).T.tolist()
        columns = self._exact_for(self._greatest_product(probe))
        rows = np.flatnonzero(eligible)
        scores = np.zeros(len(rows), np.int64)
        for start, stop in pairwise(self._steps):
            remaining_dims = dim_order[stop:]
            scores += _partial_inner_products(
                columns, probe, dim_order[start:stop], rows
            )
            if not start and len(remaining_dims):
                seeds = _select_candidates(scores, windows, _PILOTS * count)
                windows = _tighten_lower_bounds(
                    windows,
                    scores[seeds]
                    + _partial_inner_products(
                        columns, probe, remaining_dims, rows[seeds]
                    ),
                    count,
                )
            norm_bound = self._greatest_product(probe[remaining_dims])
            least, most = max(sum(dim_bounds[0][stop:]), -norm_bound), min(
                sum(dim_bounds[1][stop:]), norm_bound
            )
            if start or not len(remaining_dims):
                windows = _tighten_lower_bounds(windows, scores, count, least, most)
            retained = _indices_in_spans(
                scores, [(low - most, high - least) for low, high in windows]
            )
            rows, scores = rows[retained], scores[retained]
        return rows, scores

    def _greatest_product(self, components: np.ndarray) -> int:
        """Return the Cauchy-Schwarz bound on the absolute score contribution of the given probe components."""
        return math.isqrt(int(components @ components) * self._longest_squared)

    def _exact_for(self, bound: int) -> np.ndarray:
        """Return the columns in the fastest dtype that exactly represents every integer up to ``bound``."""
        dtype = np.float32 if bound < 1 << 24 else np.int64
        if dtype not in self._columns:
            self._columns[dtype] = self._columns[np.int32].astype(dtype)
        return self._columns[dtype]


def top_k_in_windows(
    rows: DataFrame,
    probes: DataFrame,
    windows: DataFrame,
    count: int,
    same_label: bool,
    block_rows: int = BLOCK_ROWS,
    group_probes: int = PROBES_PER_GROUP,
) -> DataFrame:
    """Return each window's top ``count`` rows whose inner product with its probe is between ``low`` and ``high``.

    ``rows`` and ``probes`` have a ``label`` and an integer ``vector``, with unique keys ``vec_id`` and ``probe_id``.
    ``windows`` has ``probe_id``, ``window_id`` and the inclusive bounds ``low`` and ``high``. A probe matches rows
    with its own label if ``same_label`` is true, or with any other label otherwise, and never the row with its own
    id. Matches are ranked by descending score, then ascending id.

    The result has ``probe_id``, ``window_id``, ``vec_id``, ``score`` and ``rank``. All three inputs are read once
    per wave, so materialize them first.
    """
    row_count = rows.count()
    probe_count = probes.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    wave_bounds = [0.0, block_rows / max(row_count, 1)]
    while wave_bounds[-1] < 1:
        wave_bounds.append(wave_bounds[-1] * _WAVE_GROWTH)

    rank = F.row_number().over(
        Window.partitionBy(_WINDOW_KEY).orderBy(F.desc("score"), "vec_id")
    )
    top_k_df = None
    for start, stop in pairwise(wave_bounds):
        wave_df = rows.filter(
            (uniform("vec_id") >= start) & (uniform("vec_id") < stop)
        ).select("vec_id", "label", "vector")
        num_blocks = max(math.ceil(row_count * (min(stop, 1) - start) / block_rows), 1)
        num_groups = max(
            math.ceil(probe_count / group_probes),
            min(cores // num_blocks, probe_count // _MIN_PROBES),
            1,
        )
        active_probes_df = _with_windows(
            probes, _narrow_windows(windows, top_k_df, count)
        )
        layout = _TileLayout(
            _stored(wave_df, "vec_id", num_blocks),
            num_blocks,
            _stored(active_probes_df, "probe_id", num_groups),
            num_groups,
        )
        matches_df = _scan(rows.sparkSession, layout, count, same_label, block_rows)
        matches_df = (
            matches_df if top_k_df is None else matches_df.union(top_k_df.drop("rank"))
        )
        top_k_df = materialize(
            matches_df.withColumn("rank", rank).filter(F.col("rank") <= count)
        )
    return top_k_df


def _partial_inner_products(
    columns: np.ndarray, probe: np.ndarray, dimensions: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute inner products over ``dimensions`` only. The indices in ``rows`` must be in ascending order."""
    weights = probe[dimensions].astype(columns.dtype)
    if not len(rows) or len(rows) <= _DENSE_SHARE * (rows[-1] - rows[0]):
        gathered = columns.take(dimensions[:, None] * columns.shape[1] + rows)
        return np.einsum("i,ij->j", weights, gathered).astype(np.int64)
    chunks = pairwise([*range(rows[0], rows[-1] + 1, _CHUNK_ROWS), rows[-1] + 1])
    sums = [
        np.einsum("i,ij->j", weights, columns[dimensions, start:stop])
        for start, stop in chunks
    ]
    return np.concatenate(sums)[rows - rows[0]].astype(np.int64)


def _indices_in_spans(scores: np.ndarray, spans: Spans) -> np.ndarray:
    """Return the indices of scores that fall within any span."""
    mask = np.zeros(len(scores), bool)
    for low, high in spans:
        mask |= (scores >= low) & (scores <= high)
    return np.flatnonzero(mask)


def _select_candidates(scores: np.ndarray, windows: Spans, count: int) -> np.ndarray:
    """Return indices of the top ``count`` partial scores at or below each window's upper bound, including ties."""
    sorted_scores = np.sort(scores)
    ends = sorted_scores.searchsorted([high for _, high in windows], "right")
    return _indices_in_spans(
        scores,
        [
            (sorted_scores[max(end - count, 0)], sorted_scores[end - 1])
            for end in ends
            if end
        ],
    )


def _tighten_lower_bounds(
    windows: Spans, scores: np.ndarray, count: int, least: int = 0, most: int = 0
) -> Spans:
    """Raise each window's lower bound to the score that ``count`` rows are guaranteed to reach within it.

    ``least`` and ``most`` bound the contribution of the remaining dimensions to each partial score.
    """
    sorted_scores = np.sort(scores)
    ends = sorted_scores.searchsorted([high - most for _, high in windows], "right")
    return [
        (
            max(low, int(sorted_scores[end - count]) + least) if end >= count else low,
            high,
        )
        for (low, high), end in zip(windows, ends)
    ]


def _narrow_windows(
    windows: DataFrame, top_k_df: DataFrame | None, count: int
) -> DataFrame:
    """Raise each full window's ``low`` to its k-th best score. Ties qualify only with an id below ``last_id``."""
    if top_k_df is None:
        return windows.withColumn("last_id", F.lit(None).cast("long"))
    cutoffs_df = top_k_df.filter(F.col("rank") == count).select(
        *_WINDOW_KEY, "score", F.col("vec_id").alias("last_id")
    )
    return windows.join(cutoffs_df.hint("merge"), _WINDOW_KEY, "left").withColumn(
        "low", F.coalesce("score", "low")
    )


def _with_windows(probes: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each probe to the list of its non-empty score windows, dropping probes that have none."""
    window_list = F.collect_list(F.struct("window_id", "low", "high", "last_id")).alias(
        "windows"
    )
    grouped_df = windows.filter("low <= high").groupBy("probe_id").agg(window_list)
    return probes.select("probe_id", "label", "vector").join(
        grouped_df.hint("merge"), "probe_id"
    )


def _stored(table: DataFrame, key: str, parts: int) -> str:
    """Write a table to a new shared folder, hash-partitioned by its unique key, and return the folder URI."""
    folder = SharedPath(
        table.sparkSession, scratch_folder(table.sparkSession, "tiles")
    ).uri
    partitioned_df = table.withColumn(
        "part", F.pmod(F.hash(key), parts)
    ).repartitionById(parts, "part")
    partitioned_df.write.partitionBy("part").parquet(folder)
    return folder


def _read_partition(folder: str, partition_id: int) -> Iterator[pa.RecordBatch]:
    filesystem, path = task_file_system(folder)
    if filesystem.get_file_info(path).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"{folder} is not shared with this executor")
    # Empty partitions have no directory.
    for entry in filesystem.get_file_info(
        fs.FileSelector(f"{path}/part={partition_id}", allow_not_found=True)
    ):
        if entry.extension == "parquet":
            with filesystem.open_input_file(entry.path) as file:
                yield from pq.ParquetFile(file).iter_batches(
                    _ROWS_PER_BATCH, use_threads=False
                )


def _scan(
    spark: SparkSession,
    layout: _TileLayout,
    count: int,
    same_label: bool,
    block_rows: int,
) -> DataFrame:
    """Return the top ``count`` matches per block for every window of the stored probes."""

    def find_matches(block: ColumnBlock, probes: pa.RecordBatch) -> Iterator[tuple]:
        vectors = to_matrix(probes["vector"], block.width)
        for probe, vector in zip(probes.drop_columns("vector").to_pylist(), vectors):
            eligible = ((block.labels == probe["label"]) == same_label) & (
                block.ids != probe["probe_id"]
            )
            spans = [(window["low"], window["high"]) for window in probe["windows"]]
            indices, scores = block.candidates(vector, eligible, spans, count)
            order = np.lexsort((block.ids[indices], -scores))
            ids = block.ids[indices[order]]
            scores = scores[order]
            for window in probe["windows"]:
                in_window = (scores >= window["low"]) & (scores <= window["high"])
                if window["last_id"] is not None:
                    in_window &= (scores > window["low"]) | (ids < window["last_id"])
                top_indices = np.flatnonzero(in_window)[:count]
                for match in zip(
                    ids[top_indices].tolist(), scores[top_indices].tolist()
                ):
                    yield probe["probe_id"], window["window_id"], *match

    def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_id in (
            tile_id for batch in batches for tile_id in batch["id"].to_pylist()
        ):
            block_id, group_id = divmod(tile_id, layout.groups)
            for rows in coalesce_batches(
                _read_partition(layout.row_folder, block_id), block_rows
            ):
                block = ColumnBlock(
                    rows["vec_id"].to_numpy(),
                    rows["label"].to_numpy(),
                    to_matrix(rows["vector"]),
                )
                for probes in _read_partition(layout.probe_folder, group_id):
                    table = np.array(
                        list(find_matches(block, probes)), np.int64
                    ).reshape(-1, len(_MATCH_SCHEMA))
                    yield pa.record_batch(dict(zip(_MATCH_SCHEMA, table.T)))

    num_tiles = layout.blocks * layout.groups
    tiles_df = spark.range(0, num_tiles, numPartitions=min(num_tiles, _MAX_TASKS))
    return tiles_df.mapInArrow(
        scan_tiles,
        ", ".join(f"{name} {dtype}" for name, dtype in _MATCH_SCHEMA.items()),
    )
