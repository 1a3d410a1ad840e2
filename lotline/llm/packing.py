"""Order-preserving sequence packing, with split points chosen by dynamic programming."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import Ragged, sizes_to_local_indices, rebatch_by_bytes
from lotline.llm.frames import as_id, as_text
from lotline.llm.ranges import compute_id_ranges
from lotline.llm.tokens import Encoder, SentenceBoundaryDetector, default_tokenizer_path

PIECES_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long,"
    " sequence_id long, offset long, padded_length long, ids binary"
)

_ID_BYTES = 4
_SEQUENCE_BITS = 32
_FORCED_CUT_STRIDE = 16


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties, measured in padding tokens.

    Cutting at a document boundary is free. Cutting at a sentence boundary costs ``sentence_penalty``, and
    mid-sentence ``truncation_penalty``. Each task packs a range of about ``docs_per_range`` documents in
    blocks of ``block_bytes`` of text. Cuts are optimal within a block, and sequences never span blocks.
    """

    length: int = 2048
    end_id: int = 1
    sentence_penalty: int = 24
    truncation_penalty: int = 160
    docs_per_range: int = 8192
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if self.length < 1 or not 0 <= self.sentence_penalty <= self.truncation_penalty:
            raise ValueError(
                "length must be positive, and 0 <= sentence_penalty <= truncation_penalty"
            )


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Concatenate token ids in ``doc_id`` order and split them into sequences without dropping any tokens.

    Returns one row per document piece: ``doc_id``, ``copy``, the piece's ``start`` and ``length`` within
    the document's ``doc_tokens`` tokens, ``sequence_id`` (increasing but not consecutive), the ``offset``
    in that sequence, the sequence's ``padded_length``, and ``ids`` as little-endian 32-bit integers. A
    sequence is padded to the configured length unless its unpadded length is a power of two.

    Every document ends with ``end_id``; null or empty text produces only that token. Rows with duplicate ids
    are all packed, sorted by text and numbered by ``copy``. Later copies move to the end of their block so
    that a sequence rarely contains the same text twice. Rows with a null id are distributed across the ranges
    and sort first in each. The tokenizer file is read on the driver. Long texts span as many sequences as
    needed, extra columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    detector = SentenceBoundaryDetector(tokenizer_json)
    texts = docs.select(as_id("doc_id"), as_text("text"))
    ranges = compute_id_ranges(texts, "doc_id", config.docs_per_range)
    fallback_range = F.pmod(F.hash("text"), ranges.count)
    with_range = texts.withColumn(
        "range",
        F.when(F.isnull("doc_id"), fallback_range).otherwise(
            ranges.number(F.col("doc_id"))
        ),
    )
    sorted_docs = with_range.repartitionById(
        ranges.count, F.col("range")
    ).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(
        lambda batches: _pack_range(batches, tokenizer_bc.value, detector, config),
        PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``length``, padded ``ids``, ``doc_ids`` and their ``offsets``.

    Each piece from ``pack_documents`` is used exactly once, so null ids stay null in ``doc_ids``, duplicate
    documents are listed once per occurrence, empty texts contribute only the end token, and long texts span
    multiple sequences. Extra columns are ignored, and empty input returns no rows.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id", "padded_length").agg(
        F.sum("length").alias("length"), parts
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_bytes = (F.col("padded_length") * _ID_BYTES).cast("int")
    padded = F.rpad(
        concatenated, padded_bytes, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    ).alias("ids")
    return sequences.select(
        "sequence_id",
        "length",
        padded,
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Return the cut positions that minimise padding plus penalties, always including the first and last.

    Adjacent positions must be at most ``max_length`` apart. A sequence from candidate ``i`` to ``j`` costs
    ``max_length - positions[j] + positions[i] + penalties[j]``, so its best start is the reachable candidate
    with the lowest ``cost[i] + positions[i]``. A monotonic queue tracks this sliding-window minimum, so the
    search runs in linear time. Ties go to the latest start.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - max_length:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + max_length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def find_cut_candidates(
    tokens: Ragged, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the candidate cut positions and their penalties.

    Mid-sentence candidates are added at a short stride, and only in sentences long enough for such a
    cut to be worthwhile or required.
    """
    penalties = np.full(len(tokens.values) + 1, -1, np.int32)
    penalties[sentence_ends] = config.sentence_penalty
    # Keep the end token with the last sentence of its document.
    penalties[tokens.offsets[1:] - 1] = -1
    penalties[tokens.offsets] = 0
    bounds = np.flatnonzero(penalties >= 0)
    sizes = np.diff(bounds)
    stride = np.gcd(_FORCED_CUT_STRIDE, config.length)
    is_long = sizes > min(
        config.truncation_penalty - config.sentence_penalty, config.length
    )
    counts = (sizes[is_long] - 1) // stride
    mid_sentence_cuts = np.repeat(bounds[:-1][is_long], counts) + stride * (
        sizes_to_local_indices(counts) + 1
    )
    penalties[mid_sentence_cuts] = config.truncation_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pack_range(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    detector: SentenceBoundaryDetector,
    config: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer_json)
    num_sequences = 0
    for block in _order_duplicates_last(rebatch_by_bytes(batches, config.block_bytes)):
        ids, offsets = encoder.encode(block["text"])
        tokens = Ragged(
            np.insert(ids, offsets[1:], config.end_id),
            offsets + np.arange(len(offsets)),
        )
        cuts = np.array(
            find_optimal_cuts(
                *find_cut_candidates(tokens, detector.ends(tokens.values), config),
                config.length
            )
        )
        yield _build_pieces(
            block,
            tokens,
            cuts,
            (block["range"][0].as_py() << _SEQUENCE_BITS) + num_sequences,
            config.length,
        )
        num_sequences += len(cuts) - 1


def _order_duplicates_last(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add a per-id occurrence index, ``copy``, that continues across blocks, and stable-sort each block by it."""
    last_id, last_id_count = None, 0
    for block in blocks:
        id_codes = (
            block["doc_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        copy_indices = sizes_to_local_indices(np.bincount(id_codes))
        copy_indices = copy_indices + (id_codes == 0) * (
            last_id_count if block["doc_id"][0].as_py() == last_id else 0
        )
        last_id = block["doc_id"][-1].as_py()
        last_id_count = copy_indices[-1] + 1
        yield block.append_column("copy", pa.array(copy_indices)).take(
            np.argsort(copy_indices, kind="stable")
        )


def _build_pieces(
    block: pa.RecordBatch,
    tokens: Ragged,
    cuts: np.ndarray,
    first_seq_id: int,
    max_length: int,
) -> pa.RecordBatch:
    bounds = np.union1d(cuts, tokens.offsets)
    starts = bounds[:-1]
    doc_idx, seq_idx = (
        np.searchsorted(edges, starts, "right") - 1 for edges in (tokens.offsets, cuts)
    )
    seq_lengths = np.diff(cuts)[seq_idx]
    buffers = [None, pa.py_buffer(bounds * _ID_BYTES), pa.py_buffer(tokens.values)]
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_idx),
            "copy": block["copy"].take(doc_idx),
            "start": starts - tokens.offsets[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": tokens.sizes[doc_idx],
            "sequence_id": first_seq_id + seq_idx,
            "offset": starts - cuts[seq_idx],
            "padded_length": np.where(
                seq_lengths & (seq_lengths - 1), max_length, seq_lengths
            ),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
                pa.binary()
            ),
        }
    )
