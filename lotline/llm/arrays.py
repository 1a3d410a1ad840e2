"""Array helpers for the code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# 2^64 divided by the golden ratio: an odd multiplier with well-spread bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_ROW_OVERHEAD_BYTES = 64
_STREAM_BATCH_BYTES = 4 << 20


class Ragged(NamedTuple):
    """One list per row, in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "Ragged":
        """The lists of some rows."""
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        offsets = sizes_to_offsets(sizes)
        return Ragged(
            self.values[
                np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Each row's distinct values in ascending order, and how often each of them occurs in its row."""
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, stop in zip(bounds, bounds[1:]):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        firsts = np.flatnonzero(is_first)
        return Ragged(
            values[firsts[:-1]], np.searchsorted(firsts, self.offsets)
        ), np.diff(firsts)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_local_indices(sizes: np.ndarray) -> np.ndarray:
    """``0 .. size - 1`` for each size, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers: the output function of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """The first of a fixed series of random odd 64-bit numbers. Multiplying by one permutes the hash values."""
    return splitmix64_mix(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ) | np.uint64(1)


def utf8_bytes(texts: pa.Array) -> Ragged:
    """The bytes of each text, without a copy. There must be no null."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array) -> Ragged:
    """A 64-bit hash of each word of each text. ASCII white space separates words, and A-Z count as a-z."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    stops = np.flatnonzero(in_word & ~joined[1:]) + 1

    # Words are read eight bytes at a time. The shift drops the bytes that lie beyond a word's end.
    counts = (stops - starts + 7) >> 3
    steps = sizes_to_local_indices(counts)
    places = np.repeat(starts, counts) + 8 * steps
    left = np.repeat(stops, counts) - places
    octets = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    chunks = octets[places] << (8 * np.maximum(8 - left, 0)).view(np.uint64)
    hashes = np.add.reduceat(
        splitmix64_mix(chunks + left.view(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(counts)[:-1],
    )
    return Ragged(hashes, np.searchsorted(starts, offsets))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text. Where they are cut depends on the rows alone."""
    held, seen, current = [], 0, 0
    for batch in batches:
        sizes = np.full(batch.num_rows, _ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        places = seen + sizes_to_offsets(sizes)
        seen = places[-1]
        numbers, starts, counts = np.unique(
            places[:-1] // limit, return_index=True, return_counts=True
        )
        for number, start, count in zip(numbers, starts, counts):
            if number != current and held:
                yield pa.concat_batches(held)
                held = []
            current = number
            held.append(batch.slice(start, count))
    if held:
        yield pa.concat_batches(held)


def map_batches(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], list],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Replace each batch of about ``batch_bytes`` by the columns that ``compute`` returns for it."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            yield pa.record_batch(compute(batch), schema=arrow_schema)

    return rows.mapInArrow(run, schema)


def stream_rows(
    rows: DataFrame, convert: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Pass each task's rows through a generator of tuples. Both sides move in batches of bounded size."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch_by_bytes(batches, _STREAM_BATCH_BYTES):
            yield from zip(*[column.to_pylist() for column in batch.columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in convert(tuples(batches)):
            held.append(row)
            size += _ROW_OVERHEAD_BYTES + sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if size >= _STREAM_BATCH_BYTES:
                yield pa.record_batch(list(zip(*held)), schema=arrow_schema)
                held, size = [], 0
        if held:
            yield pa.record_batch(list(zip(*held)), schema=arrow_schema)

    return rows.mapInArrow(run, schema)
