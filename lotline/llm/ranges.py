"""Deterministic range partitioning by id, for jobs that process a corpus in order."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.numbering import number_rows

MAX_RANGES = 200_000
_SAMPLES_PER_RANGE = 64


class IdRanges(NamedTuple):
    """Contiguous id ranges, numbered from 0. ``starts`` holds the inclusive lower bound of all but the first."""

    starts: list[int]

    @property
    def count(self) -> int:
        return len(self.starts) + 1

    def number(self, value: Column) -> Column:
        """Return the index of the range containing ``value``, using binary search. Null maps to range 0."""
        if not self.starts:
            return F.lit(0)
        starts = F.split(F.lit(",".join(map(str, self.starts))), ",").cast(
            "array<bigint>"
        )
        strides = F.lit(
            [1 << bit for bit in reversed(range(len(self.starts).bit_length()))]
        )
        return F.aggregate(
            strides,
            F.lit(0),
            lambda idx, step: F.when(
                F.get(starts, idx + step - 1) <= value, idx + step
            ).otherwise(idx),
        )


def compute_id_ranges(df: DataFrame, id_col: str, rows_per_range: int) -> IdRanges:
    """Split a bigint column into ranges of about ``rows_per_range`` rows, or more to stay within ``MAX_RANGES``.

    Spark's built-in range partitioning resamples on every run. This function samples by hash, so the
    same input always gives the same ranges. Every boundary is an id present in the input.
    """
    rows_per_range = max(rows_per_range, math.ceil(df.count() / MAX_RANGES))
    stride = max(rows_per_range // _SAMPLES_PER_RANGE, 1)
    sample = (
        df.select(id_col)
        .dropna()
        .filter(F.pmod(F.xxhash64(id_col), stride) == 0)
        .distinct()
    )
    numbered, sample_size = number_rows(sample, [id_col], "place", first=0)
    num_ranges = min(max(round(sample_size * stride / rows_per_range), 1), MAX_RANGES)
    starts = numbered.filter(
        (F.col("place") > 0)
        & (F.col("place") % max(math.ceil(sample_size / num_ranges), 1) == 0)
    )
    return IdRanges(sorted(row[id_col] for row in starts.collect()))
