"""Assign consecutive ids without a single-partition window."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators.skew import broadcast_if_small
from lotline.runtime import checkpoint

# monotonically_increasing_id stores the row offset in this many low bits, and the partition id above them.
_ROW_BITS = 33

# Blocks are sized so that the bitmask of their occupied positions fits in one long.
_BLOCK_BITS = 6


class NumberedRows(NamedTuple):
    """Rows with sequential ids, and the total row count."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str = "serial_id",
    first: int = 1,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
) -> NumberedRows:
    """Assign consecutive ids starting at ``first``. ``order_by`` must uniquely identify each row.

    Rows are range-partitioned, sorted and numbered within each partition. ``save`` checkpoints that result so
    that a retry cannot renumber them. Only one count per partition is collected to the driver.
    """
    sorted_df = save(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_BITS)
    partition_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    serial_id = _partition_start_id(partition_id, partition_counts, first) + F.col(
        "_place"
    ).bitwiseAND((1 << _ROW_BITS) - 1)
    return NumberedRows(
        sorted_df.withColumn(id_col, serial_id).drop("_place"),
        sum(partition_counts.values()),
    )


def number_in_groups(
    df: DataFrame, keys: Sequence[str], position_col: str, id_col: str = "serial_id"
) -> DataFrame:
    """Assign the same ids as ``number_rows`` to materialized rows, ordered by ``keys`` and then ``position_col``.

    Positions must be integers, and no sort column may be null. Only one bitmask per block of adjacent positions is
    sorted, not the rows themselves. This is efficient when positions have few gaps, like record numbers in a file.
    """
    block_keys = [*keys, "_block"]
    bit_offset = f"int(`{position_col}` & {(1 << _BLOCK_BITS) - 1})"
    with_blocks = df.withColumn("_block", F.shiftright(position_col, _BLOCK_BITS))
    masks = with_blocks.groupBy(block_keys).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit_offset})) AS _taken")
    )
    masks = checkpoint(
        masks.orderBy(block_keys).withColumn("_partition", F.spark_partition_id())
    )
    block_row_count = F.bit_count("_taken")
    partition_counts = dict(
        masks.groupBy("_partition").agg(F.sum(block_row_count)).collect()
    )
    running_count = F.sum(block_row_count).over(
        Window.partitionBy("_partition").orderBy(*block_keys)
    )
    block_ends = masks.select(
        *block_keys,
        "_taken",
        (
            _partition_start_id(F.col("_partition"), partition_counts, 1)
            + running_count
        ).alias("_end"),
    )
    remaining_mask = F.expr(f"shiftrightunsigned(_taken, {bit_offset})")
    numbered = with_blocks.join(broadcast_if_small(block_ends), block_keys).withColumn(
        id_col, F.col("_end") - F.bit_count(remaining_mask)
    )
    return numbered.select(*dict.fromkeys([*df.columns, id_col]))


def _partition_start_id(
    partition_id: Column, partition_counts: Mapping[int, int], first: int
) -> Column:
    """Return the first id of a partition, given the number of ids in each partition."""
    start_ids = accumulate(
        (partition_counts.get(i, 0) for i in range(max(partition_counts, default=0))),
        initial=first,
    )
    return F.split(F.lit(",".join(map(str, start_ids))), ",").cast("array<bigint>")[
        partition_id
    ]
