"""Sharding by jump consistent hashing (Lamping and Veach, 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.frames import null_safe_join, pack_rows, materialize_with_join_hint

ROWS_PER_BUCKET = 100_000
_MIN_BUCKETS = 64

# Linear congruential generator multiplier specified by the published algorithm.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each uint64 key: the last of its increasing jump targets below ``num_shards``."""
    shard_ids = np.zeros(len(keys), np.int32)
    state = keys
    active_idx = np.arange(len(keys))
    while len(active_idx):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        target = (shard_ids[active_idx] + 1.0) * (float(1 << 31) / ((state >> 33) + 1))
        in_range = target < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard_ids[active_idx] = target[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. Adding a shard only moves keys to the new shard.

    Null is treated as a regular key. Equal values of different types are different keys.
    """
    if not 0 < num_shards < 1 << 31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return F.arrow_udf(jump_hash_batch, "int")(F.xxhash64(key))


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", id_col: str = "doc_id"
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``shard`` and a consecutive zero-based ``slot`` in that shard.

    Slots are ordered by a hash of ``id_col``, giving each shard a deterministic pseudorandom order. Rows are
    numbered within hash buckets, so no single task has to process a whole shard or hot key. Ties on ``id_col``,
    including nulls, are broken by row content, and duplicate rows get adjacent slots. Texts of any length
    and columns of any name pass through unchanged, and empty input returns no rows.
    """
    num_buckets = max(df.count() // ROWS_PER_BUCKET, _MIN_BUCKETS)
    sort_key = F.xxhash64(F.lit("slot"), id_col)
    bucketed = pack_rows(
        df,
        shard_for_key(key, num_shards).alias("shard"),
        F.pmod(sort_key, num_buckets).alias("bucket"),
        sort_key.alias("order"),
    )
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("bucket")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", first_slot.alias("first_slot"))
    )
    bucket_window = Window.partitionBy("shard", "bucket").orderBy(
        "order", F.xxhash64(F.col("row").cast("string"))
    )
    joined = null_safe_join(
        bucketed, materialize_with_join_hint(bucket_offsets), ["shard", "bucket"]
    )
    return joined.select(
        "row",
        "shard",
        (F.col("first_slot") + F.row_number().over(bucket_window) - 1).alias("slot"),
    )


def plan_shard_moves(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return each ``row`` that must move from its ``shard`` to a ``new_shard`` when the shard count changes."""
    assignments = pack_rows(
        df,
        shard_for_key(key, num_shards).alias("shard"),
        shard_for_key(key, new_num_shards).alias("new_shard"),
    )
    return assignments.filter(F.col("shard") != F.col("new_shard"))


def write_shards(
    df: DataFrame, folder: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the rows as Parquet to ``<folder>/shard=<number>/``. Fails if the folder exists.

    Large shards are written by multiple tasks. Any existing ``shard`` column is replaced, so a sharded
    table can be read back and resharded.
    """
    sharded = df.withColumn("shard", shard_for_key(key, num_shards))
    sharded.hint("rebalance", "shard").write.parquet(folder, partitionBy="shard")
