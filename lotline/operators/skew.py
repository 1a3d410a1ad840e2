"""Joins and group aggregations that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.runtime import checkpoint_with_count, checkpoint_with_metrics

# Each salt maps to one bit of a 64-bit mask.
_NUM_SALT_BUCKETS = 64

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_TEXT_BYTES = 32 << 20

# The Bloom filter is a table of 64-bit words. Each key sets a few bits in a single word.
_KEYS_PER_WORD, _BITS_PER_KEY = 8, 3
_MAX_SIEVE_WORDS = 1 << 19


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    AQE splits a hot key only if both sides come directly from a shuffle, which is not the case for a
    table aggregated by the same keys. Adding a hash of the keys to the join key forces that shuffle.
    """
    key_hash = F.xxhash64(*keys)
    return (
        rows.withColumn("_hash", key_hash)
        .join(table.withColumn("_hash", key_hash), ["_hash", *keys], how)
        .drop("_hash")
    )


def sparse_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a 'left', 'left_semi' or 'left_anti' ``lookup`` on materialised rows that mostly have no match in ``table``.

    Only rows that pass the Bloom filter in ``sift`` are shuffled for the exact join; the rest need a second scan.
    A semi or anti join with a small measured key count broadcasts the keys instead, and scans the rows once.
    """
    if rows.select(key).dtypes != table.select(key).dtypes:
        return rows.join(table, key, how)
    table, count = checkpoint_with_count(table if how == "left" else table.select(key))
    if how != "left" and count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, how)
    candidates, unmatched = sift(rows, table, key, count)
    joined = lookup(candidates, table, [key], how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def sift(
    rows: DataFrame, table: DataFrame, key: str, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``key``, using a Bloom filter of ``table``.

    ``count`` is the table's approximate key count, and the key types must match. The filter is broadcast, so ``rows``
    is not shuffled. Its size is capped; a saturated filter only produces more false positives.
    """
    word_index = F.pmod(
        F.xxhash64(key), min(count // _KEYS_PER_WORD + 1, _MAX_SIEVE_WORDS)
    ).alias("_word")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, hash({seed}, `{key}`) & 63)"
            for seed in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = F.broadcast(
        table.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed = rows.select("*", word_index).join(bloom_filter, "_word", "left")
    might_match = bitmask.bitwiseAND(F.col("_bits")).eqNullSafe(bitmask)
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Measure a table with a flat schema, and hint a broadcast join if it is small or a sort-merge join otherwise."""
    byte_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    table, metrics = checkpoint_with_metrics(
        table, rows=F.count("*"), text=F.sum(sum(byte_sizes, F.lit(0)))
    )
    is_small = (metrics["rows"] or 0) <= max_rows and (
        metrics["text"] or 0
    ) <= MAX_BROADCAST_TEXT_BYTES
    return F.broadcast(table) if is_small else table.hint("merge")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], row_id: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null key are dropped.

    A window would pull a whole group into one task. Instead, groups are pre-aggregated and joined back
    with a salt derived from ``row_id``. Each group is replicated only to the salts its rows use.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(*row_id), _NUM_SALT_BUCKETS))
    used_salts = F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")
    groups = salted.groupBy(*keys).agg(
        used_salts, *[value.alias(name) for name, value in aggregates.items()]
    )
    replicated = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    replicated = replicated.filter(F.getbit("_salts", "_salt") == 1).drop("_salts")
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def first_or_last_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    last: bool = False,
) -> DataFrame:
    """Return the first or last row of each group, using partial aggregation before the shuffle."""
    agg_func = F.max_by if last else F.min_by
    value_cols = [name for name in rows.columns if name not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(rows.columns)


def filter_first_equals_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the rows that are both first and last in their group, using null-safe equality."""
    return first_or_last_per_group(rows, keys, order).intersect(
        first_or_last_per_group(rows, keys, order, last=True)
    )
