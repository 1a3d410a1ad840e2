"""DataFrame helpers for the corpus operators, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.columns import hash_key
from lotline.runtime import shared_folder
from lotline.sources.tables import read_parquet

# Words are separated by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 24


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table at ``<corpus_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{corpus_dir}/{name}.parquet")


def as_id(name: str) -> Column:
    """Cast an id column to long."""
    return F.col(name).cast("long").alias(name)


def as_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def words(text: Column | str) -> Column:
    """Split text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key(*names: str) -> Column:
    """Return a null-safe 16-byte hash key over the named columns."""
    return hash_key(
        *[part for name in names for part in (F.isnull(name), F.col(name))]
    ).alias("row_key")


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the cluster's shared directory, so it is computed once and survives executor loss."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def materialize_with_join_hint(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame and hint a broadcast join if its measured size is small, otherwise a sort-merge join.

    Supports numeric, string, binary and numeric array columns.
    """
    table = materialize(table)
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns)).cast("long")
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(name))
        elif dtype.startswith("array"):
            row_bytes += 8 * F.zeroifnull(F.array_size(name))
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return table.hint("broadcast" if total_bytes <= MAX_BROADCAST_BYTES else "merge")


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` (many per key) to ``table`` (few per key), using null-safe equality on the join keys.

    No upstream or downstream aggregation shares this join's partitioning, so if the join shuffles, adaptive
    query execution can always split a skewed key.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def pack_rows(rows: DataFrame, *columns: Column) -> DataFrame:
    """Pack each row into a struct alongside the given helper columns, avoiding column name collisions."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame) -> DataFrame:
    """Restore the original columns of rows packed by ``pack_rows``."""
    return rows.select("row.*")


def uniform(*values: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) for each combination of values."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)
