"""Replay a stored table in batches or as a stream, for backfills."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.runtime import task_count, task_count_for_rows

_ROWS_PER_FILE = 50_000


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> dict[int, DataFrame]:
    """Split ``df`` into consecutive, similarly sized ranges of the integer ``order_col``, keyed by upper bound."""
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    approx_bounds, max_value = df.agg(
        F.percentile_approx(order_col, percentiles), F.max(order_col)
    ).first()
    bounds = (
        []
        if max_value is None
        else sorted(
            {*[bound for bound in approx_bounds if bound < max_value], max_value}
        )
    )
    predicates = [F.lit(False), *[order_col <= bound for bound in bounds]]
    return {
        bound: df.filter(~previous & current)
        for bound, (previous, current) in zip(bounds, pairwise(predicates))
    }


def replay_as_stream(
    df: DataFrame, folder: str, order_col: Column, num_batches: int = 3
) -> DataFrame:
    """Write ``df`` to a new folder in batches and read it back as a stream with one micro-batch per batch."""
    files_per_batch = task_count_for_rows(
        df.sparkSession, df.count() // num_batches, _ROWS_PER_FILE
    )
    for index, batch_df in enumerate(
        split_into_batches(df, order_col, num_batches).values() or [df]
    ):
        batch_df.repartition(files_per_batch).write.parquet(
            folder, mode="append" if index else "errorifexists"
        )
    reader = _streaming_session(df.sparkSession).readStream
    return (
        reader.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _streaming_session(spark: SparkSession) -> SparkSession:
    """Copy the session and limit shuffle partitions to the task count, since each one needs a state store."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", task_count(spark))
    return session
