"""Exactly-once sinks that write micro-batches to stored tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotline.operators.skew import first_or_last_per_group
from lotline.sinks.store import Store

# An upserted table is compacted to the latest row per key once it has this many batches.
REVISIONS_BEFORE_COMPACTION = 64


def run_available_now(*writers: DataStreamWriter) -> None:
    """Process all available data, then stop. To keep running, start a writer with another trigger."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def append_batches(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, Store], Mapping[str, DataFrame]],
) -> DataStreamWriter:
    """Append each micro-batch's ``process_batch`` results, keyed by table name, to the store at ``output``."""
    return _commit_batches(
        stream,
        output,
        lambda batch_df, batch_id, store: {"append": process_batch(batch_df, store)},
    )


def upsert_batches(
    stream: DataFrame, output: str, name: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a stored table, writing only the rows that each micro-batch updates."""

    def build_changes(batch_df: DataFrame, batch_id: int, store: Store) -> dict:
        updates = batch_df.withColumn("_revision", F.lit(batch_id).cast("long"))
        if name in store and len(store.folders(name)) >= REVISIONS_BEFORE_COMPACTION:
            return {
                "replace": {
                    name: first_or_last_per_group(
                        store.read(name).unionByName(updates),
                        keys,
                        ["_revision"],
                        last=True,
                    )
                }
            }
        return {"append": {name: updates}}

    return _commit_batches(stream, output, build_changes).outputMode("update")


def read_latest_rows(
    spark: SparkSession, output: str, name: str, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row per key from a table written by ``upsert_batches``."""
    return first_or_last_per_group(
        Store(spark, output).read(name), keys, ["_revision"], last=True
    ).drop("_revision")


def _commit_batches(
    stream: DataFrame, output: str, changes: Callable[[DataFrame, int, Store], dict]
) -> DataStreamWriter:
    """Commit micro-batches idempotently, recording each batch ID to detect batches replayed after a restart."""
    store = Store(stream.sparkSession, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("last_batch", -1):
            store.commit(
                **changes(batch_df, batch_id, store), notes={"last_batch": batch_id}
            )
        else:
            # The batch is already committed, but it must still run for stateful operators to save their state.
            batch_df.write.format("noop").mode("append").save()

    return stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{output}/_progress"
    )
