"""A merge-on-read table maintained from a feed of edits.

The base table is written once, and each batch appends only its latest edit per key, including deletes.
Write cost is therefore proportional to the batch size, and stale or duplicate edits have no effect.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.edits import apply_edits, get_latest_edits, get_newer_edits
from lotline.runtime import checkpoint_with_count
from lotline.sinks.layouts import KeyRangeLayout
from lotline.sinks.store import Revision, Store
from lotline.streaming.replay import split_into_batches


def init_edited_table(df: DataFrame, output: str, force: bool = False) -> Store:
    """Store the base table, keyed by ``gid``, that batches of edits will be merged into."""
    return Store.create(df.sparkSession, output, force).commit({"base": df})


def merge_batch(store: Store, edits: DataFrame, **notes) -> Store:
    """Commit a batch of edits atomically. Batches may arrive out of order or more than once."""
    return store.commit(append={"edits": get_latest_edits(edits)}, notes=notes)


def merge_edit_feed(store: Store, edits: DataFrame, batches: int) -> Store:
    """Merge a feed in batches by ``received_at``.

    After an interruption, the same feed resumes from its last committed batch. Any other feed is merged
    in full, regardless of when its edits were received.
    """
    received_micros = F.unix_micros("received_at")
    checksum = F.sum(F.xxhash64("edit_id", received_micros).cast("decimal(38)"))
    fingerprint = edits.agg(F.concat_ws(" ", F.count("*"), checksum)).first()[0]
    if store.notes.get("feed") == fingerprint:
        edits = edits.filter(received_micros > store.notes["received_until"])
    for batch_end, batch in split_into_batches(edits, received_micros, batches).items():
        merge_batch(store, batch, feed=fingerprint, received_until=batch_end)
    return store


def compact_edits(store: Store) -> Store:
    """Compact the appended batches into one with only the latest edit per key, to make reads cheaper."""
    return (
        store.commit({"edits": get_latest_edits(store.read("edits"))})
        if "edits" in store
        else store
    )


def read_current_rows(
    store: Store, partitions: Collection[int] | None = None
) -> DataFrame:
    """Read the table, or the given ``partitions``, with all edits applied and each row's ``last_edit_id``."""
    base_df = store.read("base", partitions=partitions).withColumn(
        "last_edit_id", F.lit(None).cast("long")
    )
    if "edits" not in store:
        return base_df
    edits = get_latest_edits(store.read("edits", partitions=partitions))
    return apply_edits(base_df, edits.withColumnRenamed("edit_id", "last_edit_id"))


def unapplied_edits(
    store: Store, edits: DataFrame, partitions: Collection[int]
) -> tuple[DataFrame, int]:
    """Return the latest edits that are newer than the stored ``edits`` in ``partitions``, along with their count."""
    applied = store.read("edits", partitions=partitions) if "edits" in store else None
    return checkpoint_with_count(get_newer_edits(edits, applied))


def commit_refresh(
    store: Store,
    latest_edits: DataFrame,
    keys: KeyRangeLayout,
    revisions: dict[str, Revision],
    **kwargs
) -> Store:
    """Commit the revisions produced by a set of edits, and upsert those edits by gid in the same commit."""
    if "edits" in store:
        return store.commit(
            revise=revisions | {"edits": Revision("gid", latest_edits, latest_edits)},
            **kwargs
        )
    return store.commit(
        kwargs.pop("replace", {}) | {"edits": keys.of(latest_edits)},
        revise=revisions,
        **kwargs
    )
