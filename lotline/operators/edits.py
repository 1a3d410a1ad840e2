"""Change feeds: inserts, updates and deletes that may arrive late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.skew import first_or_last_per_group

DELETE = "delete"

# Ordering columns for edits to the same gid. The edit with the greatest values is the latest.
EDIT_ORDER = ["edited_at", "edit_id"]


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit per gid. Deletes are kept as tombstones, so an older edit cannot restore the row."""
    return first_or_last_per_group(edits, ["gid"], EDIT_ORDER, last=True)


def get_newer_edits(edits: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Return the latest edit per gid if it is newer than those already ``applied``. A replayed feed yields no rows."""
    latest_edits = get_latest_edits(edits)
    if applied is None:
        return latest_edits
    applied_versions = applied.groupBy("gid").agg(
        F.max(F.struct(*EDIT_ORDER)).alias("_known")
    )
    is_newer = F.col("_known").isNull() | (F.struct(*EDIT_ORDER) > F.col("_known"))
    return (
        latest_edits.join(applied_versions, "gid", "left")
        .filter(is_newer)
        .select(edits.columns)
    )


def get_upserts(latest_edits: DataFrame) -> DataFrame:
    """Return the inserts and updates among the latest edits."""
    return latest_edits.filter(F.col("edit_kind") != DELETE)


def apply_edits(target: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Merge the latest edits into ``target`` by gid, applying deletes and full-row upserts."""
    return target.join(latest_edits, "gid", "left_anti").unionByName(
        get_upserts(latest_edits).select(target.columns)
    )
