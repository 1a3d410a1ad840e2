"""Compare fingerprint similarity for edited and unrelated documents, to help choose a similarity threshold."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.columns import record
from lotline.llm.fingerprints import fingerprint, fingerprint_similarity
from lotline.llm.frames import as_id, as_text
from lotline.llm.ranges import compute_id_ranges

DOCS_PER_RANGE = 4096


def compare_fingerprints(
    docs: DataFrame,
    edit_fn: Callable[[Column, Column], Column],
    docs_per_range: int = DOCS_PER_RANGE,
) -> DataFrame:
    """Compare each document with its edited version, ``edit_fn(text, next_text)``, and with the next document.

    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` in hexadecimal, and the similarities ``near_edited`` and ``near_next``.

    Documents are ordered by id (nulls first) and then by text, so duplicate rows are adjacent. The last document
    wraps around to the first. Null text is treated as empty, long texts are not truncated, extra columns are ignored,
    and empty input returns no rows. Texts are shuffled once, into range partitions of about ``docs_per_range`` ids.
    """
    paired = _with_next_text(
        docs.select(as_id("doc_id"), as_text("text")), docs_per_range
    )
    paired = paired.withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "edited": edit_fn(F.col("text"), as_text("next_text")),
        }
    )
    metadata_cols = (
        "range",
        "place",
        "is_visitor",
        "doc_id",
        "n_chars",
        "edited_sha256",
    )
    versions = paired.withColumn("edited_sha256", F.sha2("edited", 256)).select(
        *metadata_cols, F.posexplode(F.array("text", "edited")).alias("version", "text")
    )

    fingerprints = versions.select(
        *metadata_cols, "version", fingerprint("text").alias("fingerprint")
    )
    window = Window.partitionBy("range").orderBy("place", "version")
    fingerprints = fingerprints.withColumns(
        {
            "of_edited": F.lead("fingerprint", 1).over(window),
            "of_next": F.lead("fingerprint", 2).over(window),
        }
    )
    return fingerprints.filter("version = 0 AND NOT is_visitor").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("of_edited")).alias("edited_fingerprint"),
        fingerprint_similarity("fingerprint", "of_edited").alias("near_edited"),
        fingerprint_similarity("fingerprint", "of_next").alias("near_next"),
    )


def _with_next_text(docs: DataFrame, docs_per_range: int) -> DataFrame:
    """Add ``range``, ``place`` and ``next_text``. Each range's first row is replicated to the previous range's end."""
    ranges = compute_id_ranges(docs, "doc_id", docs_per_range)
    min_id = docs.agg(F.min(F.struct("doc_id"))["doc_id"]).first()[0]
    doc_id, range_id = F.col("doc_id"), F.col("own")
    is_range_start = doc_id.eqNullSafe(min_id) | (
        range_id != ranges.number(F.try_subtract(doc_id, F.lit(1)))
    )
    primary = record(range=range_id, is_visitor=F.lit(False))
    replica = record(range=F.pmod(range_id - 1, ranges.count), is_visitor=F.lit(True))
    assigned = docs.withColumn("own", ranges.number(doc_id)).select(
        "doc_id",
        "text",
        F.inline(
            F.when(is_range_start, F.array(primary, replica)).otherwise(
                F.array(primary)
            )
        ),
    )
    window = Window.partitionBy("range").orderBy("is_visitor", "doc_id", "text")
    return assigned.repartitionById(ranges.count, F.col("range")).withColumns(
        {"next_text": F.lead("text").over(window), "place": F.row_number().over(window)}
    )
