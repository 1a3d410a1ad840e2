"""Reports on address points: filtering, tagging, numbering and profiling."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.rules import EXCLUDED_SOURCES
from lotline.functions.tags import (
    ADDRESS_FIELDS,
    STATUS_KEPT,
    address_tags,
    address_validation_status,
)
from lotline.functions.text import trimmed
from lotline.operators.conflation import (
    deduplicate_addresses,
    filter_importable_addresses,
)
from lotline.operators.numbering import number_rows
from lotline.operators.tiles import quadtree_tiles
from lotline.sinks.store import Store
from lotline.sources.tables import read_rules, read_table

ADDRESS_TAG_NAMES = ["housenumber", "street", "postcode", "city", "state", "country"]

# 2**14 HyperLogLog registers give a distinct count with a standard error below 1 percent.
_SKETCH_BITS = 14

# This many counters keep the frequent-items sketch error below 0.1 percent of the total row count.
_MAX_TRACKED_NAMES = 10_000
_FREQUENCY_THRESHOLD = 0.0075


def address_filter_report(
    spark: SparkSession,
    data_dir: str,
    excluded_sources: Iterable[str] = EXCLUDED_SOURCES,
) -> DataFrame:
    """Write importable and rejected addresses to separate tables and return each row's validation status."""
    validated = read_table(spark, data_dir, "raw_addresses").withColumn(
        "verdict", address_validation_status(excluded_sources)
    )
    is_valid = F.col("verdict") == STATUS_KEPT
    store = Store.scratch(spark, "address-filter").commit(
        {"kept": validated.filter(is_valid), "rejected": validated.filter(~is_valid)}
    )
    return store.read("kept").union(store.read("rejected")).select("gid", "verdict")


def tag_addresses(
    spark: SparkSession, data_dir: str, rule_set: str = "import"
) -> DataFrame:
    """Return the ``addr:*`` tags of every raw address, one column per tag."""
    tags = address_tags(read_rules(spark, data_dir, rule_set))
    columns = [
        tags.get(f"addr:{name}", F.lit(None)).cast("string").alias(name)
        for name in ADDRESS_TAG_NAMES
    ]
    return read_table(spark, data_dir, "raw_addresses").select("gid", *columns)


def distinct_addresses_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate importable addresses and assign consecutive ids in gid order."""
    deduplicated = deduplicate_addresses(
        filter_importable_addresses(read_table(spark, data_dir, "raw_addresses"))
    )
    return number_rows(deduplicated, ["gid"]).rows.select(
        "gid", "serial_id", "copies", *ADDRESS_FIELDS, "x", "y"
    )


def balanced_review_tiles(
    spark: SparkSession, data_dir: str, capacity: int = 500
) -> DataFrame:
    """Partition importable addresses into quadtree tiles small enough for one mapper to review."""
    points = filter_importable_addresses(
        read_table(spark, data_dir, "raw_addresses")
    ).withColumns(G.coordinates(F.col("geom")))
    return quadtree_tiles(
        points.filter(F.col("x").isNotNull()), capacity, largest=1 << 20, smallest=16
    )


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count importable rows and estimate distinct addresses, per postcode and overall, using HyperLogLog sketches."""
    addresses = filter_importable_addresses(
        read_table(spark, data_dir, "raw_addresses")
    ).withColumn("zip_code", trimmed("zip_code"))
    # xxhash64 skips nulls, so also hash a null flag for each field.
    address_hash = F.xxhash64(
        *ADDRESS_FIELDS, *[F.col(name).isNull() for name in ADDRESS_FIELDS]
    )
    sketches = addresses.groupBy("zip_code").agg(
        F.count("*").alias("points"),
        F.hll_sketch_agg(address_hash, _SKETCH_BITS).alias("sketch"),
    )
    by_postcode = sketches.select(
        F.lit("postcode"), "zip_code", "points", F.hll_sketch_estimate("sketch")
    )
    overall = sketches.agg(
        F.lit("all"),
        F.lit(""),
        F.coalesce(F.sum("points"), F.lit(0)),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    )
    return by_postcode.union(overall).toDF("scope", "postcode", "points", "estimate")


def approx_frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street names that account for about 1 percent or more of addresses, without shuffling by name."""
    names = (
        read_table(spark, data_dir, "raw_addresses")
        .select(trimmed("st_name").alias("name"))
        .filter(F.col("name") != "")
    )
    top_k = F.call_function(
        "approx_top_k",
        F.col("name"),
        F.lit(round(2 / _FREQUENCY_THRESHOLD)),
        F.lit(_MAX_TRACKED_NAMES),
    )
    counts = names.agg(top_k.alias("leaders"), F.count("*").alias("total"))
    counts = counts.select(F.inline("leaders").alias("st_name", "estimate"), "total")
    return counts.filter(F.col("estimate") >= _FREQUENCY_THRESHOLD * F.col("total"))
