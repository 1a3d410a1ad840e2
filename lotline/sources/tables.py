"""The Parquet input tables and their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lotline.functions.geometry import GEOMETRY_TYPE
from lotline.functions.rules import TagRules, rules_from_table
from lotline.functions.text import PAIRS_TYPE
from lotline.paths import SharedPath
from lotline.runtime import configure_skew_join

ADDRESS_ATTRIBUTES = {
    "addrpt_src": "string",
    "full_addr": "string",
    "addr_unit": "string",
    "addr_numbe": "bigint",
    "addr_frac": "string",
    "st_dir": "string",
    "st_name": "string",
    "st_type": "string",
    "zip_code": "string",
}

_GEOM_DDL = f"geom {GEOMETRY_TYPE}"
_ADDRESS_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in ADDRESS_ATTRIBUTES.items()
)
_EDIT_DDL = "edit_id bigint, gid bigint, edit_kind string, edited_at timestamp, received_at timestamp"

SCHEMAS = {
    "buildings": f"gid bigint, {_GEOM_DDL}",
    "raw_addresses": f"gid bigint, {_ADDRESS_DDL}, {_GEOM_DDL}",
    "address_edits": f"{_EDIT_DDL}, {_ADDRESS_DDL}, {_GEOM_DDL}",
    "building_edits": f"{_EDIT_DDL}, {_GEOM_DDL}",
    "mapped_polygons": f"osm_id bigint, building string, housenumber string, {_GEOM_DDL}",
    "centerlines": (
        "gid bigint, block_num string, dirpre string, feanme string, featype string, dirsuf string,"
        f" subtype string, sha_class string, {_GEOM_DDL}"
    ),
    "layer_features": f"feature_id bigint, layer string, attrs {PAIRS_TYPE}, {_GEOM_DDL}",
    "map_elements": f"element_id bigint, kind string, lon double, lat double, tags {PAIRS_TYPE}",
    "map_members": (
        "parent_id bigint, parent_kind string, seq_no int, member_id bigint, member_kind string, member_role string"
    ),
    "source_files": "file_path string, delivered_at timestamp, file_bytes binary",
    "tag_rules": "rule_id bigint, rule_set string, rule_kind string, source_text string, target_text string",
}

# Approximate maximum size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    configure_skew_join(spark)
    return read_parquet(spark, f"{folder}/{name}.parquet", SCHEMAS[name])


def read_parquet(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet file or folder for CPU-bound rather than I/O-bound processing.

    A single file that is too small to give every core a row group is rebalanced; larger inputs
    keep their partitioning.
    """
    path = SharedPath(spark, location)
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path.uri)
    num_cores = spark.sparkContext.defaultParallelism
    if path.is_file() and path.size() < num_cores * _ROW_GROUP_BYTES:
        return df.hint("rebalance")
    return df


def read_conflation_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the building footprints, raw addresses and mapped polygons from ``folder``."""
    return tuple(
        read_table(spark, folder, name)
        for name in ("buildings", "raw_addresses", "mapped_polygons")
    )


def read_rules(spark: SparkSession, folder: str, rule_set: str) -> TagRules:
    """Read one rule set from the ``tag_rules`` table in ``folder``."""
    return rules_from_table(
        spark.read.schema(SCHEMAS["tag_rules"]).parquet(f"{folder}/tag_rules.parquet"),
        rule_set,
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise ``ValueError`` if any required column is missing. Names are matched case-insensitively."""
    present = {column.lower() for column in df.columns}
    missing = [name for name in required_columns if name.lower() not in present]
    if missing:
        raise ValueError(f"{description} lack the column(s) {', '.join(missing)}")
