"""Streaming jobs for address points and address edits.

Each job returns unstarted writers that resume from the checkpoint in ``output``. No watermark
is set: edits are processed however late they arrive, so edit IDs are never evicted from the state
store. Use Spark's RocksDB state store for large feeds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotline.functions import geometry as G
from lotline.functions.projection import STATE_PLANE, WGS84, reproject_points
from lotline.functions.rules import TagRules
from lotline.functions.tags import STATUS_KEPT, address_parts, address_validation_status
from lotline.operators.conflation import (
    Conflation,
    flatten_points,
    filter_importable_addresses,
    prepare_buildings,
)
from lotline.operators.edits import DELETE, EDIT_ORDER, get_upserts
from lotline.runtime import checkpoint_with_count
from lotline.sinks.store import Store
from lotline.streaming.sinks import append_batches, upsert_batches, read_latest_rows

LATE_AFTER_SECONDS = 3600

_MICROS_PER_SECOND = 1_000_000
_ACTIVITY_KEY = ["edit_day", "edit_kind"]


def tag_arriving_addresses(
    addresses: DataFrame, rules: TagRules, output: str, srid: int = STATE_PLANE
) -> list[DataStreamWriter]:
    """Append valid addresses, tagged and in WGS84, to ``<output>/tagged``, and the rest to ``<output>/quarantine``."""
    with_status = addresses.withColumn("verdict", address_validation_status())
    address_cols = address_parts(rules)
    valid = with_status.filter(F.col("verdict") == STATUS_KEPT).withColumns(
        address_cols | G.coordinates(F.col("geom"))
    )
    tables = {
        "tagged": reproject_points(valid, srid, WGS84).selectExpr(
            "gid", *address_cols, "x AS lon", "y AS lat"
        ),
        "quarantine": with_status.filter(F.col("verdict") != STATUS_KEPT),
    }
    return [
        df.writeStream.format("parquet").options(
            path=f"{output}/{name}", checkpointLocation=f"{output}/_progress/{name}"
        )
        for name, df in tables.items()
    ]


def track_address_state(edits: DataFrame, output: str) -> DataStreamWriter:
    """Upsert the latest edit and edit count for each address. Read the result with ``read_address_state``."""
    is_delete = F.col("edit_kind") == DELETE
    values = {
        name: F.col(name) for name in ("addr_numbe", "st_name", "zip_code")
    } | G.coordinates(F.col("geom"))
    edit = F.struct(
        *EDIT_ORDER,
        is_delete.alias("deleted"),
        *[F.when(~is_delete, value).alias(name) for name, value in values.items()],
    )
    deduplicated = edits.select("edit_id", "gid", edit.alias("edit")).dropDuplicates(
        ["edit_id"]
    )
    state = deduplicated.groupBy("gid").agg(
        F.count("*").alias("edits"), F.max("edit").alias("latest")
    )
    columns = [
        "latest.edit_id AS last_edit_id",
        *[f"latest.{name}" for name in ("edited_at", "deleted", *values)],
    ]
    return upsert_batches(
        state.selectExpr("gid", "edits", *columns), output, "state", ["gid"]
    )


def read_address_state(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per edited address, as of the last committed micro-batch."""
    return read_latest_rows(spark, output, "state", ["gid"])


def track_edit_activity(edits: DataFrame, output: str) -> DataStreamWriter:
    """Upsert metrics by UTC edit date and edit kind, for ``read_edit_activity``. Late rows update past dates."""
    edited_micros = F.unix_micros("edited_at")
    received_micros = F.unix_micros("received_at")
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("edited_at") / 86_400).cast("int")
    )
    deliveries = edits.select(
        "edit_id",
        day.alias("edit_day"),
        "edit_kind",
        (received_micros - edited_micros).alias("delay"),
    )
    is_first = F.col("is_first")
    deduplicated = deliveries.dropDuplicates(["edit_id"]).withColumn(
        "is_first", F.lit(True)
    )
    combined = deliveries.withColumn("is_first", F.lit(False)).union(deduplicated)
    metrics = combined.groupBy(_ACTIVITY_KEY).agg(
        F.count_if(~is_first).alias("deliveries"),
        F.count_if(is_first).alias("edits"),
        F.count_if(
            is_first & (F.col("delay") > LATE_AFTER_SECONDS * _MICROS_PER_SECOND)
        ).alias("late_edits"),
        F.floor(F.max("delay") / _MICROS_PER_SECOND).alias("max_delay_s"),
    )
    return upsert_batches(metrics, output, "activity", _ACTIVITY_KEY)


def read_edit_activity(spark: SparkSession, output: str) -> DataFrame:
    """Return the daily edit metrics, as of the last committed micro-batch."""
    return read_latest_rows(spark, output, "activity", _ACTIVITY_KEY)


def locate_edits(
    edits: DataFrame,
    footprints: DataFrame,
    mapped_polygons: DataFrame,
    output: str,
    srid: int = STATE_PLANE,
) -> DataStreamWriter:
    """Deduplicate importable edits and append each one, with its matched ``place``, to the ``located`` table.

    The footprints are classified as new or conflicting once, before the stream starts.
    """
    buildings, existing = prepare_buildings(footprints, mapped_polygons, srid)

    def locate_batch(batch_df: DataFrame, store: Store) -> dict[str, DataFrame]:
        keyed_by_edit, count = checkpoint_with_count(
            batch_df.withColumns({"address": F.col("gid"), "gid": F.col("edit_id")})
        )
        places = Conflation(
            buildings,
            flatten_points(keyed_by_edit, srid),
            existing,
            srid,
            address_count=count,
        ).places()
        return {
            "located": places.selectExpr(
                "edit_id", "address AS gid", "place", "building_gid"
            )
        }

    return append_batches(
        filter_importable_addresses(get_upserts(edits)).dropDuplicates(["edit_id"]),
        output,
        locate_batch,
    )
