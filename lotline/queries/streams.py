"""Reports that replay a table through a streaming job and return the job's output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.runtime import scratch_folder
from lotline.sinks.store import Store
from lotline.sources.tables import read_conflation_inputs, read_rules, read_table
from lotline.streaming import addresses, deliveries
from lotline.streaming.replay import replay_as_stream
from lotline.streaming.sinks import run_available_now


def stream_tag_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importable addresses, tagged and reprojected to longitude/latitude as they arrive."""
    output = scratch_folder(spark, "tagged")
    stream = _replay_table(spark, data_dir, "raw_addresses", F.col("gid"))
    run_available_now(
        *addresses.tag_arriving_addresses(
            stream, read_rules(spark, data_dir, "import"), output
        )
    )
    return spark.read.parquet(f"{output}/tagged")


def stream_address_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each edited address."""
    output = scratch_folder(spark, "address-state")
    run_available_now(
        addresses.track_address_state(_read_edit_stream(spark, data_dir), output)
    )
    return addresses.read_address_state(spark, output)


def stream_edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address feed's volume, duplicate deliveries and late arrivals per edit date."""
    output = scratch_folder(spark, "edit-activity")
    run_available_now(
        addresses.track_edit_activity(_read_edit_stream(spark, data_dir), output)
    )
    return addresses.read_edit_activity(spark, output)


def stream_locate_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each importable address edit with the type of location that contains it."""
    output, (footprints, _, mapped) = scratch_folder(
        spark, "located-edits"
    ), read_conflation_inputs(spark, data_dir)
    run_available_now(
        addresses.locate_edits(
            _read_edit_stream(spark, data_dir), footprints, mapped, output
        )
    )
    return Store(spark, output).read("located")


def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered district folder, whether it is complete, and what was ingested from it."""
    output = scratch_folder(spark, "districts")
    stream = _replay_table(
        spark, data_dir, "source_files", F.unix_micros("delivered_at")
    )
    run_available_now(deliveries.ingest_deliveries(stream, output))
    return deliveries.read_districts(spark, output)


def _read_edit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_table(spark, data_dir, "address_edits", F.unix_micros("received_at"))


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, order_by: Column
) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table), scratch_folder(spark, "feed"), order_by
    )
