"""Streaming ingestion that loads each district once all its required input files have been delivered."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotline.functions.columns import record
from lotline.functions.tags import expand_code
from lotline.functions.text import PAIRS_TYPE
from lotline.kernels.batches import make_elementwise_udf
from lotline.operators.skew import lookup, first_or_last_per_group
from lotline.plans.load import ADDRESS_LAYER, BUILDING_LAYER, MAP
from lotline.runtime import checkpoint, run_concurrently
from lotline.sinks.files import write_files
from lotline.sinks.store import Store
from lotline.sources.extracts import scan_extracts
from lotline.sources.files import file_name, folder_name, without_suffix
from lotline.sources.formats.chunks import BLOB_TYPE
from lotline.sources.formats.shapefile import parse_code_page
from lotline.sources.layers import scan_layers
from lotline.streaming.sinks import append_batches

_LAYERS = (BUILDING_LAYER, ADDRESS_LAYER)

# Maps each file name to the required input it provides. The map extract can be either PBF or XML.
_INPUTS = {
    f"{layer}.{suffix}": f"{layer}.{suffix}"
    for layer in _LAYERS
    for suffix in ("shp", "shx", "dbf", "prj")
}
_INPUTS |= {"map.osm.pbf": MAP, "map.osm": MAP}
_CODE_PAGES = [f"{layer}.cpg" for layer in _LAYERS]

# This encoding maps every byte to one character, so decoding is lossless.
_LOSSLESS_ENCODING = "iso-8859-1"

INPUT_COUNT = len(set(_INPUTS.values()))


def ingest_deliveries(deliveries: DataFrame, output: str) -> DataStreamWriter:
    """Stage incoming files and load each folder once, in the micro-batch that completes its inputs.

    Records are written to ``features`` and ``map_elements``, and per-file statuses to ``loads``. If two map
    extracts have arrived by then, the earlier one is loaded. Pending files are staged in the output folder and
    tracked in ``arrivals``, so their size and wait time are unlimited, and a batch opens only the files
    of the folders that it completes. Use ``read_features`` to get decoded attributes.
    """
    name = file_name("file_path")
    arrivals = deliveries.select(
        folder_name("file_path").alias("folder"),
        expand_code(name, _INPUTS).alias("input"),
        "file_path",
        "delivered_at",
        F.when(name.isin(_CODE_PAGES), F.col("file_bytes")).alias("code_page"),
        F.when(name.isin(*_INPUTS), F.col("file_bytes")).alias("data"),
    )
    return append_batches(arrivals, output, _load_completed)


def read_features(spark: SparkSession, output: str) -> DataFrame:
    """Return the loaded features with decoded ``attrs``.

    A layer's .cpg file may arrive long after its folder was loaded, so attributes are stored as bytes and
    decoded on read. Falls back to UTF-8 if no code page has arrived yet or it names no known codec.
    """
    store = Store(spark, output)
    code_pages = store.read("arrivals").filter("code_page IS NOT NULL")
    code_pages = first_or_last_per_group(
        code_pages, ["file_path"], ["delivered_at", "code_page"]
    )
    code_pages = code_pages.select(
        F.concat(without_suffix("file_path"), F.lit(".shp")).alias("file_path"),
        "code_page",
    )
    attrs = make_elementwise_udf(_decode_attributes, PAIRS_TYPE)(
        F.struct("raw_attrs", "code_page")
    )
    features = lookup(store.read("features"), code_pages, ["file_path"])
    return features.withColumn("attrs", attrs).drop("raw_attrs", "code_page")


def read_districts(spark: SparkSession, output: str) -> DataFrame:
    """Return the delivery progress of every folder seen so far, with record counts for those already loaded."""
    store = Store(spark, output)
    count_cols = [
        F.max(
            F.when(file_name("file_path") == f"{layer}.shp", F.col("features"))
        ).alias(name)
        for layer, name in zip(_LAYERS, ("footprints", "addresses"))
    ]
    record_counts = (
        store.read("loads")
        .groupBy(folder_name("file_path").alias("folder"))
        .agg(*count_cols)
    )
    return _folder_progress(store.read("arrivals")).join(
        record_counts, "folder", "left"
    )


def _folder_progress(arrivals: DataFrame) -> DataFrame:
    first_arrivals = arrivals.groupBy("folder", "input").agg(
        F.min("delivered_at").alias("came_at")
    )
    is_ready = F.count("input") == INPUT_COUNT
    ready_at = F.when(
        is_ready, F.max(F.when(F.col("input").isNotNull(), F.col("came_at")))
    )
    return first_arrivals.groupBy("folder").agg(
        F.count("input").cast("int").alias("inputs"),
        is_ready.alias("ready"),
        ready_at.alias("ready_at"),
    )


def _load_completed(batch_df: DataFrame, store: Store) -> dict[str, DataFrame]:
    pending = arrivals = _stage_inputs(checkpoint(batch_df), store)
    if "arrivals" in store:
        loaded_folders = store.read("loads").select(
            folder_name("file_path").alias("folder")
        )
        pending_folders = (
            arrivals.select("folder")
            .distinct()
            .join(loaded_folders, "folder", "left_anti")
        )
        pending = (
            store.read("arrivals")
            .unionByName(arrivals)
            .join(pending_folders, "folder", "left_semi")
        )
    ready_inputs = pending.filter("held_as IS NOT NULL").join(
        _folder_progress(pending).filter("ready"), "folder", "left_semi"
    )
    content = F.struct(
        F.concat(F.lit(f"{store.root.uri}/"), "held_as"), F.lit(0), "size", F.lit(None)
    ).cast(BLOB_TYPE)
    first_arrivals = first_or_last_per_group(
        ready_inputs, ["folder", "input"], ["delivered_at", "file_path"]
    )
    files = checkpoint(first_arrivals.select("file_path", content.alias("content")))
    if "loads" in store and files.isEmpty():
        return {"arrivals": arrivals}

    layer_scan, map_scan = run_concurrently(
        store.spark,
        [
            partial(scan_layers, files, _LOSSLESS_ENCODING),
            partial(scan_extracts, files),
        ],
    )
    return {
        "arrivals": arrivals,
        "features": layer_scan.records()
        .withColumn("raw_attrs", F.transform("attrs", _encode_attribute))
        .drop("attrs"),
        "map_elements": map_scan.records(),
        "loads": layer_scan.report.union(map_scan.report),
    }


def _stage_inputs(batch_df: DataFrame, store: Store) -> DataFrame:
    """Stage a batch's input files in the store and return its rows with ``held_as`` and ``size`` replacing ``data``."""
    staged_path = F.concat(
        F.lit("held/"),
        F.sha2(F.concat_ws(" ", F.unix_micros("delivered_at"), "file_path"), 256),
    )
    with_paths = batch_df.withColumn(
        "held_as", F.when(F.col("data").isNotNull(), staged_path)
    )
    contents = (
        with_paths.selectExpr("held_as AS file_path", "data")
        .dropna()
        .dropDuplicates(["file_path"])
    )
    staged_files = write_files(contents, store.root.uri, order=[]).withColumnRenamed(
        "file_path", "held_as"
    )
    return checkpoint(with_paths.drop("data").join(staged_files, "held_as", "left"))


def _encode_attribute(pair: Column) -> Column:
    return record(
        k=F.encode(pair["k"], _LOSSLESS_ENCODING),
        v=F.encode(pair["v"], _LOSSLESS_ENCODING),
    )


def _decode_attributes(row: dict) -> list[tuple[str, str]]:
    try:
        encoding = parse_code_page(row["code_page"] or b"") or "utf-8"
    except (LookupError, ValueError):
        encoding = "utf-8"
    return [
        (pair["k"].decode(encoding, "replace"), pair["v"].decode(encoding, "replace"))
        for pair in row["raw_attrs"]
    ]
