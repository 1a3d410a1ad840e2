"""Export feature tables as GeoParquet 1.1 datasets for other geospatial tools.

Geometry is written without reprojection or repair. Rows are Z-ordered and include their bounding box, so readers
can prune files and row groups spatially. A geometry that is null, empty, of an unknown type or inconsistent with
its type is stored as null, and its row is listed in the ``unwritable`` table. The ``files`` table lists the output.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.columns import record
from lotline.functions.projection import WGS84, CoordinateSystemError
from lotline.functions.projjson import projjson_for_epsg
from lotline.functions.tags import STATUS_KEPT
from lotline.functions.text import PAIRS_TYPE
from lotline.kernels.arrays import is_run_start, sizes_to_parent_indices, unnest
from lotline.kernels.batches import apply_masked
from lotline.kernels.contraction import coalesce_batches
from lotline.operators.features import feature_validation_status
from lotline.operators.grid import z_order
from lotline.operators.skew import broadcast_if_small
from lotline.paths import atomic_output
from lotline.sinks.store import Store
from lotline.sources.formats.wkb import encode_wkb
from lotline.sources.geoparquet import GEO_KEY, LAYER_KEY

_ROWS_PER_GROUP = 50_000
# Z-order cell sizes, in degrees and in projected map units.
_DEGREE_CELL, _MAP_CELL = 0.0005, 64.0


def export_table(
    table: DataFrame, name: str, output: str, srid: int = WGS84, force: bool = False
) -> Store:
    """Write a table with a ``geom`` column as one dataset. ``srid`` is the default CRS if no row declares one."""
    store = Store.create(table.sparkSession, output, force)
    features = table.select(
        F.lit(name).alias("layer"),
        F.struct("*").dropFields("geom").alias("row"),
        "geom",
    )
    features = features.withColumn("attrs", F.array().cast(PAIRS_TYPE))
    # Add a placeholder row so that an empty table still produces a file.
    return _write_datasets(
        store,
        features.unionByName(store.spark.sql("SELECT ? AS layer", [name]), True),
        srid,
    )


def export_layers(
    features: DataFrame, output: str, srid: int = WGS84, force: bool = False
) -> Store:
    """Write each ``layer`` as a dataset with ``feature_id`` and one string column for each field in its ``attrs``.

    All layers are written in one job, with large layers split across tasks. Column name collisions
    (case-insensitive) are resolved by appending underscores.
    """
    store = Store.create(features.sparkSession, output, force)
    return _write_datasets(
        store,
        features.select("layer", F.struct("feature_id").alias("row"), "geom", "attrs"),
        srid,
    )


def dataset_pattern(store: Store) -> str:
    """Return the glob pattern that matches every dataset folder of an export."""
    return f"{store.root.uri}/{store.notes['datasets']}/*.parquet"


def _write_datasets(store: Store, features: DataFrame, default_srid: int) -> Store:
    with_status = features.withColumn("verdict", _validation_status())
    layers = broadcast_if_small(_collect_layer_metadata(with_status, default_srid))
    if conflict := layers.filter("srid != other_srid").first():
        raise CoordinateSystemError(
            f"{conflict.layer} has shapes in both {conflict.srid} and {conflict.other_srid}"
        )
    crs_by_srid = {
        row.srid: projjson_for_epsg(row.srid)
        for row in layers.select("srid").distinct().toLocalIterator()
    }

    geom = F.when(F.col("verdict") == STATUS_KEPT, F.col("geom"))
    bbox = F.when(
        F.col("geom").isNotNull(), record(**G.bounding_box(G.vertices(F.col("geom"))))
    )
    cell_size = F.when(F.col("srid") == WGS84, _DEGREE_CELL).otherwise(_MAP_CELL)
    with_bbox = (
        with_status.join(layers, "layer")
        .withColumn("geom", geom)
        .withColumn("bbox", bbox)
    )
    ordered = with_bbox.orderBy(
        "layer", z_order(F.col("bbox.xmin"), F.col("bbox.ymin"), cell_size)
    )

    folder = f"datasets/{store.attempt()}"
    root = f"{store.root.uri}/{folder}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for layer, layer_batches in groupby(
            _split_batches_by_layer(batches), lambda batch: batch["layer"][0].as_py()
        ):
            first = next(layer_batches)
            uri = f"{root}/{first['folder'][0].as_py()}/part-{TaskContext.get().partitionId():05d}.parquet"
            row_count = _write_file(
                uri,
                chain([first], layer_batches),
                crs_by_srid[first["srid"][0].as_py()],
            )
            yield pa.record_batch(
                {"layer": [layer], "uri": [uri], "features": [row_count]}
            )

    files = ordered.mapInArrow(
        write_partition, "layer string, uri string, features bigint"
    )
    unwritable = with_status.filter(
        (F.col("verdict") != STATUS_KEPT) & F.col("row").isNotNull()
    )
    return store.commit(
        {"files": files, "unwritable": unwritable}, notes={"datasets": folder}
    )


def _validation_status() -> Column:
    """Return ``feature_validation_status``, or 'malformed' if a geometry's parts do not match its type."""
    is_point_or_line = "CASE piece.kind WHEN 'Point' THEN size(flatten(piece.rings)) = 1 ELSE piece.kind = 'LineString' END"
    matches_type = f"""(piece.kind = 'Polygon' OR size(piece.rings) = 1 AND {is_point_or_line})
        AND (geom.kind IN ('Multi' || piece.kind, 'GeometryCollection')
             OR geom.kind = piece.kind AND size(geom.pieces) = 1)"""
    is_well_formed = F.expr(f"forall(geom.pieces, piece -> {matches_type})")
    return F.when(
        (feature_validation_status() != STATUS_KEPT) | is_well_formed,
        feature_validation_status(),
    ).otherwise("malformed")


def _collect_layer_metadata(features: DataFrame, default_srid: int) -> DataFrame:
    """Return each layer's ``folder``, its ``fields`` as JSON, and its minimum and maximum declared SRID."""
    names = features.select("layer", F.explode("attrs.k").alias("name")).distinct()
    fields = names.groupBy("layer").agg(
        F.to_json(F.sort_array(F.collect_list("name"))).alias("fields")
    )
    srid_ranges = features.groupBy("layer").agg(
        F.min("geom.srid").alias("srid"), F.max("geom.srid").alias("other_srid")
    )
    # Parquet readers ignore names that start with a dot or an underscore.
    escaped = F.regexp_replace(
        F.regexp_replace(F.url_encode("layer"), r"\*", "%2A"), r"^(?=[._]|$)", "~"
    )
    metadata = srid_ranges.join(fields, "layer", "left").fillna(
        {"srid": default_srid, "fields": "[]"}
    )
    return metadata.withColumn("folder", F.concat(escaped, F.lit(".parquet")))


def _split_batches_by_layer(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(
            is_run_start(batch["layer"].dictionary_encode().indices.to_numpy())
        )
        yield from (
            batch.slice(start, size)
            for start, size in zip(starts, np.diff(starts, append=len(batch)))
        )


def _write_file(uri: str, batches: Iterator[pa.RecordBatch], crs: dict) -> int:
    """Write batches from one layer to a GeoParquet file and return the row count."""
    row_groups = coalesce_batches(batches, _ROWS_PER_GROUP)
    geometry_types = set()
    row_count = 0
    first = next(row_groups)
    fields = json.loads(first["fields"][0].as_py())
    schema = _to_geoparquet_batch(first[:0], fields).schema
    with atomic_output(uri) as stream, pq.ParquetWriter(
        stream, schema, compression="zstd", store_schema=False
    ) as writer:
        for row_group in chain([first], row_groups):
            row_group = row_group.filter(row_group["row"].is_valid())
            writer.write_batch(_to_geoparquet_batch(row_group, fields))
            geometry_types.update(
                pc.unique(pc.struct_field(row_group["geom"], "kind"))
                .drop_null()
                .to_pylist()
            )
            row_count += len(row_group)
        *_, geometry_column, bbox_column = schema.names
        covering = {"bbox": {bound: [bbox_column, bound] for bound in G.BBOX_COLUMNS}}
        column_metadata = {
            "encoding": "WKB",
            "geometry_types": sorted(geometry_types),
            "crs": crs,
            "covering": covering,
        }
        geo_metadata = {
            "version": "1.1.0",
            "primary_column": geometry_column,
            "columns": {geometry_column: column_metadata},
        }
        writer.add_key_value_metadata(
            {GEO_KEY: json.dumps(geo_metadata), LAYER_KEY: first["layer"][0].as_py()}
        )
    return row_count


def _to_geoparquet_batch(batch: pa.RecordBatch, fields: list[str]) -> pa.RecordBatch:
    """Build a batch with the typed columns, one string column per field, the WKB geometry and its bounding box."""
    pairs, sizes = unnest(batch["attrs"])
    pair_indices = np.full((len(fields), len(batch)), -1)
    pair_indices[
        pc.index_in(pairs.field("k"), pa.array(fields, pa.string())).to_numpy(),
        sizes_to_parent_indices(sizes),
    ] = np.arange(len(pairs))
    attr_columns = [
        pairs.field("v").take(pa.array(indices, mask=indices < 0))
        for indices in pair_indices
    ]
    wkb = apply_masked(batch["geom"].is_valid(), encode_wkb, batch["geom"], pa.binary())
    names = {}
    for name in (*batch["row"].type.names, *fields, "geometry", "bbox"):
        while name.lower() in names:
            name += "_"
        names[name.lower()] = name
    return pa.record_batch(
        [*batch["row"].flatten(), *attr_columns, wkb, batch["bbox"]],
        names=list(names.values()),
    )
