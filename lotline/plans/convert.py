"""The converter: vector layers from tables, files or a database to OSM XML.

Features are rows of ``feature_id``, ``layer``, ``attrs`` and ``geom``. Every job commits its
documents to the output folder as ``osm``, and refuses a folder that is in use unless forced. Point
features that lose their node to another's tags are committed beside them as ``overwritten``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.functions.columns import compute_once
from lotline.functions.rules import TagRules
from lotline.functions.tags import (
    ADDRESS_FIELDS,
    CENTERLINE_FIELDS,
    STATUS_KEPT,
    address_tags,
    centerline_tags,
    road_tags,
)
from lotline.functions.text import pairs_to_tags, non_null_tags
from lotline.operators.features import (
    Overrides,
    SourceSystem,
    feature_validation_status,
    to_degrees,
)
from lotline.operators.graph import Graph, GraphOptions, build_graph
from lotline.operators.numbering import number_rows
from lotline.operators.skew import broadcast_if_small
from lotline.paths import SharedPath
from lotline.plans.translations import Translation
from lotline.runtime import checkpoint, checkpoint_with_count
from lotline.sinks.osm_xml import (
    DOCUMENT_NAME,
    ELEMENTS_PER_DOCUMENT,
    XmlOptions,
    assign_documents,
    assign_documents_in_creation_order,
    write_documents,
)
from lotline.sinks.store import Store
from lotline.sources.database import DatabaseSource, read_database
from lotline.sources.files import OK, Scan, list_files
from lotline.sources.layers import (
    CSV_SUFFIX,
    LAYER_FORMATS,
    PARQUET_SUFFIX,
    layer_name,
    missing_fields,
    filter_by_format,
    read_parquet_layer,
    read_wkt_layer,
    scan_layers,
    report_invalid_crs,
)
from lotline.sources.tables import require_columns
from lotline.sources.wkt_tables import has_wkt_header

DOCUMENTS_TABLE = "osm"


@dataclass(frozen=True, kw_only=True)
class Conversion:
    """Everything about a conversion except where it reads and writes.

    ``systems`` overrides the coordinate systems that layers declare. Output is cut into self-contained
    documents of about ``elements_per_document``; None asks for a single file, which one task must write.
    With ``trace``, the table ``origins`` tells which element each feature became.
    """

    translation: Translation = Translation()
    systems: Overrides = None
    graph: GraphOptions = GraphOptions()
    xml: XmlOptions = XmlOptions()
    elements_per_document: int | None = ELEMENTS_PER_DOCUMENT
    trace: bool = False

    def continuing(self, earlier: Store) -> "Conversion":
        """This conversion with its ids following the last one that an earlier export saved."""
        if "last_id" not in earlier.notes:
            raise FileNotFoundError(
                f"{earlier.root.uri} holds no finished export to continue from"
            )
        return replace(
            self, graph=replace(self.graph, start_id=earlier.notes["last_id"])
        )


def convert_layers(
    features: DataFrame,
    output: str,
    conversion: Conversion = Conversion(),
    force: bool = False,
) -> Store:
    """Convert all layers into one graph. Features without usable geometry are committed as ``skipped``."""
    store = Store.create(features.sparkSession, output, force)
    graph, skipped = layers_to_graph(features, conversion)
    return _commit_export(store, graph, conversion, skipped=skipped)


def convert_source(
    spark: SparkSession,
    source: str,
    output: str,
    conversion: Conversion = Conversion(),
    encoding: str = "utf-8",
    force: bool = False,
) -> Store:
    """Convert a file, an archive, a folder of layers, or a table in Parquet or CSV into one graph.

    A source that is missing, of an unsupported format or in part unreadable fails the job, and nothing is written.
    """
    store = Store.create(spark, output, force)
    if (
        source.rstrip("/").endswith(PARQUET_SUFFIX)
        and SharedPath(spark, source).exists()
    ):
        return convert_layers(
            read_parquet_layer(spark, source), output, conversion, force
        )
    if (
        source.rstrip("/").endswith(CSV_SUFFIX)
        and SharedPath(spark, source).exists()
        and has_wkt_header(spark, source)
    ):
        return convert_layers(read_wkt_layer(spark, source), output, conversion, force)
    files = list_files(spark, source)
    if filter_by_format(files, LAYER_FORMATS).isEmpty():
        raise ValueError(
            f"{source} holds no layer of a supported format: {', '.join(LAYER_FORMATS)} or parquet"
        )
    scan = _scan_convertible_files(conversion, files, encoding)
    if problem := scan.problems.first():
        raise ValueError(f"{problem.file_path} is {problem.status}: {problem.reason}")
    graph, skipped = layers_to_graph(
        _scan_to_features(scan), conversion, order=["file_path", "member", "feature_id"]
    )
    return _commit_export(store, graph, conversion, skipped=skipped)


def convert_each_file(
    spark: SparkSession,
    source: str,
    output: str,
    conversion: Conversion = Conversion(),
    encoding: str = "utf-8",
    force: bool = False,
) -> Store:
    """Convert every layer file or archive under a folder into a document of its own, named after it.

    All files share one set of Spark stages. The table ``sources`` gives each one's status and last id.
    One that is unreadable, lacks a required field or is in an unsupported coordinate system is only
    reported there.
    """
    store = Store.create(spark, output, force)
    scan = _scan_convertible_files(conversion, list_files(spark, source), encoding)
    features = _scan_to_features(scan).withColumn("scope", F.col("file_path"))
    graph, skipped = layers_to_graph(
        features, conversion, order=["member", "feature_id"]
    )

    readable = F.col("status") == OK
    sources = scan.report.join(
        graph.last_ids.withColumnRenamed("scope", "file_path"), "file_path", "left"
    )
    sources = sources.withColumn(
        "last_id",
        F.when(readable, F.coalesce("last_id", F.lit(conversion.graph.start_id))),
    )
    placed = graph.elements.selectExpr("*", "scope || '.osm' AS file_path")
    names = scan.report.filter(readable).selectExpr("file_path || '.osm' AS file_path")
    documents = write_documents(store, DOCUMENTS_TABLE, placed, conversion.xml, names)
    return store.commit(
        {DOCUMENTS_TABLE: documents, "sources": sources, "skipped": skipped}
        | _build_audit_tables(graph, conversion)
    )


def convert_each_layer(
    features: DataFrame,
    output: str,
    conversion: Conversion = Conversion(),
    force: bool = False,
) -> Store:
    """Export each layer to a sub-folder of its own, in order of name, with ids that continue from the layer before.

    The result is that of one run per layer, each ``continuing`` the last, but any number of layers share
    one set of Spark stages. The table ``layers`` saves each one's ``start_id``, ``last_id`` and ``folder``.
    """
    store = Store.create(features.sparkSession, output, force)
    start = conversion.graph.start_id
    graph, skipped = layers_to_graph(
        features.withColumn("scope", F.col("layer")), conversion, restart_ids=False
    )
    # One narrow row per layer passes through this window.
    in_order = Window.orderBy("scope")
    layers = (
        features.selectExpr("layer AS scope")
        .distinct()
        .join(graph.last_ids, "scope", "left")
    )
    layers = layers.withColumn(
        "last_id",
        F.coalesce(F.last("last_id", ignorenulls=True).over(in_order), F.lit(start)),
    )
    folder = F.concat(F.lit("layer="), F.url_encode("scope")).alias("folder")
    start_id = F.lag("last_id", 1, start).over(in_order).alias("start_id")
    layers = broadcast_if_small(layers.select("scope", start_id, "last_id", folder))

    graph = replace(graph, elements=graph.elements.join(layers, "scope"))
    placed = assign_documents_in_creation_order(
        graph, F.col("start_id"), conversion.elements_per_document
    )
    path = F.format_string(f"%s/{DOCUMENT_NAME}", "folder", "document").alias(
        "file_path"
    )
    firsts = layers.withColumn("document", F.lit(0)).select(path)
    documents = write_documents(
        store, DOCUMENTS_TABLE, placed.select("*", path), conversion.xml, firsts
    )
    tables = {
        DOCUMENTS_TABLE: documents,
        "layers": layers.withColumnRenamed("scope", "layer"),
        "skipped": skipped,
    }
    return store.commit(
        tables | _build_audit_tables(graph, conversion),
        notes=_id_range(graph, conversion),
    )


def convert_in_runs(
    features: DataFrame,
    output: str,
    runs: int,
    conversion: Conversion = Conversion(),
    force: bool = False,
) -> list[Store]:
    """Export as ``convert_each_layer`` does, in separate runs that take even shares of the layers in order of name.

    Run n commits to ``<output>/run-<n>``, and starts from the last id that it reads from the record of the run
    before. There are never more runs than layers.
    """
    spark = features.sparkSession
    layers, count = number_rows(
        features.select("layer").distinct(), ["layer"], "place", first=0
    )
    shares = layers.groupBy(F.floor(F.col("place") * runs / max(count, 1))).agg(
        F.min("layer"), F.max("layer")
    )
    stores = []
    for number, (_, first, last) in enumerate(
        sorted(shares.collect()) or [(0, "", "")], start=1
    ):
        own = (
            conversion.continuing(Store(spark, f"{output}/run-{number - 1}"))
            if stores
            else conversion
        )
        share = features.filter(F.col("layer").between(first, last))
        stores.append(convert_each_layer(share, f"{output}/run-{number}", own, force))
    return stores


def convert_database(
    spark: SparkSession,
    source: DatabaseSource,
    output: str,
    conversion: Conversion = Conversion(),
    force: bool = False,
) -> Store:
    """Convert a table or query of a database, which is read once."""
    Store.create(spark, output, force)
    return convert_layers(
        checkpoint(read_database(spark, source)), output, conversion, force
    )


def export_addresses(
    addresses: DataFrame,
    rules: TagRules,
    output: str,
    conversion: Conversion = Conversion(),
    force: bool = False,
) -> Store:
    """Export a typed table of address points as tagged nodes, in order of ``gid`` and unfiltered."""
    require_columns(addresses, ["gid", *ADDRESS_FIELDS, "geom"], "addresses")
    return _export_table(
        addresses,
        address_tags(rules, keep_blank_number=True),
        output,
        conversion,
        force,
    )


def export_centerlines(
    centerlines: DataFrame,
    rules: TagRules,
    output: str,
    conversion: Conversion = Conversion(),
    force: bool = False,
) -> Store:
    """Export a typed table of street segments as named ways, classified if it has a ``subtype`` column."""
    classified = "subtype" in map(str.lower, centerlines.columns)
    require_columns(
        centerlines,
        ["gid", *CENTERLINE_FIELDS, *(["sha_class"] if classified else []), "geom"],
        "centerlines",
    )
    return _export_table(
        centerlines,
        centerline_tags(rules) | (road_tags() if classified else {}),
        output,
        conversion,
        force,
    )


def export_graph(
    graph: DataFrame,
    output: str,
    xml: XmlOptions = XmlOptions(),
    elements_per_document: int = ELEMENTS_PER_DOCUMENT,
    min_documents: int = 1,
    force: bool = False,
) -> Store:
    """Write an existing graph unchanged, as self-contained documents of about even size."""
    store = Store.create(graph.sparkSession, output, force)
    graph, size = checkpoint_with_count(graph)
    documents = max(math.ceil(size / elements_per_document), min_documents)
    placed = assign_documents(graph, F.pmod(F.xxhash64("kind", "id"), documents))
    return store.commit(
        {DOCUMENTS_TABLE: write_documents(store, DOCUMENTS_TABLE, placed, xml)}
    )


def layers_to_graph(
    features: DataFrame,
    conversion: Conversion = Conversion(),
    order: Sequence[str] = ("layer", "feature_id"),
    restart_ids: bool = True,
) -> tuple[Graph, DataFrame]:
    """Run the translation and build the graph; also give the skipped features with their ``verdict``.

    Features that have a ``scope`` column form one graph per value, each with ids from the start if ``restart_ids``.
    """
    translation = conversion.translation
    features = features.filter(translation.keep_layer(F.col("layer")))
    if hooks := translation.layer_hooks(features):
        layers = [
            hook(name, features.filter(F.col("layer") == name))
            for name, hook in hooks.items()
        ]
        others = features.filter(~F.col("layer").isin(*hooks))
        features = union_layers(
            [others, *[layer for layer in layers if layer is not None]]
        )
    judged = translation.on_features(features).withColumn(
        "verdict", feature_validation_status()
    )
    usable = to_degrees(
        judged.filter(F.col("verdict") == STATUS_KEPT), conversion.systems
    )
    tagged = usable.select("*", compute_once(tags=pairs_to_tags(F.col("attrs"))))
    tagged = tagged.withColumn("tags", translation.on_tags(F.col("tags")))

    scoped = "scope" in features.columns
    built = translation.after_features(
        tagged if scoped else tagged.withColumn("scope", F.lit(""))
    )
    graph = build_graph(
        built, order, conversion.graph, restart_ids=scoped and restart_ids
    )
    edited = translation.before_output(graph.elements)
    if edited is not graph.elements:
        graph = replace(graph, elements=checkpoint(edited))
    return graph, judged.filter(F.col("verdict") != STATUS_KEPT)


def union_layers(layers: Sequence[DataFrame]) -> DataFrame:
    """Several feature tables as one. Columns that a table lacks are null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), layers
    )


def _scan_convertible_files(
    conversion: Conversion, files: DataFrame, encoding: str
) -> Scan:
    """Read the files, and set aside those with a wanted layer that this conversion could not handle."""
    scan = scan_layers(files, encoding)
    systems = conversion.systems
    wanted = scan.chunks.filter(conversion.translation.keep_layer(layer_name()))
    overridden = (
        F.lit(True)
        if isinstance(systems, SourceSystem)
        else layer_name().isin(*(systems or {}))
    )
    lacking = missing_fields(
        wanted, conversion.translation.required_fields, any_case=False
    )
    return scan.rejecting(lacking.union(report_invalid_crs(wanted.filter(~overridden))))


def _scan_to_features(scan: Scan) -> DataFrame:
    return (
        scan.records("prj")
        .withColumn("layer", layer_name())
        .withColumnRenamed("record_no", "feature_id")
    )


def _export_table(
    rows: DataFrame,
    tags: dict[str, Column],
    output: str,
    conversion: Conversion,
    force: bool,
) -> Store:
    """Typed columns become tags directly, without a detour through a map of attributes."""
    if conversion.translation != Translation():
        raise ValueError(
            "this export has its own translation; use convert_layers to supply another"
        )
    store = Store.create(rows.sparkSession, output, force)
    features = rows.filter(feature_validation_status() == STATUS_KEPT).withColumns(
        {"scope": F.lit(""), "tags": non_null_tags(tags)}
    )
    return _commit_export(
        store,
        build_graph(
            to_degrees(features, conversion.systems), ["gid"], conversion.graph
        ),
        conversion,
    )


def _commit_export(
    store: Store, graph: Graph, conversion: Conversion, **reports: DataFrame
) -> Store:
    """The last id is saved in the same commit as the documents, so it exists only for a complete export."""
    placed = assign_documents_in_creation_order(
        graph, conversion.graph.start_id, conversion.elements_per_document
    )
    documents = write_documents(store, DOCUMENTS_TABLE, placed, conversion.xml)
    return store.commit(
        {DOCUMENTS_TABLE: documents, **reports}
        | _build_audit_tables(graph, conversion),
        notes=_id_range(graph, conversion),
    )


def _build_audit_tables(graph: Graph, conversion: Conversion) -> dict[str, DataFrame]:
    return {"overwritten": graph.overwritten()} | (
        {"origins": graph.origins()} if conversion.trace else {}
    )


def _id_range(graph: Graph, conversion: Conversion) -> dict[str, int]:
    start = conversion.graph.start_id
    return {"start_id": start, "last_id": start + conversion.graph.step * graph.issued}
