"""Write graphs as well-formed, self-contained OSM 0.6 XML documents."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import hash_key
from lotline.functions.geometry import format_plain_decimal
from lotline.kernels.batches import flat_map_rows
from lotline.operators.components import propagate_labels
from lotline.operators.elements import (
    ELEMENT_KEY,
    ELEMENT_SCHEMA,
    KINDS,
    NODE,
    RELATION,
    WAY,
    filter_by_kind,
    explode_references,
)
from lotline.operators.graph import Graph
from lotline.operators.skew import sift
from lotline.runtime import (
    checkpoint,
    checkpoint_with_count,
    without_size_estimate,
    task_count,
)
from lotline.sinks.files import write_files
from lotline.sinks.store import Store
from lotline.sources.files import CHUNK_BYTES
from lotline.sources.formats.chunks import Blob
from lotline.sources.formats.osm_xml import decode_osm_xml, split_osm_xml

GENERATOR = "lotline"
MODIFY = "modify"

# Roughly the largest document that a desktop map editor handles comfortably.
ELEMENTS_PER_DOCUMENT = 30_000

DOCUMENT_NAME = "part-%05d.osm"

# XML parsers normalize raw tabs and line breaks in attributes to spaces, so escape those too.
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\\t": "&#9;",
    "\\n": "&#10;",
    "\\r": "&#13;",
}
_INVALID_XML_CHARS = r"\x00-\x1F\x{FFFE}\x{FFFF}"


@dataclass(frozen=True)
class XmlOptions:
    """Metadata written to each document. By default, documents tell editors not to upload them."""

    forbid_upload: bool = True
    version: int | None = None
    timestamp: datetime | None = None


def assign_documents(
    graph: DataFrame, default_document: Column, by_id: bool = False
) -> DataFrame:
    """Return one row per element and ``document`` number that must contain it.

    Relations and unreferenced elements are assigned to their ``default_document``. An element's direct
    and transitive references are copied to every document that contains it.

    Set ``by_id`` only if ``default_document`` depends solely on the id within a scope. Cross-document references
    can then be detected from the id, and elements they do not target keep their default document without a shuffle.
    """
    passthrough_cols = [
        f"`{name}`"
        for name in graph.columns
        if by_id and name not in ("scope", *ELEMENT_SCHEMA)
    ]
    graph = graph.withColumn("_home", default_document.cast("long"))
    if graph.filter(F.col("kind") != NODE).isEmpty():
        return graph.withColumnRenamed("_home", "document")

    def join_referencing_documents(
        elements: DataFrame, references: DataFrame
    ) -> DataFrame:
        joined = elements.join(
            references.select(*ELEMENT_KEY, "document").distinct(), ELEMENT_KEY, "left"
        )
        return joined.withColumn("document", F.coalesce("document", "_home"))

    def assign_kind(kind: str, *parents: DataFrame) -> DataFrame:
        references = filter_by_kind(
            explode_references(
                reduce(DataFrame.unionByName, parents), "document", *passthrough_cols
            ),
            kind,
        )
        if not by_id:
            return join_referencing_documents(filter_by_kind(graph, kind), references)
        cross_document_ids, count = checkpoint_with_count(
            references.filter(~default_document.eqNullSafe(F.col("document"))).select(
                "id"
            )
        )
        # Apply the same prefilter to both sides, so a false positive still joins with all of its references.
        candidates, local_elements = sift(
            filter_by_kind(graph, kind), cross_document_ids, "id", count
        )
        references, _ = sift(references, cross_document_ids, "id", count)
        return join_referencing_documents(candidates, references).unionByName(
            local_elements.withColumn("document", F.col("_home"))
        )

    relations = filter_by_kind(graph, RELATION).withColumn(
        "node", hash_key("scope", "id")
    )
    relation_edges = filter_by_kind(
        explode_references(relations, "node AS src"), RELATION
    ).withColumn("dst", hash_key("scope", "id"))
    labels = propagate_labels(
        relations.selectExpr("node", "_home AS label"), relation_edges
    )
    relations = checkpoint(
        relations.join(labels.withColumnRenamed("label", "document"), "node").drop(
            "node"
        )
    )
    ways = checkpoint(assign_kind(WAY, relations))
    return (
        assign_kind(NODE, ways, relations)
        .unionByName(ways)
        .unionByName(relations)
        .drop("_home")
    )


def assign_documents_in_creation_order(
    graph: Graph, start_id: int | Column, elements_per_document: int | None
) -> DataFrame:
    """Run ``assign_documents`` on a new graph, grouping elements by creation order. A size of None gives one document."""
    if elements_per_document is None or graph.issued <= elements_per_document:
        return graph.elements.withColumn("document", F.lit(0))
    default_document = F.floor(
        (F.abs(F.col("id") - start_id) - 1) / elements_per_document
    )
    return assign_documents(graph.elements, default_document, by_id=True)


def write_documents(
    store: Store,
    name: str,
    elements: DataFrame,
    options: XmlOptions = XmlOptions(),
    file_paths: DataFrame | None = None,
) -> DataFrame:
    """Return a document manifest for the caller to commit as ``name``. The commit triggers the file writes.

    ``elements`` are routed to files by their ``document`` number or ``file_path``. Files in ``file_paths``
    (document 0 by default) are written even if they have no elements. The output folder depends only on
    the next commit, so a retry overwrites the files of an incomplete attempt.
    Elements whose ``modified`` column is true are marked as edited.
    """
    if "file_path" not in elements.columns:
        elements = elements.withColumn(
            "file_path", F.format_string(DOCUMENT_NAME, "document")
        )
    if file_paths is None:
        file_paths = store.spark.sql("SELECT ? AS file_path", [DOCUMENT_NAME % 0])
    modified = F.col("modified") if "modified" in elements.columns else F.lit(False)
    sort_keys = {
        "rank": F.array_position(F.lit(KINDS), F.col("kind")),
        "age": F.abs("id"),
        "id": F.col("id"),
    }
    fragments = elements.withColumns(
        sort_keys | {"data": _element_xml(options, modified)}
    ).select("file_path", *sort_keys, "data")
    fragments = fragments.unionByName(
        file_paths.selectExpr("file_path", "'' AS data"), allowMissingColumns=True
    )

    upload_attr = ' upload="false"' if options.forbid_upload else ""
    header = f'<?xml version="1.0" encoding="UTF-8"?>\n<osm version="0.6"{upload_attr} generator="{GENERATOR}">\n'
    folder = f"{name}/v{store.version + 1:06d}"
    manifest = write_files(
        fragments,
        f"{store.root.uri}/{folder}",
        list(sort_keys),
        header.encode(),
        b"</osm>\n",
    )
    return manifest.withColumn("folder", F.lit(folder))


def committed_documents(
    store: Store, name: str, scope: Column | None = None
) -> DataFrame:
    """Return the ``uri`` and ``size`` of each document committed as ``name``, and the ``scope`` for its elements."""
    uri = F.concat_ws("/", F.lit(store.root.uri), "folder", "file_path").alias("uri")
    return store.read(name).select(
        (F.lit("") if scope is None else scope).alias("scope"), uri, "size"
    )


def read_documents(documents: DataFrame) -> DataFrame:
    """Parse ``committed_documents`` into elements, with ``version``, ``timestamp`` and ``action`` as strings."""

    def parse_elements(document: dict):
        for chunk in split_osm_xml(
            Blob(document["uri"], 0, document["size"], None), {}, CHUNK_BYTES
        ):
            for element in decode_osm_xml(chunk).records:
                element["scope"] = document["scope"]
                yield element

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ELEMENT_SCHEMA.items()
    )
    repartitioned = documents.repartition(task_count(documents.sparkSession))
    return without_size_estimate(
        flat_map_rows(
            repartitioned,
            parse_elements,
            f"scope string, {schema}, version string, timestamp string, action string",
        )
    )


def read_graph(documents: DataFrame) -> DataFrame:
    """Read documents and deduplicate their elements, recording the number of occurrences in ``copies``."""
    elements = read_documents(documents)
    value_aggs = [
        F.any_value(name).alias(name)
        for name in elements.columns
        if name not in ELEMENT_KEY
    ]
    # Elements are unique within a document, so map-side aggregation would sort every row twice for no benefit.
    return (
        elements.repartition(*ELEMENT_KEY)
        .groupBy(ELEMENT_KEY)
        .agg(*value_aggs, F.count("*").cast("int").alias("copies"))
    )


def _xml_escape_sql(text: str) -> str:
    """Return SQL that escapes ``text`` as an attribute value. Characters invalid in XML 1.0 become U+FFFD."""
    escaped = reduce(
        lambda acc, escape: "replace({}, '{}', '{}')".format(acc, *escape),
        _ESCAPES.items(),
        text,
    )
    sanitized = f"regexp_replace({escaped}, r'[{_INVALID_XML_CHARS}]', '\N{REPLACEMENT CHARACTER}')"
    return f"""IF({text} RLIKE r'[&<>"{_INVALID_XML_CHARS}]', {sanitized}, coalesce({text}, ''))"""


def _element_xml(options: XmlOptions, modified: Column) -> Column:
    metadata_attrs = ' visible="true"'
    if options.version is not None:
        metadata_attrs += f' version="{options.version:d}"'
    if options.timestamp is not None:
        timestamp = (
            options.timestamp.astimezone(UTC)
            if options.timestamp.tzinfo
            else options.timestamp
        )
        metadata_attrs += f' timestamp="{timestamp:%Y-%m-%dT%H:%M:%SZ}"'
    coordinate_attrs = [
        F.concat(F.lit(f' {axis}="'), format_plain_decimal(F.col(axis)), F.lit('"'))
        for axis in ("lat", "lon")
    ]

    node_ref = """concat('<nd ref="', m.ref, '"/>')"""
    kind = _xml_escape_sql("m.kind")
    role = _xml_escape_sql("m.role")
    member = f"""concat('<member type="', {kind}, '" ref="', m.ref, '" role="', {role}, '"/>')"""
    tag = f"""concat('<tag k="', {_xml_escape_sql("t.key")}, '" v="', {_xml_escape_sql("t.value")}, '"/>')"""
    return F.concat_ws(
        "",
        F.expr(f"""concat('<', kind, ' id="', id, '"{metadata_attrs}')"""),
        F.when(modified, f' action="{MODIFY}"'),
        *coordinate_attrs,
        F.lit(">"),
        F.expr(f"transform(members, m -> IF(kind = '{WAY}', {node_ref}, {member}))"),
        F.expr(f"transform(map_entries(tags), t -> {tag})"),
        F.expr("concat('</', kind, '>\\n')"),
    )
