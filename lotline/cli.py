"""Command-line interface. Run ``python -m lotline --help``, or pass ``__main__.py`` to ``spark-submit``."""

import argparse
from collections.abc import Sequence
from datetime import datetime
from pathlib import PurePosixPath
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from lotline.functions.projection import STATE_PLANE, WGS84
from lotline.functions.rules import (
    BUILT_IN_RULES,
    PLACE_KEYS,
    TagRules,
    rules_from_table,
)
from lotline.operators.cleaning import DEFAULT_TOLERANCE
from lotline.operators.conflation import DATASETS
from lotline.operators.features import SourceSystem
from lotline.operators.graph import CONFLICT_RULES, GraphOptions
from lotline.paths import SharedPath
from lotline.plans.building_edits import export_building_edits
from lotline.plans.clean import clean_shapefiles
from lotline.plans.convert import (
    Conversion,
    convert_database,
    convert_each_file,
    convert_source,
)
from lotline.plans.importer import Import, ImportSettings
from lotline.plans.load import load_map, unite_layers, validate_files
from lotline.plans.local_extracts import TILE_DEGREES, export_tile_extracts
from lotline.plans.review_packages import TILE_SIDE, export_packages
from lotline.plans.script import run_script
from lotline.plans.translations import (
    Translation,
    address_translation,
    centerline_translation,
    import_translation,
)
from lotline.runtime import get_session
from lotline.sinks.geoparquet import export_table
from lotline.sinks.osm_xml import ELEMENTS_PER_DOCUMENT, XmlOptions
from lotline.sinks.store import Store
from lotline.sinks.wkt_tables import write_wkt_csv
from lotline.sources.database import DatabaseSource
from lotline.sources.files import list_files
from lotline.sources.tables import read_conflation_inputs, read_parquet

_TRANSLATIONS = {
    "addresses": (address_translation, "standalone"),
    "centerlines": (centerline_translation, "centerline"),
    "import": (import_translation, "import"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the location of each output table."""
    args = _build_parser().parse_args(argv)
    store = args.job(get_session(), args)
    for name in store.names:
        print(name, *store.folders(name))


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = Store.create(spark, args.output, args.force)
    return store.commit({"files": validate_files(list_files(spark, args.source))})


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> Store:
    return clean_shapefiles(
        spark, args.source, args.output, args.tolerance, args.srid, args.force
    )


def _run_import(spark: SparkSession, args: argparse.Namespace) -> Store:
    job = Import(
        spark, args.output, _build_import_settings(spark, args), args.force, args.resume
    )
    if args.addresses or args.map:
        if not (args.addresses and args.map):
            raise ValueError("--addresses and --map go together")
        return job.from_named_files(args.source, args.addresses, args.map)
    return (
        job.from_tables(*read_conflation_inputs(spark, args.source))
        if args.tables
        else job.from_files(args.source)
    )


def _run_package(spark: SparkSession, args: argparse.Namespace) -> Store:
    import_store = Store(spark, args.source)
    settings = ImportSettings(
        rules=_load_tag_rules(spark, args, "import"), srid=args.srid
    )
    datasets = {name: import_store.read(name) for name in DATASETS}
    return export_packages(datasets, args.output, args.side, settings, args.force)


def _run_convert(spark: SparkSession, args: argparse.Namespace) -> Store:
    job = convert_each_file if args.each_file else convert_source
    return job(
        spark,
        args.source,
        args.output,
        _build_conversion(spark, args),
        args.encoding,
        args.force,
    )


def _run_convert_database(spark: SparkSession, args: argparse.Namespace) -> Store:
    geometry = tuple(args.geometry) if len(args.geometry) > 1 else args.geometry[0]
    source = DatabaseSource(
        url=args.source,
        table=args.table,
        query=args.query,
        geometry=geometry,
        key=args.key,
        order=args.order,
    )
    return convert_database(
        spark, source, args.output, _build_conversion(spark, args), args.force
    )


def _run_edit_buildings(spark: SparkSession, args: argparse.Namespace) -> Store:
    return export_building_edits(
        spark, args.source, args.output, _build_import_settings(spark, args), args.force
    )


def _run_cut(spark: SparkSession, args: argparse.Namespace) -> Store:
    return export_tile_extracts(
        load_map(spark, args.source), args.output, args.side, args.force
    )


def _run_unite(spark: SparkSession, args: argparse.Namespace) -> Store:
    return unite_layers(spark, args.source, args.output, args.encoding, args.force)


def _run_geoparquet(spark: SparkSession, args: argparse.Namespace) -> Store:
    table_name = PurePosixPath(args.source).stem
    return export_table(
        read_parquet(spark, args.source), table_name, args.output, args.srid, args.force
    )


def _run_csv(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = Store.create(spark, args.output, args.force)
    csv_dir = f"{store.attempt()}/{PurePosixPath(args.source).stem}.csv"
    write_wkt_csv(
        read_parquet(spark, args.source), f"{store.root.uri}/{csv_dir}", args.with_srid
    )
    print("csv", f"{store.root.uri}/{csv_dir}")
    return store.commit(notes={"csv": csv_dir})


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> Store:
    script = SharedPath(spark, args.source).read_text()
    table_paths = dict(table.split("=", 1) for table in args.table)
    store = Store.create(spark, args.output, args.force)
    attempt_dir = store.attempt()
    for name in run_script(
        spark, script, table_paths, f"{store.root.uri}/{attempt_dir}"
    ):
        print(name, f"{store.root.uri}/{attempt_dir}/{name}")
    return store.commit(notes={"script_tables": attempt_dir})


def _run_report(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = Store.create(spark, args.output, args.force)
    return store.commit(
        {"report": resolve_name(f"lotline.queries.{args.name}")(spark, args.source)}
    )


def _build_import_settings(
    spark: SparkSession, args: argparse.Namespace
) -> ImportSettings:
    return ImportSettings(
        rules=_load_tag_rules(spark, args, "import"),
        tolerance=args.tolerance,
        srid=args.srid,
        elements_per_document=args.elements_per_document or None,
    )


def _load_tag_rules(
    spark: SparkSession, args: argparse.Namespace, rule_set: str
) -> TagRules:
    rules = (
        rules_from_table(spark.read.parquet(args.rules), rule_set)
        if args.rules
        else BUILT_IN_RULES[rule_set]
    )
    place_tags = {
        key: value
        for key, value in zip(PLACE_KEYS, (args.city, args.state, args.country))
        if value
    }
    return rules.with_constants(
        place_tags | dict(tag.split("=", 1) for tag in args.tag)
    ).require_place()


def _build_conversion(spark: SparkSession, args: argparse.Namespace) -> Conversion:
    if args.translation in _TRANSLATIONS:
        build_translation, rule_set = _TRANSLATIONS[args.translation]
        translation = build_translation(_load_tag_rules(spark, args, rule_set))
    else:
        translation = (
            resolve_name(args.translation) if args.translation else Translation()
        )
    conversion = Conversion(
        translation=translation.only_layers(*args.layer) if args.layer else translation,
        systems=SourceSystem(args.proj, args.epsg) if args.proj or args.epsg else None,
        graph=GraphOptions(
            args.digits,
            args.snap_digits,
            args.start_id,
            args.count_upward,
            args.on_conflict,
        ),
        xml=XmlOptions(not args.allow_upload, args.element_version, args.timestamp),
        elements_per_document=args.elements_per_document or None,
        trace=args.trace,
    )
    return (
        conversion.continuing(Store(spark, args.continue_from))
        if args.continue_from
        else conversion
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lotline")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job, description: str, source_help: str, *option_groups
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=description, description=description)
        sub.set_defaults(job=job)
        sub.add_argument("source", help=source_help)
        sub.add_argument("output", help="the folder to commit results to")
        sub.add_argument(
            "--force",
            action="store_true",
            help="supersede output that is already there",
        )
        for add_options in option_groups:
            add_options(sub.add_argument)
        return sub

    add_command("validate", _run_validate, "check delivered files", "a folder")
    add_command(
        "clean",
        _run_clean,
        "clean building outlines",
        "a shapefile or a folder of them",
        _add_cleaning_options,
    )

    sub = add_command(
        "import",
        _run_import,
        "run the import",
        "a folder of districts",
        _add_cleaning_options,
        _add_export_options,
    )
    sub.add_argument(
        "--tables",
        action="store_true",
        help="the source holds Parquet input tables instead",
    )
    sub.add_argument(
        "--addresses",
        help="an address shapefile; the source is then a building shapefile",
    )
    sub.add_argument("--map", help="the map extract that goes with those two")
    sub.add_argument(
        "--resume", action="store_true", help="go on from the last finished stage"
    )

    sub = add_command(
        "package",
        _run_package,
        "cut an import into packages by tile",
        "an import's output",
        _add_tag_options,
    )
    sub.add_argument(
        "--side",
        type=int,
        default=TILE_SIDE,
        help="the side of a tile, in the units of the data",
    )
    sub.add_argument(
        "--srid", type=int, default=STATE_PLANE, help="the EPSG code of the city's data"
    )

    converter_options = _add_export_options, _add_conversion_options
    sub = add_command(
        "convert",
        _run_convert,
        "convert layers to OSM XML",
        "a file, archive or folder",
        *converter_options,
    )
    sub.add_argument(
        "--each-file", action="store_true", help="write one document per source file"
    )
    sub.add_argument("--encoding", default="utf-8", help="for layers that name none")

    sub = add_command(
        "convert-database",
        _run_convert_database,
        "convert a table or query",
        "a JDBC URL",
        *converter_options,
    )
    source_group = sub.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--table")
    source_group.add_argument("--query")
    sub.add_argument("--key", help="a unique integer column, to split the read by")
    sub.add_argument(
        "--order",
        nargs="+",
        default=[],
        help="without a key, the columns that order the features",
    )
    sub.add_argument(
        "--geometry",
        required=True,
        nargs="+",
        help="a column of WKB, WKT or GeoJSON, or x and y columns",
    )

    description = "write addresses as tag edits on mapped buildings"
    add_command(
        "edit-buildings",
        _run_edit_buildings,
        description,
        "a folder of districts",
        _add_cleaning_options,
        _add_export_options,
    )

    sub = add_command(
        "cut",
        _run_cut,
        "cut a map into local extracts by tile",
        "an OSM PBF or XML file",
    )
    sub.add_argument(
        "--side",
        type=float,
        default=TILE_DEGREES,
        help="the side of a tile, in degrees",
    )

    sub = add_command(
        "unite",
        _run_unite,
        "load layers of any systems into one table in degrees",
        "a folder of layers",
    )
    sub.add_argument("--encoding", default="utf-8", help="for layers that name none")

    sub = add_command(
        "geoparquet",
        _run_geoparquet,
        "write a table as GeoParquet",
        "a Parquet table with a geom column",
    )
    sub.add_argument(
        "--srid",
        type=int,
        default=WGS84,
        help="the EPSG code of the table, if no row declares one",
    )

    sub = add_command(
        "csv",
        _run_csv,
        "write a table as CSV with well-known text",
        "a Parquet table with a geom column",
    )
    sub.add_argument(
        "--with-srid", action="store_true", help="begin each text with its EPSG code"
    )

    sub = add_command(
        "sql",
        _run_sql,
        "run a script of spatial SQL statements",
        "a file of statements",
    )
    sub.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a Parquet table to read",
    )

    sub = add_command(
        "report",
        _run_report,
        "store a ready-made report",
        "a folder of Parquet input tables",
    )
    sub.add_argument(
        "--name", required=True, help="such as streets.audit_unknown_codes"
    )
    return parser


def _add_cleaning_options(add_argument) -> None:
    add_argument(
        "--tolerance",
        type=float,
        default=DEFAULT_TOLERANCE,
        help="how far a simplified wall may move",
    )
    add_argument(
        "--srid", type=int, default=STATE_PLANE, help="the EPSG code of the city's data"
    )


def _add_tag_options(add_argument) -> None:
    add_argument(
        "--rules",
        help="a Parquet table of tag rules, to use instead of the built-in ones",
    )
    add_argument(
        "--tag",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a further tag for every street",
    )
    for key in PLACE_KEYS:
        add_argument(
            f"--{key.removeprefix('addr:')}",
            help=f"{key}; needed to tag streets, unless the rules give it",
        )


def _add_export_options(add_argument) -> None:
    _add_tag_options(add_argument)
    add_argument(
        "--elements-per-document",
        type=int,
        default=ELEMENTS_PER_DOCUMENT,
        help="0 writes a single document",
    )


def _add_conversion_options(add_argument) -> None:
    add_argument(
        "--translation",
        help=f"{', '.join(_TRANSLATIONS)}, or module:name of your own Translation",
    )
    add_argument(
        "--layer",
        action="append",
        help="convert only this layer; may be given several times",
    )
    add_argument("--proj", help="the source's coordinate system as a PROJ string")
    add_argument(
        "--epsg", type=int, help="the source's coordinate system as an EPSG code"
    )
    add_argument(
        "--digits",
        type=int,
        default=GraphOptions.digits,
        help="decimals that positions keep",
    )
    add_argument(
        "--snap-digits",
        type=int,
        default=GraphOptions.snap_digits,
        help="decimals at which vertices share a node",
    )
    add_argument("--start-id", type=int, default=0)
    add_argument(
        "--continue-from",
        metavar="FOLDER",
        help="an earlier export whose ids to continue",
    )
    add_argument("--count-upward", action="store_true", help="issue rising ids")
    add_argument(
        "--on-conflict",
        choices=CONFLICT_RULES,
        default="last",
        help="which point feature tags a shared node",
    )
    add_argument(
        "--trace",
        action="store_true",
        help="also store which element each feature became",
    )
    add_argument("--allow-upload", action="store_true", help="leave out upload=false")
    add_argument("--element-version", type=int)
    add_argument("--timestamp", type=datetime.fromisoformat)
