"""Jobs that clean raw footprints and store the resulting buildings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.geometry import POLYGON_KINDS
from lotline.functions.projection import STATE_PLANE
from lotline.operators.cleaning import DEFAULT_TOLERANCE, clean_layer, number_faces
from lotline.sinks.store import Store
from lotline.sources.files import list_files
from lotline.sources.layers import SHAPEFILE_FORMATS, filter_by_format, scan_layers


def store_clean_buildings(
    footprints: DataFrame,
    output: str,
    tolerance: float = DEFAULT_TOLERANCE,
    srid: int = STATE_PLANE,
    force: bool = False,
) -> Store:
    """Clean a table of footprints, and commit the numbered ``buildings`` and the ``slivers`` to ``output``."""
    store = Store.create(footprints.sparkSession, output, force)
    return store.commit(_build_clean_tables(footprints, tolerance, srid))


def clean_shapefiles(
    spark: SparkSession,
    source: str,
    output: str,
    tolerance: float = DEFAULT_TOLERANCE,
    srid: int = STATE_PLANE,
    force: bool = False,
) -> Store:
    """Clean the polygons in a shapefile, or in all shapefiles under a directory, as one region.

    Commits the result as ``buildings`` and ``slivers``, and the shapefiles that could not be read as ``unreadable``.
    """
    store = Store.create(spark, output, force)
    scan = scan_layers(filter_by_format(list_files(spark, source), SHAPEFILE_FORMATS))
    footprints = (
        scan.records().filter(F.col("geom.kind").isin(POLYGON_KINDS)).select("geom")
    )
    return store.commit(
        _build_clean_tables(footprints, tolerance, srid) | {"unreadable": scan.problems}
    )


def _build_clean_tables(
    footprints: DataFrame, tolerance: float, srid: int
) -> dict[str, DataFrame]:
    faces, slivers = clean_layer(footprints, tolerance, srid)
    return {"buildings": number_faces(faces), "slivers": slivers}
