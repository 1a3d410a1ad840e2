"""Tests that interior points computed in batches match ``interior_point``."""

from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.kernels.interiors import tallest_band_points
from lotline.operators.faces import to_interior_points
from tests.support.compare import collect_rows
from tests.support.shapes import box, closed_ring, make_footprints_df, polygon, turned

WIDE_POLYGONS = [
    polygon(box(0, 0, 30, 30), box(10, 5, 20, 25)[::-1]),
    polygon(closed_ring((0, 0), (20, 0), (20, 10), (10, 10), (10, 20), (0, 20))),
]
SPIKED_POLYGON = polygon(closed_ring((0, 0), (10, 0), (10, 1), (1e-9, 1), (0, 50)))


def test_only_slivers_require_fallback_search(spark):
    rings = (
        make_footprints_df(spark, *WIDE_POLYGONS, SPIKED_POLYGON)
        .orderBy("gid")
        .select(G.rings(F.col("geom")))
        .toArrow()[0]
    )
    actual = tallest_band_points(rings.combine_chunks(), 1e-5).to_pylist()
    assert actual == [{"x": 25, "y": 15}, {"x": 5, "y": 15}, None]


def test_batched_points_exactly_match_interior_point(spark):
    footprints_df = make_footprints_df(
        spark,
        *WIDE_POLYGONS,
        SPIKED_POLYGON,
        *map(turned, [*WIDE_POLYGONS, SPIKED_POLYGON]),
        None
    )
    expected_df = footprints_df.select(
        "gid", F.inline(F.array(G.interior_point(G.rings(F.col("geom")))))
    )
    assert sorted(collect_rows(to_interior_points(footprints_df))) == sorted(
        collect_rows(expected_df)
    )
