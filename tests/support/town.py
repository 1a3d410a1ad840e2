"""Synthetic test data for a street of a few lots, each exercising one conflation rule."""

from tests.support.projection_model import to_web_mercator
from tests.support.shapes import address, box, make_footprints_df, make_df, polygon

EAST, NORTH = 1_400_000, 570_000


def lot_ring(xmin, ymin, xmax, ymax) -> list:
    return box(EAST + xmin, NORTH + ymin, EAST + xmax, NORTH + ymax)


def address_at(gid, x, y, **fields) -> dict:
    return address(gid, EAST + x, NORTH + y, **fields)


FOOTPRINTS = [
    polygon(lot_ring(0, 0, 40, 30)),
    polygon(lot_ring(40, 0, 60, 30)),
    polygon(lot_ring(100, 0, 140, 30), lot_ring(115, 10, 125, 20)),
    polygon(lot_ring(200, 0, 240, 30)),
    None,
]

MAPPED_POLYGONS = [
    (1, "no", "", to_web_mercator(polygon(lot_ring(230, 20, 270, 60)))),
    (2, "yes", "12", to_web_mercator(polygon(lot_ring(300, 0, 340, 30)))),
    (3, "", None, to_web_mercator(polygon(lot_ring(-500, -500, 900, 500)))),
    (4, "yes", "9", None),
]

# Each entry is (address row, expected ``fate`` value, gid of the building it is attached to).
ADDRESSES = [
    (address_at(1, 40, 15), "attached", 1),
    (address_at(2, 40, 15, addr_numbe=1), "repeat", None),
    (address_at(3, 50, 15), "shared_addresses", None),
    (address_at(4, 120, 15), "empty_lot", None),
    (address_at(5, 120, 15), "empty_lot", None),
    (address_at(6, 115, 15), "attached", 3),
    (address_at(7, 205, 5), "for_existing", None),
    (address_at(8, 260, 50), "for_existing", None),
    (address_at(9, 320, 15), "already_addressed", None),
    (address(10), "empty_lot", None),
]


def make_town_dfs(spark) -> tuple:
    """Create the footprint, raw address and mapped polygon DataFrames.

    Includes one extra address that the import filter rejects because it has a unit.
    """
    addresses = [row for row, _, _ in ADDRESSES] + [address_at(11, 5, 5, addr_unit="B")]
    return (
        make_footprints_df(spark, *FOOTPRINTS),
        make_df(spark, "raw_addresses", addresses),
        make_df(spark, "mapped_polygons", MAPPED_POLYGONS),
    )
