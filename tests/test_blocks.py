"""Tests for the independent blocks stored with footprints, which limit re-cleaning after an edit to its block."""

from lotline.operators import patches
from lotline.plans import refresh_cleaning
from tests.support.shapes import box, make_footprints_df, polygon

YARD_WITH_KIOSK = [
    polygon(box(0, 0, 40, 30), box(15, 10, 25, 20)),
    polygon(box(16, 11, 24, 19)),
]
NEARLY_ATTACHED = [
    polygon(box(100, 0, 110, 10)),
    polygon(box(110.5, 0, 120, 10)),
    polygon(box(100, 0, 110, 10)),
]
TOWN = [
    *YARD_WITH_KIOSK,
    *NEARLY_ATTACHED,
    polygon(box(122, 0, 130, 10)),
    None,
    polygon(),
]
EXPECTED_BLOCKS = {
    (1, 2): (-0.5, -0.5, 40.5, 30.5),
    (3, 4, 5): (99.5, -0.5, 120.5, 10.5),
    (6,): (121.5, -0.5, 130.5, 10.5),
    (7,): None,
    (8,): None,
}


def extents_by_members(spark) -> dict:
    footprints_df = make_footprints_df(spark, *TOWN)
    rows = refresh_cleaning._assign_blocks(footprints_df, 0.5).orderBy("gid").collect()
    assert [(row.gid, row.geom) for row in rows] == footprints_df.orderBy(
        "gid"
    ).collect()
    gids_by_block = {
        key: tuple(row.gid for row in rows if row[2:] == key)
        for key in {row[2:] for row in rows}
    }
    assert all(block_id in gids for (block_id, _), gids in gids_by_block.items())
    return {gids: extent for (_, extent), gids in gids_by_block.items()}


def test_small_blocks_are_assigned_without_a_join(spark, monkeypatch):
    monkeypatch.delattr(refresh_cleaning, "box_join")
    assert extents_by_members(spark) == EXPECTED_BLOCKS


def test_block_assignment_is_unchanged_when_patch_vertex_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(patches, "MAX_PATCH_VERTICES", 5)
    assert extents_by_members(spark) == EXPECTED_BLOCKS
