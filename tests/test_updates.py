"""Tests for late, duplicate and out-of-order edits in batch merges and across streaming restarts."""

from datetime import UTC, date, datetime, timedelta

import pytest

from lotline.functions.rules import TagRules
from lotline.plans.edited_table import (
    compact_edits,
    read_current_rows,
    merge_batch,
    merge_edit_feed,
    init_edited_table,
)
from lotline.plans.refresh_cleaning import merge_footprint_edits, init_cleaning_store
from lotline.plans.refresh_conflation import merge_address_edits, init_conflation_store
from lotline.sinks.layouts import CellLayout, KeyRangeLayout
from lotline.sinks.store import Store
from lotline.streaming import addresses, deliveries, sinks
from lotline.streaming.sinks import run_available_now
from tests.support import file_builders as build
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jts import describe
from tests.support.projection_model import to_web_mercator
from tests.support.shapes import (
    address,
    box,
    make_footprints_df,
    make_df,
    geometry,
    get_pieces,
    polygon,
)
from tests.support.town import EAST, NORTH, address_at, lot_ring, make_town_dfs

START = datetime(2024, 3, 1, tzinfo=UTC)


def make_edit(
    edit_id: int, hour: float, row_or_gid: dict | int, delay_hours: float = 0
) -> dict:
    """Build an edit record: an update if given a row, or a delete if given a gid."""
    timestamps = {
        "edited_at": START + timedelta(hours=hour),
        "received_at": START + timedelta(hours=hour + delay_hours),
    }
    change = (
        {"gid": row_or_gid, "edit_kind": "delete"}
        if isinstance(row_or_gid, int)
        else row_or_gid | {"edit_kind": "update"}
    )
    return {"edit_id": edit_id} | timestamps | change


def append_to_feed(spark, feed_dir, table_name: str, rows):
    """Append the rows to the feed as one Parquet file and return a streaming DataFrame over the whole feed."""
    batch_df = make_df(spark, table_name, rows)
    batch_df.coalesce(1).write.parquet(str(feed_dir), mode="append")
    return spark.readStream.schema(batch_df.schema).parquet(str(feed_dir))


@pytest.fixture
def opened_files(monkeypatch):
    """Return a function that patches a store to record the input files of every subsequent read."""

    def track_reads(store: Store) -> set[str]:
        def spy_read(*args, **kwargs):
            df = original_read(*args, **kwargs)
            input_files.update(df.inputFiles())
            return df

        input_files, original_read = set(), store.read
        monkeypatch.setattr(store, "read", spy_read)
        return input_files

    return track_reads


# Each of the 30 lots falls in its own grid cell and gid range partition.
PARTITION_STRATEGIES = {"cells": CellLayout(1000.0), "keys": KeyRangeLayout(1)}
DISTANT_LOTS = [
    polygon(lot_ring(5000 * n + 500, 500, 5000 * n + 540, 530)) for n in range(30)
]

FIRST_EDITS = [
    make_edit(3, 5, 1),
    make_edit(5, 6, address(2, st_name="OAK")),
    make_edit(6, 23.9, address(7, 1, 2)),
]
LATE_EDITS = [
    make_edit(1, 1, address(1), 100),
    make_edit(4, 6, address(2, st_name="ASH"), 1),
    FIRST_EDITS[2],
    make_edit(7, 24, 8),
]


def test_late_edits_do_not_overwrite_newer_edits_or_restore_deleted_rows(
    spark, tmp_path
):
    init_edited_table(
        make_df(spark, "raw_addresses", map(address, (1, 2, 3))), str(tmp_path)
    )
    feed_df = make_df(spark, "address_edits", FIRST_EDITS + LATE_EDITS)
    for received_df in (feed_df.filter("edit_id BETWEEN 3 AND 5"), feed_df, feed_df):
        store = merge_edit_feed(Store(spark, str(tmp_path)), received_df, batches=2)
    assert len(store.folders("edits")) == 4
    merge_batch(store, make_df(spark, "address_edits", LATE_EDITS))
    expected = [(2, 5, "OAK"), (3, None, "ELM"), (7, 6, "ELM")]
    assert_same_rows(
        read_current_rows(store).select("gid", "last_edit_id", "st_name"), expected
    )
    assert len(compact_edits(store).folders("edits")) == 1
    assert_same_rows(
        read_current_rows(store).select("gid", "last_edit_id", "st_name"), expected
    )


def test_subsequent_feed_is_merged_despite_earlier_received_at(spark, tmp_path):
    store = init_edited_table(
        make_df(spark, "raw_addresses", [address(1), address(2)]), str(tmp_path)
    )
    for feed in ([make_edit(2, 9, 2)], [make_edit(1, 1, 1)]):
        merge_edit_feed(store, make_df(spark, "address_edits", feed), batches=1)
    assert read_current_rows(store).count() == 0


def test_kept_addresses_are_stored_without_rescanning_input(
    spark, tmp_path, monkeypatch
):
    footprints_df, _, mapped_df = make_town_dfs(spark)
    # Synthetic malformed point whose second vertex lies in a different cell.
    malformed_address = address(4) | {
        "geom": geometry("Point", [("Point", [[(EAST + 900, NORTH), (EAST, NORTH)]])])
    }
    rows = [
        address_at(1, 5, 5),
        address_at(1, 5, 5),
        address(2),
        address_at(3, 900, 5),
        malformed_address,
    ]
    make_df(spark, "raw_addresses", rows).write.parquet(str(tmp_path / "raw"))
    original_write = Store._write
    input_files_by_table = {}

    def spy_write(store, table, folder, retained):
        input_files_by_table[folder.partition("/")[0]] = getattr(
            table, "rows", table
        ).inputFiles()
        return original_write(store, table, folder, retained)

    monkeypatch.setattr(Store, "_write", spy_write)
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    store = init_conflation_store(
        footprints_df,
        raw_df,
        mapped_df,
        str(tmp_path / "store"),
        cells=CellLayout(350.0),
    )
    assert [name for name, files in input_files_by_table.items() if files] == ["base"]
    stored_df = store.read("kept").filter("gid < 4").orderBy("gid")
    assert collect_rows(stored_df) == collect_rows(
        raw_df.filter("gid < 4").orderBy("gid").select(stored_df.columns)
    )

    changes_df = merge_address_edits(
        store, make_df(spark, "address_edits", [make_edit(1, 0, 2), make_edit(2, 0, 4)])
    )
    assert_same_rows(
        changes_df.select("dataset", "gid", "change"),
        [("empty_lot", gid, "removed") for gid in (2, 4)],
    )
    assert_same_rows(store.read("kept").select("gid"), [(1,), (1,), (3,)])


def test_incremental_cleaning_preserves_ids_of_unchanged_faces(spark, tmp_path):
    def get_ids_by_area() -> dict:
        return {
            describe(get_pieces(geom)[0])[1]: building_id
            for building_id, geom in collect_rows(store.read("buildings"))
        }

    row_houses = [
        polygon(box(xmin, 0, xmax, 10))
        for xmin, xmax in ((0, 1), (1, 3), (3, 6), (5, 13))
    ]
    store = init_cleaning_store(
        make_footprints_df(spark, *row_houses[:3], polygon(box(50, 0, 59, 10))),
        str(tmp_path),
    )
    original_ids = get_ids_by_area()
    edits_df = make_df(
        spark,
        "building_edits",
        [make_edit(1, 0, 3), make_edit(2, 0, {"gid": 9, "geom": row_houses[3]})],
    )
    merge_footprint_edits(store, edits_df)
    assert get_ids_by_area() == {
        10: original_ids[10],
        20: original_ids[20],
        90: original_ids[90],
        80: 5,
    }
    assert_same_rows(store.read("footprints").select("gid"), [(1,), (2,), (4,), (9,)])
    assert merge_footprint_edits(store, edits_df).version == 2


def test_footprint_edit_reads_only_nearby_partitions(spark, tmp_path, opened_files):
    store = init_cleaning_store(
        make_footprints_df(spark, *DISTANT_LOTS), str(tmp_path), **PARTITION_STRATEGIES
    )
    total_files = len(list(tmp_path.rglob("*.parquet")))
    files_read = opened_files(store)
    # Update the first footprint so that it shares an edge with the third.
    updated_footprint = {"gid": 1, "geom": polygon(lot_ring(10_540, 500, 10_550, 530))}
    merge_footprint_edits(
        store, make_df(spark, "building_edits", [make_edit(1, 0, updated_footprint)])
    )
    assert total_files >= 90 and len(files_read) == 6
    areas = [
        describe(get_pieces(geom)[0])[1]
        for _, geom in collect_rows(store.read("buildings"))
    ]
    assert sorted(areas) == [300] + [1200] * 29
    assert store.read("blocks").select("block").distinct().count() == 29


def test_address_edit_reads_only_nearby_partitions(spark, tmp_path, opened_files):
    mapped_rows = [
        (
            n,
            "yes",
            None,
            to_web_mercator(
                polygon(lot_ring(5000 * n + 600, 500, 5000 * n + 640, 530))
            ),
        )
        for n in range(30)
    ]
    input_dfs = make_footprints_df(spark, *DISTANT_LOTS), make_df(
        spark,
        "raw_addresses",
        [address_at(n + 1, 5000 * n + 510, 510) for n in range(30)],
    )
    store = init_conflation_store(
        *input_dfs,
        make_df(spark, "mapped_polygons", mapped_rows),
        str(tmp_path),
        **PARTITION_STRATEGIES,
    )
    total_files = len(list(tmp_path.rglob("*.parquet")))
    files_read = opened_files(store)

    def move_address(hour: int, x: float):
        edits_df = make_df(
            spark, "address_edits", [make_edit(hour, hour, address_at(1, x, 510))]
        )
        return merge_address_edits(store, edits_df).select("dataset", "gid", "change")

    assert_same_rows(
        move_address(1, 10_610),
        [("new_buildings", 1, "changed"), ("for_existing", 1, "added")],
    )
    assert total_files >= 150 and len(files_read) <= 10
    assert_same_rows(
        move_address(2, 20_900),
        [("for_existing", 1, "removed"), ("empty_lot", 1, "added")],
    )
    assert store.read("edits").count() == 1


def test_state_and_activity_are_correct_after_restart_and_batch_replay(
    spark, tmp_path, monkeypatch
):
    def process_batch(rows) -> None:
        stream_df = append_to_feed(spark, tmp_path / "feed", "address_edits", rows)
        run_available_now(
            addresses.track_address_state(stream_df, state_path),
            addresses.track_edit_activity(stream_df, activity_path),
        )

    state_path = str(tmp_path / "state")
    activity_path = str(tmp_path / "activity")
    monkeypatch.setattr(sinks, "REVISIONS_BEFORE_COMPACTION", 1)
    process_batch(FIRST_EDITS)
    # Simulate a crash after the batch is written but before its checkpoint commit.
    for commit_file in tmp_path.glob("*/_progress/commits/*"):
        commit_file.unlink()
    process_batch(LATE_EDITS)

    assert_same_rows(
        addresses.read_address_state(spark, state_path).select(
            "gid", "edits", "last_edit_id", "deleted", "st_name", "x"
        ),
        [
            (1, 2, 3, True, None, None),
            (2, 2, 5, False, "OAK", None),
            (7, 1, 6, False, "ELM", 1),
            (8, 1, 7, True, None, None),
        ],
    )
    assert_same_rows(
        addresses.read_edit_activity(spark, activity_path),
        [
            (date(2024, 3, 1), "delete", 1, 1, 0, 0),
            (date(2024, 3, 1), "update", 5, 4, 1, 360_000),
            (date(2024, 3, 2), "delete", 1, 1, 0, 0),
        ],
    )


def test_tagging_appends_each_row_once_across_restarts(spark, tmp_path):
    for rows in ([address(1), address(2, addr_unit="A")], [address_at(3, 0, 0)]):
        stream_df = append_to_feed(spark, tmp_path / "feed", "raw_addresses", rows)
        run_available_now(
            *addresses.tag_arriving_addresses(stream_df, TagRules(), str(tmp_path))
        )
    tagged_df = spark.read.parquet(f"{tmp_path}/tagged").selectExpr(
        "gid", "street", "lon IS NULL"
    )
    assert_same_rows(tagged_df, [(1, "Elm Street", True), (3, "Elm Street", False)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("gid", "verdict"),
        [(2, "unit")],
    )


def test_district_is_loaded_exactly_once_after_all_files_arrive(spark, tmp_path):
    def ingest_files(hour: int, files: dict) -> list[tuple]:
        rows = [
            (path, START + timedelta(hours=hour), content)
            for path, content in files.items()
        ]
        run_available_now(
            deliveries.ingest_deliveries(
                append_to_feed(spark, tmp_path / "feed", "source_files", rows),
                output_path,
            )
        )
        return sorted(collect_rows(deliveries.read_districts(spark, output_path)))

    output_path = str(tmp_path / "districts")
    layer_files = build.build_shapefile(
        "a/building", build.POLYGON, [None] * 3, deleted=[2]
    ) | build.build_address_shapefile("a/address", [])
    layer_files["a/address.dbf"] = b""
    assert ingest_files(1, layer_files | {"b/c/notes.txt": b""}) == [
        ("a", 8, False, None, None, None),
        ("b/c", 0, False, None, None, None),
    ]
    assert ingest_files(9, {"a/map.osm": build.osm_xml([])})[0] == (
        "a",
        9,
        True,
        datetime(2024, 3, 1, 9),
        2,
        None,
    )
    assert ingest_files(5, {"a/map.osm.pbf": build.osm_pbf([])})[0] == (
        "a",
        9,
        True,
        datetime(2024, 3, 1, 5),
        2,
        None,
    )
    assert Store(spark, output_path).read("features").count() == 2


def test_late_cpg_file_sets_encoding_and_only_earliest_osm_file_is_loaded(
    spark, tmp_path
):
    files = build.build_shapefile("a/building", build.POLYGON, []) | {
        "a/map.osm.pbf": build.osm_pbf([("node", 1, 0, 0, [], {})])
    }
    files |= build.build_address_shapefile(
        "a/address", [address(1, st_name="CAFÉ €")], encoding="cp1252"
    )
    files["a/map.osm"] = build.osm_xml([("node", 2, 0, 0, [], {})])
    output_path = str(tmp_path / "districts")
    for batch in (files, {"a/address.cpg": b"windows-1252"}):
        rows = [
            (path, START + timedelta(hours=n), content)
            for n, (path, content) in enumerate(batch.items())
        ]
        run_available_now(
            deliveries.ingest_deliveries(
                append_to_feed(spark, tmp_path / "feed", "source_files", rows),
                output_path,
            )
        )
    assert (
        dict(deliveries.read_features(spark, output_path).first().attrs)["ST_NAME"]
        == "CAFÉ €"
    )
    assert collect_rows(
        Store(spark, output_path).read("map_elements").select("id")
    ) == [(1,)]
