"""Tests for review reports and packages on the synthetic street, checked against hand-computed results."""

import pytest

from lotline.operators.address_nodes import match_address_nodes
from lotline.queries import conflation, map_comparison, streets
from lotline.runtime import run_concurrently
from tests.support.compare import assert_same_rows
from tests.support.projection_model import feet_to_degrees
from tests.support.shapes import address, make_df, line
from tests.support.town import EAST, NORTH, address_at, make_town_dfs

RULES = [
    ("import", "street_type", "ST", "Street"),
    ("import", "direction", "N", "North"),
    ("import", "name_fix", "Mckay", "McKay"),
    ("centerline", "street_type", "ST", "Street"),
]
MORE_ADDRESSES = [
    address_at(12, 330, 15),
    address_at(13, 500, 0, st_name="MCKAY", addr_numbe=150),
    address_at(14, 503, 4, st_name=" mckay", addr_numbe=150),
    address_at(15, 9000, 0, st_name="ST O'NEIL-B", st_type="TRL"),
]
STREETS = [
    (
        1,
        "0",
        None,
        "ELM",
        "ST",
        None,
        None,
        None,
        line((EAST, NORTH - 10), (EAST + 300, NORTH - 10)),
    ),
    (
        2,
        " 200",
        None,
        "MCKAY",
        "ST",
        "X",
        None,
        None,
        line((EAST + 400, NORTH - 10), (EAST + 600, NORTH - 10)),
    ),
]
ELM, MCKAY = "Elm Street", "McKay Street"

EXPECTED = {
    conflation.party_wall_addresses: [(1, 2, 1, 2, 1)],
    conflation.stacked_address_losses: [(4, "empty_lot", 5, 2, "4", ELM, None, False)],
    conflation.already_addressed_review: [
        (9, 2, "9", "12", False),
        (12, 2, "12", "12", True),
    ],
    map_comparison.coverage_by_map_area: [(3, 12, 4, 1, 0.75)],
    streets.audit_block_numbers: [(13, MCKAY, 150, 2, 200), (14, MCKAY, 150, 2, 200)],
    streets.audit_name_characters: [
        ("ST O'NEIL-B", "TRL", symbol, 1, 15, 15) for symbol in ("apostrophe", "hyphen")
    ],
    streets.audit_name_prefixes: [
        ("MCKAY", "MC", 1, "Mckay", "McKay", True),
        ("ST O'NEIL-B", "ST", 1, "St O'neil-b", "St O'neil-b", False),
    ],
    streets.audit_nearest_centerline: [
        *[(gid, ELM, 1, ELM, 25.0, True) for gid in range(1, 7)],
        *[
            (gid, ELM, 1, ELM, dist_ft, True)
            for gid, dist_ft in ((7, 15.0), (8, 60.0), (9, 1025**0.5), (12, 1525**0.5))
        ],
        *[
            (gid, MCKAY, 2, MCKAY, dist_ft, True)
            for gid, dist_ft in ((13, 10.0), (14, 14.0))
        ],
        (15, "St O'neil-b", None, None, None, None),
    ],
    streets.audit_repeated_addresses: [("150", MCKAY, "", 2, 2, 13, 5.0)],
    streets.audit_streets_without_centerline: [(15, "St O'neil-b", 1)],
    streets.audit_unknown_codes: [
        ("raw_addresses", "st_type", "TRL", 1, 15),
        ("centerlines", "dirsuf", "X", 1, 2),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir, (footprints, addresses, mapped_polygons) = str(
        tmp_path_factory.mktemp("town")
    ), make_town_dfs(spark)
    tables = {
        "buildings": footprints,
        "raw_addresses": addresses.union(
            make_df(spark, "raw_addresses", MORE_ADDRESSES)
        ),
        "mapped_polygons": mapped_polygons,
        "centerlines": make_df(spark, "centerlines", STREETS),
        "tag_rules": make_df(
            spark, "tag_rules", [(index, *rule) for index, rule in enumerate(RULES)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return dict(
        zip(
            EXPECTED,
            run_concurrently(
                spark,
                [
                    lambda query=query: query(spark, data_dir).toArrow()
                    for query in EXPECTED
                ],
            ),
        )
    )


@pytest.mark.parametrize("review", EXPECTED, ids=lambda review: review.__name__)
def test_review_query_returns_expected_rows(results, review):
    assert_same_rows(results[review], EXPECTED[review])


def test_matches_nearest_node_with_same_housenumber_and_breaks_ties_by_lowest_id(spark):
    candidates = [
        (9, 10, "7 a"),
        (8, 10, "5; 7 A"),
        (3, 70, "7 a;7 a"),
        (2, 80, "7 a"),
        (1, 0, "7-9"),
        (4, 0, None),
    ]
    rows = [
        (n, *feet_to_degrees(EAST + x, NORTH), {"addr:housenumber": tag} if tag else {})
        for n, x, tag in candidates
    ]
    nodes = make_df(
        spark, "id long, lon double, lat double, tags map<string,string>", rows
    )
    addresses = make_df(
        spark,
        "raw_addresses",
        [address_at(7, 0, 0, addr_frac="A"), address_at(8, 0, 0), address(5)],
    )
    matched_df = match_address_nodes(addresses, nodes).selectExpr(
        "gid", "housenumber", "matches", "node_id", "round(distance_m)"
    )
    assert_same_rows(matched_df, [(7, "7 A", 3, 8, 4)])
