"""Tests for conflation and the import, using a synthetic street."""

from pathlib import Path

import pytest
from lotline.operators.conflation import Conflation, filter_importable_addresses
from lotline.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.town import ADDRESSES, make_town_dfs


def test_classifies_addresses_and_attaches_them_to_buildings(spark):
    footprints_df, addresses_df, mapped_df = make_town_dfs(spark)
    conflation = Conflation.of(
        footprints_df, filter_importable_addresses(addresses_df), mapped_df
    )
    outcomes_df = conflation.fates().select("gid", "fate", "building_gid")
    assert_same_rows(
        outcomes_df,
        [
            (row["gid"], outcome, building_gid)
            for row, outcome, building_gid in ADDRESSES
        ],
    )
    assert_same_rows(
        conflation.buildings(footprints_df).select(
            "gid", "conflicting", "points", "addresses", "address_gid"
        ),
        [
            (1, False, 2, 1, 1),
            (2, False, 3, 2, None),
            (3, False, 1, 1, 6),
            (4, True, 0, 0, None),
            (5, False, 0, 0, None),
        ],
    )


def test_address_filter_is_pushed_down_to_parquet_scan(spark, data_dir):
    plan = (
        filter_importable_addresses(read_table(spark, data_dir, "raw_addresses"))
        ._jdf.queryExecution()
        .sparkPlan()
    )
    pushed = plan.collectLeaves().head().metadata().apply("PushedFilters")
    assert all(
        predicate in pushed
        for predicate in (
            "Not(In(addrpt_src",
            "Not(EqualTo(full_addr,0))",
            "IsNull(addr_unit)",
        )
    )
