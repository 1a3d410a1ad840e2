"""Test that sketches stay within their error bounds and models beat a baseline on held-out rows."""

import math
from collections import Counter, defaultdict

import pytest

from lotline.queries import addresses, predictions
from lotline.queries.sql import plain_sql
from tests.support.compare import (
    assert_same_rows,
    parametrize_reports,
    collect_rows,
    read_table_rows,
)
from tests.support.sql import run_sql

# The rows that each model must predict, with their labels.
TARGETS = {
    predictions.learn_building_type: """
        SELECT 'mapped_polygons' AS source, osm_id AS id, min(building) AS label FROM mapped_polygons
        WHERE len(geom.pieces) > 0 AND osm_id % 5 = 0
            AND building IN ('house', 'terrace', 'garage', 'apartments', 'commercial')
        GROUP BY osm_id
        UNION ALL SELECT 'buildings', gid, NULL FROM buildings WHERE len(geom.pieces) > 0""",
    predictions.learn_road_class: r"""
        SELECT gid, nullif(regexp_extract(sha_class, '^[\s\pZ]*(INT|FWY|PART|MART|COLL|LOC)[\s\pZ]*$', 1), '') AS label
        FROM centerlines WHERE subtype ~ '[\s\pZ]*STRPRD[\s\pZ]*' AND (label IS NULL OR gid % 5 = 0)""",
    predictions.learn_missing_postcodes: r"""
        SELECT gid, nullif(regexp_extract(zip_code, '^[\s\pZ]*(\d{5})(-\d{4})?[\s\pZ]*$', 1), '') AS label
        FROM raw_addresses WHERE len(geom.pieces) > 0 AND (label IS NULL OR gid % 5 = 0)""",
}


@parametrize_reports(addresses.approx_distinct_addresses)
def test_approx_distinct_counts_are_within_five_percent(report, data_dir):
    query = f"""
        SELECT zip_code, addr_numbe, addr_frac, st_dir, st_name, st_type
        FROM raw_addresses JOIN ({plain_sql("address_filter_report")}) USING (gid) WHERE verdict = 'kept'"""
    groups = defaultdict(list)
    for zip_code, *fields in run_sql(data_dir, query).rows:
        for key in (("all", ""), ("postcode", (zip_code or "").strip())):
            groups[key].append(((zip_code or "").strip(), *fields))
    assert {row[:3] for row in collect_rows(report)} == {
        (*key, len(rows)) for key, rows in groups.items()
    }
    for scope, postcode, _, estimate in collect_rows(report):
        exact_count = len(set(groups[scope, postcode]))
        assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


@parametrize_reports(addresses.approx_frequent_streets)
def test_sketch_finds_all_frequent_streets(report, data_dir):
    street_counts = Counter(
        filter(
            None,
            (
                (row["st_name"] or "").strip()
                for row in read_table_rows(data_dir, "raw_addresses")
            ),
        )
    )
    estimates = {name: estimate for name, estimate, _ in collect_rows(report)}
    assert set(report["total"].to_pylist()) == {street_counts.total()}
    assert {
        name
        for name, count in street_counts.items()
        if count >= 0.01 * street_counts.total()
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert street_counts[name] >= 0.005 * street_counts.total()
        assert abs(estimate - street_counts[name]) <= math.ceil(
            0.0025 * street_counts.total()
        )


@pytest.mark.parametrize(
    ("report", "statement"),
    TARGETS.items(),
    indirect=["report"],
    ids=[q.__name__ for q in TARGETS],
)
def test_every_held_out_or_unlabelled_row_is_predicted_once(
    report, statement, data_dir
):
    expected = run_sql(data_dir, statement)
    assert expected.rows
    assert_same_rows(report.select(expected.columns), expected.rows)


@parametrize_reports(predictions.learn_building_type, predictions.learn_road_class)
def test_model_error_is_at_most_half_of_majority_class_baseline(report):
    held_out = [row for row in report.to_pylist() if row["label"] is not None]
    baseline_errors = len(held_out) - max(
        Counter(row["label"] for row in held_out).values()
    )
    assert report["predicted"].null_count == 0
    assert (
        len(held_out) < 50
        or sum(row["label"] != row["predicted"] for row in held_out)
        <= baseline_errors / 2
    )


@parametrize_reports(predictions.learn_missing_postcodes)
def test_postcode_accuracy_is_at_least_ninety_percent(report):
    held_out = [row for row in report.to_pylist() if row["held_out"]]
    assert held_out and all(row["gid"] % 5 == 0 for row in held_out)
    assert report["label"].null_count == report.num_rows - len(held_out)
    assert sum(row["label"] == row["predicted"] for row in held_out) >= 0.9 * len(
        held_out
    )
