"""Helpers for order-independent comparison of result rows."""

import math
from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect a result as plain tuples, converting timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return [
        tuple(
            (
                v.replace(tzinfo=None) - v.utcoffset()
                if isinstance(v, datetime) and v.tzinfo
                else v
            )
            for v in row
        )
        for row in result
    ]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table from Parquet without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that both results have the same rows and duplicate counts, comparing floats within ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        return tuple(
            (value is not None, round(value, 4) if isinstance(value, float) else value)
            for value in row
        )

    def rows_match(left: tuple, right: tuple) -> bool:
        pairs = zip(left, right, strict=True)
        return all(
            a == b
            or isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-13, abs_tol=tolerance)
            for a, b in pairs
        )

    actual, expected = (
        sorted(collect_rows(rows), key=sort_key) for rows in (actual, expected)
    )
    mismatches = [(a, b) for a, b in zip(actual, expected) if not rows_match(a, b)]
    unmatched = [a for a, _ in mismatches] + actual[len(expected) :]
    missing = [b for _, b in mismatches] + expected[len(actual) :]
    unexpected = []
    for row in unmatched:
        match_index = next(
            (i for i, candidate in enumerate(missing) if rows_match(row, candidate)),
            None,
        )
        if match_index is None:
            unexpected.append(row)
        else:
            del missing[match_index]
        if len(unexpected) > 20:
            break
    assert (
        not unexpected and not missing
    ), f"unexpected rows {unexpected[:4]}, missing rows {missing[:4]}"


def parametrize_reports(*reports):
    """Run a test once per report function, with its result as the ``report`` fixture."""
    return pytest.mark.parametrize(
        "report", reports, indirect=True, ids=lambda report: report.__name__
    )
