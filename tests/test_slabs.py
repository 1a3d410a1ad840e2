"""Tests that skewed-cell detection splits only the sampled outlines into slabs."""

import math

import pytest

from lotline.operators.slabs import piece_slabs, ring_slabs
from tests.support.compare import collect_rows
from tests.support.shapes import box, closed_ring, make_footprints_df, polygon


@pytest.mark.parametrize("cut", [piece_slabs, ring_slabs])
def test_outlines_are_sampled_before_splitting_into_slabs(spark, capsys, cut):
    slabs = cut(
        make_footprints_df(spark, *[polygon(box(n, 0, n + 1, 1)) for n in range(200)])
    )
    sample_df = slabs.sample(0.25)
    sample_df.explain()
    plan_after_sampling, plan_before_sampling = capsys.readouterr().out.split("rand(0)")
    assert (
        "array_min" in plan_after_sampling and "array_min" not in plan_before_sampling
    )
    sampled_rows, all_rows = (
        set(map(repr, collect_rows(df))) for df in (sample_df, slabs.rows)
    )
    assert sampled_rows < all_rows and 25 < len(sampled_rows) < 75


def test_slabs_of_outline_with_many_vertices_are_sampled_individually(spark):
    circle = closed_ring(
        *[
            (math.cos(n * math.tau / 4000), math.sin(n * math.tau / 4000))
            for n in range(4000)
        ]
    )
    slabs = piece_slabs(make_footprints_df(spark, polygon(circle)))
    assert 0 < slabs.sample(0.25).count() < slabs.rows.count() / 2
