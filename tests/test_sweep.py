"""Tests that the sort, sweep and tracing kernels match naive implementations and skip unnecessary work."""

import numpy as np
import pytest

from lotline.kernels import snapping
from lotline.kernels.arrays import argmin_by_group, argsort_by_keys, to_complex
from lotline.kernels.loops import _permutation_cycles
from lotline.kernels.sweep import Segments, bbox_join, bbox_self_join


def test_large_multi_key_sort_and_group_argmin_work_without_lexsort(monkeypatch):
    rng = np.random.default_rng(0)
    doubles = [-np.inf, -1.5, -0.0, 0.0, 1e-300, 1.0, np.nextafter(1, 2)]
    key_domains = (
        [False, True],
        [-(2**63), 0, 2**63 - 1],
        [0, 2**45],
        [-(2**44), 7],
        doubles,
        [1j, 1, 1 - 1j],
    )
    keys = [rng.choice(domain, 3000) for domain in key_domains]
    expected = np.lexsort(keys[::-1])
    monkeypatch.delattr(np, "lexsort")
    assert argsort_by_keys(*keys).tolist() == expected.tolist()
    assert argmin_by_group(
        np.array([0, 0, 0, 4, 4]), np.array([3, 1, 1, 2, 5])
    ).tolist() == [1, 3]


@pytest.mark.parametrize("count", [0, 1, 12, 300])
def test_bbox_joins_match_brute_force(count):
    rng = np.random.default_rng(count)
    coords = rng.choice(
        [-np.inf, np.nextafter(-2, -3), -2.0, -0.0, 0.0, 1.0, np.nextafter(1, 2), 5.0],
        (4, count),
    )
    boxes = Segments(
        rng.choice([0, 1, 1023], count),
        to_complex(*coords[:2]),
        to_complex(*coords[2:]),
    )
    intersects = boxes.plane[:, None] == boxes.plane
    for low, high in map(boxes.extent, ("real", "imag")):
        intersects &= (low[:, None] <= high) & (low <= high[:, None])
    for batches, expected in (
        (bbox_join(boxes, boxes), intersects),
        (bbox_self_join(boxes), np.triu(intersects, 1)),
    ):
        assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
            zip(*np.nonzero(expected))
        )


@pytest.mark.parametrize("count", [0, 1, 2, 8, 9, 1000])
def test_permutation_cycles_start_at_smallest_index(count):
    for successors in (
        np.random.default_rng(count).permutation(count),
        np.roll(np.arange(count), 1),
    ):
        visited, cycle_lengths = [], []
        for index in range(count):
            cycle_start = len(visited)
            while index not in visited:
                visited.append(index)
                index = successors[index]
            cycle_lengths.append(len(visited) - cycle_start)
        assert [result.tolist() for result in _permutation_cycles(successors)] == [
            visited,
            list(filter(None, cycle_lengths)),
        ]


def test_noding_skips_routing_for_isolated_segments(monkeypatch):
    original_route, routed_starts = snapping.route, []

    def spy_route(a, *args):
        routed_starts.extend(a)
        return original_route(a, *args)

    monkeypatch.setattr(snapping, "route", spy_route)
    segments = Segments(
        np.zeros(3, int), np.array([0, 5, 2j]), np.array([2 + 2j, 6, 2])
    )
    source_ids, edges, _ = snapping.node_planes(segments)
    assert routed_starts == [0, 2j] and source_ids.tolist() == [0, 0, 1, 2, 2]
    assert list(zip(edges.a, edges.b)) == [
        (0, 1 + 1j),
        (1 + 1j, 2 + 2j),
        (5, 6),
        (2j, 1 + 1j),
        (1 + 1j, 2),
    ]
