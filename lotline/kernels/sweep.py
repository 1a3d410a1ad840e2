"""Sweep-line bounding-box joins within a batch, for data co-located by a shuffle or taken from a single row."""

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from lotline.kernels.arrays import (
    split_by_weight,
    factorize_keys,
    to_complex,
    concat_ranges,
)
from lotline.kernels.planar import orientation

_PAIRS_PER_STEP = 1 << 18
_AXES = ("real", "imag")

# Testing up to this many candidate pairs per row is cheaper than also sorting along the other axis.
_PAIRS_PER_ROW_THRESHOLD = 8


class Segments(NamedTuple):
    """Segments from ``a`` to ``b``, possibly zero-length. Segments with different ``plane`` ids never intersect."""

    plane: np.ndarray
    a: np.ndarray
    b: np.ndarray

    def extent(self, axis: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's min and max coordinate along the ``real`` or ``imag`` axis."""
        coords = getattr(self.a, axis), getattr(self.b, axis)
        return np.minimum(*coords), np.maximum(*coords)

    def eastward(self) -> "Segments":
        """Return the segments with the lexicographically smaller endpoint first."""
        return Segments(
            self.plane, np.minimum(self.a, self.b), np.maximum(self.a, self.b)
        )


class _Extents:
    """The ``low`` and ``high`` bounds of boxes along one axis, and their sort ``order`` by plane and lower bound.

    The plane and coordinate are packed into one integer key for fast sorting and searching. Packing drops the
    coordinate's low bits, so searches can return false positives and only ``meeting`` is exact.
    """

    def __init__(self, boxes: Segments, axis: str, num_planes: int):
        self.low, self.high = boxes.extent(axis)
        self._plane = boxes.plane
        self._planes = num_planes

    @cached_property
    def _keys(self) -> list[np.ndarray]:
        return [
            _sweep_keys(self._plane, bound, self._planes)
            for bound in (self.low, self.high)
        ]

    @cached_property
    def order(self) -> np.ndarray:
        return np.argsort(self._keys[0])

    def begun_within(
        self, outer: "_Extents", side: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``order`` and, per outer row, the offset and length of the run of rows starting in its extent."""
        sorted_lows, (low, high) = self._keys[0][self.order], outer._keys
        starts = np.searchsorted(sorted_lows, low, side)
        return self.order, starts, np.searchsorted(sorted_lows, high, "right") - starts

    def begun_later(self) -> np.ndarray:
        """For each row in ``order``, count the subsequent rows that start within its extent."""
        low, high = (keys[self.order] for keys in self._keys)
        return np.searchsorted(low, high, "right") - np.arange(1, len(low) + 1)

    def meeting(
        self, other: "_Extents", i: np.ndarray, j: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs where extent ``i`` intersects extent ``j`` of ``other``."""
        matches = np.flatnonzero(
            (self.low[i] <= other.high[j]) & (other.low[j] <= self.high[i])
        )
        return i[matches], j[matches]


def bbox_join(
    left: Segments, right: Segments
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of row pairs whose bounding boxes intersect, sweeping each plane along its cheaper axis."""
    sides = left, right
    num_planes = int(max(side.plane.max(initial=0) for side in sides)) + 1
    left_extents, right_extents = (
        [_Extents(side, axis, num_planes) for axis in _AXES] for side in sides
    )
    sweeps, costs = [], []
    for a, b in zip(left_extents, right_extents):
        sweeps.append((b.begun_within(a, "left"), a.begun_within(b, "right")))
        costs.append(
            sum(
                np.bincount(side.plane, runs[2], num_planes)
                for side, runs in zip(sides, sweeps[-1])
            )
        )
        if costs[-1].sum() <= _PAIRS_PER_ROW_THRESHOLD * (
            len(left.plane) + len(right.plane)
        ):
            break
    best_axis = np.argmin(costs, axis=0)
    for axis, sweep_pair in enumerate(sweeps):
        for direction, side, (order, starts, counts) in zip((1, -1), sides, sweep_pair):
            counts = counts * (best_axis[side.plane] == axis)
            for rows in split_by_weight(counts, _PAIRS_PER_STEP):
                i, j = (
                    np.repeat(rows, counts[rows]),
                    order[concat_ranges(starts[rows], counts[rows])],
                )[::direction]
                yield left_extents[axis].meeting(
                    right_extents[axis],
                    *left_extents[1 - axis].meeting(right_extents[1 - axis], i, j)
                )


def bbox_self_join(boxes: Segments) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join ``boxes`` as in ``bbox_join``, yielding each pair once with the lower row index first."""
    num_planes = int(boxes.plane.max(initial=0)) + 1
    extents = [_Extents(boxes, axis, num_planes) for axis in _AXES]
    plane = boxes.plane[extents[0].order]
    sweeps = [extent.begun_later() for extent in extents]
    best_axis = np.argmin(
        [np.bincount(plane, counts, num_planes) for counts in sweeps], axis=0
    )[plane]
    for axis, (primary, secondary) in enumerate((extents, extents[::-1])):
        counts = sweeps[axis] * (best_axis == axis)
        for rows in split_by_weight(counts, _PAIRS_PER_STEP):
            i = np.repeat(primary.order[rows], counts[rows])
            j = primary.order[concat_ranges(rows + 1, counts[rows])]
            i, j = primary.meeting(primary, *secondary.meeting(secondary, i, j))
            yield np.minimum(i, j), np.maximum(i, j)


def bbox_join_where(
    left: Segments,
    right: Segments,
    condition: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the left and right row indices of the ``bbox_join`` pairs that satisfy ``condition``."""
    return np.concatenate(
        [np.stack(pair)[:, condition(*pair)] for pair in bbox_join(left, right)], axis=1
    )


def find_enclosing_outlines(
    probes: Segments, edges: Segments, outline_ids: np.ndarray
) -> np.ndarray:
    """Pair each probe index with the id of every outline that contains it under the even-odd rule.

    A probe represents a point just above its start and slightly east along it, from which a ray is cast downward.
    An eastward edge therefore probes the face on its left, however thin that face is.
    """

    def filter_odd_count_pairs(pairs: np.ndarray) -> np.ndarray:
        codes, first_idx = factorize_keys(*pairs)
        return pairs[:, first_idx[np.bincount(codes) % 2 == 1]]

    _, a, b = edges = edges.eastward()
    crossings = []
    for i, j in bbox_join(
        Segments(probes.plane, probes.a, to_complex(probes.a.real, -np.inf)), edges
    ):
        spans_ray = b[j].real > probes.a[i].real
        i, j = i[spans_ray], j[spans_ray]
        sides = orientation(a[j], b[j], probes.a[i])
        is_collinear = sides == 0
        sides[is_collinear] = orientation(
            a[j[is_collinear]], b[j[is_collinear]], probes.b[i[is_collinear]]
        )
        crossings.append(
            filter_odd_count_pairs(np.stack([i, outline_ids[j]])[:, sides >= 0])
        )
    return filter_odd_count_pairs(np.concatenate(crossings, axis=1))


def _sweep_keys(plane: np.ndarray, values: np.ndarray, num_planes: int) -> np.ndarray:
    """Build integer sort keys that increase with the plane and, within a plane, are non-decreasing in the value."""
    bits = np.add(values, 0.0, dtype=float).view(np.int64)
    plane_bits = num_planes.bit_length() + 1
    # Flip the non-sign bits of negative doubles so that integer order matches floating-point order.
    sortable_bits = bits ^ ((bits >> 63) & np.iinfo(np.int64).max)
    return (plane.astype(np.int64, copy=False) << (64 - plane_bits)) + (
        sortable_bits >> plane_bits
    )
