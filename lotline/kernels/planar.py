"""Exact geometric predicates and constructions on point arrays. All topology operations rely on these."""

import numpy as np

from lotline.kernels.arrays import to_complex

# Bounds on the relative rounding error and the underflow of a cross product of coordinate differences.
CROSS_ERROR_BOUND = 2.0**-51
_UNDERFLOW = 2.0**-1000
_MANTISSA_BITS = 53


def orientation(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return 1 where ``c`` is left of the line from ``a`` to ``b``, -1 where right, and 0 where exactly collinear.

    Uses floating point where the error bound allows (Shewchuk, 1997), falling back to exact integer arithmetic.
    """
    with np.errstate(all="ignore"):
        u, v = b - a, c - a
        left, right = u.real * v.imag, u.imag * v.real
        is_reliable = (
            np.abs(left - right)
            > CROSS_ERROR_BOUND * (np.abs(left) + np.abs(right)) + _UNDERFLOW
        )
    signs = np.where(is_reliable, np.where(left > right, 1, -1), 0)
    is_zero = (b == c) | ((u.real == 0) | (v.imag == 0)) & (
        (u.imag == 0) | (v.real == 0)
    )
    if len(uncertain_idx := np.flatnonzero(~is_reliable & ~is_zero)):
        signs[uncertain_idx] = np.sign(
            exact_cross(a[uncertain_idx], b[uncertain_idx], c[uncertain_idx])
        )
    return signs


def exact_cross(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the exact cross products of ``b - a`` and ``c - a`` as integers with a common scale."""
    (ax, ay, bx, by, cx, cy), _ = _to_scaled_integers(a, b, c)
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def find_proper_intersections(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and points where segments ``ab`` and ``cd`` cross in the interior of both.

    The exact intersection is rounded only once, so every pair of segments through it yields the same vertex.
    """
    rows = np.flatnonzero(orientation(a, b, c) * orientation(a, b, d) < 0)
    rows = rows[
        orientation(c[rows], d[rows], a[rows]) * orientation(c[rows], d[rows], b[rows])
        < 0
    ]
    (ax, ay, bx, by, cx, cy, dx, dy), scale = _to_scaled_integers(
        a[rows], b[rows], c[rows], d[rows]
    )
    denom = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
    numer = (cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)
    x, y = (
        (start * denom + numer * (end - start)) / (denom * scale) + 0.0
        for start, end in ((ax, bx), (ay, by))
    )
    return rows, to_complex(x, y)


def intersects_hot_pixel(
    a: np.ndarray, b: np.ndarray, points: np.ndarray, sides: np.ndarray
) -> np.ndarray:
    """Check whether each eastward segment intersects the hot pixel of a point within its bounding box.

    A hot pixel is the region that rounds to the point, extending halfway to the adjacent doubles. ``sides`` gives
    each point's orientation relative to its segment.
    """
    directions = [sides * np.where(b.imag > a.imag, np.inf, -np.inf), sides * -np.inf]
    adjacent = to_complex(*np.nextafter([points.real, points.imag], directions))
    corner_side = np.sign(
        exact_cross(np.tile(a, 2), np.tile(b, 2), np.append(points, adjacent))
        .reshape(2, -1)
        .sum(axis=0)
    )
    has_even_mantissas = (
        points.real.view(np.int64) | points.imag.view(np.int64)
    ) & 1 == 0
    return (corner_side == -sides) | (corner_side == 0) & has_even_mantissas


def _to_scaled_integers(*points: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each array's ``x`` and ``y`` as exact integers, and the common power of two they were scaled by."""
    fractions, exponents = np.frexp(
        [axis for coords in points for axis in (coords.real, coords.imag)]
    )
    min_exponent = int(exponents.min(initial=_MANTISSA_BITS))
    mantissas = np.ldexp(fractions, _MANTISSA_BITS).astype(np.int64).astype(object)
    return mantissas << (exponents - min_exponent).astype(object), 1 << (
        _MANTISSA_BITS - min_exponent
    )
