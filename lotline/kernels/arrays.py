"""Helpers that represent nested list columns as flat arrays for vectorised batch processing.

Points are stored as complex numbers ``x + iy``. NumPy sorts them as Spark sorts vertices: by ``x``, then by ``y``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Below this row count, sorting directly is faster than packing the sort keys.
_MIN_ROWS_TO_PACK = 512


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(
    starts: np.ndarray | int, sizes: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges with the given starts, sizes and step."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - step * offsets[:-1], sizes) + step * np.arange(
        offsets[-1]
    )


def rotated_indices(sizes: np.ndarray, shifts: np.ndarray | int) -> np.ndarray:
    """Return the flat indices that rotate each list left by its value in ``shifts``."""
    return np.repeat(sizes_to_offsets(sizes)[:-1], sizes) + concat_ranges(
        shifts, sizes
    ) % np.repeat(sizes, sizes)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def argsort_by_keys(*keys: np.ndarray) -> np.ndarray:
    """Return the row indices for a stable ascending sort by the first key, then the second, and so on.

    The keys and row index are packed into one integer, which is several times faster than sorting key by key.
    """
    num_rows = len(keys[0])
    columns = [
        column
        for key in keys
        for column in ((key.real, key.imag) if np.iscomplexobj(key) else (key,))
    ]
    if num_rows < _MIN_ROWS_TO_PACK or any(
        (column != column).any() for column in columns
    ):
        return np.lexsort(keys[::-1])
    packed = np.zeros(num_rows, np.int64)
    used_bits = 0
    row_bits = (num_rows - 1).bit_length()
    for column in (*columns, np.arange(num_rows)):
        is_narrow = (
            column.dtype.kind in "bi"
            and (int(column.max()) - int(column.min())).bit_length() + row_bits <= 63
        )
        codes = (
            column.astype(np.int64) - int(column.min())
            if is_narrow
            else _dense_rank(column)
        )
        key_bits = int(codes.max()).bit_length()
        if used_bits + key_bits > 63:
            packed, used_bits = _dense_rank(packed), row_bits
        packed = packed << key_bits | codes
        used_bits = used_bits + key_bits
    return np.sort(packed) & ((1 << row_bits) - 1)


def factorize_keys(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group ID and each group's first row index. IDs are assigned in ascending key order."""
    order = argsort_by_keys(*keys)
    is_start = is_run_start(*[key[order] for key in keys])
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = is_start.cumsum() - 1
    return group_ids, order[is_start]


def argmin_by_group(group_ids: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return the index of the row with the smallest keys in each non-empty group, in ascending group order."""
    if (
        len(keys) == 1
        and keys[0].dtype.kind in "bi"
        and (group_ids[1:] >= group_ids[:-1]).all()
    ):
        is_start = is_run_start(group_ids)
        order = np.flatnonzero(
            keys[0]
            == np.minimum.reduceat(keys[0], np.flatnonzero(is_start))[
                is_start.cumsum() - 1
            ]
        )
    else:
        order = argsort_by_keys(group_ids, *keys)
    return order[is_run_start(group_ids[order])]


def rows_isin(
    keys: tuple[np.ndarray, ...], lookup_keys: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return a mask of the rows whose composite key appears in ``lookup_keys``."""
    group_ids, _ = factorize_keys(*map(np.concatenate, zip(keys, lookup_keys)))
    return np.isin(group_ids[: len(keys[0])], group_ids[len(keys[0]) :])


def split_by_weight(weights: np.ndarray, target_weight: int) -> list[np.ndarray]:
    """Split row indices into contiguous chunks of roughly ``target_weight``. Always returns at least one chunk."""
    return np.split(
        np.arange(len(weights)),
        np.flatnonzero(np.diff(sizes_to_offsets(weights)[:-1] // target_weight)) + 1,
    )


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the size of each list. Null lists are treated as empty."""
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def nest(
    values: pa.Array, sizes: np.ndarray, is_null: np.ndarray | None = None
) -> pa.ListArray:
    """Build a list array from flattened values and list sizes. Inverse of ``unnest``."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes),
        values,
        mask=None if is_null is None else pa.array(is_null),
    )


def build_struct_array(
    absent: np.ndarray | pa.Array | None = None, **fields
) -> pa.StructArray:
    """Build a struct array from named field arrays, using ``absent`` as the null mask."""
    mask = None if absent is None else pa.array(absent)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields), mask=mask)


def read_at_offsets(data: bytes, offsets: np.ndarray, dtype: str) -> np.ndarray:
    """Read values of a NumPy dtype at the given byte offsets, which may be unaligned."""
    if len(offsets) and offsets.min() < 0:
        raise ValueError("an offset is negative")
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )[offsets]


def to_complex(real: np.ndarray, imag: np.ndarray | float) -> np.ndarray:
    """Combine real and imaginary parts into a complex array, preserving their exact bit patterns."""
    points = np.empty(len(real), complex)
    points.real, points.imag = real, imag
    return points


def vertices_to_points(vertices: pa.StructArray) -> np.ndarray:
    """Convert structs whose first two fields are ``x`` and ``y`` to complex points."""
    return to_complex(
        *[axis.to_numpy(zero_copy_only=False) for axis in vertices.flatten()[:2]]
    )


def point_columns(coordinates: pa.Array) -> np.ndarray:
    """Convert equal-length lists of interleaved ``x, y`` coordinates to one complex array per point position."""
    return (
        coordinates.flatten().to_numpy().view(complex).reshape(len(coordinates), -1).T
    )


def points_to_vertices(
    points: np.ndarray, is_null: np.ndarray | None = None
) -> pa.StructArray:
    """Convert complex points to ``(x, y)`` structs. Inverse of ``vertices_to_points``."""
    return build_struct_array(is_null, x=points.real, y=points.imag)


def _dense_rank(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    return np.unique(values, return_inverse=True)[1]
