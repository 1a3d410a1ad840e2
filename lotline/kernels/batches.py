"""Adapters between Arrow batches and row-wise functions."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_BATCH = 4096
_BYTES_PER_BATCH = 2 << 20
_BYTES_PER_SLICE = 256 << 10


def python_values(values: pa.Array | pa.RecordBatch) -> Iterator:
    """Yield values or rows as Python objects. These use far more memory than Arrow, so convert in small slices."""
    if len(values) > 1 and values.nbytes > _BYTES_PER_SLICE:
        yield from python_values(values[: len(values) // 2])
        yield from python_values(values[len(values) // 2 :])
    else:
        yield from values.to_pylist()


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: str,
    estimate_size: Callable[[dict], int] = lambda row: 0,
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results. Fields missing from an output row are null.

    Output is streamed in bounded batches; ``estimate_size`` returns the size in bytes of potentially large rows.
    """
    spark_schema = DataType.fromDDL(schema)
    row_type = to_arrow_type(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for row in python_values(batch):
                for result in func(row):
                    buffer.append(result)
                    buffer_bytes += estimate_size(result)
                    if (
                        len(buffer) >= _ROWS_PER_BATCH
                        or buffer_bytes >= _BYTES_PER_BATCH
                    ):
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(buffer, row_type)
                        )
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(run, spark_schema)


def apply_masked(
    mask: pa.Array,
    func: Callable[[pa.Array], pa.Array],
    values: pa.Array,
    result_type: pa.DataType,
) -> pa.Array:
    """Apply ``func`` to the values where ``mask`` is true, preserving positions and returning null elsewhere."""
    mask = mask.to_numpy(zero_copy_only=False)
    if not mask.any():
        return pa.nulls(len(values), result_type)
    return (
        func(values.filter(mask))
        .cast(result_type)
        .take(pa.array(mask.cumsum() - 1, mask=~mask))
    )


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, name: str | None = None
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on the array of non-null values in each batch. Nulls are preserved."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def run(values: pa.Array) -> pa.Array:
        return apply_masked(values.is_valid(), func, values, arrow_type)

    run.__name__ = name or getattr(func, "__name__", run.__name__)
    return F.arrow_udf(run, spark_type)


def make_elementwise_udf(
    func: Callable, result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on each non-null value. Nulls are never converted to Python objects."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_elementwise(values: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in python_values(values)], arrow_type)

    return make_batch_udf(
        apply_elementwise, result_type, getattr(func, "__name__", None)
    )
