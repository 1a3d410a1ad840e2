"""Writing named files from tasks."""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotline.paths import SharedPath, atomic_output
from lotline.runtime import configure_arrow_batch_size, task_count
from lotline.sinks.store import OutputExistsError


def write_files(
    parts: DataFrame,
    folder: str,
    order: list[str],
    prologue: bytes = b"",
    epilogue: bytes = b"",
) -> DataFrame:
    """Write the ``data`` of all rows with one ``file_path``, in ``order``, to that path below ``folder``.

    Files are written as the result is computed, which lists each ``file_path`` with its ``size``.
    Rows stream from a sort to the file, so a file need not fit in memory.
    """
    configure_arrow_batch_size(parts.sparkSession)
    root = SharedPath(parts.sparkSession, folder).uri

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = {}
        for name, content in groupby(
            chain.from_iterable(map(_iter_file_buffers, filter(len, batches))),
            itemgetter(0),
        ):
            if name.startswith("/") or ".." in name.split("/"):
                raise ValueError(
                    f"the file name {name!r} leads out of the output folder"
                )
            with atomic_output(f"{root}/{name}") as stream:
                sizes[name] = sum(
                    map(
                        stream.write,
                        chain([prologue], map(itemgetter(1), content), [epilogue]),
                    )
                )
        yield pa.record_batch(
            {
                "file_path": pa.array(sizes, pa.string()),
                "size": pa.array(sizes.values(), pa.int64()),
            }
        )

    grouped = parts.repartition(
        task_count(parts.sparkSession), "file_path"
    ).sortWithinPartitions("file_path", *order)
    return grouped.selectExpr("file_path", "binary(data) AS data").mapInArrow(
        write, "file_path string, size bigint"
    )


def restore_files(deliveries: DataFrame, folder: str) -> str:
    """Write archived deliveries, rows of ``file_path`` and ``file_bytes``, back as files in a new folder."""
    if SharedPath(deliveries.sparkSession, folder).names():
        raise OutputExistsError(f"{folder} is not empty")
    SharedPath(deliveries.sparkSession, folder).make_folder()
    written = write_files(
        deliveries.selectExpr("file_path", "file_bytes AS data"), folder, order=[]
    )
    written.write.format("noop").mode("append").save()
    return folder


def _iter_file_buffers(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Each run of rows with one ``file_path``, and their ``data`` as it lies end to end in the batch's own memory."""
    names = pc.run_end_encode(batch["file_path"])
    data = batch["data"].cast(pa.large_binary())
    if data.null_count:
        raise TypeError(
            f"the content of {batch['file_path'].filter(data.is_null())[0]} is null"
        )
    _, offsets, content = data.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        data.offset + np.append(0, names.run_ends)
    ].tolist()
    for name, start, end in zip(names.values.to_pylist(), bounds, bounds[1:]):
        yield name, content[start:end]
