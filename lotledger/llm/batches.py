"""Helpers for running vectorized functions over size-limited Arrow batches of text."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type


def batch_udf(
    init_task: Callable[[], Callable[..., pa.Array]],
    return_type: pa.DataType,
    batch_bytes: int = 2**20,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies the function returned by ``init_task`` to each batch.

    ``init_task`` runs once per non-empty task and may load a model. Spark limits batches by row
    count, so they are split further until the first argument holds about ``batch_bytes``, or one
    larger value. This bounds working memory, which is many times the input size.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_batch = None
        for batch in batches:
            process_batch = process_batch or init_task()
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for start, stop in pairwise(_batch_bounds(arrays[0], batch_bytes)):
                yield process_batch(*(array[start:stop] for array in arrays))

    # The UDF is deterministic; the flag stops Spark from duplicating it in downstream filters.
    return arrow_udf(run, from_arrow_type(return_type)).asNondeterministic()


def _batch_bounds(values: pa.Array, batch_bytes: int) -> list[int]:
    if pa.types.is_nested(values.type):
        sizes = np.full(len(values), values.nbytes // max(len(values), 1))
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    _, starts = np.unique(
        np.cumsum(sizes, dtype=np.int64) // batch_bytes, return_index=True
    )
    return [*starts.tolist(), len(values)]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and its n + 1 value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` at ascending byte offsets into a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def concat_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate each slice ``values[bounds[i]:bounds[i + 1]]`` into one binary value."""
    data, offsets = flatten_bytes(values)
    return split_bytes(data, offsets[bounds])
