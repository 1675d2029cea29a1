"""Arrow batches of text as plain byte arrays, for operators that work in NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def share(seed: int, *cols) -> Column:
    """A repeatable pseudo-random number in [0, 1) drawn from ``cols``."""
    return F.pmod(F.xxhash64(*cols, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def utf8(col) -> Column:
    """The text's UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")).cast("binary")


def slices(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each.

    One long value still comes whole, so memory follows the longest text and
    not the number of rows that Spark puts in a batch.
    """
    for batch in batches:
        ends = np.cumsum(_sizes(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _offsets(values: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    return np.frombuffer(values.buffers()[1], kind)[values.offset:values.offset + len(values) + 1]


def _sizes(values: pa.Array) -> np.ndarray:
    return np.diff(_offsets(values).astype(np.int64)) if len(values) else np.zeros(0, np.int64)


def flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column end to end, and where each value starts (one more at the end)."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = _offsets(values).astype(np.int64)
    data = values.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def windows(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every value into windows of ``width`` bytes, the last one padded with zeros.

    Returns the windows, the first window of each value (one more at the end)
    and the number of bytes in each window. An empty value has one empty window.
    """
    data, at = flat(values)
    size = np.diff(at)
    count = np.maximum(1, -(-size // width))
    first = np.concatenate(([0], np.cumsum(count)))
    out = np.zeros(int(first[-1]) * width, np.uint8)
    for k in range(len(size)):
        to = first[k] * width
        out[to:to + size[k]] = data[at[k]:at[k + 1]]
    used = np.full(int(first[-1]), width, np.int64)
    used[first[1:] - 1] = size - (count - 1) * width
    return out.reshape(-1, width), first, used
