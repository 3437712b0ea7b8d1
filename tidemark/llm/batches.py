"""Running numpy code over the rows of a DataFrame in bounded slices.

Each task streams its rows through one worker object.  A slice holds a bounded amount of text, so a
task's memory does not depend on how many rows or how long texts its partition holds (a single text
is never split).  Workers keep no state that results depend on, so a retried task repeats its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 8_000_000


def slices(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose strings take about ``limit`` bytes (one row at least)."""
    size = np.zeros(batch.num_rows, dtype=np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type) or pa.types.is_large_string(column.type):
            size += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(size) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, stop - start)


def map_slices(df: DataFrame, schema: str, make_worker: Callable, limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``make_worker()``, called once in each task, to slices of the task's rows.

    The worker takes a record batch and returns the output columns as a list, in schema order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = make_worker()
        for batch in batches:
            for piece in slices(batch, limit):
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in worker(piece)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [field.split()[0] for field in schema.split(", ")]
    return df.mapInArrow(run, schema)


class Numbering(dict):
    """Numbers keys 0, 1, 2, ... in the order they are first looked up; ``new`` lists those added."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list = []

    def __missing__(self, key):
        number = self[key] = len(self)
        self.new.append(key)
        return number

    def take_new(self) -> list:
        new, self.new = self.new, []
        return new


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of the runs ``[start, start + length)``, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
