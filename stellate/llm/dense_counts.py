"""Long vectors of counts, summed over all tasks as a tree of segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEGMENT = 1024  # counts in one row, 8 KB
BRANCHES = 64  # partial sums of each segment before the last one
ROW = "segment long, branch long, counts binary"


def segment_rows(counts: np.ndarray) -> pa.RecordBatch:
    """A task's vector as rows of ``ROW``; segments without counts are left out."""
    padded = np.zeros(-(-len(counts) // SEGMENT) * SEGMENT, np.int64)
    padded[: len(counts)] = counts
    segments = padded.reshape(-1, SEGMENT)
    filled = np.flatnonzero(segments.any(axis=1))
    branch = np.full(len(filled), TaskContext.get().partitionId() % BRANCHES)
    values = pa.array([s.tobytes() for s in segments[filled]], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(filled), pa.array(branch), values], ["segment", "branch", "counts"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for *key, counts in zip(*(c.to_pylist() for c in batch.columns)):
            values = np.frombuffer(counts, np.int64)
            if tuple(key) in sums:
                sums[tuple(key)] += values
            else:
                sums[tuple(key)] = values.copy()
    keys = list(sums)
    columns = [pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1)]
    yield pa.RecordBatch.from_arrays(
        [*columns, pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["segment", "branch", "counts"]
    )


def total_counts(rows: DataFrame, length: int) -> np.ndarray:
    """The sum of all tasks' vectors of ``length`` counts, which alone reaches the driver."""
    branches = rows.repartition("segment", "branch").mapInArrow(_summed, ROW)
    sums = branches.selectExpr("segment", "0L AS branch", "counts").repartition("segment").mapInArrow(_summed, ROW)
    total = np.zeros(-(-length // SEGMENT) * SEGMENT, np.int64)
    for row in sums.toLocalIterator():
        total[row["segment"] * SEGMENT :][:SEGMENT] = np.frombuffer(row["counts"], np.int64)
    return total[:length]
