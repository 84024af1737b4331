"""Sums of large numeric arrays that the tasks of a job build from their share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Values in one row, and tasks whose arrays are added in a first step, so that no task gathers
#: the arrays of the whole job.
SLICE, FAN_IN = 8192, 256
_SCHEMA = "slice long, part long, total binary"


def summed(df: DataFrame, length: int, dtype: str,
           total_of: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of the array of ``length`` values that ``total_of`` makes of each.

    The array comes to Spark's driver, so ``length`` must not depend on the data. With an integer
    ``dtype`` the sum doesn't depend on the order of rows or tasks.
    """
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = total_of(batches).astype(dtype, copy=False)
        group = TaskContext.get().partitionId() // FAN_IN
        parts = [total[k:k + SLICE] for k in range(0, length, SLICE)]
        used = [k for k, x in enumerate(parts) if x.any()]
        yield pa.record_batch({
            "slice": pa.array(used, pa.int64()), "part": pa.array([group] * len(used), pa.int64()),
            "total": pa.array([parts[k].tobytes() for k in used], pa.binary())})

    def merged(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, dtype) for x in table.column("total").to_pylist())
        return pa.table({"slice": table.column("slice")[:1], "part": table.column("part")[:1],
                         "total": pa.array([total.tobytes()], pa.binary())})

    sums = df.mapInArrow(of_task, _SCHEMA)
    sums = sums.groupBy("slice", "part").applyInArrow(merged, _SCHEMA)
    result = np.zeros(length, dtype)
    for row in sums.groupBy("slice").applyInArrow(merged, _SCHEMA).collect():
        part = np.frombuffer(row["total"], dtype)
        result[row["slice"] * SLICE:row["slice"] * SLICE + len(part)] = part
    return result
