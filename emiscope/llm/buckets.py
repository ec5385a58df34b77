"""Columnar exchange of numeric records between tasks.

Searches for repeated keys move many small records of a few numbers each. As
Spark rows they would cost several times their size, so tasks send them
packed: records are dealt to buckets by their key, and one Spark row holds the
arrays of all records a task has for one bucket. The receiving task joins the
arrays of its bucket and works on them with numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def bucket_count(df: DataFrame) -> int:
    """Buckets follow the session's shuffle partitions, which are set to the size of the input."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def packed_schema(columns: dict[str, type]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in columns)])


def deal(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket that has records; ``bucket`` gives each record's bucket."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    ends = [*first[1:], len(order)]
    packed = [pa.array(found.astype(np.int32))]
    for values in columns.values():
        values = values[order]
        packed.append(pa.array([values[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(packed, names=["bucket", *columns])


def exchange(packed: DataFrame, buckets: int) -> DataFrame:
    """Bring the rows of each bucket to one task, a bucket per task."""
    return packed.repartitionById(buckets, packed["bucket"])


def gather(batches: Iterable[pa.RecordBatch], columns: dict[str, type]) -> dict[str, np.ndarray]:
    """The joined arrays of everything a task has received."""
    parts: dict[str, list[bytes]] = {name: [] for name in columns}
    for batch in batches:
        for name in columns:
            parts[name].extend(batch.column(name).to_pylist())
    return {name: np.frombuffer(b"".join(parts.pop(name)), dtype) for name, dtype in columns.items()}


def in_groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts records by the keys, and the group number of each sorted record."""
    order = np.lexsort(keys[::-1])
    if not len(order):
        return order, order
    new = np.zeros(len(order), bool)
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    return order, np.cumsum(new)


def chunks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
