"""Rows of Arrow batches inside ``mapInArrow``, a batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
BATCH_BYTES = 16 << 20


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a schema such as ``id long, name string``."""
    return pa.schema([(name, TYPES[kind]) for name, kind in map(str.split, columns.split(","))])


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], columns: str) -> DataFrame:
    """``function`` over the rows of each partition, in their order.

    It gets an iterator of tuples and yields tuples of ``columns``. Only one batch of
    either is in memory at a time, whatever the size of the partition.
    """
    schema = arrow_schema(columns)

    def batches(source):
        held, size = [], 0
        for row in function(row for batch in source for row in zip(*(c.to_pylist() for c in batch.columns))):
            held.append(row)
            size += 64 + sum(len(x) for x in row if isinstance(x, (bytes, str)))
            if size >= BATCH_BYTES:
                yield pa.record_batch(list(map(list, zip(*held))), schema=schema)
                held, size = [], 0
        if held:
            yield pa.record_batch(list(map(list, zip(*held))), schema=schema)

    return df.mapInArrow(batches, columns)
