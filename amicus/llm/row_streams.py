"""Streams of rows inside a task: groups that lie together and in order pass through without being collected."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Every partition's rows, as tuples, through ``function``, which yields the tuples of ``schema``.

    Lists come as numpy arrays. Rows come in the partition's order and leave in that of ``function``, in batches that are small
    in rows and in bytes.
    """
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        rows = (row for batch in batches for row in zip(*map(_values, batch.columns), strict=True))
        yield from _batches(function(rows), layout)

    return df.mapInArrow(run, schema)


def _values(column: pa.Array) -> list:
    if pa.types.is_list(column.type):
        return [x.values.to_numpy(zero_copy_only=False) if x.is_valid else None for x in column]
    return column.to_pylist()


def _batches(rows: Iterable[tuple], schema: pa.Schema, most_rows: int = 4096, most: int = 8 << 20):
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if hasattr(x, "__len__"))
        if len(held) >= most_rows or size >= most:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)
