"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweave.functions import quoted
from tallyweave.llm.words import run_bounds

SLICE_BYTES = 1 << 20

Columns = Sequence[Any]


def sanitize_text() -> Column:
    """Cast the ``text`` column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), sanitize_text())


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices that exceed ``max_bytes`` by at most one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    bounds = run_bounds((np.cumsum(sizes) - sizes) // max_bytes)
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def arrow_schema(fields: str) -> pa.Schema:
    """Convert a DDL string (``name TYPE, ...``) to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(fields))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def rows_to_columns(rows: Sequence[tuple], num_columns: int) -> Columns:
    """Transpose rows into columns, returning empty columns if there are no rows."""
    return [[row[idx] for row in rows] for idx in range(num_columns)]


def share(df: DataFrame, value: Any) -> Broadcast:
    """Broadcast a value of bounded size so each worker loads it once for all its tasks."""
    return df.sparkSession.sparkContext.broadcast(_PickleWithClasses(value))


class _PickleWithClasses:
    """Wrapper that pickles a value with its class definitions, which a plain broadcast omits."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Workers live for the whole application, so the Arrow and NumPy allocators would otherwise each
    retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's batches, releasing unused memory before each batch and after the last."""
    for batch in batches:
        release_memory()
        yield batch
    release_memory()


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], fields: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch; it must yield columns in the order of ``fields``."""
    schema = arrow_schema(fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            for columns in func(batch):
                yield record_batch(columns, schema)

    return df.mapInArrow(process_partition, fields)


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], Columns], fields: str
) -> DataFrame:
    """Add the columns in ``fields`` by applying ``func`` to slices of ``text``, without a shuffle.

    Only ``text`` is sent to the Python workers. Existing columns with the same names are replaced.
    """
    schema = arrow_schema(fields)

    def evaluate(texts: pa.Array) -> pa.Array:
        release_memory()
        batches = [
            record_batch(func(texts[chunk]), schema) for chunk in slice_by_bytes(texts)
        ]
        release_memory()
        structs = [batch.to_struct_array() for batch in batches]
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    result_struct = F.arrow_udf(evaluate, StructType.fromDDL(fields))(sanitize_text())
    passthrough_columns = [
        quoted(name) for name in docs.columns if name.lower() not in schema.names
    ]
    # The generator blocks predicate pushdown, which would otherwise evaluate the UDF again.
    return docs.select(*passthrough_columns, F.inline(F.array(result_struct)))
