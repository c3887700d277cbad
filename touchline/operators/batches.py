"""Conversions between Arrow batches and NumPy matrices inside tasks.

Vectors are shuffled as `binary` columns of raw doubles, because Spark copies binary values in bulk but
converts array columns element by element.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

Columns = Mapping[str, "pa.Array | np.ndarray | list"]

OUTPUT_BATCH_BYTES = 1 << 20


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a binary or list column to a read-only matrix with one row per value. Null elements become NaN."""
    if pa.types.is_list(column.type):
        values = column.flatten().to_numpy(zero_copy_only=False)
    else:
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)
        values = np.frombuffer(
            data, np.float64, (bounds[-1] - bounds[0]) // 8, bounds[0]
        )
    return values.reshape(len(column), -1)


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a binary column."""
    num_rows, width = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * np.int32(8 * width)
    values = np.ascontiguousarray(matrix, np.float64).ravel()
    return pa.Array.from_buffers(
        pa.binary(), num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * np.int32(width), matrix.ravel()
    )


def to_values(column: pa.Array) -> np.ndarray:
    """Convert a column to a NumPy array, copying only if Arrow's layout requires it."""
    return column.to_numpy(zero_copy_only=False)


def finite_or_zero(matrix: np.ndarray) -> np.ndarray:
    """Replace NaN and infinities with 0. Adding zero also turns -0.0 into 0.0, so equal vectors have equal bytes."""
    return np.where(np.isfinite(matrix), matrix, 0.0) + 0.0


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def select_columns(
    batch: pa.RecordBatch, names: Sequence[str], rows: np.ndarray | None = None
) -> dict:
    """Return the named columns of a batch as an output dict, optionally taking only the given rows."""
    return {
        name: batch[name] if rows is None else batch[name].take(rows) for name in names
    }


def split_by_key(
    batch: pa.RecordBatch, on: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Group a batch by the `on` columns and yield (key, rows) pairs. Null is treated as its own key value."""
    if not batch.num_rows:
        return
    group_ids = np.zeros(batch.num_rows, np.int64)
    for name in on:
        encoded = batch[name].dictionary_encode(null_encoding="encode")
        group_ids = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    if np.any(np.diff(group_ids) < 0):
        order = np.argsort(group_ids, kind="stable")
        batch, group_ids = batch.take(order), group_ids[order]
    bounds = [0, *(np.flatnonzero(np.diff(group_ids)) + 1), batch.num_rows]
    for start, end in zip(bounds, bounds[1:]):
        yield tuple(batch[name][start].as_py() for name in on), batch.slice(
            start, end - start
        )


def to_batches(
    outputs: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Coalesce small outputs into record batches, flushing once `OUTPUT_BATCH_BYTES` are buffered."""
    buffered: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for output in outputs:
        buffered.append(pa.RecordBatch.from_pydict(output, schema=schema))
        buffered_bytes += buffered[-1].get_total_buffer_size()
        if buffered_bytes >= OUTPUT_BATCH_BYTES:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def build_output_schema(
    df: DataFrame, kept: Sequence[str], added_ddl: str
) -> StructType:
    """Build a schema from the `kept` columns of `df`, followed by the fields declared in `added_ddl`."""
    fields = [StructField(name, df.schema[name].dataType) for name in kept]
    return StructType(fields + StructType.fromDDL(added_ddl).fields)
