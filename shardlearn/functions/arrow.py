"""Conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowData = pa.Table | pa.RecordBatch
ArrowColumn = pa.Array | pa.ChunkedArray
# Output columns keyed by name: Arrow columns, lists, NumPy arrays (a matrix becomes a list column) or scalars.
Columns = Mapping[str, Any]


def _contiguous(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _common_length(column: pa.Array, lengths: pa.Array) -> int:
    bounds = pc.min_max(lengths).as_py()
    if column.null_count or bounds["min"] != bounds["max"]:
        raise ValueError("the vectors of a group must be non-null and of one length")
    return bounds["max"] or 0


def to_vector(column: ArrowColumn) -> np.ndarray:
    """Convert a column of scalars to a 1-D NumPy array."""
    return _contiguous(column).to_numpy(zero_copy_only=False)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of numeric arrays to a float64 matrix. Raise ``ValueError`` on ragged or non-finite input."""
    column = _contiguous(column)
    width = _common_length(column, pc.list_value_length(column))
    values = to_vector(column.flatten())
    if not np.isfinite(values).all():
        raise ValueError("vectors must hold finite numbers only")
    return values.astype(np.float64, copy=False).reshape(len(column), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def to_bit_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length strings of ``0`` and ``1`` to a boolean matrix."""
    column = _contiguous(column)
    width = _common_length(column, pc.binary_length(column))
    fixed_binary = column.cast(pa.binary(width))
    char_codes = np.frombuffer(
        fixed_binary.buffers()[1],
        np.uint8,
        len(fixed_binary) * width,
        fixed_binary.offset * width,
    )
    return char_codes.reshape(len(fixed_binary), width) == ord("1")


def from_bit_matrix(bits: np.ndarray) -> pa.StringArray:
    """Convert a boolean matrix to a column with one string of ``0`` and ``1`` per row."""
    offsets = np.arange(len(bits) + 1, dtype=np.int32) * bits.shape[1]
    char_codes = bits.ravel().view(np.uint8) + ord("0")
    return pa.StringArray.from_buffers(
        len(bits), pa.py_buffer(offsets), pa.py_buffer(char_codes)
    )


def columns_to_dict(data: ArrowData) -> dict[str, ArrowColumn]:
    """Return the columns of ``data`` keyed by name, for passing through to an output batch."""
    return dict(zip(data.column_names, data.columns))


def first_value(data: ArrowData, column_name: str) -> Any:
    """Return the first value of a column that is assumed to be constant across ``data``."""
    return data[column_name][0].as_py()


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with ``schema``, matching columns by name. All-scalar input produces a single row."""
    array_types = (pa.Array, pa.ChunkedArray, np.ndarray, list)
    values = [columns[field.name] for field in schema]
    n_rows = next((len(value) for value in values if isinstance(value, array_types)), 1)

    def to_arrow_array(value: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(value, np.ndarray):
            return (from_matrix(value) if value.ndim == 2 else pa.array(value)).cast(
                data_type
            )
        if isinstance(value, list):
            return pa.array(value, data_type)
        if isinstance(value, array_types):
            return _contiguous(value).cast(data_type)
        return pa.repeat(pa.scalar(value, data_type), n_rows)

    return pa.RecordBatch.from_arrays(
        list(map(to_arrow_array, values, schema.types)), schema=schema
    )
