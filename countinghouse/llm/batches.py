"""Helpers for running vectorised kernels over a column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from countinghouse.llm.arrays import stretches

SLICE_BYTES = 1 << 20

Kernel = Callable[[pa.Array], Mapping[str, Any]]


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``max_bytes`` bytes, or that many elements for list arrays.

    An oversized value gets its own slice. Structs are measured by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    is_list = pa.types.is_nested(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return stretches(sizes.fill_null(0).to_numpy(), max_bytes)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns of ``df``, replacing columns of the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    return (
        df.drop(*df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def with_kernel_columns(
    df: DataFrame, kernel: Kernel, output_ddl: str, input_col: Column | None = None
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, computed by ``kernel`` from ``input_col``.

    Only ``input_col`` (``text`` by default) is sent to the Python workers. ``kernel`` receives one
    slice at a time and returns one sequence per output column.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for batch_slice in iter_slices(values):
                result = kernel(values[batch_slice])
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Kernels are deterministic, but this flag stops Spark from re-evaluating the UDF for a filter.
    kernel_udf = arrow_udf(apply_kernel, schema).asNondeterministic()
    return with_struct_fields(
        df, kernel_udf(text_or_empty() if input_col is None else input_col)
    )


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as one flat array of ``dtype``, plus their offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def to_binary_array(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment. This is the inverse of ``flatten``."""
    byte_offsets = offsets.astype(np.int64) * flat_values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat_values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def binary_to_matrix(values: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> np.ndarray:
    """Convert equal-length binary values to a matrix with one row per value."""
    return flatten(values, dtype)[0].reshape(len(values), -1)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to a binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_python_list(values: pa.Array) -> list:
    """Convert string or binary values to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
