"""Small helpers for tasks that read Arrow batches."""

from __future__ import annotations

import pyarrow as pa


def byte_strings(column) -> list[bytes]:
    """A string column of a batch as UTF-8 bytes; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def batch_of(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A batch of ``schema`` from one list or array for each column."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
        schema=schema)
