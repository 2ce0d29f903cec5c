"""Row-wise and vectorised ``mapInArrow`` helpers for running NumPy code on DataFrames. Both limit batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A transform may expand a thumbnail to a megabyte, so flush results by size rather than only per input batch.
_FLUSH_BYTES = 4 * 1024 * 1024
_MATRIX_ROWS = 512


def _result_schema(
    df: DataFrame, passthrough_cols: Sequence[str], output_schema: StructType
) -> StructType:
    return StructType([*df.select(*passthrough_cols).schema, *output_schema])


def map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple[Any, ...]]],
    input_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Replace ``input_cols`` with the ``output_ddl`` columns, emitting one row per tuple that ``func`` yields."""
    passthrough_cols = [name for name in df.columns if name not in input_cols]
    output_schema = StructType.fromDDL(output_ddl)
    fields = to_arrow_schema(output_schema)

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], results: list[tuple[Any, ...]]
    ) -> pa.RecordBatch:
        columns = {name: batch[name].take(source_indices) for name in passthrough_cols}
        for field, values in zip(fields, zip(*results, strict=True), strict=True):
            columns[field.name] = pa.array(values, field.type)
        return pa.record_batch(columns)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices = []
            results = []
            buffered_bytes = 0
            for i, args in enumerate(
                zip(*(batch[name].to_pylist() for name in input_cols), strict=True)
            ):
                for result in func(*args):
                    source_indices.append(i)
                    results.append(result)
                    buffered_bytes += sum(
                        len(value) for value in result if isinstance(value, bytes)
                    )
                if buffered_bytes >= _FLUSH_BYTES:
                    yield build_batch(batch, source_indices, results)
                    source_indices = []
                    results = []
                    buffered_bytes = 0
            if results:
                yield build_batch(batch, source_indices, results)

    return df.mapInArrow(
        process_batches, _result_schema(df, passthrough_cols, output_schema)
    )


def map_byte_matrices(
    df: DataFrame,
    column: str,
    row_bytes: int,
    func: Callable[[np.ndarray], np.ndarray],
    output_ddl: str,
) -> DataFrame:
    """Replace a binary column with the array or binary column defined by ``output_ddl``, computed in batches.

    ``func`` maps a ``uint8`` matrix with ``row_bytes`` columns to an array with the same number of rows. Values of
    any other length are skipped and produce null.
    """
    passthrough_cols = [name for name in df.columns if name != column]
    output_schema = StructType.fromDDL(output_ddl)
    (field,) = to_arrow_schema(output_schema)

    def convert(values: pa.Array) -> pa.Array:
        is_valid = (
            pc.equal(pc.binary_length(values), row_bytes)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if not is_valid.any():
            return pa.nulls(len(values), field.type)
        matrix = np.frombuffer(
            b"".join(values.filter(is_valid).to_pylist()), np.uint8
        ).reshape(-1, row_bytes)
        result = np.asarray(func(matrix)).reshape(len(matrix), -1)
        if pa.types.is_list(field.type):
            offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
            rows = pa.ListArray.from_arrays(
                offsets, pa.array(result.ravel(), field.type.value_type), field.type
            )
        else:
            rows = pa.array([row.tobytes() for row in result], field.type)
        return (
            rows
            if is_valid.all()
            else rows.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _MATRIX_ROWS):
                chunk = batch.slice(start, _MATRIX_ROWS)
                yield pa.record_batch(
                    {
                        **{name: chunk[name] for name in passthrough_cols},
                        field.name: convert(chunk[column]),
                    }
                )

    return df.mapInArrow(
        process_batches, _result_schema(df, passthrough_cols, output_schema)
    )
