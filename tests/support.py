"""Test helpers for reading datasets without Spark, replaying streams and comparing results."""

import json
import math
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.sources.tables import SCHEMAS
from vitrine.streaming import replay

TABLE_KEYS = {
    "detections": ("image_id", "det_idx"),
    "training_steps": ("run_id", "epoch", "phase", "step"),
}


class DataSet:
    """A directory with one Parquet file per input table."""

    def __init__(self, folder):
        self.dir = str(folder)
        self._computed = {}

    @classmethod
    def create(cls, folder, tables):
        """Write the given rows to Parquet; omitted tables are written empty."""
        Path(folder).mkdir(parents=True, exist_ok=True)
        for table_name, ddl in SCHEMAS.items():
            table = pa.Table.from_pylist(
                tables.get(table_name, []), to_arrow_schema(StructType.fromDDL(ddl))
            )
            pq.write_table(table, f"{folder}/{table_name}.parquet")
        return cls(folder)

    def stored(self, table_name):
        return pq.read_table(f"{self.dir}/{table_name}.parquet").to_pylist()

    def rows(self, table_name):
        """Return the table's rows, deduplicated and sorted by key."""
        key_columns = TABLE_KEYS.get(table_name, SCHEMAS[table_name].split()[:1])
        rows_by_key = {
            tuple(row[column] for column in key_columns): row
            for row in self.stored(table_name)
        }
        return [rows_by_key[key] for key in sorted(rows_by_key)]

    def once(self, compute):
        """Return ``compute(self)`` as a list, cached for later tests."""
        if compute not in self._computed:
            self._computed[compute] = list(compute(self))
        return self._computed[compute]

    def sql(self, statement):
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for table_name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{self.dir}/{table_name}.parquet'"
                )
            return connection.sql(statement).to_arrow_table().to_pylist()


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def to_micros(duration):
    return duration // timedelta(microseconds=1)


def _is_close(actual, expected, tolerance):
    if isinstance(expected, list | tuple) and isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(result, expected, ignore=(), tolerance=1e-9):
    """Assert that the result matches the expected dicts, ignoring row order and the columns in ``ignore``."""
    actual = [
        {name: value for name, value in row.items() if name not in ignore}
        for row in collect_rows(result)
    ]
    expected = list(expected)
    approx_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float | list)
    }

    def sort_key(row):
        return [str(row[name]) for name in sorted(row) if name not in approx_columns]

    actual.sort(key=sort_key)
    expected.sort(key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def read_output_lines(folder):
    """Read all lines from Spark's text part files under ``folder``."""
    return [
        line
        for file in sorted(Path(folder).rglob("part-*"))
        for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def written_json(folder):
    return [json.loads(line) for line in read_output_lines(folder)]


def written_rows(folder):
    """Read all rows from Spark's Parquet part files under ``folder``, without partition columns."""
    return [
        row
        for file in sorted(Path(folder).rglob("part-*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def run_in_batches(spark, data, folder, writer_factory, batches):
    """Restart the streaming job for each batch. A batch maps each of the job's input tables to its new rows."""
    for table_name in batches[0]:
        (folder / table_name).mkdir()
    streams = [
        spark.readStream.schema(SCHEMAS[table_name]).parquet(f"{folder}/{table_name}")
        for table_name in batches[0]
    ]
    writer = writer_factory(*streams, f"{folder}/out")
    for batch_index, batch in enumerate(batches):
        for table_name, rows in batch.items():
            table = pa.Table.from_pylist(
                rows, pq.read_schema(f"{data.dir}/{table_name}.parquet")
            )
            pq.write_table(table, f"{folder}/{table_name}/{batch_index}.parquet")
        replay.drain(spark, writer)
