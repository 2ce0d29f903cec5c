"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "garment_catalog": """
        item_id bigint, segment string, file_id bigint, style_folder string,
        style string, category string, material string, detail string""",
    "garment_annotations": "file_id bigint, style_folder string, doc string",
    "form_posts": """
        post_id bigint, ts timestamp, route string, image_id bigint,
        form struct<
            gender string, top string, bottom string, image string, email string,
            wine string, alcohol string, volatile_acidity string, citric_acid string, sulphates string,
            density string, residual_sugar string, chlorides string,
            username string, firstname string, lastname string, age string, filename string>""",
    "detections": """
        image_id bigint, det_idx int, class_id int, score double, x1 double, y1 double, x2 double, y2 double,
        outline array<struct<x int, y int>>, mask binary""",
    "photos": "image_id bigint, collection string, stem string, height int, width int, pixels binary",
    "dataset_files": "path string, modified timestamp, content binary",
    "broker_messages": """
        msg_id bigint, camera_id bigint, topic string, ts timestamp, received timestamp,
        image_id bigint, slot string, payload string""",
    "camera_frames": """
        frame_id bigint, camera_id bigint, ts timestamp, received timestamp,
        faces array<struct<x1 int, y1 int, x2 int, y2 int, logits array<float>, staff_logits array<float>>>,
        height int, width int, pixels binary""",
    "wine_samples": """
        sample_id bigint, kind string, alcohol double, volatile_acidity double, citric_acid double,
        sulphates double, density double, residual_sugar double, chlorides double, ph double, quality int""",
    "registered_users": "id bigint, user_code string, username string, age int, image_path string",
    "training_steps": """
        run_id bigint, epoch int, phase string, step int, ts timestamp, batch_size int, loss double,
        labels array<int>, logits array<array<float>>""",
    "image_batches": "picture_id bigint, filename string, label int, data binary",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_form_posts(posts: DataFrame, route: str, *columns: str) -> DataFrame:
    """Return ``post_id`` and ``columns`` for the posts to ``route``, with duplicates removed."""
    return posts.where(col("route") == route).select("post_id", *columns).distinct()


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    key_col: str,
    num_partitions: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a JDBC table in parallel, split into ``num_partitions`` ranges of the integer column ``key_col``."""
    properties = dict(options or {})
    bounds_query = f"(SELECT MIN({key_col}) AS low_key, MAX({key_col}) AS high_key FROM {table}) bounds"
    min_key, max_key = spark.read.jdbc(url, bounds_query, properties=properties).first()
    return spark.read.jdbc(
        url,
        table,
        key_col,
        min_key or 0,
        (max_key or 0) + 1,
        num_partitions,
        properties=properties,
    )


def rows_to_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as fitted weights. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def conform_schema(df: DataFrame, schema: str) -> DataFrame:
    """Conform ``df`` to ``schema``: add missing columns as null, drop extra columns and cast to the target types."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return df.selectExpr(
        *(
            f"CAST({quoted_cols.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in dtypes.items()
        )
    )
