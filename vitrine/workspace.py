"""Manage job checkpoints and outputs on shared storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

OUTPUT_MARKER = "_VITRINE_OUTPUT"

_MAX_SIZE_ESTIMATE_BITS = 256


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="vitrine-")
    if not (sc.getCheckpointDir() or "").startswith(qualify_path(spark, folder)):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_job_folder(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Mark and return the job's output folder: ``out_dir`` if given, otherwise a new one under the shared folder."""
    folder = (
        f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
        if out_dir is None
        else str(out_dir).rstrip("/")
    )
    mark_output_folder(spark, folder)
    return folder


def mark_output_folder(spark: SparkSession, folder: str) -> None:
    """Add the output marker to ``folder``. Raise ``FileExistsError`` if the folder is unmarked and not empty."""
    if exists(spark, f"{folder}/{OUTPUT_MARKER}"):
        return
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(
            f"{folder} is not empty and holds no outputs of this library; choose a new folder"
        )
    touch(spark, f"{folder}/{OUTPUT_MARKER}")


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists and is not inside a marked output folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    folder = fs.makeQualified(hadoop_path)
    while (folder := folder.getParent()) is not None:
        if exists(spark, f"{folder.toString().rstrip('/')}/{OUTPUT_MARKER}"):
            return
    raise FileExistsError(f"{path} exists and is not an output of this library")


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` as Spark reports it: absolute and including the filesystem scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Supports any Hadoop-compatible filesystem."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's immediate children."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_file(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a file on the driver. Raise ``ValueError`` before reading if its size exceeds ``max_bytes``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if (size := fs.getFileStatus(hadoop_path).getLen()) > max_bytes:
        raise ValueError(f"{path} has {size} bytes, more than the {max_bytes} allowed")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver after validating ``path`` with :func:`check_safe_to_overwrite`."""
    check_safe_to_overwrite(spark, path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and any missing parents if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders if the file does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def date_in_order(spark: SparkSession, uris: Sequence[str]) -> bool:
    """Set each file's modification time to one millisecond after the previous file's.

    Return False if the filesystem does not preserve these timestamps.
    """
    previous_mtime = None
    for uri in uris:
        fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
        if previous_mtime is not None:
            fs.setTimes(hadoop_path, previous_mtime + 1, -1)
        mtime = fs.getFileStatus(hadoop_path).getModificationTime()
        if previous_mtime is not None and mtime != previous_mtime + 1:
            return False
        previous_mtime = mtime
    return True


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a committed write."""
    return exists(spark, f"{path}/_SUCCESS")


def _reset_inflated_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Discard the plan's ``sizeInBytes`` estimate if it has grown too large to be meaningful.

    A checkpoint inherits its plan's estimate, and each join multiplies the estimates of its inputs. In iterative jobs
    the value quickly reaches millions of digits, and query planning then takes longer than execution.
    """
    spark = checkpointed_df.sparkSession
    query_execution = checkpointed_df._jdf.queryExecution()
    if (
        query_execution.analyzed().stats().sizeInBytes().bit_length()
        <= _MAX_SIZE_ESTIMATE_BITS
    ):
        return checkpointed_df
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), checkpointed_df._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return _reset_inflated_size_estimate(df.checkpoint())


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` with :func:`materialize` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
