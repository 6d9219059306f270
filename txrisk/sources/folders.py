"""Manage working directories and small control files on any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path under the shared ``spark.checkpoint.dir``."""
    root = _temporary_root.get() or f"{_get_checkpoint_dir(spark).rstrip('/')}/txrisk"
    return f"{root}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Place a ``with`` block's working directories under a temporary root that is deleted on exit.

    DataFrames built in the block may read from that root, so they must be consumed before exit.
    """
    root = new_work_folder(spark, "temporary")
    make_folder(spark, root)
    token = _temporary_root.set(root)
    try:
        yield
    finally:
        _temporary_root.reset(token)
        file_system, hadoop_path = _get_filesystem_and_path(spark, root)
        file_system.delete(hadoop_path, True)


def cleans_up(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in ``temporary_work``. Its result must not depend on a working directory."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_work(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically in every process."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory in epoch milliseconds."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str | None]:
    """Return the values of ``column=value`` partitions, or an empty list if ``folder`` is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    name_parts = (entry.getPath().getName().partition("=") for entry in entries)
    values = [value for name, _, value in name_parts if name == column]
    return [None if value == _NULL_PARTITION else value for value in values]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(_get_local_temp_dir().name)
    return sc.getCheckpointDir()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local-mode sessions, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="txrisk-", ignore_cleanup_errors=True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
