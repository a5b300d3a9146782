"""Hadoop FileSystem helpers for folders, marker files and shared scratch space."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of each path that matches a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def iter_entry_names(
    spark: SparkSession, folder: str, page: int = 50_000
) -> Iterator[str]:
    """Yield the names of a folder's entries, fetched in pages to avoid a JVM call per entry."""
    fs, hadoop_path = _resolve(spark, folder)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    pages = spark._jvm.scala.Predef.genericWrapArray(paths).grouped(page)
    while pages.hasNext():
        for path in pages.next().mkString("\0").split("\0"):
            yield path.rpartition("/")[2]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    path = f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Downstream steps also get column
    pruning and accurate size statistics, which a cache or an RDD checkpoint would not provide.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession, label))


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def iterate(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    should_stop: Callable[[DataFrame], bool],
    label: str,
) -> DataFrame:
    """Apply ``step`` until ``should_stop``, materializing each result and deleting the prior one."""
    spark = rows.sparkSession
    rows = _write_and_reload(rows, folder := create_scratch_dir(spark, label))
    while not should_stop(rows):
        fs, previous_path = _resolve(spark, folder)
        rows = _write_and_reload(step(rows), folder := create_scratch_dir(spark, label))
        fs.delete(previous_path, True)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
