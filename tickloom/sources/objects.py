"""Read stored JSON files as DataFrames, for jobs that consume archives, exports and reports.

Both readers take a root path, a glob for its subfolders and a glob for file names. A file's
``object_key`` is its path relative to the root.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import storage
from tickloom.operators.series import Series, with_running_aggregates


def _read_text(
    spark: SparkSession, root: str, folder_glob: str, file_glob: str, whole: bool
) -> DataFrame:
    text_df = spark.read.text(
        f"{root}/{folder_glob}",
        wholetext=whole,
        pathGlobFilter=file_glob,
        recursiveFileLookup=True,
    )
    root_depth = storage.qualify_path(spark, root).rstrip("/").count("/") + 1
    object_key = F.split("_metadata.file_path", "/", root_depth + 1)[root_depth]
    return text_df.select(
        object_key.alias("object_key"),
        "value",
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "position"
        ),
    )


def read_objects(
    spark: SparkSession, root: str, folder_glob: str = "", file_glob: str = "*.json"
) -> DataFrame:
    """Read one row per file, for documents that are small enough to be parsed whole."""
    files_df = _read_text(spark, root, folder_glob, file_glob, whole=True)
    return files_df.select("object_key", F.col("value").alias("body"), "written_at")


def read_lines(
    spark: SparkSession, root: str, folder_glob: str = "", file_glob: str = "*.json"
) -> DataFrame:
    """Read one row per line from files of any size, numbered from 1 within each file.

    Splits of a large file are numbered in parallel, offset by the line counts of preceding splits.
    """
    lines_df = _read_text(spark, root, folder_glob, file_glob, whole=False)
    line_series = Series(
        ["object_key"], ["position"], F.col("position.file_block_start")
    )
    return with_running_aggregates(
        lines_df, line_series, sums={"line_no": F.lit(1)}
    ).select("object_key", "line_no", F.col("value").alias("line_text"), "written_at")
