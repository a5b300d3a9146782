"""Write Parquet tables and JSON files."""

from pyspark.sql import DataFrame, DataFrameWriter

from tickloom import storage

# Matches everything Spark writes at the top of an output folder: data files, partitions, metadata.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*}"


def full_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a static overwrite writer. Raise if ``path`` holds anything but Spark output."""
    spark = df.sparkSession
    if storage.exists(spark, path):
        entry_count, spark_entry_count = (
            storage.count_matches(spark, f"{path}/{p}")
            for p in ("*", _SPARK_OUTPUT_GLOB)
        )
        if entry_count > spark_entry_count or storage.is_file(spark, path):
            raise ValueError(
                f"{path} is not the output of an earlier run and is left untouched."
            )
    return df.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="static"
    )


def partition_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a dynamic overwrite writer, which replaces only the partitions present in ``df``."""
    return df.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="dynamic"
    )


def _gathered(df: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while splitting skewed partitions."""
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def overwrite_table(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite an entire Parquet table."""
    writer = full_overwrite_writer(_gathered(df, partition_cols), path)
    writer.partitionBy(*partition_cols).save(format="parquet")


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions present in ``df`` and leave all others unchanged."""
    writer = partition_overwrite_writer(_gathered(df, (partition_col,)), path)
    writer.partitionBy(partition_col).save(format="parquet")


def write_records(df: DataFrame, path: str, file_format: str = "json") -> None:
    """Overwrite a folder in the given format, by default JSON Lines with null fields included."""
    full_overwrite_writer(df, path).save(format=file_format, ignoreNullFields=False)


def write_document(document_df: DataFrame, path: str) -> DataFrame:
    """Write a one-row DataFrame to a folder as a single JSON file, then read it back."""
    write_records(document_df.coalesce(1), path)
    return document_df.sparkSession.read.schema(document_df.schema).json(path)
