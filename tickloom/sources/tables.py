"""Batch and streaming readers for Parquet tables with an explicit schema."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import schemas, storage

# Schemas of the tables in a data directory, each stored as NAME.parquet.
TABLES = {
    "symbol_list": schemas.SYMBOL_LIST_SCHEMA,
    "vendor_quotes": schemas.QUOTE_SCHEMA,
    "tick_messages": schemas.MESSAGE_SCHEMA,
    "stock_metrics": schemas.METRIC_SCHEMA,
    "bar_archive": schemas.STORED_LINE_SCHEMA,
    "export_files": schemas.STORED_OBJECT_SCHEMA,
    "quality_reports": schemas.STORED_OBJECT_SCHEMA,
}


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*null_cols).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet file or folder. Partition columns missing from the schema are appended."""
    return spark.read.schema(schema).parquet(path)


def read_table_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if the path does not exist yet."""
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return read_table(spark, path, schema)


def read_existing_columns(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read only the schema columns present in the files, so missing columns can be detected."""
    try:
        existing_cols = spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return empty_table(spark, schema)
    df = read_table(spark, path, schema)
    return df.drop(*(name for name in df.columns if name not in existing_cols))


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or folder as a stream that picks up new files as they appear."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if storage.is_file(spark, path):
        # The file source requires a folder or a glob, so turn the file name into a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of one of the ``TABLES`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), TABLES[name])


def load_stream(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read one of the ``TABLES`` from ``data_dir`` as a stream."""
    path = table_path(data_dir, name)
    return stream_table(spark, path, TABLES[name], bytes_per_batch=bytes_per_batch)
