"""Register results as views or tables that can be queried with SQL."""

from pyspark.sql import DataFrame

from tickloom.sinks.files import overwrite_table, full_overwrite_writer
from tickloom.sources.tables import read_table


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view without copying any data."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(
    df: DataFrame, name: str, path: str, database: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and register it as ``name``.

    It becomes an external catalog table if ``database`` is given, and a temporary view otherwise.
    """
    spark = df.sparkSession
    if database is None:
        overwrite_table(df, path)
        return materialize_view(read_table(spark, path, df.schema), name)
    full_overwrite_writer(df, path).saveAsTable(f"{database}.{name}", format="parquet")
    return spark.table(f"{database}.{name}")
