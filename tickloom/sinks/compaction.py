"""Compact the per-batch folders of a long-running stream into date partitions.

The output is a Parquet table with one folder ``BATCH=VALUE`` per batch. Compaction adds, inside it:

``_compacted/rows/partition_date=DATE/run=RUN``  the rows compacted by a run, in a few files;
``_compacted/commits/RUN``                       an empty commit marker, written after verification.

The marker atomically switches readers from the batch folders to the compacted files, so every row
is read exactly once even if a run fails partway. Nothing is overwritten or deleted:
``retired_batches`` lists the obsolete folders for the storage system's retention policy to remove.
Concurrent compactions of the same output are not supported.

Opening small files dominates the cost, so a run reads each pending folder once, and later runs and
readers skip the folders that are already compacted.
"""

import uuid
from collections import Counter
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom import storage
from tickloom.functions.clock import timestamp_literal, utc_date
from tickloom.operators.keyed import skew_safe_lookup
from tickloom.session import temporary_setting
from tickloom.sources.tables import empty_table, read_table, read_table_if_present

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_TASKS_PER_CORE = 2
# Limit the scan size, because Spark keeps metadata in memory for every file in a scan.
_FOLDERS_PER_SCAN = 50_000


@dataclass(frozen=True)
class BatchFolders:
    """A stream's output at ``path``. ``schema`` includes the partition column named by ``batch``."""

    spark: SparkSession
    path: str
    schema: str
    batch: str = "batch_id"

    def runs(self) -> list[str]:
        """Return the IDs of the committed compaction runs."""
        return storage.list_matching_names(
            self.spark, f"{self.path}/_compacted/commits/*"
        )

    def read(self) -> DataFrame:
        """Read every row exactly once, flagging those from a date partition as ``compacted``."""
        if not (run_ids := self.runs()):
            return self._loose().withColumn("compacted", F.lit(False))
        compacted_ids_df = self._folded_batches(run_ids)
        pending_df = self._loose(self._waiting_folders(run_ids)).withColumn(
            "compacted", F.lit(False)
        )
        compacted_df = (
            self._folded(run_ids)
            .withColumn("compacted", F.lit(True))
            .select(*pending_df.columns)
        )
        return compacted_df.unionByName(
            pending_df.join(compacted_ids_df, self.batch, "left_anti")
        )

    def read_dated(self, time_col: str) -> DataFrame:
        """Read all rows, adding ``batch_time`` (the batch's maximum ``time_col``) and its date."""
        return self._dated(self.read(), time_col)

    def compact(self, time_col: str, cutoff: datetime) -> int:
        """Compact the pending batches whose maximum ``time_col`` is before ``cutoff``.

        Return the number of rows compacted. A batch replayed after compaction is skipped.
        """
        eligible_df = self._dated(self._gathered(), time_col)
        eligible_df = eligible_df.filter(
            F.col("batch_time") < timestamp_literal(cutoff)
        ).drop("batch_time")
        expected_totals = self._totals(eligible_df)
        if expected_totals.rows:
            run_id = f"run-{uuid.uuid4().hex}"
            writer = (
                eligible_df.hint("rebalance", "partition_date")
                .withColumn("run", F.lit(run_id))
                .write
            )
            writer.parquet(
                f"{self.path}/_compacted/rows", "append", ["partition_date", "run"]
            )
            if (
                self._totals(self._folded([run_id]).select(*eligible_df.columns))
                != expected_totals
            ):
                raise OSError(
                    f"The rows folded in {self.path} differ from those of the batches."
                )
            storage.touch(self.spark, f"{self.path}/_compacted/commits/{run_id}")
        return expected_totals.rows

    def retired_batches(self) -> DataFrame:
        """Return each remaining batch ``folder`` that has been compacted and is safe to delete."""
        folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
        folders_df = self._loose().select(self.batch, folder).distinct()
        return folders_df.join(self._folded_batches(self.runs()), self.batch)

    @property
    def _tasks(self) -> int:
        """The task limit. By default Spark uses a task per folder listed and per few folders read."""
        return _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism

    def _waiting_folders(self, run_ids: list[str]) -> list[str]:
        """Return the names of the batch folders not compacted by any of the given runs."""
        if not storage.exists(self.spark, self.path):
            return []
        prefix = f"{self.batch}="
        names = [
            name
            for name in storage.iter_entry_names(self.spark, self.path)
            if name.startswith(prefix)
        ]
        if not (run_ids and names):
            return names
        compacted_ids_df = self._folded_batches(run_ids)
        # Partition values are percent-encoded, but "+" is literal, so escape it before URL decoding.
        escaped = F.replace(
            F.substr("name", F.lit(len(prefix) + 1)), F.lit("+"), F.lit("%2B")
        )
        partition_value = F.try_url_decode(escaped).try_cast(
            compacted_ids_df.schema[0].dataType
        )
        folders_df = self.spark.createDataFrame(pa.table({"name": names})).withColumn(
            "value", partition_value
        )
        pending_df = folders_df.join(
            compacted_ids_df.toDF("value"), "value", "left_anti"
        )
        return [name for (name,) in pending_df.select("name").collect()]

    def _gathered(self) -> DataFrame:
        """Stage all uncompacted rows in a few files, verify the copy and return it."""
        run_ids = self.runs()
        staging_dir = storage.create_scratch_dir(self.spark, "waiting-batches")
        folders = self._waiting_folders(run_ids)
        observed_totals = Counter()
        for start in range(0, len(folders), _FOLDERS_PER_SCAN):
            df, observation = (
                self._loose(folders[start : start + _FOLDERS_PER_SCAN]),
                Observation(),
            )
            df.coalesce(self._tasks).observe(
                observation, *_count_and_checksum(df)
            ).write.parquet(staging_dir, "append")
            observed_totals.update(
                {name: int(total) for name, total in observation.get.items()}
            )
        staged_df = read_table(
            self.spark, staging_dir, df.schema if folders else self.schema
        )
        if Counter(self._totals(staged_df).asDict()) != observed_totals:
            raise OSError(
                f"The rows read from {self.path} differ from their working copy."
            )
        return (
            staged_df.join(self._folded_batches(run_ids), self.batch, "left_anti")
            if run_ids
            else staged_df
        )

    def _loose(self, folders: list[str] | None = None) -> DataFrame:
        """Read the given batch folders, or all of them if ``folders`` is None."""
        with temporary_setting(self.spark, _LISTING_PARALLELISM_CONF, self._tasks):
            if folders is None:
                return read_table_if_present(self.spark, self.path, self.schema)
            if not folders:
                empty_df = empty_table(self.spark, self.schema)
                return empty_df.select(*empty_df.drop(self.batch).columns, self.batch)
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            return reader.parquet(*(f"{self.path}/{name}" for name in folders))

    def _folded_batches(self, run_ids: list[str]) -> DataFrame:
        return self._folded(run_ids).select(self.batch).distinct()

    def _folded(self, run_ids: list[str]) -> DataFrame:
        schema = f"{self.schema}, partition_date DATE, run STRING"
        df = read_table_if_present(self.spark, f"{self.path}/_compacted/rows", schema)
        return df.filter(F.col("run").isin(run_ids))

    def _dated(self, df: DataFrame, time_col: str) -> DataFrame:
        batch_times_df = df.groupBy(self.batch).agg(F.max(time_col).alias("batch_time"))
        hashed_df = df.withColumn("_hash", _row_hash(df))
        joined_df = skew_safe_lookup(
            hashed_df,
            storage.materialize(batch_times_df, "batch-times"),
            [self.batch],
            "_hash",
        )
        return joined_df.drop("_hash").withColumn(
            "partition_date", utc_date("batch_time")
        )

    @staticmethod
    def _totals(df: DataFrame):
        return df.agg(*_count_and_checksum(df)).first()


def _count_and_checksum(df: DataFrame) -> tuple[Column, Column]:
    checksum = F.sum(_row_hash(df).cast("decimal(20,0)"))
    return F.count("*").alias("rows"), F.coalesce(checksum, F.lit(0)).alias("checksum")


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*df.columns)
