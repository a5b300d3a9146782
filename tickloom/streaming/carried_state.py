"""A small table persisted between micro-batches, for state that Spark cannot manage itself."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.sinks.files import overwrite_table
from tickloom.sources.tables import empty_table, read_table


@dataclass(frozen=True)
class BatchStateStore:
    """State stored in a stream's checkpoint folder. Every batch, even an empty one, must save it.

    Batches alternate between two folders, so a replayed batch reads the same initial state.
    """

    checkpoint: str
    schema: str

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the state saved by the previous batch. The first batch starts with empty state."""
        if batch_id == 0:
            return empty_table(spark, self.schema)
        return read_table(spark, self._folder(batch_id - 1), self.schema)

    def save(self, state_df: DataFrame, batch_id: int) -> None:
        """Save the state for the next batch."""
        overwrite_table(state_df, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.checkpoint}/carried_state/{batch_id % 2}"
