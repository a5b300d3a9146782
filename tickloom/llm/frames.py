"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.crowds import number_hot_key_rows
from tickloom.storage import materialize

# Maximum row count for broadcasting a narrow table, equivalent to tens of megabytes.
BROADCAST_ROWS = 250_000

# Per-row overhead added to the text size, so that large numbers of empty rows still count.
ROW_BYTES = 64

# A group's salts are stored as a bitmask in a single long.
_NUM_SALTS = 64


def sanitize_text(name: str) -> Column:
    """Make a text column safe for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def digest(*cols: Column) -> Column:
    """Return a 128-bit hash of the columns for use as a join or grouping key."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *cols)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes))


def row_key(identifier: Column, content: Column) -> Column:
    """Hash id and content into a non-null key that distinguishes rows with null or duplicate ids."""
    return digest(identifier.isNull(), identifier, content.isNull(), content)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any column with the same name."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def make_batch_udf(
    schema: str, func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]]
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF that iterates over a task's batches, so setup runs once.

    The UDF is marked nondeterministic only to stop Catalyst duplicating it in a downstream filter.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)

    return F.arrow_udf(process_batches, schema).asNondeterministic()


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow DataFrame and broadcast it if it has at most ``BROADCAST_ROWS`` rows."""
    materialized_df = materialize(df, label)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def number_duplicates(
    df: DataFrame, keys: Sequence[str], text: Column, max_bytes: int
) -> DataFrame:
    """Add ``twin``: a row number within each key group larger than ``max_bytes``, otherwise 0."""
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES
    return number_hot_key_rows(df, keys, "twin", n_bytes, max_bytes)


def compute_salt(*cols: Column | str) -> Column:
    """Compute a ``salt`` for use with ``salted`` by hashing columns that vary within a group."""
    return F.pmod(F.xxhash64(*cols), F.lit(_NUM_SALTS)).cast("int").alias("salt")


def collect_salts() -> Column:
    """Aggregate a group's ``salt`` values into the ``salts`` bitmask that ``salted`` expects."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def salted(groups_df: DataFrame) -> DataFrame:
    """Replicate each group once per ``salt`` present in its rows, for a join on key and salt.

    This spreads a hot key across many tasks without adding overhead for small groups.
    """
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    return (
        groups_df.withColumn("salt", all_salts)
        .filter(F.getbit("salts", "salt") == 1)
        .drop("salts")
    )
