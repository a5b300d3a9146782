"""Sharding with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard name hashes to a preference list, a permutation of the slots in a prime-sized lookup
table. Shards claim their next preferred free slot in round-robin order. Slot counts differ by at
most one, and adding or removing a shard remaps few slots among the others. Assigning a document
takes one hash and one lookup in the broadcast table, using only built-in Spark functions.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Caps the size of the broadcast lookup table, regardless of corpus size.
MAX_SLOTS = 2**21


def shard_names(num_shards: int) -> list[str]:
    """Generate shard names. Existing names stay the same as ``num_shards`` grows."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def _offset_and_skip(name: str, num_slots: int) -> tuple[int, int]:
    """Return a shard's offset and skip. The table size is prime, so each slot is probed once."""
    offset_hash, skip_hash = divmod(
        int.from_bytes(hashlib.sha256(name.encode()).digest()), 2**128
    )
    return offset_hash % num_slots, skip_hash % (num_slots - 1) + 1


def build_slot_table(shards: Sequence[str], num_slots: int) -> list[int]:
    """Map each slot to an index into ``shards``, filling the table round-robin in name order."""
    if num_slots > MAX_SLOTS or not _is_prime(num_slots):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(set(shards)) == len(shards) <= num_slots:
        raise ValueError(
            "shards must be distinct names, at least one and at most one per slot"
        )
    next_slots, skips = map(
        list, zip(*(_offset_and_skip(name, num_slots) for name in shards))
    )
    slot_to_shard = [-1] * num_slots
    for shard in islice(
        cycle(sorted(range(len(shards)), key=shards.__getitem__)), num_slots
    ):
        while slot_to_shard[next_slots[shard]] >= 0:
            next_slots[shard] = (next_slots[shard] + skips[shard]) % num_slots
        slot_to_shard[next_slots[shard]] = shard
    return slot_to_shard


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], num_slots: int
) -> DataFrame:
    """Build the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
    slot_to_shard = F.split(
        F.lit(",".join(map(str, build_slot_table(shards, num_slots)))), ","
    )
    lookup = spark.range(1, numPartitions=1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )
    return lookup.withColumn("shard", F.col("shard").cast("int"))


def assign_shards(
    docs: DataFrame, shards: Sequence[str], num_slots: int = 65_537
) -> DataFrame:
    """Add each document's ``slot`` and ``shard`` (an index into ``shards``) without a shuffle.

    The slot is a hash of ``doc_id``, so editing a document's text does not change its shard, and
    hot sources and duplicate texts are spread across all shards. Rows with a null id are hashed by
    ``text``, which may be null, empty or of any length. Rows with the same id share a shard and are
    not deduplicated. Existing ``slot`` and ``shard`` columns are overwritten. Empty input returns
    an empty DataFrame.

    Keep ``num_slots`` fixed when adding shards; 100 slots per shard balances them to within 1%.
    """
    fallback_text = F.when(F.col("doc_id").isNull(), F.col("text"))
    slot = F.pmod(F.xxhash64("doc_id", fallback_text), F.lit(num_slots)).cast("int")
    hashed_docs = docs.drop("slot", "shard").withColumn("slot", slot)
    lookup = build_lookup_table(docs.sparkSession, shards, num_slots)
    return hashed_docs.join(
        F.broadcast(lookup), hashed_docs["slot"] == lookup["slot"]
    ).drop(lookup["slot"])


def rebalance_by_shard(sharded_docs: DataFrame) -> DataFrame:
    """Repartition and sort by shard. Adaptive query execution splits skewed shards across tasks."""
    return sharded_docs.hint("rebalance", "shard").sortWithinPartitions("shard")


def write_shards(
    docs: DataFrame, path: str, shards: Sequence[str], num_slots: int = 65_537
) -> DataFrame:
    """Assign shards, write a new Parquet dataset partitioned by ``shard``, and read it back."""
    sharded_docs = assign_shards(docs, shards, num_slots)
    rebalance_by_shard(sharded_docs).write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
