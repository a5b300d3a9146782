"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

1. Weights are converted to target word counts, capped by the repeat limit.
2. Each source's documents are sampled in a seeded random order, over repeated passes, until its
   target is reached. This sequence is split into blocks of equal word count, and the number of
   blocks is the source's quota.
3. A binary tree over the output shards splits the quotas: each node samples its left child's blocks
   from its own without replacement. Shards differ by at most one block and every quota is met
   exactly, as in a global shuffle of blocks. A shard needs only the draws on its path from the root.
4. Each shard takes its own range of every source's permuted blocks and shuffles its rows.

Offsets within a source use a two-level prefix sum, so a skewed source is spread over all tasks.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import broadcast_if_small, number_duplicates
from tickloom.storage import materialize

Source = str | None
Weights = Mapping[Source, float]

# The source list is collected and broadcast as configuration, so longer lists are rejected.
MAX_SOURCES = 100_000
_BLOCKS_PER_SHARD = 1024
# NumPy's hypergeometric sampler requires a population below one billion.
_MAX_BLOCKS = 500_000_000
# Above this many shards, a task writes several shards sequentially.
_MAX_TASKS = 2**17


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a dataset mix.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the list of
    sources. Omitted sources have zero weight. The mix contains ``scale`` times the input word count,
    and no document more than ``max_repeats`` times. Each shard has about ``shard_words`` words.
    Duplicate rows stay adjacent in their source's sampling order up to ``twin_bytes``, and are
    scattered beyond that size.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    scale: float = 1.0
    max_repeats: int = 2
    shard_words: int = 4_000_000
    seed: int = 0
    twin_bytes: int = 2**23


def cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that cycles ``pattern`` over the sources in code point order, nulls last."""
    return lambda sources: dict(
        zip(sorted(sources, key=_source_sort_key), cycle(pattern))
    )


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace; return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def compute_source_targets(
    sizes: Mapping[Source, int], config: MixConfig
) -> dict[Source, float]:
    """Allocate target word counts by weight, redistributing any shortfall to the other sources."""
    raw_weights = (
        config.weights(list(sizes)) if callable(config.weights) else config.weights
    )
    if min(config.scale, config.max_repeats, *raw_weights.values()) < 0:
        raise ValueError("weights, scale and max_repeats must not be negative")
    weights = {
        source: Fraction(str(raw_weights[source]))
        for source in sizes
        if raw_weights.get(source)
    }
    words_left = Fraction(str(config.scale)) * sum(sizes.values())
    weight_left = sum(weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        share = min(
            words_left * weights[source] / weight_left,
            config.max_repeats * sizes[source],
        )
        targets[source] = float(share)
        words_left = words_left - share
        weight_left = weight_left - weights[source]
    return targets


def allocate_shard_blocks(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the splitting tree and return a shard's first block and block count per source."""
    total = int(quotas.sum())
    starts = np.zeros_like(quotas)
    counts = quotas
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // n_shards - total * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def _draw_affine_permutation(quota: int, rng: np.random.Generator) -> tuple[int, int]:
    """Draw a random stride and shift that define a permutation of ``range(quota)``."""
    while math.gcd(stride := int(rng.integers(1, quota + 2)), max(quota, 1)) > 1:
        continue
    return stride, int(rng.integers(quota + 1))


class DatasetMix:
    """A mix of documents with ``doc_id``, ``text`` and ``source``, as a ledger or as shuffled rows.

    Documents are never split, so a source misses its target by at most half a document. The result
    depends only on the rows and the config, not on row order or partitioning. Null is treated as a
    regular source. Null and empty texts have no words and are sampled at their source's rate; a
    source with only such texts is not sampled. Ids may be null, and duplicate rows count as separate
    documents. Other columns are passed through unless their names collide with a new column. Empty
    input produces an empty mix.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        self._recipe = config
        self._spark = docs.sparkSession
        sort_key = F.xxhash64(F.lit(config.seed), "doc_id", "text")
        bucket_bits = (
            int(self._spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 3
        )
        rows = docs.select(
            F.struct("*").alias("doc"),
            F.struct(F.col("source").cast("string").alias("name")).alias("origin"),
            word_count(F.col("text")).alias("size"),
            sort_key.alias("ticket"),
        )
        rows = number_duplicates(
            rows, ["origin", "ticket"], F.col("doc.text"), config.twin_bytes
        )
        salted_key = F.when(F.col("twin") > 0, F.xxhash64("ticket", "twin")).otherwise(
            F.col("ticket")
        )
        rows = rows.withColumn("ticket", salted_key).drop("twin")
        self._rows = rows.withColumn(
            "stretch", F.shiftright("ticket", 64 - bucket_bits)
        )
        bucket_sizes = self._rows.groupBy("origin", "stretch").agg(
            F.sum("size").alias("words")
        )
        self._stretches = materialize(bucket_sizes, "stretches")

        sizes = self._source_sizes()
        targets = compute_source_targets(sizes, config)
        total_words = sum(targets.values())
        self.shards = max(1, math.ceil(total_words / config.shard_words))
        n_blocks = min(self.shards * _BLOCKS_PER_SHARD, _MAX_BLOCKS)
        self.block_words = max(1, math.ceil(total_words / n_blocks))
        self.quotas = {
            source: math.ceil(targets[source] / self.block_words) for source in sizes
        }
        rng = np.random.default_rng(config.seed)
        self._sources = self._spark.createDataFrame(
            [
                (
                    (name,),
                    index,
                    sizes[name],
                    targets[name],
                    quota,
                    *_draw_affine_permutation(quota, rng),
                )
                for index, (name, quota) in enumerate(self.quotas.items())
            ],
            "origin struct<name: string>, number long, source_size long, target double, "
            "quota long, stride long, shift long",
        )

    def ledger(self) -> DataFrame:
        """Return one row per document, whether or not it was sampled.

        Columns are ``doc_id``, ``source``, the ``size`` in words, the source's ``source_size`` and
        ``target``, the sampled word count (``taken``), the number of ``copies``, and their ``shards``.
        """
        with_offsets = self._lined_up(F.struct("doc.doc_id", "doc.source"))
        per_document = self._placed(with_offsets).groupBy(
            "origin",
            "stretch",
            "place",
            "doc",
            "size",
            "source_size",
            "target",
            "copies",
        )
        return per_document.agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        ).select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "doc.source",
            "copies",
            "shards",
        )

    def documents(self, labelled: bool = True) -> DataFrame:
        """Return one row per copy, shuffled, with ``mix_shard`` and ``mix_pass`` if ``labelled``."""
        assigned = self._placed(self._lined_up(F.col("doc")).filter("copies > 0"))
        copies = assigned.select(
            "doc", "shard", "pass", F.xxhash64("ticket", "pass").alias("turn")
        )
        partitioned = copies.repartitionById(min(self.shards, _MAX_TASKS), "shard")
        shuffled = partitioned.sortWithinPartitions("shard", "turn")
        doc = F.col("doc")
        if labelled:
            doc = doc.withField("mix_shard", F.col("shard")).withField(
                "mix_pass", F.col("pass")
            )
        return shuffled.select(doc.alias("doc")).select("doc.*")

    def _source_sizes(self) -> dict[Source, int]:
        totals = (
            self._stretches.groupBy("origin.name").sum("words").take(MAX_SOURCES + 1)
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"cannot weigh more than {MAX_SOURCES} sources; group them first"
            )
        return dict(sorted(totals, key=lambda row: _source_sort_key(row[0])))

    def _lined_up(self, doc: Column) -> DataFrame:
        """Return each ``doc`` with its word offset within its source and its number of copies."""
        source_window = Window.partitionBy("origin").orderBy("stretch")
        bucket_offsets = self._stretches.withColumn(
            "base", F.sum("words").over(source_window) - F.col("words")
        )
        bucket_offsets = broadcast_if_small(
            bucket_offsets.join(F.broadcast(self._sources), "origin"), "bases"
        )
        bucket_window = Window.partitionBy("origin", "stretch").orderBy("ticket")
        running_total = F.sum("size").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        rows = self._rows.withColumn("doc", doc).join(
            bucket_offsets, ["origin", "stretch"]
        )
        rows = rows.withColumns(
            {
                "offset": F.col("base") + running_total - F.col("size"),
                "place": F.row_number().over(bucket_window),
            }
        )
        # A pass includes a document if its midpoint falls before the target.
        words_after_midpoint = F.col("target") - F.col("offset") - F.col("size") / 2
        n_passes = F.ceil(F.try_divide(words_after_midpoint, "source_size"))
        return rows.withColumn("copies", F.greatest(n_passes, F.lit(0)).cast("int"))

    def _placed(self, with_offsets: DataFrame) -> DataFrame:
        """Return one row per copy with its ``pass`` and ``shard``, both null if not sampled."""
        passes = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
        block = F.expr(f"(pass * source_size + offset) div {self.block_words}")
        copies = with_offsets.withColumn("pass", F.explode_outer(passes)).withColumn(
            "draw", F.try_mod(block * F.col("stride") + F.col("shift"), "quota")
        )
        # Bins about as wide as a shard's block range turn the range join into an equi-join.
        bin_id = F.expr(f"draw div (quota div {self.shards} + 1)")
        # Unsampled rows may dominate a source, so scatter them over unused bins to avoid skew.
        bin_id = F.coalesce(bin_id, F.bitwise_not(F.shiftrightunsigned("ticket", 1)))
        same_bin = (F.col("number") == F.col("of_number")) & (bin_id == F.col("cell"))
        in_range = F.col("draw").between(F.col("first"), F.col("last"))
        return copies.join(self._allotments(), same_bin & in_range, "left")

    def _allotments(self) -> DataFrame:
        """Return the ``first`` and ``last`` permuted block per shard and source, once per bin."""
        quotas = np.array(list(self.quotas.values()), np.int64)
        n_shards, seed = self.shards, self._recipe.seed

        def compute_block_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                starts, counts = allocate_shard_blocks(quotas, shard, n_shards, seed)
                source_indices = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "shard": np.full(len(source_indices), shard, np.int32),
                        "of_number": source_indices,
                        "first": starts[source_indices],
                        "last": (starts + counts - 1)[source_indices],
                        "span": quotas[source_indices] // n_shards + 1,
                    }
                )

        schema = "shard int, of_number long, first long, last long, span long"
        bin_ids = F.explode(F.expr("sequence(first div span, last div span)"))
        block_ranges = (
            self._spark.range(n_shards)
            .mapInArrow(compute_block_ranges, schema)
            .withColumn("cell", bin_ids)
        )
        return broadcast_if_small(block_ranges, "allotments")
