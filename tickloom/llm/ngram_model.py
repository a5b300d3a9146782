"""Score texts with an n-gram language model stored in log-frequency Bloom filters.

Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. Every n-gram
of every training text is counted: tasks pre-aggregate locally, and the partial counts are merged in
hash-range shards (the ``piece`` column). Each shard holds a filter of its n-grams of two or more
tokens, at about ten bits each, and exact unigram counts keyed by 64-bit hash.

A model within the size limit is broadcast, so scoring needs no shuffle. Shards are distributed as
files, which all workers on an executor memory-map to share a single copy. For a larger model, each
batch's distinct n-grams are shuffled to the shards for lookup. Both strategies give the same scores.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm.arrays import (
    batched,
    merge_key_counts,
    lengths_to_offsets,
    to_struct_array,
    run_starts,
    splitmix64_mix,
    count_by_key,
    iter_text_chunks,
    hash_words,
)
from tickloom.llm.bloom import (
    build_filter,
    estimate_counts,
    level_lower_bounds,
    level_midpoints,
)
from tickloom.llm.flat_files import create_file, open_file
from tickloom.llm.frames import (
    ROW_BYTES,
    make_batch_udf,
    number_duplicates,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from tickloom.session import temporary_setting
from tickloom.storage import qualify_path

_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_SHARD_SCHEMA = "piece long, name string, types long, total long, n_bytes long"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_SHARDS = 1024

# Words never contain a space, so they cannot collide with these sentinels.
_START, _END = b" start", b" end"

# Amount of text to tokenize at once, to pre-aggregate before the shuffle, and to count per shard.
_CHUNK_BYTES = 2**21
_CHUNKS_PER_MERGE = 8
_SHARD_BYTES = 2**24
# Size in bytes of a batch of rows whose n-grams are shuffled to the shards together.
_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class NgramConfig:
    """The n-gram order, the log base for count quantization, and the filter bits per key and level.

    Smoothing is Witten-Bell interpolation down to add-one unigram frequencies. The filter does not
    store how many distinct tokens follow a history seen c times, so by Heaps' law the lower-order
    estimate gets the weight ``smoothing * c ** 0.75`` relative to c.
    """

    order: int = 3
    base: float = 1.3
    bits_per_entry: int = 10
    smoothing: float = 16.0


@dataclass(frozen=True)
class NgramModel:
    """A saved model, trained on ``n_texts`` texts with ``n_tokens`` tokens, ``n_types`` distinct."""

    path: str
    settings: NgramConfig
    n_pieces: int
    n_texts: int
    n_tokens: int
    n_types: int
    n_bytes: int


@dataclass(frozen=True)
class _Piece:
    """A model shard: a filter and sorted token hashes whose ``codes`` index the distinct ``counts``."""

    cells: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray
    codes: np.ndarray

    @classmethod
    def read(cls, buffer: pa.Buffer | np.memmap | bytes = bytes(24)) -> "_Piece":
        """Return a zero-copy view of a shard serialized by ``write``, or an empty shard by default."""
        sizes = np.frombuffer(buffer, np.int64, 3)
        values = np.frombuffer(buffer, np.uint64, sizes.sum(), sizes.nbytes)
        code_bytes = np.frombuffer(buffer, np.uint8)[sizes.nbytes + values.nbytes :]
        return cls(
            *np.split(values, sizes.cumsum()[:2]),
            code_bytes.view(np.min_scalar_type(sizes[2])),
        )

    def write(self, file: pa.NativeFile) -> int:
        """Write a header of three lengths, then the arrays, and return the number of bytes written."""
        wide_arrays = self.cells, self.tokens, self.counts
        codes = self.codes.astype(np.min_scalar_type(len(self.counts)))
        return sum(
            map(
                file.write,
                (np.array(list(map(len, wide_arrays)), np.int64), *wide_arrays, codes),
            )
        )

    def look_up(
        self, length: int, keys: np.ndarray, level_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the counts of n-grams of one length: exact for unigrams, otherwise estimated."""
        if length > 1 and len(self.cells):
            return estimate_counts(self.cells, keys.astype(np.uint32), level_bounds)
        if length > 1 or len(self.tokens) == 0:
            return np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.tokens, keys), len(self.tokens) - 1)
        return np.where(
            self.tokens[indices] == keys, self.counts[self.codes[indices]], 0.0
        )


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash of the n-gram ending at each token, per length, and each text's offsets."""
    hashes = [hash_words([*text.lower().split(), _END]) for text in _as_bytes(texts)]
    offsets = lengths_to_offsets(list(map(len, hashes)))
    keys = [np.concatenate(hashes)]
    for length in range(1, order):
        histories = np.roll(keys[-1], 1)
        histories[offsets[:-1]] = hash_words([_START * length])
        keys.append(splitmix64_mix(splitmix64_mix(histories) + keys[0]))
    return keys, offsets


def _as_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _split_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted keys by their upper 32 bits, yielding each shard id and its slice."""
    shard_ids = (sorted_keys >> 32) * n_shards >> 32
    starts = run_starts(shard_ids).tolist()
    for start, stop in zip(starts, [*starts[1:], len(sorted_keys)]):
        yield int(shard_ids[start]), slice(start, stop)


def _key_type(length: int) -> type:
    """Return the key dtype; within a shard, 32-bit collisions are far rarer than filter errors."""
    return np.uint64 if length == 1 else np.uint32


def _partial_counts(texts: DataFrame, order: int, n_shards: int) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks((batch["text"] for batch in batches), _CHUNK_BYTES)
        for hashed_chunks in batched(
            (_hash_ngrams(chunk, order)[0] for chunk in chunks), _CHUNKS_PER_MERGE
        ):
            for length, parts in enumerate(zip(*hashed_chunks), start=1):
                keys, counts = count_by_key(np.concatenate(parts))
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "piece": shard_id,
                            "length": length,
                            "keys": keys[key_slice].astype(_key_type(length)).tobytes(),
                            "counts": counts[key_slice].astype(np.uint32).tobytes(),
                        }
                        for shard_id, key_slice in _split_by_shard(keys, n_shards)
                    ]
                )

    partial = texts.mapInArrow(
        count_ngrams, "piece long, length long, keys binary, counts binary"
    )
    return partial.withColumn("piece", F.col("piece").cast("int"))


def _merge_partial_counts(
    rows: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (b"".join(rows[name].to_pylist()) for name in ("keys", "counts"))
    return merge_key_counts(
        [(np.frombuffer(keys, key_type), np.frombuffer(counts, np.uint32))]
    )


def _text_totals(texts: DataFrame) -> tuple[int, int]:
    n_texts, text_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text") + 1)
    ).first()
    return n_texts, text_bytes or 0


def train_ngram_model(
    docs: DataFrame, path: str, settings: NgramConfig = NgramConfig()
) -> NgramModel:
    """Count all n-grams in each full ``text`` and save the model to a new directory.

    Null texts are treated as empty, and an empty text has only the end token. Duplicate rows are
    counted each time they occur. Empty input produces an empty model that scores every text as 0.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    spark, (n_texts, text_bytes) = docs.sparkSession, _text_totals(texts)
    model_dir = qualify_path(spark, path)
    n_shards = 8 + text_bytes // _SHARD_BYTES
    level_bounds = level_lower_bounds(settings.base)

    def build_shard(rows: pa.Table) -> pa.Table:
        tokens, counts = _merge_partial_counts(
            rows.filter(pc.field("length") == 1), np.uint64
        )
        ngrams = _merge_partial_counts(rows.filter(pc.field("length") > 1), np.uint32)
        file_name = f"piece-{uuid.uuid4().hex}"
        with create_file(model_dir, file_name) as file:
            cells = build_filter(*ngrams, level_bounds, settings.bits_per_entry)
            n_bytes = _Piece(
                cells, tokens, *np.unique(counts, return_inverse=True)
            ).write(file)
        shard_id = rows["piece"][0].as_py()
        stats = {"types": len(tokens), "total": counts.sum(), "n_bytes": n_bytes}
        return pa.Table.from_pylist([{"piece": shard_id, "name": file_name, **stats}])

    partial = _partial_counts(texts, settings.order, n_shards).repartitionById(
        n_shards, "piece"
    )
    # The manifest lists only committed task attempts, so files from failed attempts are never read.
    with temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, True):
        partial.groupBy("piece").applyInArrow(build_shard, _SHARD_SCHEMA).write.parquet(
            f"{path}/pieces"
        )
    _read_model_shards(spark, path).agg(
        F.struct(
            *(F.lit(value).alias(name) for name, value in asdict(settings).items())
        ),
        *(F.lit(count).cast("long") for count in (n_shards, n_texts)),
        *(
            F.coalesce(F.sum(column), F.lit(0))
            for column in ("total", "types", "n_bytes")
        ),
    ).toDF(
        "settings", "n_pieces", "n_texts", "n_tokens", "n_types", "n_bytes"
    ).write.parquet(
        f"{path}/summary"
    )
    return load_ngram_model(spark, path)


def load_ngram_model(spark: SparkSession, path: str) -> NgramModel:
    """Load a model saved by ``train_ngram_model``."""
    summary = spark.read.parquet(f"{path}/summary").first().asDict(recursive=True)
    return NgramModel(
        qualify_path(spark, path), NgramConfig(**summary.pop("settings")), **summary
    )


def _read_model_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/pieces")


def _score(
    texts: pa.Array,
    model: NgramModel,
    lookup_counts: Callable[[int, np.ndarray], np.ndarray],
) -> pa.StructArray:
    """Score texts, calling ``lookup_counts`` with each n-gram length and its sorted distinct keys."""
    keys, offsets = _hash_ngrams(texts, model.settings.order)
    starts = offsets[:-1]

    def get_ngram_counts(length: int) -> np.ndarray:
        distinct_keys, inverse = np.unique(keys[length - 1], return_inverse=True)
        return lookup_counts(length, distinct_keys)[inverse]

    counts = get_ngram_counts(1)
    n_known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
    probs = (counts + 1) / (model.n_tokens + model.n_types + 1)
    base_score = np.add.reduceat(np.log10(probs), starts)
    for length in range(2, model.settings.order + 1):
        history_counts = np.roll(counts, 1)
        history_counts[starts] = model.n_texts
        # No n-gram is more frequent than its prefix or suffix; capping removes most false positives.
        counts = np.minimum(
            get_ngram_counts(length), np.minimum(history_counts, counts)
        )
        weights = model.settings.smoothing * np.maximum(history_counts, 1) ** 0.75
        probs = (counts + weights * probs) / (history_counts + weights)
    return to_struct_array(
        n_tokens=np.diff(offsets),
        n_known=n_known,
        base_score=base_score,
        score=np.add.reduceat(np.log10(probs), starts),
    )


def _score_by_broadcast(docs: DataFrame, model: NgramModel) -> DataFrame:
    manifest = (
        _read_model_shards(docs.sparkSession, model.path)
        .select("piece", "name")
        .collect()
    )
    for row in manifest:
        docs.sparkSession.sparkContext.addFile(
            quote(f"{model.path}/{row.name}", safe="/:@")
        )
    level_bounds = level_lower_bounds(model.settings.base)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shards = [_Piece.read()] * model.n_pieces
        for shard_id, file_name in manifest:
            shards[shard_id] = _Piece.read(
                np.memmap(SparkFiles.get(file_name), mode="r")
            )

        def lookup_counts(length: int, keys: np.ndarray) -> np.ndarray:
            slices = _split_by_shard(keys, model.n_pieces)
            return np.concatenate(
                [
                    shards[shard_id].look_up(length, keys[key_slice], level_bounds)
                    for shard_id, key_slice in slices
                ]
            )

        for texts in iter_text_chunks(batches, _CHUNK_BYTES):
            yield _score(texts, model, lookup_counts)

    return with_struct_fields(
        docs, make_batch_udf(_SCORE_SCHEMA, score_batches)(sanitize_text("text"))
    )


def assign_batches(docs: DataFrame, batch_bytes: int = _BATCH_BYTES) -> DataFrame:
    """Assign each row, as ``doc``, to a ``batch`` of about ``batch_bytes``, even if most are duplicates."""
    rows = docs.select(
        F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("key")
    )
    n_texts, text_bytes = _text_totals(docs)
    n_batches = 1 + (text_bytes + n_texts * ROW_BYTES) // batch_bytes
    batch = F.pmod(F.xxhash64("key", "twin"), F.lit(n_batches)).alias("batch")
    return number_duplicates(rows, ["key"], F.col("doc.text"), batch_bytes).select(
        "doc", batch
    )


def _score_by_shuffle(docs: DataFrame, model: NgramModel) -> DataFrame:
    level_bounds = level_lower_bounds(model.settings.base)
    scores_col = unique_column_name(docs, "scores")
    midpoints = level_midpoints(level_bounds)
    level_type = np.min_scalar_type(len(level_bounds))

    def pack_counts(length: int, counts: np.ndarray) -> bytes:
        """Serialize counts, encoding filter estimates as quantization levels of usually one byte."""
        packed = (
            counts
            if length == 1
            else np.searchsorted(midpoints, counts).astype(level_type)
        )
        return packed.tobytes()

    def unpack_counts(length: int, packed: bytes) -> np.ndarray:
        return (
            np.frombuffer(packed)
            if length == 1
            else midpoints[np.frombuffer(packed, level_type)]
        )

    def build_requests(batch: pa.Table) -> pa.Table:
        requests = []
        for length, keys in enumerate(
            _hash_ngrams(batch["text"], model.settings.order)[0], start=1
        ):
            distinct_keys, _ = count_by_key(keys)
            for shard_id, key_slice in _split_by_shard(distinct_keys, model.n_pieces):
                packed = distinct_keys[key_slice].astype(_key_type(length)).tobytes()
                requests.append((batch["batch"][0].as_py(), shard_id, length, packed))
        return pa.table(
            list(zip(*requests)), names=["batch", "piece", "length", "keys"]
        )

    def query_shard(requests: pa.Table, manifest: pa.Table) -> pa.Table:
        shard = _Piece.read()
        for row in manifest.to_pylist():
            with open_file(model.path, row["name"]) as file:
                shard = _Piece.read(file.read_buffer())
        counts = [
            pack_counts(
                length,
                shard.look_up(
                    length, np.frombuffer(keys, _key_type(length)), level_bounds
                ),
            )
            for length, keys in zip(
                requests["length"].to_pylist(), requests["keys"].to_pylist()
            )
        ]
        return requests.drop_columns("keys").append_column(
            "counts", pa.array(counts, pa.binary())
        )

    def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup_counts(length: int, keys: np.ndarray) -> np.ndarray:
            matching = responses.filter(pc.field("length") == length).sort_by("piece")
            return unpack_counts(
                length, b"".join(matching["counts"].to_pylist())
            ).reshape(keys.shape)

        return pa.table(
            {
                "doc": batch["doc"],
                scores_col: _score(batch["text"], model, lookup_counts),
            }
        )

    batches = assign_batches(docs)
    text = sanitize_text("doc.text").alias("text")
    # Extract the text from the struct after repartitioning to avoid shuffling it twice.
    texts = batches.select("batch", text)
    rows = batches.repartition("batch").select("*", text)
    routing_schema = "batch long, piece long, length long"
    requests = texts.groupBy("batch").applyInArrow(
        build_requests, f"{routing_schema}, keys binary"
    )
    manifest = _read_model_shards(docs.sparkSession, model.path).withColumn(
        "piece", F.col("piece").cast("long")
    )
    by_shard = requests.groupBy("piece").cogroup(manifest.groupBy("piece"))
    responses = by_shard.applyInArrow(query_shard, f"{routing_schema}, counts binary")
    schema = StructType([rows.schema["doc"]]).add(
        scores_col, StructType.fromDDL(_SCORE_SCHEMA)
    )
    scored = (
        rows.groupBy("batch")
        .cogroup(responses.groupBy("batch"))
        .applyInArrow(score_batch, schema)
    )
    return with_struct_fields(
        scored.select("doc.*", scores_col), F.col(scores_col)
    ).drop(scores_col)


def score_texts(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = 2**28
) -> DataFrame:
    """Add ``score``, the model's log10 probability of each full ``text``, and three more columns.

    ``n_tokens`` counts tokens including the end token, ``n_known`` counts those seen in training,
    and ``base_score`` is the log10 probability under the add-one unigram model. Null texts are
    treated as empty. Rows are scored independently, so ``doc_id`` may be null or duplicated. Input
    columns with the same names as the new ones are replaced. Empty input produces empty output.
    """
    if model.n_bytes <= max_broadcast_bytes and model.n_pieces <= _MAX_BROADCAST_SHARDS:
        return _score_by_broadcast(docs, model)
    return _score_by_shuffle(docs, model)
