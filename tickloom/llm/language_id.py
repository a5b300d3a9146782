"""Language identification using sparse multinomial logistic regression on character n-grams.

Each text is encoded as a unit vector of sublinear TF-IDF weights over hashed n-grams. Document
frequencies are computed over all labelled texts. Model weights are fitted on a bounded sample with
FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty keeps most at exactly zero. Shards
are trained in parallel and averaged after each epoch. Finally, temperature scaling (Guo et al.,
2017) on a held-out split calibrates the scores as probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    merge_key_counts,
    lengths_to_offsets,
    to_struct_array,
    run_starts,
    count_by_key,
    iter_text_chunks,
    iter_text_slices,
)
from tickloom.llm.frames import make_batch_udf, sanitize_text, with_struct_fields
from tickloom.storage import materialize

UNDETERMINED = "und"

# Upper limit on languages * features, which bounds the size of the broadcast model.
MAX_WEIGHTS = 2**24

_CHUNK_CHARS = 2**17
_GOLDEN_RATIO = 0x9E3779B1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language classifier.

    N-grams of 1 to ``longest`` characters are hashed to ``2 ** feature_bits`` features. Up to about
    ``sample_per_language`` texts per language are used for training and calibration. ``lanes`` is
    the number of parallel training shards. ``rate`` and ``damping`` are FTRL's alpha and beta, and
    ``l1`` and ``l2`` are its regularisation strengths.
    """

    longest: int = 4
    feature_bits: int = 18
    sample_per_language: int = 2000
    epochs: int = 3
    lanes: int = 4
    rate: float = 0.5
    damping: float = 0.02
    l1: float = 0.002
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier. ``weights`` has shape (languages, features)."""

    languages: list[str]
    longest: int
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return TF-IDF vectors in CSR form: feature indices, values and row offsets."""
        feature_bits = len(self.idf).bit_length() - 1
        row_ids, features, counts = count_ngrams(texts, self.longest, feature_bits)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        offsets = np.append(run_starts(row_ids), len(row_ids))
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        return features, values / np.repeat(norms, np.diff(offsets)), offsets

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return logits of shape (texts, languages), before temperature scaling."""
        features, values, offsets = self.vectors(texts)
        sums = [
            np.add.reduceat(row.take(features) * values, offsets[:-1])
            for row in self.weights
        ]
        return np.column_stack(sums).astype(np.float64)


def count_ngrams(
    texts: pa.Array, max_n: int, feature_bits: int
) -> tuple[np.ndarray, ...]:
    """Count hashed character n-grams per text, returning (text indices, feature indices, counts).

    Texts are lowercased and padded, and non-letter ASCII characters are treated as spaces. Long
    texts are processed in chunks to bound memory use beyond the size of the text itself.
    """
    padded = [f" {text.lower()}{' ' * max_n}" for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    codes = np.where(
        (codes < 128) & ((codes < ord("a")) | (codes > ord("z"))), ord(" "), codes
    )
    key_type = np.uint32 if len(padded) << feature_bits <= 2**32 else np.uint64
    row_keys = np.repeat(
        np.arange(len(padded), dtype=key_type) << feature_bits, list(map(len, padded))
    )
    totals = []
    for start in range(0, len(codes) - max_n + 1, 2 * _CHUNK_CHARS):
        stop = min(start + 2 * _CHUNK_CHARS, len(codes) - max_n + 1)
        within_text = (
            row_keys[start:stop] == row_keys[start + max_n - 1 : stop + max_n - 1]
        )
        hashes = np.ones(stop - start, np.uint32)
        keys = []
        for i in range(max_n):
            hashes = (
                (hashes ^ (hashes >> 15)) + codes[start + i : stop + i]
            ) * _GOLDEN_RATIO
            keys.append(
                (row_keys[start:stop] | (hashes >> (32 - feature_bits)))[within_text]
            )
        chunk_counts = count_by_key(np.concatenate(keys))
        totals = [merge_key_counts([*totals, chunk_counts]) if totals else chunk_counts]
    keys, counts = totals[0]
    return keys >> feature_bits, (keys & (2**feature_bits - 1)).astype(np.intp), counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _collect_dense_sum(entries: DataFrame, size: int) -> np.ndarray:
    """Sum ``value`` by ``cell`` in Spark and collect the totals as an array of length ``size``."""
    totals = entries.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    dense = np.zeros(size)
    dense[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return dense


def _to_sparse_batch(dense: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(dense)
    return pa.record_batch(
        {"cell": indices, "value": dense.ravel()[indices].astype(np.float64)}
    )


def _compute_idf(
    labelled_docs: DataFrame, num_docs: int, config: TrainingConfig
) -> np.ndarray:
    max_n, bits = config.longest, config.feature_bits

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(2**bits, np.int64)
        for texts in iter_text_chunks(
            (batch["text"] for batch in batches), _CHUNK_CHARS
        ):
            np.add.at(frequencies, count_ngrams(texts, max_n, bits)[1], 1)
        yield _to_sparse_batch(frequencies)

    counts = labelled_docs.select("text").mapInArrow(
        count_doc_frequencies, "cell long, value double"
    )
    return (
        1 + np.log((1 + num_docs) / (1 + _collect_dense_sum(counts, 2**bits)))
    ).astype(np.float32)


def _proximal_weights(state: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Minimise the FTRL objective given accumulated gradients (z) and squared gradients (n)."""
    z, n = state
    thresholded = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
    return -thresholded / ((config.damping + np.sqrt(n)) / config.rate + config.l2)


def _ftrl_step(
    state: np.ndarray, values: np.ndarray, label: int, config: TrainingConfig
) -> np.ndarray:
    """Apply an FTRL update for one example. ``state`` holds only that example's active features."""
    weights = _proximal_weights(state, config)
    errors = _softmax(values @ weights)
    errors[label] -= 1
    gradient = np.outer(values, errors)
    n = state[1] + gradient * gradient
    sigma = (np.sqrt(n) - np.sqrt(state[1])) / config.rate
    return np.stack([state[0] + gradient - sigma * weights, n])


def _train_epoch(
    sample: DataFrame,
    model: LanguageModel,
    state: np.ndarray,
    epoch: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Train on each shard of the sample in parallel and return the averaged FTRL state."""
    broadcast_state = sample.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        local_state = broadcast_state.value.copy()
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        for rows in iter_text_slices(texts, _CHUNK_CHARS):
            features, values, offsets = model.vectors(texts[rows])
            for label, start, end in zip(labels[rows], offsets, offsets[1:]):
                active = features[start:end]
                local_state[:, active] = _ftrl_step(
                    local_state.take(active, axis=1), values[start:end], label, config
                )
        return pa.table(
            _to_sparse_batch((local_state - broadcast_state.value) / config.lanes)
        )

    sort_key = F.xxhash64("ticket", F.lit(epoch))
    sharded = sample.withColumns(
        {"turn": sort_key, "lane": F.pmod(sort_key, F.lit(config.lanes))}
    )
    deltas = sharded.groupBy("lane").applyInArrow(
        train_shard, "cell long, value double"
    )
    mean_delta = _collect_dense_sum(deltas, state.size).reshape(state.shape)
    broadcast_state.unpersist()
    return (state + mean_delta).astype(np.float32)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 given no rows or a single class.

    Labels are smoothed as in Platt scaling. Otherwise, a perfectly classified sample would drive
    the temperature to zero.
    """
    num_rows, num_classes = logits.shape
    if num_rows == 0 or num_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_rows + 2) / (num_classes - 1))
    targets[np.arange(num_rows), labels] = (num_rows + 1) / (num_rows + 2)
    low, high = 0.01, 100.0
    for _ in range(40):
        middle = (low * high) ** 0.5
        is_overconfident = np.sum((_softmax(logits / middle) - targets) * logits) > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high


def _calibrate_model(model: LanguageModel, holdout: DataFrame) -> LanguageModel:
    def compute_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, _CHUNK_CHARS):
            offsets = lengths_to_offsets([len(model.languages)] * len(texts))
            yield pa.ListArray.from_arrays(offsets, model.logits(texts).ravel())

    logits_col = make_batch_udf("array<double>", compute_logits)(F.col("text")).alias(
        "logits"
    )
    scored = holdout.select("ticket", "label", logits_col).toArrow().sort_by("ticket")
    logits = np.array(scored["logits"].to_pylist()).reshape(
        len(scored), len(model.languages)
    )
    return replace(
        model, temperature=fit_temperature(logits, scored["label"].to_numpy())
    )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, independent of row order and partitioning.

    Rows with a null label or no letters are ignored. If none remain, the model has no languages.
    Duplicate texts count towards document frequencies but are deduplicated in the training sample.
    """
    labelled_docs = docs.filter(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    ).select(sanitize_text("text").alias("text"), F.col("lang").cast("string"))
    num_features = 2**config.feature_bits
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().take(MAX_WEIGHTS // num_features + 1)
    )
    if len(doc_counts) * num_features > MAX_WEIGHTS:
        raise ValueError("too many languages for so many features; lower feature_bits")
    languages = sorted(doc_counts)
    idf = _compute_idf(labelled_docs, sum(doc_counts.values()), config)
    model = LanguageModel(
        languages, config.longest, idf, np.zeros((0, num_features), np.float32)
    )
    if not languages:
        return model

    sample = materialize(
        _sample_training_texts(labelled_docs, languages, config), "language-sample"
    )
    state = np.zeros((2, num_features, len(languages)), np.float32)
    for epoch in range(config.epochs):
        state = _train_epoch(
            sample.filter("not calibrates"), model, state, epoch, config
        )
    model = replace(
        model, weights=np.ascontiguousarray(_proximal_weights(state, config).T)
    )
    return _calibrate_model(model, sample.filter("calibrates"))


def _sample_training_texts(
    labelled_docs: DataFrame, languages: list[str], config: TrainingConfig
) -> DataFrame:
    """Draw a hash-based sample of distinct texts, stratified by language.

    For languages with enough texts, about 20% are held out and flagged with ``calibrates``.
    """
    hashed_docs = labelled_docs.withColumn("ticket", F.xxhash64("lang", "text"))
    doc_counts = hashed_docs.groupBy("lang").agg(
        F.count_distinct("ticket").alias("size")
    )
    sample = hashed_docs.join(F.broadcast(doc_counts), "lang").filter(
        F.pmod("ticket", "size") < config.sample_per_language
    )
    return sample.select(
        "text",
        "ticket",
        (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("label"),
        ((F.pmod(F.hash("ticket"), F.lit(5)) == 0) & (F.col("size") >= 10)).alias(
            "calibrates"
        ),
    ).distinct()


def _predict_language(model: LanguageModel) -> Column:
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = pa.array([*model.languages, UNDETERMINED])
        for texts in iter_text_chunks(batches, _CHUNK_CHARS):
            predictions = np.full(len(texts), len(languages) - 1)
            scores = np.zeros(len(texts))
            valid = np.flatnonzero(pc.is_valid(texts).to_numpy(zero_copy_only=False))
            if len(valid) and model.languages:
                probs = _softmax(model.logits(texts.take(valid)) / model.temperature)
                predictions[valid], scores[valid] = probs.argmax(axis=1), probs.max(
                    axis=1
                )
            yield to_struct_array(lang_pred=languages.take(predictions), score=scores)

    text = F.when(_has_letter(F.col("text")), sanitize_text("text"))
    return make_batch_udf("lang_pred string, score double", predict)(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text``, and its calibrated probability ``score``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has
    no languages. Ties are broken by language name. Rows are scored independently, without a shuffle.
    Existing columns with these names are overwritten. Empty input produces empty output.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with a language score of at least ``min_score``, preserving the input columns.

    Rows without letters are always dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.filter(_has_letter(F.col("text")))
    return docs.filter(
        _has_letter(F.col("text")) & (_predict_language(model)["score"] >= min_score)
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model to a new single-row Parquet table."""
    row = {
        **vars(model),
        "idf": model.idf.tobytes(),
        "weights": model.weights.tobytes(),
    }
    schema = "languages array<string>, longest int, idf binary, weights binary, temperature double"
    spark.createDataFrame([row], schema).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    row = spark.read.parquet(path).first()
    idf, weights = (np.frombuffer(row[name], np.float32) for name in ("idf", "weights"))
    weights = weights.reshape(len(row.languages), len(idf))
    return LanguageModel(row.languages, row.longest, idf, weights, row.temperature)
