"""Corpus operators run with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    jaccard_join,
    language_id,
    mixing,
    ngram_model,
    sharding,
    token_files,
)
from tickloom.sources.tables import table_path
from tickloom.storage import create_scratch_dir

MIX_CONFIG = mixing.MixConfig(mixing.cyclic_weights(5, 2, 1), scale=1.5, max_repeats=2)
SHARDS = sharding.shard_names(64)
EOS_TOKEN_ID = 0

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 4 MB, unless the session already sets a limit.

    Text rows are wide. The limit only affects worker memory usage, never results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Cap Arrow batch size, then read ``documents``, ``pages``, ``embeddings`` or ``benchmark``."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at 0.8 Jaccard on five-word shingles."""
    return jaccard_join.cluster_by_jaccard(load(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", _in_fold(1, 3))
    model = language_id.train_language_model(docs.filter("not held_out"))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document and shard under ``MIX_CONFIG``."""
    return mixing.DatasetMix(load(spark, data_dir, "documents"), MIX_CONFIG).ledger()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by trigram log10 probability, training on all but a ``held_out`` seventh."""
    docs = load(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", _in_fold(2, 7).alias("held_out"))
    model_dir = create_scratch_dir(spark, "ngram-model")
    model = ngram_model.train_ngram_model(docs.filter("not held_out"), model_dir)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return ngram_model.score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    corpus_dir = create_scratch_dir(spark, "token-files")
    token_files.write_token_files(
        load(spark, data_dir, "documents"), corpus_dir, EOS_TOKEN_ID
    )
    return token_files.read_token_files(spark, corpus_dir, with_ids=False)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and the path of its container element."""
    pages = html_extraction.extract_main_text(load(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, whether it holds a benchmark item, as it is or with other parameters."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, load(spark, data_dir, "benchmark")
    ).drop("text")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component and edge count at 0.9 cosine similarity."""
    return embedding_dedup.cluster_embeddings(load(spark, data_dir, "embeddings"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to ``SHARDS`` and read them back with their slot and shard."""
    output_dir = f"{create_scratch_dir(spark, 'shards')}/documents"
    return sharding.write_shards(load(spark, data_dir, "documents"), output_dir, SHARDS)
