"""From raw documents to training shards: identify, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. Run the
full pipeline with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import decontamination, jaccard_join, language_id, mixing, sharding
from tickloom.llm.queries import MIX_CONFIG, SHARDS, limit_arrow_batch_size, load
from tickloom.session import build_session
from tickloom.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or score below 0.5 for every labelled language."""
    limit_arrow_batch_size(spark)
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    limit_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, then shuffle the documents."""
    return mixing.DatasetMix(docs, MIX_CONFIG).documents(labelled=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``slot`` and ``shard`` columns and repartition by shard."""
    return sharding.rebalance_by_shard(sharding.assign_shards(docs, SHARDS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_folder", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_folder", help="a new folder, which gets a subfolder per shard"
    )
    arguments = parser.parse_args()
    shards = run_pipeline(build_session("corpus-pipeline"), arguments.data_folder)
    shards.write.partitionBy("shard").parquet(
        arguments.output_folder, compression="zstd"
    )
