"""Skew tests: a third of the rows are identical, including ID, and must be split across tasks."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import rows
from tests.llm.corpus import make_edge_case_docs, prose, extra_columns_preserved
from tests.skew import max_shuffle_partition_rows, without_rescue
from tickloom.llm import frames
from tickloom.llm.mixing import DatasetMix, MixConfig, cyclic_weights
from tickloom.llm.ngram_model import assign_batches, score_texts, train_ngram_model
from tickloom.llm.pretokens import read_tokenizer
from tickloom.llm.token_files import read_token_files, write_token_files

NUM_ROWS = 6000
NUM_DUPLICATES = NUM_ROWS // 3


def make_skewed_docs(spark, words=12):
    ids_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id"
    )
    text = F.concat_ws(" ", F.lit(prose(1, words)), "doc_id")
    return ids_df.withColumns({"text": text, "source": F.lit("web")})


def test_mix_avoids_skew_from_duplicate_and_unsampled_rows(spark, monkeypatch):
    config = MixConfig({"web": 1}, scale=0.25, shard_words=2000, twin_bytes=10_000)
    baseline_rows = rows(
        DatasetMix(make_skewed_docs(spark).repartition(3), config).ledger()
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    with without_rescue(spark):
        ledger_df = DatasetMix(make_skewed_docs(spark), config).ledger()
        assert max_shuffle_partition_rows(ledger_df) < NUM_DUPLICATES / 2
        assert rows(ledger_df) == baseline_rows
    sampled_ids = [
        doc_id
        for doc_id, *_, copies, shards in baseline_rows
        if copies == len(shards) == 1
    ]
    assert len(baseline_rows) == NUM_ROWS and len(sampled_ids) == NUM_ROWS / 4
    assert sampled_ids.count(0) == pytest.approx(NUM_DUPLICATES / 4, rel=0.15)


def test_mix_preserves_columns_of_salted_edge_case_rows(spark):
    upsampled_mix = DatasetMix(
        make_edge_case_docs(spark), MixConfig(cyclic_weights(1), scale=2, twin_bytes=0)
    )
    mixed_df = upsampled_mix.documents(labelled=False)
    assert rows(mixed_df, "doc_id", "text")[::2] == rows(
        make_edge_case_docs(spark), "doc_id", "text"
    )
    assert extra_columns_preserved(mixed_df)


def test_duplicate_rows_are_split_across_token_files(spark, root):
    manifest = write_token_files(make_skewed_docs(spark), f"{root}/few", 0)
    assert sum(n for n, in rows(manifest, "n_docs")) == NUM_ROWS
    with without_rescue(spark):
        manifest = write_token_files(make_skewed_docs(spark), f"{root}/many", 0)
    assert max(n for n, in rows(manifest, "n_docs")) < NUM_DUPLICATES / 2

    tokenizer = Tokenizer.from_str(read_tokenizer(None))
    expected = []
    offset = 0
    for doc_id, text in rows(make_skewed_docs(spark), "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    for name in ("few", "many"):
        assert (
            rows(read_token_files(spark, f"{root}/{name}", with_ids=False)) == expected
        )


def test_scoring_batch_size_is_bounded(spark):
    batch_sizes = rows(
        assign_batches(make_skewed_docs(spark), 20_000).groupBy("batch").count(),
        "count",
    )
    assert (
        sum(n for n, in batch_sizes) == NUM_ROWS
        and max(batch_sizes)[0] < NUM_DUPLICATES / 5
    )


def test_partitioned_scoring_matches_broadcast_when_duplicates_span_batches(
    spark, root
):
    docs = make_skewed_docs(spark, words=800).filter("doc_id < 30")
    assert (
        assign_batches(docs).filter("doc.doc_id = 0").select("batch").distinct().count()
        > 1
    )
    model = train_ngram_model(docs, root)
    broadcast_scores, partitioned_scores = (
        score_texts(docs, model, limit).drop("text") for limit in (2**28, 0)
    )
    assert rows(partitioned_scores) == rows(broadcast_scores)
