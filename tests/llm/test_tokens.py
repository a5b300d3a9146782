"""Test segment encoding, incremental counts and token files against full-text tokenization."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    documents,
    prose,
    extra_columns_preserved,
)
from tickloom.llm import queries
from tickloom.llm.pretokens import SegmentEncoder, read_tokenizer
from tickloom.llm.token_counts import EDITS_SCHEMA, apply_edits, count_tokens
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.storage import materialize

# Fragments that exercise the pre-tokenizer's context-dependent split boundaries.
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "'",
    "'s",
]
FRAGMENTS += ["ll", "a", "word", " the", "é", "à", "я", "世", "\U0001f600", "12"]
FRAGMENTS += [".", ",", "!?", '"', "_", "×", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return SegmentEncoder(read_tokenizer())


def token_ids_per_text(batches):
    encoded = (batch.ids() for batch in batches)
    return [
        [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        for ids, offsets in encoded
    ]


TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
    "".join
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(TEXTS, max_size=4), max_size=3))
def test_segment_encoding_matches_full_text_encoding(encoder, encode, text_batches):
    actual = token_ids_per_text(
        encoder.encode(pa.array(["", *texts])[1:] for texts in text_batches)
    )
    assert actual == [list(map(encode, texts)) for texts in text_batches]


def test_special_tokens_can_be_encoded_as_plain_text(encoder):
    texts = [pa.array(["a<|endoftext|> b"])]
    assert 50256 in token_ids_per_text(encoder.encode(texts))[0][0]
    assert (
        50256
        not in token_ids_per_text(SegmentEncoder(read_tokenizer(), True).encode(texts))[
            0
        ][0]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def edit_all(counted_df, edits):
    edits_df = counted_df.sparkSession.createDataFrame(
        list(enumerate(edits)), f"doc_id long, edits {EDITS_SCHEMA}"
    )
    edited_df = apply_edits(counted_df.join(edits_df, "doc_id"), F.col("edits")).drop(
        "edits"
    )
    return materialize(edited_df, "edited")


def test_token_counts_and_sum_trees_stay_exact_after_repeated_random_edits(
    spark, encode
):
    rng = random.Random(1)

    def make_random_text(*sizes):
        return "".join(rng.choices(FRAGMENTS, k=rng.choice(sizes)))

    texts = [make_random_text(0, 1, 40, 900) for _ in range(200)]
    counted_df = count_tokens(documents(spark, texts).coalesce(1))
    for _ in range(4):
        edits = []
        for doc_id, text in enumerate(texts):
            num_edits = rng.choice([0, 1, 3, 30])
            starts = sorted(rng.choices(range(len(text) + 1), k=num_edits))
            lengths = rng.choices([0, 1, 2, 5, 800], k=num_edits)
            doc_edits = [
                (start, min(length, stop - start), make_random_text(0, 1, 1, 2, 500))
                for start, length, stop in zip(
                    starts, lengths, [*starts[1:], len(text)]
                )
            ]
            for start, length, replacement in reversed(doc_edits):
                text = text[:start] + replacement + text[start + length :]
            texts[doc_id] = text
            edits.append(doc_edits)
        counted_df = edit_all(counted_df, edits)
        actual = rows(counted_df, "doc_id", "text", "n_tokens", "token_sums")
        assert [row[1:3] for row in actual] == [
            (text, len(encode(text))) for text in texts
        ]
        for *_, sums in actual:
            assert sums[1 : len(sums) // 2] == [
                a + b for a, b in zip(sums[2::2], sums[3::2])
            ]


def test_small_edit_reencodes_few_chars_and_invalid_edits_are_clamped(spark, encode):
    long_text = prose(1, 20_000)
    cases = [
        (long_text, [(50_000, 3, "?")], long_text[:50_000] + "?" + long_text[50_003:]),
        ("abcdef", None, "abcdef"),
        ("abcdef", [None, (None, 2, "x"), (1, None, None)], "abcdef"),
        ("abcdef", [(99, 5, ">"), (-3, 4, "<")], "<bcdef>"),
        ("abcdef", [(1, 3, "X"), (2, 3, "Y"), (1, 0, "Z"), (5, -2, "-")], "aXZY-f"),
        (None, [(0, 0, "new")], "new"),
    ]
    texts, edits, expected = zip(*cases)
    edited_df = edit_all(count_tokens(documents(spark, texts).coalesce(1)), edits)
    actual = rows(edited_df, "doc_id", "text", "n_tokens", "reencoded_chars")
    assert [row[1:3] for row in actual] == [
        (text, len(encode(text))) for text in expected
    ]
    assert 0 < actual[0][3] < 400 and actual[1][3] == 0


def test_counts_tokens_in_edge_case_rows_and_rebuilds_stale_sum_tree(spark, encode):
    counted_df = materialize(
        count_tokens(make_edge_case_docs(spark).coalesce(1)), "counted"
    )
    assert rows(counted_df, "n_tokens") == sorted(
        (len(encode(row[1])),) for row in EDGE_CASE_ROWS
    )
    rewritten_df = apply_edits(
        counted_df.withColumn("text", F.lit("two words")), F.lit(None)
    )
    assert set(rows(rewritten_df, "n_tokens")) == {(2,)}
    assert extra_columns_preserved(rewritten_df, "n_tokens")
    assert apply_edits(count_tokens(documents(spark, [])), F.lit(None)).isEmpty()


@pytest.mark.parametrize("end_id, width", [(0, 2), (70_000, 4)])
def test_edge_case_rows_round_trip_through_token_files(
    spark, root, encode, end_id, width
):
    output_dir = f"{root}/a corpus"
    manifest_df = write_token_files(make_edge_case_docs(spark), output_dir, end_id)
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    expected = [(row[0], [*encode(row[1]), end_id]) for row in sorted_rows]
    # Simulate an orphan file from an uncommitted task attempt.
    Path(output_dir, "part-000000-lost.ids").write_bytes(b"\x01")
    actual = rows(read_token_files(spark, output_dir), "start", "doc_id", "ids")
    assert [row[1:] for row in actual] == expected

    parts = rows(manifest_df, "base", "name")
    all_ids = np.concatenate(
        [np.memmap(f"{output_dir}/{name}.ids", f"<u{width}") for _, name in parts]
    )
    assert len(all_ids) == sum(len(ids) for _, ids in expected)
    assert all(
        all_ids[start : start + len(ids)].tolist() == ids for start, _, ids in actual
    )


def test_token_files_reject_overwrite_and_detect_truncation(spark, root):
    write_token_files(documents(spark, []), f"{root}/empty", 0)
    assert read_token_files(spark, f"{root}/empty").isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), f"{root}/empty", 0)

    write_token_files(documents(spark, ["some words"]), f"{root}/cut", 0)
    # Truncate the file to simulate corruption.
    os.truncate(next(Path(root, "cut").glob("*.ids")), 2)
    with pytest.raises(PythonException, match="sizes that the manifest states"):
        read_token_files(spark, f"{root}/cut").collect()


def test_sample_offsets_and_checksums_match_full_text_encoding(
    spark, sample_dir, encode
):
    expected, offset = [], 0
    for doc_id, text in rows(
        queries.load(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert rows(queries.token_id_files(spark, sample_dir)) == expected
