import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    perturb_text,
    make_edge_case_docs,
    documents,
    get_executed_plan,
    prose,
    extra_columns_preserved,
)
from tickloom.llm import bloom, queries
from tickloom.llm.ngram_model import (
    NgramConfig,
    load_ngram_model,
    score_texts,
    train_ngram_model,
)

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def reference_scores(train_texts, texts, config=NgramConfig()):
    """Yield scores from a reference n-gram model that uses exact counts."""
    order, ngram_counts = config.order, Counter()
    for text in train_texts:
        padded = ["start"] * order + tokens(text)
        for end in range(order, len(padded) + 1):
            ngram_counts.update(
                tuple(padded[end - n : end]) for n in range(1, order + 1)
            )
    unigram_counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
    for text in texts:
        padded, base_score, score = ["start"] * order + tokens(text), 0.0, 0.0
        for end in range(order + 1, len(padded) + 1):
            prob = (unigram_counts[padded[end - 1]] + 1) / smoothed_total
            base_score += math.log10(prob)
            for ngram in (tuple(padded[end - n : end]) for n in range(2, order + 1)):
                weight = config.smoothing * max(ngram_counts[ngram[:-1]], 1) ** 0.75
                prob = (ngram_counts[ngram] + weight * prob) / (
                    ngram_counts[ngram[:-1]] + weight
                )
            score += math.log10(prob)
        yield len(tokens(text)), sum(
            token in unigram_counts for token in tokens(text)
        ), base_score, score


def assert_scores_close(actual, expected):
    """Assert that the results match, with a looser tolerance for ``score``.

    A Bloom filter false positive can inflate the score of a short text.
    """
    actual = np.array(actual)
    expected = np.array(list(expected))
    np.testing.assert_allclose(actual[:, :3], expected[:, :3], rtol=1e-9)
    assert np.isclose(actual[:, 3], expected[:, 3], rtol=0.03, atol=1).mean() >= 0.99
    assert actual[:, 3].sum() == pytest.approx(expected[:, 3].sum(), rel=0.01)


def test_bloom_filter_never_underestimates_level_and_has_low_error_rate():
    rng = np.random.default_rng(1)
    lower_bounds = bloom.level_lower_bounds(1.3)
    keys = rng.choice(2**32, 200_000, replace=False).astype(np.uint32)
    present = keys[:100_000]
    absent = keys[100_000:]
    counts = rng.zipf(1.8, 100_000)
    bloom_filter = bloom.build_filter(present, counts, lower_bounds, 10)
    ratios = bloom.estimate_counts(bloom_filter, present, lower_bounds) / counts
    assert ratios.min() > 0.85 and np.mean(ratios > 1.16) < 0.03
    assert np.mean(bloom.estimate_counts(bloom_filter, absent, lower_bounds) > 0) < 0.03
    assert bloom_filter.nbytes < present.nbytes


def test_scores_match_reference_with_and_without_broadcast(spark, root):
    train_texts = [prose(seed, 200) for seed in range(60)] + [prose(0, 200)] * 30
    texts = [
        train_texts[1],
        perturb_text(train_texts[1], 20, 1),
        prose(999, 200),
        prose(1, 200, "cc"),
    ]
    model = train_ngram_model(documents(spark, train_texts), root)
    assert model == load_ngram_model(spark, root)
    broadcast_df, shuffled_df = (
        score_texts(documents(spark, texts), model, limit) for limit in (2**20, 0)
    )
    actual = [row[1:] for row in rows(broadcast_df, "doc_id", *SCORE_COLUMNS)]
    assert_scores_close(actual, reference_scores(train_texts, texts))
    assert [row[3] for row in actual] == sorted(
        (row[3] for row in actual), reverse=True
    )
    assert rows(shuffled_df) == rows(broadcast_df)
    assert "Exchange" not in get_executed_plan(
        broadcast_df
    ) and "CoGroups" in get_executed_plan(shuffled_df)


@pytest.mark.parametrize("limit", [2**28, 0], ids=["broadcast", "routed"])
def test_trains_and_scores_on_edge_case_rows(spark, root, limit):
    docs_df = make_edge_case_docs(spark).coalesce(2)
    texts = [row[1] for row in EDGE_CASE_ROWS]
    scored_df = score_texts(
        docs_df, train_ngram_model(docs_df, root, NgramConfig(order=2)), limit
    )
    assert_scores_close(
        rows(scored_df, *SCORE_COLUMNS),
        sorted(reference_scores(texts, texts, NgramConfig(order=2))),
    )
    assert extra_columns_preserved(scored_df, "n_tokens", "score")


def test_model_trained_on_empty_corpus_scores_zero(spark, root):
    empty_model = train_ngram_model(documents(spark, []), root)
    assert rows(
        score_texts(documents(spark, ["a b"]), empty_model), *SCORE_COLUMNS
    ) == [(3, 0, 0.0, 0.0)]
    assert score_texts(documents(spark, []), empty_model).isEmpty()


def test_sample_scoring_excludes_held_out_docs_from_training(spark, sample_dir):
    docs = rows(queries.load(spark, sample_dir, "documents"), "doc_id", "text")
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs]
    train_texts = [
        text for (_, text), is_held_out in zip(docs, held_out_mask) if not is_held_out
    ]
    scored_df = queries.language_model_scores(spark, sample_dir)
    actual = rows(scored_df, "doc_id", "held_out", "train_tokens", *SCORE_COLUMNS)
    train_tokens = sum(len(tokens(text)) for text in train_texts)
    assert [row[1:3] for row in actual] == [
        (is_held_out, train_tokens) for is_held_out in held_out_mask
    ]
    assert_scores_close(
        [row[3:] for row in actual],
        reference_scores(train_texts, [text for _, text in docs]),
    )
    base_score, score = np.sum([row[5:] for row in actual if row[1]], axis=0)
    assert score > base_score
