from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import rows, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_edge_case_docs,
    documents,
    prose,
    extra_columns_preserved,
)
from tickloom.llm import language_id, queries
from tickloom.llm.language_id import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)

TRAINING_CONFIG = TrainingConfig(feature_bits=14, sample_per_language=60, epochs=2)


def make_labelled_docs(spark, seeds):
    languages = [*SYLLABLES, "aa", "aa"]
    labelled_seeds = ((seed, languages[seed % 5]) for seed in seeds)
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, prose(n, 4 + n % 40, lang), lang) for n, lang in labelled_seeds],
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_labelled_docs(spark, range(600)).coalesce(1), TRAINING_CONFIG
    )


def test_ngram_counts_cover_full_text_regardless_of_batch_position():
    texts = ["ab", prose(1, 60_000), "", "abab"]
    text_indices, _, counts = language_id.count_ngrams(pa.array(texts), 3, 31)
    for index, text in enumerate(texts):
        padded = f" {text}   "
        expected_counts = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 2)
        )
        assert sorted(counts[text_indices == index]) == sorted(expected_counts.values())


def test_reloaded_model_classifies_unseen_texts(spark, model, root):
    language_id.save_language_model(spark, model, f"{root}/model")
    loaded_model = language_id.load_language_model(spark, f"{root}/model")
    predictions_df = identify_languages(
        make_labelled_docs(spark, range(1000, 1400)).coalesce(1), loaded_model
    )
    predictions = rows(predictions_df, "lang", "lang_pred", "score")
    assert np.mean([label == predicted for label, predicted, _ in predictions]) > 0.98
    assert 0.9 < np.mean([score for *_, score in predictions]) <= 1


def test_classifies_on_full_text_and_rejects_unknown_script(spark, model):
    mixed_language_text = f"{prose(1, 300, 'aa')} {prose(2, 60_000, 'cc')}"
    docs = documents(
        spark, [mixed_language_text, "Это выдуманный текст на другом языке", "123"]
    )
    assert rows(identify_languages(docs, model), "doc_id", "lang_pred")[0] == (0, "cc")
    assert rows(language_id.filter_by_language_score(docs, model), "doc_id") == [(0,)]


def test_training_is_partition_invariant_and_l1_penalty_zeroes_weights(spark, model):
    repartitioned_model = train_language_model(
        make_labelled_docs(spark, range(600)).repartition(3), TRAINING_CONFIG
    )
    np.testing.assert_allclose(repartitioned_model.weights, model.weights, atol=1e-5)
    high_l1_config = TrainingConfig(feature_bits=14, epochs=1, l1=0.1)
    sparse_model = train_language_model(
        make_labelled_docs(spark, range(150)).coalesce(1), high_l1_config
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    calibrated_logits = rng.normal(size=(20_000, 3))
    labels = (calibrated_logits + rng.gumbel(size=calibrated_logits.shape)).argmax(
        axis=1
    )
    assert language_id.fit_temperature(calibrated_logits * 4, labels) == pytest.approx(
        4, rel=0.05
    )


def test_trains_and_predicts_on_edge_case_rows(spark):
    docs = make_edge_case_docs(spark).coalesce(1)
    predictions_df = identify_languages(
        docs, train_language_model(docs, TRAINING_CONFIG)
    )
    predictions = rows(predictions_df, "doc_id", "lang_pred", "score")
    assert len(predictions) == len(EDGE_CASE_ROWS) and extra_columns_preserved(
        predictions_df, "score"
    )
    assert [row[0] for row in predictions if row[1:] == ("und", 0.0)] == [
        None,
        2,
        3,
        4,
        5,
    ]
    assert [row[1] for row in predictions if row[0] in (1, 6)] == [
        "aa",
        "aa",
        "bb",
        "bb",
    ]


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = train_language_model(documents(spark, []), TRAINING_CONFIG)
    docs = documents(spark, ["words", "1"])
    assert (
        rows(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert rows(language_id.filter_by_language_score(docs, empty_model), "text") == [
        ("words",)
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = queries.load(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    predictions = rows(held_out_df, "lang", "lang_pred")
    assert (
        len(predictions) > 250
        and np.mean([label == predicted for label, predicted in predictions]) > 0.98
    )
