import math

import numpy as np
import pytest

from tests.builders import rows
from tests.llm.corpus import reference_components, with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.embedding_dedup import Quantiser, SearchConfig, cluster_embeddings

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """Generate a random vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_cosine_estimates_are_unbiased_and_error_bounds_prune_safely():
    rng = np.random.default_rng(1)
    quantiser = Quantiser(64, SearchConfig())
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    codes = quantiser.encode(vectors), quantiser.encode(
        make_vectors_at_cosine(vectors, 0.9, rng)
    )
    cosines, errors = map(np.diag, quantiser.estimate(*codes))
    assert cosines.mean() == pytest.approx(0.9, abs=0.003)
    assert cosines.std() == pytest.approx(errors.mean(), rel=0.1)
    candidate_mask = quantiser.may_link(*codes)
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 2010
    assert codes[0].shape[1] == 72


def test_candidate_pair_fraction_decreases_with_corpus_size():
    fractions = [
        num_tables / 2**num_planes
        for num_tables, num_planes in map(SearchConfig().layout, (10**5, 10**7, 10**9))
    ]
    assert fractions[0] < 0.1 and fractions[1] < 0.003 and fractions[2] < 0.0001


def test_links_pairs_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(600, 48)))
    above_threshold, below_threshold = (
        make_vectors_at_cosine(subset, cosine, rng)
        for subset, cosine in zip(np.split(originals, 2), (0.9001, 0.8999))
    )
    dense_cluster = make_vectors_at_cosine(
        np.tile(normalize_vectors(rng.normal(size=48)), (500, 1)), 0.955, rng
    )
    chain = [normalize_vectors(rng.normal(size=48))]
    for _ in range(40):
        chain.append(make_vectors_at_cosine(chain[-1], 0.94, rng))
    vectors = np.vstack(
        [
            originals,
            above_threshold,
            below_threshold,
            dense_cluster,
            dense_cluster[[0] * 50],
            chain,
        ]
    )
    scaled = vectors * rng.choice([1.0, 8.0], size=(len(vectors), 1))
    embeddings_df = spark.createDataFrame(
        list(enumerate(scaled.tolist())), EMBEDDING_SCHEMA
    ).coalesce(2)
    clusters_df = cluster_embeddings(
        embeddings_df, SearchConfig(recall=1 - 1e-7, confidence=6, block_items=200)
    )
    expected = [
        (*row, row[0] == row[2])
        for row in reference_components(vectors @ vectors.T >= 0.9)
    ]
    assert rows(clusters_df) == expected


def test_default_config_has_high_recall_near_threshold(spark):
    rng = np.random.default_rng(3)
    originals = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = np.vstack([originals, make_vectors_at_cosine(originals, 0.9001, rng)])
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    ).coalesce(2)
    assert np.mean(rows(cluster_embeddings(embeddings_df), "n_links")) > 0.995


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    records = [(100 + index, vector) for index, vector in enumerate(invalid_vectors)]
    records += [
        (5, [1e300, 1e300]),
        (5, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
        (None, [2.0, 2.1]),
    ]
    records += [(7, [1.0, 1.0, 0.0]), (8, [-1.0, -1.0]), (9, [1.0]), (10, [4.0])]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(records, EMBEDDING_SCHEMA)
    ).coalesce(2)
    assert rows(cluster_embeddings(embeddings_df)) == [
        (None, 3, 3, False),
        (3, 3, 3, True),
        (5, 3, 3, False),
        (5, 3, 3, False),
        (7, 0, 7, True),
        (8, 0, 8, True),
        (9, 1, 9, True),
        (10, 1, 9, False),
        *((100 + index, 0, 100 + index, True) for index in range(len(invalid_vectors))),
    ]
    assert cluster_embeddings(embeddings_df.limit(0)).isEmpty()


def test_sample_clusters_match_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *rows(queries.load(spark, sample_dir, "embeddings"), "vec_id", "embedding")
    )
    unit_vectors = normalize_vectors(np.array(vectors))
    expected = [
        (ids[index], degree, ids[root])
        for index, degree, root in reference_components(
            unit_vectors @ unit_vectors.T >= 0.9
        )
    ]
    clusters_df = queries.near_duplicate_embeddings(spark, sample_dir)
    assert rows(clusters_df, "vec_id", "n_links", "component_id") == expected
