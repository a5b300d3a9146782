import numpy as np
import pytest

from tests.builders import rows
from tests.llm.corpus import (
    perturb_text,
    make_edge_case_docs,
    reference_components,
    documents,
    prose,
    extra_columns_preserved,
)
from tickloom.llm import jaccard_join, queries
from tickloom.llm.jaccard_join import (
    LSHForestConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tickloom.storage import materialize


def reference_adjacency_matrix(texts):
    shingle_sets = [
        {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in ((text or "").lower().split() for text in texts)
    ]
    adjacency = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if 0.8 * len(a) <= len(b) <= 1.25 * len(a) and (overlap := len(a & b)):
                adjacency[i, j] = 5 * overlap >= 4 * (len(a) + len(b) - overlap)
    return adjacency | adjacency.T


def test_prefix_length_adapts_to_corpus_similarities():
    config = LSHForestConfig()
    all_identical = [1.0] * 100
    mostly_identical = [1.0] * 100 + [0.85] * 10
    similarity_samples = all_identical, mostly_identical, [0.85] * 100, []
    assert [
        jaccard_join.choose_prefix_length(sample, config)
        for sample in similarity_samples
    ] == [8, 7, 6, 6]
    with pytest.raises(ValueError):
        LSHForestConfig(threshold=0.1)


def test_finds_borderline_pairs_among_many_duplicates(spark):
    duplicates = [
        convert_case(prose(seed, 20))
        for seed in range(300)
        for convert_case in (str.lower, str.upper)
    ]
    # Each pair is exactly at the similarity threshold and shares no full path in any LSH trie.
    borderline_texts = [
        prose(seed, num_words) for seed in (1641, 1947, 1953) for num_words in (8, 9)
    ]
    clusters_df = cluster_by_jaccard(
        documents(spark, duplicates + borderline_texts).coalesce(2)
    )
    expected = [(doc_id, 1, doc_id - doc_id % 2) for doc_id in range(606)]
    assert rows(clusters_df, "doc_id", "n_links", "class_id") == expected


def test_jaccard_similarities_are_exact():
    rng = np.random.default_rng(1)
    sets = [
        np.unique(rng.integers(90, size=n, dtype=np.uint64)) for n in range(1, 200, 5)
    ]
    actual = jaccard_join.compute_jaccard_similarities(
        sets, np.arange(15), np.arange(15, 40)
    )
    expected = [
        [len({*a} & {*b}) / len({*a, *b}) for b in sets[15:]] for a in sets[:15]
    ]
    assert actual.tolist() == expected


def test_dense_clusters_chains_and_ties_match_brute_force_with_small_blocks(spark):
    base_text = prose(1, 200)
    passage = prose(2, 80)
    words = prose(3, 900).split()
    near_duplicates = [
        perturb_text(base_text, 1 + seed % 3, seed) for seed in range(120)
    ]
    chain = [" ".join(words[start : start + 300]) for start in range(0, 600, 25)]
    shared_prefix_texts = [
        f"{passage} {prose(seed, 6 + seed % 20)}" for seed in range(100, 160)
    ]
    borderline_texts = ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g h i j k"]
    short_texts = ["Two words", "two\nWORDS ", "two words more", "", " ", None, None]
    unique_texts = [prose(seed, 50) for seed in range(200, 240)]
    texts = (
        unique_texts
        + near_duplicates
        + [near_duplicates[0]] * 90
        + chain
        + shared_prefix_texts
        + borderline_texts
        + short_texts
    )
    clusters_df = cluster_by_jaccard(
        documents(spark, texts).coalesce(2), LSHForestConfig(block_items=24)
    )
    expected = [
        (*row, row[0] == row[2])
        for row in reference_components(reference_adjacency_matrix(texts))
    ]
    assert rows(clusters_df, "doc_id", "n_links", "class_id", "kept") == expected


def test_keeps_one_edge_case_row_per_cluster(spark):
    docs = make_edge_case_docs(spark).coalesce(2)
    deduplicated_df = materialize(drop_near_duplicates(docs), "kept")
    assert [row[0] for row in rows(deduplicated_df, "doc_id")] == [
        None,
        -8,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert rows(deduplicated_df.filter("doc_id is null"), "text") == [(None,)]
    assert deduplicated_df.columns == docs.columns and extra_columns_preserved(
        deduplicated_df
    )


def test_empty_input_returns_empty_result(spark):
    assert cluster_by_jaccard(documents(spark, [])).isEmpty()


def test_sample_clusters_match_brute_force(spark, sample_dir):
    ids, texts = zip(
        *rows(queries.load(spark, sample_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (ids[index], degree, ids[root])
        for index, degree, root in reference_components(
            reference_adjacency_matrix(texts)
        )
    ]
    clusters_df = queries.near_duplicate_texts(spark, sample_dir)
    assert rows(clusters_df, "doc_id", "n_links", "class_id") == expected
