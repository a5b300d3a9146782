from collections import Counter

import corpus_pipeline
from tests.builders import rows, table, write_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DOCUMENT_SCHEMA,
    BENCHMARK_ITEM_SCHEMA,
    perturb_text,
    prose,
    with_conflicting_columns,
)
from tickloom.sources.tables import table_path
from tickloom.storage import materialize

# A synthetic benchmark item.
QUESTION = prose(7000, 25)


def test_each_stage_removes_only_expected_documents(spark, root):
    languages = ["aa", "bb", "cc"]
    sources = ["a", "b", "c", "c"]
    clean_records = [
        (n, prose(n, 150, languages[n % 3]), languages[n % 3], sources[n % 4], 0)
        for n in range(100, 220)
    ]
    duplicate = (301, *clean_records[0][1:])
    near_duplicate = (
        302,
        perturb_text(clean_records[1][1], 1, 1),
        *clean_records[1][2:],
    )
    contaminated = (303, f"{prose(303, 99)} {QUESTION.upper()}", "aa", "a", 0)
    write_table(table_path(root, "benchmark"), BENCHMARK_ITEM_SCHEMA, [(1, QUESTION)])
    records = [*clean_records, duplicate, near_duplicate, contaminated, *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, records)).coalesce(
        2
    )

    columns, id_counts_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, root), name)
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in rows(docs_df, "doc_id"))
        )
    identified, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage

    assert identified.keys() >= {1, 6, *range(100, 220), 301, 302, 303}
    assert identified.keys().isdisjoint({2, 3, 4, 5})
    assert identified - deduplicated == Counter([None, 1, 301, 302])
    assert deduplicated - decontaminated == Counter([303])
    assert mixed.keys() <= decontaminated.keys() and mixed[100] == 2
    assert sharded == mixed and len(set(rows(docs_df, "shard"))) > 30


def test_pipeline_handles_empty_corpus(spark, root):
    write_table(table_path(root, "documents"), DOCUMENT_SCHEMA, [])
    write_table(table_path(root, "benchmark"), BENCHMARK_ITEM_SCHEMA, [])
    result_df = corpus_pipeline.run_pipeline(spark, root)
    assert result_df.isEmpty() and result_df.columns[-2:] == ["slot", "shard"]
