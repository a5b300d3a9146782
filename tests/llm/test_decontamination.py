import re

import pytest

from tests.builders import rows, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    BENCHMARK_ITEM_SCHEMA,
    make_edge_case_docs,
    documents,
    get_executed_plan,
    prose,
    extra_columns_preserved,
)
from tickloom.llm import queries
from tickloom.llm.decontamination import drop_contaminated, flag_contaminated
from tickloom.session import temporary_setting

# All benchmark questions in this module are synthetic.
QUESTION_TEMPLATE = "{} walks {} {} to meet {}, and then {} walks {} {} back with {}. How far did {} walk in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "km", "Ann", "Tom", 3, "km", "Ann", "Tom"
)
LONG = prose(50, 70, "cc")
SHORT = "Which river flows through old Zembla?"
NUMERIC_QUESTION = "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (2, LONG),
    (3, SHORT),
    (4, NUMERIC_QUESTION),
    (5, "Yes or no?"),
]
SHOPPING_TEMPLATE = (
    "{} spends {} of {} coins, then {} aunt gives {} more so {} counts {} coins again."
)
BENCHMARK.append(
    (6, SHOPPING_TEMPLATE.format("Tom", 4, "his", "his", "him", "he", "his"))
)
RUNNING_TEMPLATE = (
    "{} ran {} km in {} minutes on Monday and {} km in {} minutes on Friday. "
    "How many km did {} run?"
)
MEAN_TEMPLATE = "Find the mean of these: " + "{} " * 30
PRICES_TEMPLATE = (
    "Ann pays {} for the tickets that the school had ordered early: ${}, ${}, ${}, ${}."
)
BENCHMARK += [
    (7, RUNNING_TEMPLATE.format("Tom", 5, 20, 8, 35, "Tom")),
    (8, MEAN_TEMPLATE.format(*range(100, 130))),
    (10, PRICES_TEMPLATE.format(9, 1, 2, 3, 3)),
]

CASES = {
    "verbatim": (ORIGINAL_QUESTION, (1, False)),
    "upper case": (ORIGINAL_QUESTION.upper(), (1, False)),
    "title case": (LONG.title(), (2, False)),
    "other punctuation": (LONG.replace(" ", "***\n"), (2, False)),
    "other parameters": (
        QUESTION_TEMPLATE.format(
            "Zoë", "1,250.5", "miles", "Li", "Zoë", "1,250.5", "miles", "Li", "Zoë"
        ),
        (1, True),
    ),
    "numbers in words": (ORIGINAL_QUESTION.replace("3 km", "seven yards"), (1, True)),
    "other pronouns": (
        SHOPPING_TEMPLATE.format("Eve", 9, "her", "her", "her", "she", "her"),
        (6, True),
    ),
    "other words there": (
        SHOPPING_TEMPLATE.format("Eve", 9, "six", "an", "us", "Al", "old"),
        None,
    ),
    "inconsistent slots": (
        QUESTION_TEMPLATE.format("Al", 4, "m", "Bo", "Cy", 5, "ft", "Di", "Ed"),
        None,
    ),
    "merged names": (
        QUESTION_TEMPLATE.format("Al", 4, "m", "Al", "Al", 4, "m", "Al", "Al"),
        None,
    ),
    "thirteen words": (" ".join(LONG.split()[20:33]), (2, False)),
    "twelve words": (" ".join(LONG.split()[20:32]), None),
    "insertions": (re.sub(r"((?:\S+ ){10})", r"\1indeed ", LONG), (2, False)),
    "shuffled": (" ".join(sorted(LONG.split())), None),
    "short item": (SHORT, (3, False)),
    "short item with another name": (SHORT.replace("Zembla", "Oz"), (3, True)),
    "other figures": ("Take " + " ".join(map(str, range(20, 40))), None),
    "the same figures": (NUMERIC_QUESTION, (4, False)),
    "too short to tell": ("Yes or no?", None),
    "dense in quantities": (
        RUNNING_TEMPLATE.format("Eve", 6, 25, 9, 40, "Eve"),
        (7, True),
    ),
    "dense and inconsistent": (
        RUNNING_TEMPLATE.format("Eve", 6, 25, 9, 40, "Al"),
        None,
    ),
    "three ordinary words": ("6 km in 25 minutes on Monday and 9 km", None),
    "a question on other figures": (MEAN_TEMPLATE.format(*range(200, 230)), (8, True)),
    "figures after three of its words": (
        MEAN_TEMPLATE[9:].format(*range(200, 230)),
        None,
    ),
    "consistent but for its figures": (
        PRICES_TEMPLATE.format(22, 4, 5, 6, 7),
        (10, True),
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    texts = [
        f"{prose(seed, 30)} {text} {prose(seed + 1, 30)}"
        for seed, (text, _) in enumerate(CASES.values())
    ]
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        flagged_df = flag_contaminated(
            documents(spark, [*texts, SHORT]),
            table(spark, BENCHMARK_ITEM_SCHEMA, BENCHMARK),
        )
        return rows(
            flagged_df,
            "doc_id",
            "contaminated",
            "item_id",
            "reparameterised",
            "coverage",
        )


@pytest.mark.parametrize("number, name", list(enumerate(CASES)))
def test_flags_expected_contamination(verdicts, number, name):
    expected = CASES[name][1]
    assert verdicts[number][1:4] == (bool(expected), *(expected or (None, False)))


@pytest.mark.parametrize("name", ["dense in quantities", "a question on other figures"])
def test_coverage_includes_parameter_heavy_windows(verdicts, name):
    assert verdicts[list(CASES).index(name)][4] == 1.0


def test_flags_document_identical_to_benchmark_item(verdicts):
    assert verdicts[-1][1:] == (True, 3, False, 1.0)


def test_edge_case_rows_are_flagged_independently(spark):
    longest_doc_suffix = " ".join(EDGE_CASE_ROWS[7][1].split()[-20:])
    benchmark = table(
        spark,
        BENCHMARK_ITEM_SCHEMA,
        [(None, EDGE_CASE_ROWS[0][1]), (2, longest_doc_suffix), (3, None), (4, "")],
    )
    flagged_df = flag_contaminated(make_edge_case_docs(spark), benchmark)
    contaminated_rows = rows(flagged_df.filter("contaminated"), "doc_id", "item_id")
    assert contaminated_rows == [(None, None), (1, None), (1, None), (6, 2)]
    clean_df = drop_contaminated(make_edge_case_docs(spark), benchmark)
    assert (flagged_df.count(), clean_df.count()) == (
        len(EDGE_CASE_ROWS),
        len(EDGE_CASE_ROWS) - 4,
    )
    assert (
        extra_columns_preserved(flagged_df)
        and clean_df.columns == make_edge_case_docs(spark).columns
    )
    assert "Python" not in get_executed_plan(flagged_df)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, [LONG]), table(spark, BENCHMARK_ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        documents(spark, []), table(spark, BENCHMARK_ITEM_SCHEMA, BENCHMARK)
    ).isEmpty()


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    def normalize_text(text):
        return f" {' '.join(re.findall(token_pattern, text.lower()))} "

    token_pattern = r"[^\W\d_]+|\d+"
    items = [
        normalize_text(text)
        for (text,) in rows(queries.load(spark, sample_dir, "benchmark"), "text")
    ]
    docs = rows(queries.load(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, any(map(normalize_text(text).__contains__, items)))
        for doc_id, text in docs
    ]
    assert (
        rows(queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)
