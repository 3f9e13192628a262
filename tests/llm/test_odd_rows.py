"""Test every operator and pipeline stage with nulls, duplicate rows, column name collisions and empty tables."""

import random
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from linegauge.llm.bpe import encode_texts
from linegauge.llm.decontamination import find_contamination
from linegauge.llm.language import identify_language, train_language_model
from linegauge.llm.licences import scan_licences, train_licence_model
from linegauge.llm.near_duplicates import group_near_duplicates
from linegauge.llm.pii import replace_pii
from linegauge.llm.quality import judge_quality
from linegauge.llm.queries import default_vocabulary
from linegauge.llm.substring_dedup import remove_repeated_passages
from linegauge.llm.suffix_dedup import remove_repeated_bytes
from linegauge.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import create_df

OPERATORS = {
    "repeated bytes": remove_repeated_bytes,
    "repeated passages": remove_repeated_passages,
    "near duplicates": group_near_duplicates,
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "pii": partial(replace_pii, key=b"made up for the test"),
    "tokens": lambda docs: encode_texts(docs, default_vocabulary(), decode_again=True),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 toxic"))
    ),
    "licences": lambda docs: scan_licences(docs, train_licence_model(docs)),
    "language": lambda docs: identify_language(docs, train_language_model(docs)),
    "quality": judge_quality,
}
# Intermediate column names used by the operators, plus names that need quoting.
INTERNAL_COLUMN_NAMES = "spans hits start end bucket component cluster first count text_hash row others mentions edits".split()
EDGE_CASE_COLUMN_NAMES = [
    *INTERNAL_COLUMN_NAMES,
    "key",
    "kind",
    "value",
    "label",
    "input_0",
    "a.b",
    "c `d`",
]
# Synthetic text with a fake email address.
TEXT = f"{generate_text(random.Random(14), 60)} jo@example.org"


def edge_case_documents(spark) -> DataFrame:
    rows = [
        (1, TEXT, "en"),
        (2, TEXT, "en"),
        (2, TEXT, "en"),
        (None, TEXT, None),
        (None, None, None),
        (None, None, ""),
    ]
    rows += [(10 + n, text, "de") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (5, TEXT, "de"),
        (5, "short", "de"),
    ]
    docs = create_df(spark, rows, "doc_id int, text string, lang string")
    return docs.select(
        "*", *[F.lit(name).alias(name) for name in EDGE_CASE_COLUMN_NAMES]
    ).repartition(2)


def check_operator(spark, name: str) -> None:
    operator = OPERATORS[name]
    docs = edge_case_documents(spark)
    empty_result = operator(docs.limit(0))
    assert empty_result.collect() == []
    null_text_docs = docs.filter("text IS NULL").withColumn("untyped", F.lit(None))
    assert len(operator(null_text_docs).collect()) == 3
    added_columns = [
        column for column in empty_result.columns if column not in docs.columns
    ]

    result = operator(
        docs.select(
            "*", *[F.lit("stale").alias(column.upper()) for column in added_columns]
        )
    )
    assert sorted(result.dtypes) == sorted(empty_result.dtypes)
    rows = result.collect()
    assert len(rows) == docs.count() and all(
        row[column] == column for row in rows for column in EDGE_CASE_COLUMN_NAMES
    )
    assert not [
        column for row in rows for column in added_columns if row[column] == "stale"
    ]
    assert {
        column for row in rows for column in added_columns if row[column] is None
    } <= {"component_id", "longest_match"}
    first, second = (row for row in rows if row.doc_id == 2)
    assert first == second


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(spark, side_by_side, name):
    side_by_side(partial(check_operator, spark), name)


@pytest.mark.parametrize(
    ("operator", "is_untouched"),
    [
        (remove_repeated_bytes, "n_removed = 0"),
        (remove_repeated_passages, "n_removed = 0"),
        (group_near_duplicates, "kept"),
    ],
)
def test_rows_with_null_or_same_doc_id_are_not_treated_as_duplicates(
    spark, operator, is_untouched
):
    docs = create_df(
        spark,
        [(None, TEXT), (1, TEXT), (1, TEXT), (2, TEXT), (None, TEXT)],
        "doc_id long, text string",
    )
    assert sorted(
        str(row.doc_id) for row in operator(docs).filter(is_untouched).collect()
    ) == ["1", "1", "None", "None"]


def check_stage(spark, folder: str, name: str) -> None:
    stage = dict(corpus_pipeline.STAGES)[name]
    is_last = name == corpus_pipeline.STAGES[-1][0]
    conflicting_columns = [
        "kept",
        "contaminated",
        "n_words",
        "replacements",
        "n_tokens",
        "component_id",
    ]
    docs = edge_case_documents(spark).withColumns(
        {column: F.lit(column) for column in conflicting_columns}
    )
    assert stage(spark, docs.limit(0), folder).collect() == []
    result = stage(spark, docs, folder)
    rows = result.collect()
    assert {1, None} <= {row.doc_id for row in rows}
    if not is_last:
        assert result.dtypes == docs.dtypes
        assert all(
            row[column] == column
            for row in rows
            for column in [*conflicting_columns, *EDGE_CASE_COLUMN_NAMES]
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases(spark, tmp_path, side_by_side, name):
    side_by_side(partial(check_stage, spark, write_corpus(tmp_path)), name)
