"""Test that the exact corpus queries match their reference SQL regardless of file layout."""

import random
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linegauge.llm import frames, queries
from linegauge.llm.cross_checks import corpus_check_sql
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, get_physical_plan

EXACT_QUERIES = [
    "suffix_array_dedup",
    "benchmark_decontamination",
    "minhash_near_dedup",
    "substring_dedup",
]


def check_query(spark, folder: str, name: str) -> None:
    query = getattr(queries, name)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(table, pq.read_table(Path(folder, f"{table}.parquet")))
        result = query(spark, folder)
        expected = connection.sql(corpus_check_sql(query))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_edge_cases_and_duplicates(
    spark, tangled_dir, side_by_side, name
):
    side_by_side(partial(check_query, spark, tangled_dir), name)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_repartitioned_single_file_corpus(
    spark, medium_dir, side_by_side, monkeypatch, name
):
    monkeypatch.setattr(frames, "_LEAST_TASK_BYTES", 1)
    side_by_side(partial(check_query, spark, medium_dir), name)


def test_repartitions_only_when_corpus_has_few_row_groups(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    rng = random.Random(16)
    for file_index in range(cores):
        pq.write_table(
            pa.table({"text": [generate_text(rng, 20) for _ in range(100)]}),
            tmp_path / f"{file_index}.parquet",
        )
    single_file_df, all_files_df = (
        spark.read.parquet(str(path)) for path in (tmp_path / "0.parquet", tmp_path)
    )

    def is_repartitioned(docs) -> bool:
        return "Exchange" in get_physical_plan(frames.ensure_parallelism(docs))

    assert not is_repartitioned(single_file_df)
    monkeypatch.setattr(frames, "_LEAST_TASK_BYTES", 1)
    assert is_repartitioned(single_file_df) == (cores > 1) and not is_repartitioned(
        all_files_df
    )
    monkeypatch.setattr(frames, "_ROW_GROUP_BYTES", 10)
    assert not is_repartitioned(single_file_df)
