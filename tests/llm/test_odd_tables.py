"""Contract tests for all document operators: empty tables, duplicate rows and column name collisions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lodgelens.llm import (
    bpe,
    line_dedup,
    mixing,
    quality,
    queries,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_documents_with_ids,
)
from tests.support import assert_rows, physical_plan

BYTE_VOCABULARY = bpe.BytePairVocabulary({bytes([byte]): byte for byte in range(256)})
UNIGRAM_VOCABULARY = token_counts.UnigramVocabulary({"a": -1.0})


def fit_and_scan(docs):
    return secret_scan.scan_secrets(
        docs, secret_scan.RandomnessModel.fit(secret_scan.build_training_strings(docs))
    )


def fit_and_score(docs):
    return toxicity.score(
        docs, toxicity.fit(docs, docs.withColumn("toxic", F.col("doc_id") % 2))
    )


# Operator name -> (operator, whether it preserves the row count).
OPERATORS = {
    "encode": (lambda docs: bpe.encode(docs, BYTE_VOCABULARY, round_trip=True), True),
    "decode": (
        lambda docs: bpe.decode(bpe.encode(docs, BYTE_VOCABULARY), BYTE_VOCABULARY),
        True,
    ),
    "count": (
        lambda docs: token_counts.with_token_count(docs, UNIGRAM_VOCABULARY),
        True,
    ),
    "secrets": (fit_and_scan, True),
    "toxicity": (fit_and_score, True),
    "lines": (line_dedup.dedup_lines, True),
    "assess": (lambda docs: quality.assess(docs).drop("failed_rule"), True),
    "mix": (
        lambda docs: mixing.plan_mix(
            docs.withColumns({"source": F.lit("a"), "size": F.lit(1)}), {"a": 1}
        ),
        True,
    ),
    "keep_passing": (quality.keep_passing, False),
    "drop_near_duplicates": (simhash.drop_near_duplicates, False),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_column_collisions_duplicate_rows_and_empty_input(spark, name):
    operator, preserves_row_count = OPERATORS[name]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1)),
        (20, generate_text(1)),
        (20, generate_text(2)),
        (None, generate_text(3)),
        (None, None),
    ]
    baseline_df = operator(make_documents_with_ids(spark, rows))
    expected = baseline_df.collect()
    assert expected and (len(expected) == len(rows)) == preserves_row_count

    added_columns = [column.upper() for column in baseline_df.columns[2:]]
    collision_df = operator(
        corpora.with_clashing_columns(
            make_documents_with_ids(spark, rows), *added_columns
        )
    )
    corpora.assert_clashing_columns_preserved(collision_df)
    assert_rows(collision_df.select(*baseline_df.columns), expected, tolerance=1e-4)

    empty_df = operator(documents(spark, []))
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])


SQL_ONLY_QUERIES = [
    queries.secret_findings,
    queries.deduplicated_lines,
    queries.quality_verdicts,
]
JOIN_QUERIES = [
    queries.embedding_neighbours,
    queries.warc_round_trip,
    queries.source_mix,
    queries.simhash_groups,
]


@pytest.mark.parametrize("query", SQL_ONLY_QUERIES + JOIN_QUERIES)
def test_plans_avoid_cross_joins_and_sql_only_queries_avoid_python_udfs(
    spark, small_data, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(physical_plan(query(spark, small_data)))
    assert not re.findall("CartesianProduct|NestedLoopJoin", "".join(plans))
    assert bool(re.search("Python|Pandas|InArrow", "".join(plans))) == (
        query not in SQL_ONLY_QUERIES
    )
