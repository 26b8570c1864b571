"""Tests for quality metrics against a reference implementation, and for rule ordering and short-circuiting."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from lodgelens.llm import quality, queries
from lodgelens.llm.expressions import split_words
from lodgelens.llm.quality import RuleCascade, RuleOutcome
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
    read_sample_rows,
    words_in,
)
from tests.support import assert_rows


def reference_metrics(text: str | None) -> tuple:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_metrics_match_reference_for_random_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#😀\u00a0  \n\r", k=rng.randrange(300)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a a a a",
        generate_text(1, 150_000),
        "again and\n" * 100_000,
    ]
    metrics_df = quality.assess(documents(spark, texts)).select(
        "doc_id", *quality.REPORTED_METRICS, "base_failed"
    )
    assert_rows(
        metrics_df,
        [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_rejects_only_its_target_defect(spark):
    clean_text = generate_text(1, 120)
    bad_text_by_rule = {
        "too_few_words": generate_text(1, 49),
        "repeated_words": " ".join(words_in(clean_text) * 2),
        "short_words": " ".join(word[:2] for word in words_in(clean_text)),
        "long_words": clean_text.replace(" ", "endless "),
        "symbols": clean_text.replace(" ", "# ", 13),
        "repeated_lines": clean_text + "\nmenu" * 13,
        "capitals": clean_text.upper(),
        "letterless_words": clean_text
        + "".join(f" {number}" for number in range(100, 160)),
        "bullet_lines": "- " + clean_text.replace("\n", "\n• "),
        "ellipsis_lines": clean_text.replace("\n", "...\n", 4),
    }
    docs = documents(
        spark,
        [
            *bad_text_by_rule.values(),
            clean_text,
            generate_text(2, 50),
            clean_text.replace(" ", "# ", 12),
        ],
    )
    rules = quality.build_standard_rules(
        quality.build_text_metrics(F.col("text"), split_words(F.col("text")))
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    assert (
        collect_ordered_by_id(docs.withColumn("failing", failed_rules), "failing")
        == [[name] for name in bad_text_by_rule] + [[]] * 3
    )
    assert collect_ordered_by_id(quality.assess(docs), "failed_rule") == [
        *bad_text_by_rule,
        None,
        None,
        None,
    ]
    assert sorted(row.doc_id for row in quality.keep_passing(docs).collect()) == [
        10,
        11,
        12,
    ]


def test_rule_ordering_ignores_rows_rejected_by_earlier_rules():
    costs = {"idle": 1, "thorough": 100, "shadowed": 3, "rare": 4, "cheap": 2}
    counts = {
        ("cheap", "shadowed", "thorough"): 50,
        ("rare", "thorough"): 5,
        ("thorough",): 20,
        (): 25,
    }
    outcomes = [
        RuleOutcome(
            frozenset(names), n, {name: n * cost for name, cost in costs.items()}
        )
        for names, n in counts.items()
    ]
    assert quality.optimise_rule_order(list(costs), outcomes) == [
        "cheap",
        "rare",
        "thorough",
        "idle",
        "shadowed",
    ]
    assert quality.optimise_rule_order(list(costs), []) == list(costs)


def test_measured_cost_outweighs_higher_rejection_rate(spark):
    id_col = F.col("id")
    slow_expr = F.aggregate(
        F.sequence(F.lit(1), F.lit(50_000)), id_col, lambda acc, _: acc + 10
    )
    rules = {"never": id_col < 0, "slow": slow_expr % 10 < 6, "quick": id_col % 10 == 9}
    assert list(RuleCascade.plan(spark.range(300, numPartitions=1), rules).rules) == [
        "quick",
        "slow",
        "never",
    ]


def test_cascade_short_circuits_and_treats_null_as_passing(spark):
    id_col = F.col("id")
    cascade = RuleCascade(
        {
            "unknown": F.nullif(id_col, id_col) > 0,
            "zero": id_col == 0,
            "divides": 6 / id_col < 4,
        }
    )
    assert [
        row[0] for row in spark.range(3).select(cascade.failed_rule()).collect()
    ] == ["zero", None, "divides"]


def test_quality_verdicts_query_matches_reference_metrics_and_labels(
    spark, medium_data
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, medium_data).collect()
    }
    expected = {
        row["doc_id"]: reference_metrics(row["text"])
        for row in read_sample_rows(medium_data, "documents")
    }
    assert {doc_id: row[1:-1] for doc_id, row in rows_by_id.items()} == expected
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    base_passed_labels = [
        label
        for label in read_sample_rows(medium_data, "labels")
        if not rows_by_id[label["doc_id"]].base_failed
    ]
    assert sum(
        rows_by_id[label["doc_id"]].kept == label["quality"]
        for label in base_passed_labels
    ) >= 0.99 * len(base_passed_labels)
