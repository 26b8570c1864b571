"""Tests for source mixing: target allocation, knapsack optimality and deterministic sampling."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.llm import mixing, queries
from lodgelens.sources.tables import create_small_df
from tests.llm.corpora import read_sample_rows, words_in
from tests.support import assert_rows


def make_sized_documents(spark, rows):
    return create_small_df(spark, rows, "doc_id long, source string, size long")


def reference_allocation(
    sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its limit."""
    capped = {}
    while uncapped_weights := {
        name: weight for name, weight in weights.items() if name not in capped
    }:
        scale = (budget - sum(capped.values())) / sum(uncapped_weights.values())
        newly_capped = {
            name: max_repeats * sizes[name]
            for name in uncapped_weights
            if scale * weights[name] > max_repeats * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: scale * weight for name, weight in uncapped_weights.items()
            }
        capped |= newly_capped
    return capped


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 4)), max_size=6),
    st.integers(0, 400),
)
def test_targets_match_reference_allocation(sources, budget):
    sizes, weights = (
        {name: source[index] for name, source in enumerate(sources)} for index in (0, 1)
    )
    assert mixing.compute_source_targets(
        sizes, weights, Fraction(budget), 2
    ) == reference_allocation(sizes, weights, Fraction(budget), 2)


def test_weights_cycle_in_code_point_order_with_null_last():
    weights = mixing.make_cyclic_weights([3, 1, 2])(
        ["b", None, "😀", "Z", "", "\uffff"]
    )
    assert weights == {"": 3, "Z": 1, "b": 2, "\uffff": 3, "😀": 1, None: 2}


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 200),
)
def test_knapsack_finds_closest_subset_sum(histogram, budget):
    lengths = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    subset_sums = {
        int(lengths @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    selected_counts = mixing.solve_bounded_knapsack(lengths, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_trillion_token_budget_is_met_exactly_with_uniform_sampling_rate():
    lengths = np.arange(50, 20_000)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 7
    selected_counts = mixing.fit_budget(lengths, counts, budget, seed=1)
    assert lengths @ selected_counts == budget > 10**12
    assert np.allclose(selected_counts / counts, 1 / 7, rtol=0.01)


def test_mix_meets_targets_regardless_of_partitioning(spark, request):
    rng = random.Random(1)
    rows = [
        (
            (doc_id, rng.choice("abc"), rng.randint(1, 300))
            if doc_id % 3
            else (doc_id, "hot", 10)
        )
        for doc_id in range(3_000)
    ]
    docs = make_sized_documents(
        spark, [*rows, *((-size, "hot", size) for size in range(1, 10))]
    )
    weights = {"hot": 1, "a": 60, "b": 5}
    plan = mixing.plan_mix(docs, weights, budget_share=0.9, max_repeats=2).collect()
    selected_sizes, copies = Counter(), {}
    for row in plan:
        selected_sizes[row.source] += row.size * row.copies
        copies.setdefault(row.source, set()).add(row.copies)
    assert all(selected_sizes[row.source] == round(row.target) for row in plan)
    assert copies == {"hot": {1, 2}, "a": {2}, "b": {0, 1}, "c": {0}}

    request.getfixturevalue("spread_out")
    assert_rows(mixing.plan_mix(docs.repartition(7), weights, 0.9, 2), plan)
    assert sorted(mixing.plan_mix(docs, weights, 0.9, 2, seed=1).collect()) != sorted(
        plan
    )


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [(None, None, 5)] * 4 + [
        (1, "", 10),
        (2, "", None),
        (3, "", 0),
        (4, "", -3),
        (5, "wordless", 0),
    ]
    plan = mixing.plan_mix(
        make_sized_documents(spark, rows), {None: 1, "": 1, "wordless": 1}, 1.5, 2
    )
    expected = [(None, 20, 25.0, 1)] * 3 + [
        (None, 20, 25.0, 2),
        (1, 10, 20.0, 2),
        (5, 0, 0.0, 0),
    ]
    assert_rows(
        plan.drop("source", "size"),
        expected + [(doc_id, 10, 20.0, 0) for doc_id in (2, 3, 4)],
    )
    assert_rows(mixing.apply_mix(plan).select("doc_id"), [(None,)] * 5 + [(1,)] * 2)


def test_query_meets_each_source_target(spark, medium_data):
    docs = read_sample_rows(medium_data, "documents")
    word_counts = {row["doc_id"]: len(words_in(row["text"])) for row in docs}
    sizes = Counter()
    for row in docs:
        sizes[row["source"]] += word_counts[row["doc_id"]]
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = reference_allocation(sizes, weights, 1.5 * sizes.total(), 2)
    selected_sizes = Counter()

    result = queries.source_mix(spark, medium_data).collect()
    assert sorted((row.doc_id, row.size) for row in result) == sorted(
        word_counts.items()
    )
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        selected_sizes[row.source] += row.taken
    for source, target in targets.items():
        sums_bitset, remainder = 1, round(target) % sizes[source]
        for row in result:
            sums_bitset |= sums_bitset << row.size if row.source == source else 0
        min_error = min(
            abs(total - remainder)
            for total in range(sizes[source] + 1)
            if sums_bitset >> total & 1
        )
        assert abs(selected_sizes[source] - round(target)) == min_error < 0.001 * target
