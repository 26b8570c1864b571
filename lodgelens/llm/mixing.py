"""Weighted mixing of corpus sources, sampling whole documents to meet exact token budgets.

Each source is repeated in full as many times as its target allows. To fill the remainder, its documents are counted
by exact length, a bounded knapsack decides how many of each length to sample, and a seeded hash selects them.
The knapsack input has one row per distinct length, regardless of the number of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.columns import quoted_col, row_hash
from lodgelens.llm.frames import pack, materialize, unpack
from lodgelens.sources.tables import create_small_df

SourceWeights = Mapping[str | None, float]

# Weights are configured per source, so source totals are collected to the driver. Exceeding this limit is an error.
MAX_SOURCES = 100_000
# Documents with the same source and length are bucketed into 2 ** SLICE_BITS ranges (slices) of their seeded hash.
SLICE_BITS = 9
# Knapsack capacities, as multiples of a source's longest document. Larger ones are tried only if no exact fit is found.
KNAPSACK_DOCUMENTS = (4, 16, 64)

_LENGTH_KEY = ["source", "size"]
_SLICE_KEY = [*_LENGTH_KEY, "slice"]


def make_cyclic_weights(
    pattern: Sequence[float],
) -> Callable[[Sequence[str | None]], SourceWeights]:
    """Return a function that assigns weights by cycling `pattern` over sources in code point order, null last."""
    return lambda sources: dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(pattern))
    )


def compute_source_targets(
    sizes: Mapping, weights: Mapping, budget: Fraction, max_repeats: int
) -> dict:
    """Allocate `budget` by weight, capping each source at `max_repeats` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    # Sorting by size-to-weight ratio puts all capped sources before the uncapped ones.
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length to select so that their total is at or near `budget`.

    Most of the budget is allocated proportionally, which preserves the length distribution and bounds the knapsack table.
    """
    length_gcd = int(np.gcd.reduce(lengths))
    lengths = lengths // length_gcd
    budget = (budget + (length_gcd - 1) // 2) // length_gcd
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(lengths))
    for capacity_docs in KNAPSACK_DOCUMENTS:
        proportional_budget = max(0, budget - capacity_docs * int(lengths.max()))
        selected_counts = _allocate_proportionally(
            lengths, counts, proportional_budget, rng
        )
        selected_counts[order] += solve_bounded_knapsack(
            lengths[order],
            (counts - selected_counts)[order],
            budget - int(lengths @ selected_counts),
        )
        if lengths @ selected_counts == budget or not proportional_budget:
            break
    return selected_counts


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select up to `counts` of each length so that the total is closest to `budget`. Ties go to the lower total."""
    table_size = budget + int(lengths.max()) + 1
    reachable = np.zeros(table_size, bool)
    backpointers = np.zeros(table_size, np.int32)
    reachable[0] = True
    bundles = [
        (i, n)
        for i, length in enumerate(lengths)
        for n in _binary_split(min(counts[i], (table_size - 1) // length))
    ]
    for bundle_index, (i, num_docs) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = num_docs * lengths[i]
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, bundle_index

    reachable_sums = np.flatnonzero(reachable)
    total = reachable_sums[np.argmin(np.abs(reachable_sums - budget))]
    selected_counts = np.zeros_like(counts)
    while total:
        i, num_docs = bundles[backpointers[total]]
        selected_counts[i] += num_docs
        total -= num_docs * lengths[i]
    return selected_counts


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights | Callable[[Sequence[str | None]], SourceWeights],
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 42,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Add `copies` (how many times each document appears in the mix) and its source's `source_size` and `target`.

    `size` names the token count column. The budget is `budget_share` of all tokens, allocated by `weights`: either
    a mapping by source name or a function of all names. Sources without a weight get no tokens. No document appears
    more than `max_repeats` times. The result depends only on the rows and the seed, not on row order or partitioning.

    Null is treated as a regular source. Documents with a null or non-positive size are never selected. Documents are
    never truncated, so a source with a few very long ones gets the closest achievable total. Every row is kept and
    counted separately, even with a null or duplicate id. Empty input gives empty output. Existing columns with the
    same names as the added ones are overwritten.
    """
    sample_hash = F.xxhash64(F.lit(seed), quoted_col(doc_id))
    packed_df = pack(
        docs,
        # The prefix distinguishes null from every source name, so plain equi-joins and the ranking share one shuffle.
        source=F.coalesce(
            F.concat(F.lit("="), quoted_col(source).cast("string")), F.lit("")
        ),
        size=F.greatest(quoted_col(size).cast("long"), F.lit(0)),
        slice=F.shiftright(sample_hash, 64 - SLICE_BITS),
        draw=F.struct(sample_hash, row_hash(docs)),
    )
    slices_df = materialize(
        packed_df.groupBy(*_SLICE_KEY).agg(F.count("*").alias("documents"))
    )
    budgets_df = F.broadcast(
        _compute_source_budgets(slices_df, weights, budget_share, max_repeats)
    )

    is_selected = F.row_number().over(
        Window.partitionBy(*_SLICE_KEY).orderBy("draw")
    ) <= F.coalesce("quota", F.lit(0))
    copies = F.when(
        F.col("size") > 0, F.col("repeats") + is_selected.cast("int")
    ).otherwise(0)
    plan_df = packed_df.join(
        _allocate_slice_quotas(slices_df, budgets_df, seed), _SLICE_KEY, "left"
    ).join(budgets_df, "source")
    return unpack(
        plan_df, source_size=F.col("source_size"), target=F.col("target"), copies=copies
    )


def apply_mix(plan_df: DataFrame) -> DataFrame:
    """Build the mix from the output of `plan_mix` by replicating each row `copies` times."""
    return unpack(pack(plan_df, copy=F.explode(F.array_repeat(F.lit(True), "copies"))))


def _compute_source_budgets(
    slices_df: DataFrame,
    weights: SourceWeights | Callable,
    budget_share: float,
    max_repeats: int,
) -> DataFrame:
    """Compute each source's size and target, splitting the target into full `repeats` and a `remainder` in tokens."""
    totals = (
        slices_df.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("documents")))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources; group them first.")
    join_keys = {key[1:] if key else None: key for key, _ in totals}
    sizes = dict(zip(join_keys, (tokens for _, tokens in totals), strict=True))
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_source_targets(
        sizes, weights, Fraction(budget_share) * sum(sizes.values()), max_repeats
    )
    return create_small_df(
        slices_df.sparkSession,
        [
            (
                join_keys[name],
                sizes[name],
                float(target),
                *divmod(round(target), max(sizes[name], 1)),
            )
            for name, target in targets.items()
        ],
        "source string, source_size long, target double, repeats int, remainder long",
    )


def _allocate_slice_quotas(
    slices_df: DataFrame, budgets_df: DataFrame, seed: int
) -> DataFrame:
    """Compute how many documents per slice get an extra copy, filling each length's slices in order."""

    def fit_source(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["documents"].to_numpy()
        selected_counts = fit_budget(
            lengths, counts, histogram["remainder"][0].as_py(), seed
        )
        return histogram.select(_LENGTH_KEY).append_column(
            "taken", pa.array(selected_counts)
        )

    histograms_df = (
        slices_df.filter("size > 0")
        .groupBy(*_LENGTH_KEY)
        .agg(F.sum("documents").alias("documents"))
    )
    length_quotas_df = (
        histograms_df.join(budgets_df.select("source", "remainder"), "source")
        .groupBy("source")
        .applyInArrow(fit_source, "source string, size long, taken long")
    )
    preceding_count = F.sum("documents").over(
        Window.partitionBy(*_LENGTH_KEY).orderBy("slice")
    ) - F.col("documents")
    return (
        slices_df.join(length_quotas_df, _LENGTH_KEY)
        .select(*_SLICE_KEY, (F.col("taken") - preceding_count).alias("quota"))
        .filter("quota > 0")
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select about the same fraction of each length within `budget`. Larger fractional parts are likelier to round up."""
    expected_counts = counts * (budget / (lengths @ counts))
    selected_counts = expected_counts.astype(np.int64)
    remaining_budget = budget - lengths @ selected_counts
    fractional_indices = np.flatnonzero(expected_counts > selected_counts)
    for i in fractional_indices[
        np.argsort(
            rng.random(len(fractional_indices))
            / (expected_counts - selected_counts)[fractional_indices]
        )
    ]:
        if lengths[i] <= remaining_budget:
            selected_counts[i] += 1
            remaining_budget -= lengths[i]
    return selected_counts


def _binary_split(count: int) -> Iterator[int]:
    """Split `count` into 1, 2, 4, ... plus a remainder, so that every integer up to `count` is a subset sum."""
    size = 1
    while count > 0:
        yield min(size, count)
        count -= size
        size *= 2
