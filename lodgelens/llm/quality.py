"""Heuristic quality filters, run as a cascade that short-circuits on the first rejection. Spark SQL only.

Each rule's cost and selectivity are profiled on a sample, and the rules with the most rejections per unit of
cost run first. Rule order affects performance, never which documents are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.columns import quoted_col
from lodgelens.llm.expressions import (
    has_word,
    let,
    split_lines,
    null_to_empty,
    split_words,
)
from lodgelens.llm.frames import materialize_sample, pack, materialize, unpack

SAMPLE_ROWS = 2_000
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
REPEAT_NGRAM_SIZE = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the standard rules. Most follow Rae et al., "Scaling Language Models" (2021), appendix A."""

    min_words: int = 50
    max_repeated_word_percent: float = 50
    min_mean_word_chars: float = 3
    max_mean_word_chars: float = 10
    max_symbols_per_word: float = 0.1
    max_repeated_line_percent: float = 50
    max_capital_percent: float = 50
    max_letterless_word_percent: float = 30
    max_bullet_line_percent: float = 90
    max_ellipsis_line_percent: float = 30


DEFAULT_THRESHOLDS = QualityThresholds()


@dataclass(frozen=True)
class RuleOutcome:
    """Document count and per-rule runtime in nanoseconds for sampled documents rejected by the same set of rules."""

    rejected_by: frozenset[str]
    documents: int
    nanoseconds: Mapping[str, int]


@dataclass(frozen=True)
class RuleCascade:
    """Named rejection predicates, in evaluation order. A predicate that evaluates to null does not reject the row."""

    rules: Mapping[str, Column]

    @classmethod
    def plan(cls, sample_df: DataFrame, rules: Mapping[str, Column]) -> RuleCascade:
        """Order `rules` by their cost and selectivity on a materialized sample of bounded size."""
        return cls(
            {
                name: rules[name]
                for name in optimise_rule_order(
                    list(rules), profile_rules(sample_df, rules)
                )
            }
        )

    def failed_rule(self) -> Column:
        """Return the name of the first rule that rejects a row, or null. Later rules are not evaluated."""
        return F.coalesce(
            *(F.when(predicate, name) for name, predicate in self.rules.items()),
            F.lit(None).cast("string"),
        )


def profile_rules(
    sample_df: DataFrame, rules: Mapping[str, Column]
) -> list[RuleOutcome]:
    """Evaluate every rule on every row of `sample_df`, timing each rule with the executor's clock."""

    def trace_rule(predicate: Column) -> Column:
        timestamp = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
        return F.struct(
            predicate.eqNullSafe(True).alias("rejects"), timestamp.alias("clock")
        )

    # Inside a lambda, expressions run in order without subexpression elimination, so each rule is timed at full cost.
    trace = let(
        F.lit(False),
        lambda baseline: F.array(
            trace_rule(baseline), *map(trace_rule, rules.values())
        ),
    )
    timestamps = F.col("trace.clock")
    durations = F.array(
        *(F.sum(timestamps[i + 1] - timestamps[i]) for i in range(len(rules)))
    )
    traces_df = sample_df.select(trace.alias("trace"))
    return [
        RuleOutcome(
            frozenset(
                name
                for name, is_rejected in zip(rules, rejection_flags[1:], strict=True)
                if is_rejected
            ),
            num_docs,
            dict(zip(rules, nanoseconds, strict=True)),
        )
        for rejection_flags, num_docs, nanoseconds in traces_df.groupBy("trace.rejects")
        .agg(F.count("*"), durations)
        .collect()
    ]


def optimise_rule_order(
    rule_names: Sequence[str], outcomes: Sequence[RuleOutcome]
) -> list[str]:
    """Order rules greedily by rejections per unit of cost among the documents not yet rejected.

    Counting only those avoids crediting a rule for documents that an earlier rule already rejects. Rules that
    reject nothing come last, cheapest first. With an empty sample, the original order is preserved.
    """

    def score_rule(name: str) -> tuple[float, int]:
        cost = max(1, sum(outcome.nanoseconds[name] for outcome in remaining))
        return (
            sum(
                outcome.documents
                for outcome in remaining
                if name in outcome.rejected_by
            )
            / cost,
            -cost,
        )

    order, remaining = [], list(outcomes)
    while len(order) < len(rule_names):
        order.append(
            max((name for name in rule_names if name not in order), key=score_rule)
        )
        remaining = [
            outcome for outcome in remaining if order[-1] not in outcome.rejected_by
        ]
    return order


def build_text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Build the count expressions used by the standard rules. Each is evaluated only when a rule needs it."""
    text = null_to_empty(text)
    lines = F.filter(split_lines(text), has_word)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines,
            lambda line_array: F.size(line_array)
            - F.size(F.array_distinct(line_array)),
        ),
        "n_repeat_words": let(let(words, _sorted_ngrams), _count_repeated_ngram_words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_bullet_lines": F.size(
            F.filter(split_lines(text), lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(
                split_lines(text),
                lambda line: line.endswith("...") | line.endswith("…"),
            )
        ),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def build_standard_rules(
    metrics: Mapping[str, Column], limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> dict[str, Column]:
    """Build the standard rejection predicates from the output of `build_text_metrics`, keyed by rule name."""
    num_words = metrics["n_words"]
    num_chars = metrics["word_chars"]

    def exceeds_percent(numerator: str, percent: float, denominator: str) -> Column:
        return 100 * metrics[numerator] > percent * metrics[denominator]

    return {
        "too_few_words": num_words < limits.min_words,
        "repeated_words": exceeds_percent(
            "n_repeat_words", limits.max_repeated_word_percent, "n_words"
        ),
        "short_words": num_chars < limits.min_mean_word_chars * num_words,
        "long_words": num_chars > limits.max_mean_word_chars * num_words,
        "symbols": metrics["n_symbols"] > limits.max_symbols_per_word * num_words,
        "repeated_lines": exceeds_percent(
            "n_dup_lines", limits.max_repeated_line_percent, "n_lines"
        ),
        "capitals": exceeds_percent(
            "n_capitals", limits.max_capital_percent, "word_chars"
        ),
        "letterless_words": exceeds_percent(
            "n_letterless_words", limits.max_letterless_word_percent, "n_words"
        ),
        "bullet_lines": exceeds_percent(
            "n_bullet_lines", limits.max_bullet_line_percent, "n_lines"
        ),
        "ellipsis_lines": exceeds_percent(
            "n_ellipsis_lines", limits.max_ellipsis_line_percent, "n_lines"
        ),
    }


def keep_passing(
    docs: DataFrame,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Filter to the documents that `assess` would mark as `kept`, computing only the metrics needed to decide."""
    rules = build_standard_rules(
        build_text_metrics(quoted_col(text), split_words(quoted_col(text))), limits
    )
    return docs.filter(
        RuleCascade.plan(materialize_sample(docs, sample_rows), rules)
        .failed_rule()
        .isNull()
    )


def assess(
    docs: DataFrame,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `REPORTED_METRICS` and pass/fail columns for each full text, profiling rule order on `sample_rows` documents.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier
    line, and `n_repeat_words` counts words covered by a repeated trigram. `base_failed` flags texts with too
    few words or too many repeated words, and `kept` is true if no rule rejects the text. `failed_rule` names
    the first rule that does, which depends on the profiled order if several would.

    A null or empty text has all metrics at 0 and fails `too_few_words`. No rows are dropped, even duplicates, and
    empty input gives empty output. Existing columns with the same names as the added ones are overwritten.
    """
    metrics = build_text_metrics(F.col("text"), F.col("words"))
    reported_cols = {name: F.col(name) for name in REPORTED_METRICS}
    # A separate column lets the n-gram sort use codegen, which halves the cost of the most expensive metric.
    eager_metrics = {name: metrics[name] for name in reported_cols} | {
        "n_repeat_words": _count_repeated_ngram_words(F.col("windows"))
    }

    def add_metrics(df: DataFrame) -> DataFrame:
        packed_df = pack(df, text=quoted_col(text), words=split_words(quoted_col(text)))
        return packed_df.withColumn(
            "windows", _sorted_ngrams(F.col("words"))
        ).withColumns(eager_metrics)

    rules = build_standard_rules(metrics | reported_cols, limits)
    cascade = RuleCascade.plan(
        materialize(
            add_metrics(materialize_sample(docs, sample_rows)).drop("row", "windows")
        ),
        rules,
    )
    return unpack(
        add_metrics(docs).withColumn("failed_rule", cascade.failed_rule()),
        **reported_cols,
        base_failed=rules["too_few_words"] | rules["repeated_words"],
        kept=F.isnull("failed_rule"),
        failed_rule=F.col("failed_rule"),
    )


def _sorted_ngrams(words: Column) -> Column:
    """Return sorted n-grams with their `start` offsets. Sorting makes duplicates adjacent, avoiding a quadratic scan."""
    num_ngrams = F.greatest(F.size(words) - (REPEAT_NGRAM_SIZE - 1), F.lit(0))
    shifted_words = (
        F.slice(words, offset + 1, num_ngrams).alias(f"word_{offset}")
        for offset in range(REPEAT_NGRAM_SIZE)
    )
    return F.sort_array(
        F.arrays_zip(
            *shifted_words,
            F.slice(F.sequence(F.lit(0), num_ngrams), 1, num_ngrams).alias("start"),
        )
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    offsets = range(REPEAT_NGRAM_SIZE)

    def matches_previous(index: Column) -> Column:
        return reduce(
            and_,
            (
                windows[index][f"word_{offset}"] == windows[index - 1][f"word_{offset}"]
                for offset in offsets
            ),
        )

    def get_pair_word_positions(index: Column) -> Column:
        return F.array(
            *(
                windows[index - lag]["start"] + offset
                for lag in (0, 1)
                for offset in offsets
            )
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.size(windows) - 1), matches_previous
    )
    covered_positions = F.array_distinct(
        F.flatten(F.transform(duplicate_indices, get_pair_word_positions))
    )
    return (
        F.when(F.size(windows) > 1, F.size(covered_positions)).otherwise(0).cast("long")
    )
