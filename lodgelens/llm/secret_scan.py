"""Secret detection using regex patterns and a randomness score, implemented in Spark SQL without UDFs.

Two first-order character-level Markov chains are trained on labelled strings, one on random strings and one
on ordinary identifiers. A token is reported if it is much more likely under the first than under the second.
"""

from __future__ import annotations

import json
import math
import operator
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.columns import quoted_col
from lodgelens.llm.expressions import let, null_to_empty, prefix_scan
from lodgelens.llm.frames import materialize_sample

# Patterns for credential assignments, cloud access key ids and long hexadecimal keys.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# Tokens scored by the Markov chains: 16 or more standard or URL-safe base64 characters.
CANDIDATE_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
MIN_RANDOMNESS_BITS = 16.0
SAMPLE_DOCUMENTS = 500

# Common identifier words, so that code is recognised even when the corpus is mostly prose.
IDENTIFIER_WORDS = (
    "abstract account adapter address application array backup buffer builder cache callback check child class "
    "client column config connection context controller count create current data default delete display "
    "document download element error event exception execute factory field file filter format function get "
    "group handler header http image index input instance item json key layout length library list load lock "
    "manager max message method min module name network next node number object offset option output package "
    "parse path policy project property provider query queue read record request response result schema search "
    "server service session set size source status stream string system table task test thread time type "
    "update user util value version view window worker write"
)

# States are the ASCII codes from `*` to `z`. State 0 also represents the start and any out-of-range character.
_FIRST_CODE = ord("*")
_STATES = ord("z") - ord("*") + 1
_SMOOTHING = 0.5
_SPAN_TYPE = "struct<start: int, kind: int, end: int>"


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio, in bits, of each state transition in random strings versus identifiers."""

    step_bits: list[float]

    @classmethod
    def fit(
        cls, samples: DataFrame, value_col: str = "value", label_col: str = "is_random"
    ) -> RandomnessModel:
        """Fit on transition counts in labelled strings, ignoring nulls. With no samples, no string scores as random."""
        transitions = samples.select(
            quoted_col(label_col).alias("is_random"),
            F.explode(_transition_indices(quoted_col(value_col))).alias("step"),
        )
        counts = Counter(
            {
                (label, transition): n
                for label, transition, n in transitions.groupBy("is_random", "step")
                .count()
                .collect()
            }
        )
        outgoing_counts = Counter()
        for (label, transition), n in counts.items():
            outgoing_counts[label, transition // _STATES] += n

        def log_probability(label: bool, transition: int) -> float:
            smoothed_total = (
                outgoing_counts[label, transition // _STATES] + _SMOOTHING * _STATES
            )
            return math.log2((counts[label, transition] + _SMOOTHING) / smoothed_total)

        return cls(
            [
                round(
                    log_probability(True, transition)
                    - log_probability(False, transition),
                    3,
                )
                for transition in range(_STATES**2)
            ]
        )

    def bits(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio in bits: positive if it looks random, 0 if empty, null if null."""
        log_ratios = F.from_json(F.lit(json.dumps(self.step_bits)), "array<double>")
        return F.aggregate(
            _transition_indices(value),
            F.lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )


def build_training_strings(
    docs: DataFrame, text: str = "text", max_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic (`value`, `is_random`) training rows for use when no labelled strings are available.

    Negative examples are the words in a seeded sample of `max_documents` documents, alone and combined in common
    identifier styles. Positive examples are digests of the same words in common key encodings.
    """
    extracted_words = F.regexp_extract_all(
        quoted_col(text),
        F.lit(r"(?<![A-Za-z0-9+/_-])[A-Z]?[a-z]{2,40}(?![A-Za-z0-9+/_-])"),
        0,
    )
    words = (
        materialize_sample(docs, max_documents)
        .select(F.explode(extracted_words).alias("word"))
        .distinct()
    )

    word = F.col("word")
    number = F.pmod(F.xxhash64("word"), 10**8).cast("string")
    affixes = F.split(F.lit(IDENTIFIER_WORDS), " ")
    prefix, suffix = (
        affixes[F.pmod(F.hash(word, F.lit(salt)), F.size(affixes))] for salt in (1, 2)
    )
    identifier_variants = F.array(
        F.concat(prefix, F.initcap(word), F.initcap(suffix)),
        F.concat(F.initcap(prefix), F.initcap(suffix), F.initcap(word)),
        F.concat_ws("_", prefix, word, suffix),
        F.upper(F.concat_ws("_", prefix, word, suffix)),
        F.concat_ws("-", prefix, word, suffix, number),
        F.concat_ws("/", prefix, F.concat(word, F.left(number, F.lit(1))), suffix),
        F.concat_ws("_", word, number, suffix),
    )
    digest = F.sha2(word, 256)
    base64 = F.left(F.base64(F.unhex(digest)), F.lit(32))
    alphanumeric = F.translate(base64, "+/", "")
    key_variants = F.array(
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.lower(alphanumeric),
        F.upper(alphanumeric),
        F.left(digest, F.lit(32)),
        F.upper(F.left(digest, F.lit(32))),
    )
    identifier, key = (
        variants[F.pmod(F.hash(word), F.size(variants))]
        for variants in (identifier_variants, key_variants)
    )
    examples = ((word, False), (identifier, False), (key, True))
    rows = (
        F.struct(value.alias("value"), F.lit(label).alias("is_random"))
        for value, label in examples
    )
    return words.select(F.inline(F.array(*rows)))


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    min_bits: float = MIN_RANDOMNESS_BITS,
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of every finding in the full text.

    Findings are sorted by start, then in `SECRET_KINDS` order. Offsets are 0-based, end-exclusive and counted in
    code points. Each pattern reports the full span of its leftmost non-overlapping matches, except assignments
    of values shorter than six characters. A token scoring at least `min_bits` is reported as `random`, unless
    it is contained in another finding.

    Null or empty text has no findings. All rows are preserved, including duplicates, and empty input returns
    an empty DataFrame. An existing `secrets` column is overwritten. No shuffle is required.
    """
    predicates = {
        "assign": lambda match: F.length(
            F.regexp_extract(match["value"], SECRET_PATTERNS["assign"], 2)
        )
        >= MIN_ASSIGNED_CHARS,
        RANDOM_KIND: lambda match: model.bits(match["value"]) >= min_bits,
    }

    def find_spans(kind: str) -> Column:
        matches = _find_match_spans(
            null_to_empty(quoted_col(text)),
            SECRET_PATTERNS.get(kind, CANDIDATE_TOKEN_PATTERN),
        )
        valid_matches = (
            F.filter(matches, predicates[kind]) if kind in predicates else matches
        )
        kind_index = F.lit(SECRET_KINDS.index(kind))
        return F.transform(
            valid_matches,
            lambda match: F.struct(match["start"], kind_index, match["end"]).cast(
                _SPAN_TYPE
            ),
        )

    return docs.withColumn(
        "secrets",
        let(F.sort_array(F.concat(*map(find_spans, SECRET_KINDS))), _spans_to_findings),
    )


def _find_match_spans(text: Column, pattern: str) -> Column:
    """Return each match's `value`, `start` and `end`, deriving offsets from cumulative match and gap lengths."""

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_offsets = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        return F.zip_with(values, end_offsets, build_span)

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        values,
        lambda matches: F.when(F.size(matches) > 0, add_offsets(matches)).otherwise(
            F.array()
        ),
    )


def _spans_to_findings(spans: Column) -> Column:
    """Map the kind indices of sorted spans to names, and drop `random` spans contained in an earlier span."""
    prev_max_ends = F.slice(
        F.array_prepend(prefix_scan(spans["end"], F.greatest), 0), 1, F.size(spans)
    )

    def build_finding(span: Column, prev_max_end: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["kind"]]
        finding = F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )
        return F.when((kind != RANDOM_KIND) | (span["end"] > prev_max_end), finding)

    return F.array_compact(F.zip_with(spans, prev_max_ends, build_finding))


def _transition_indices(value: Column) -> Column:
    """Return each character's incoming transition as an index into the flattened transition matrix."""

    def to_state(character: Column) -> Column:
        code = F.ascii(character) - _FIRST_CODE
        return F.when(code.between(0, _STATES - 1), code).otherwise(0)

    def to_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _STATES
            + state,
        )

    return let(
        F.transform(F.array_remove(F.split(value, ""), ""), to_state), to_transitions
    )
