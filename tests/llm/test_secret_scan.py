"""Tests for secret scanning against Python regular expressions and held-out strings.

All credentials in this file are fake test data.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from lodgelens.llm import queries
from lodgelens.llm.secret_scan import (
    RandomnessModel,
    build_training_strings,
    scan_secrets,
)
from lodgelens.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
    read_sample_rows,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex")


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = {
        "assign": [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text or "")
            if len(match[2]) >= 6
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    }
    return sorted(
        ((kind, *match.span()) for kind in KINDS for match in matches[kind]),
        key=lambda span: span[1],
    )


def collect_findings(spark, model, texts) -> list[list[tuple]]:
    return [
        list(map(tuple, spans))
        for spans in collect_ordered_by_id(
            scan_secrets(documents(spark, texts), model), "secrets"
        )
    ]


@pytest.fixture(scope="module")
def model(spark, medium_data) -> RandomnessModel:
    return RandomnessModel.fit(
        build_training_strings(spark.read.parquet(f"{medium_data}/documents.parquet"))
    )


def test_spans_match_python_regex_and_use_code_point_offsets(spark, model):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "\N{LATIN SMALL LETTER LONG S}ecret",
        "to\N{KELVIN SIGN}en",
    ]
    parts += [":", "=", " = ", '"', "'", " ", "\n", "😀", "é"]
    parts += ["AKIA", "A1B2C3D4", "0123456789ab", "abcde", "x.", "token:token:"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)] + EDGE_CASE_TEXTS
    texts += [
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "f" * 23,
        "f" * 24,
        "token=12345",
        "token=123456",
    ]
    findings = [
        [span for span in spans if span[0] in KINDS]
        for spans in collect_findings(spark, model, texts)
    ]
    assert findings == list(map(pattern_spans, texts))


def test_scans_long_text_with_thousands_of_secrets(spark, model):
    text = (
        "😀 password=hunter22 " * 20_000
        + generate_text(1, 50_000)
        + " "
        + "0f" * 100_000
    )
    assert collect_findings(spark, model, [text]) == [pattern_spans(text)]


def test_score_is_log_likelihood_ratio_of_smoothed_markov_chains(spark):
    rows = [
        ("ab", True),
        ("aa", False),
        ("a", False),
        (None, True),
        ("", False),
        ("zz", None),
    ]
    fitted_model = RandomnessModel.fit(
        create_small_df(spark, rows, "value string, is_random boolean")
    )
    bits = (
        spark.range(1)
        .select(
            *(
                fitted_model.bits(F.lit(value).cast("string"))
                for value in ("ab", "", None)
            )
        )
        .first()
    )
    expected = math.log2((1.5 / 41.5) * (1.5 / 41.5)) - math.log2(
        (2.5 / 42.5) * (0.5 / 41.5)
    )
    assert tuple(bits) == (pytest.approx(expected, abs=0.002), 0, None)


def test_flags_held_out_keys_but_not_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(28, 48)))
        for _ in range(300)
    ]
    findings = collect_findings(spark, model, [f"é {key}." for key in keys])
    assert (
        sum(
            spans == [("random", 2, 2 + len(key))]
            for key, spans in zip(keys, findings, strict=True)
        )
        >= 285
    )

    namespaces = (F, spark, spark.range(0), spark.sparkContext, pytest)
    identifiers = {
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    }
    identifiers |= {
        "internationalization",
        "MAX_RETRY_ATTEMPTS_2",
        "4111111111111111",
        "src/main/resources/static",
    }
    identifiers |= {"2024-01-15-release"}
    assert len(identifiers) > 100
    assert sum(
        map(bool, collect_findings(spark, model, sorted(identifiers)))
    ) <= 0.02 * len(identifiers)


def test_random_token_inside_pattern_match_is_not_reported_twice(spark, model):
    key = "q8Zr2LxV9mWk4TfB7nJc3HdP"
    assert collect_findings(spark, model, [f"secret: {key} {key}"]) == [
        [("assign", 0, 32), ("random", 33, 57)]
    ]


def test_untrained_model_reports_only_pattern_matches(spark):
    untrained_model = RandomnessModel.fit(build_training_strings(documents(spark, [])))
    assert collect_findings(
        spark, untrained_model, ["q8Zr2LxV9mWk4TfB7nJc3HdP token=abcdef"]
    ) == [[("assign", 25, 37)]]


def test_secret_findings_query_lists_pattern_spans_without_flagging_prose(
    spark, medium_data
):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_sample_rows(medium_data, "documents")
    }
    rows = queries.secret_findings(spark, medium_data).collect()
    assert len(rows) == len(texts_by_id) and any(row.spans for row in rows)
    for row in rows:
        spans = pattern_spans(texts_by_id[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )
