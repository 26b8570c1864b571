"""Tests for line deduplication against a brute-force pairwise reference implementation."""

from __future__ import annotations

import random

import pytest

from lodgelens.llm import queries
from lodgelens.llm.line_dedup import dedup_lines, drop_duplicate_lines
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
    make_documents_with_ids,
    words_in,
)
from tests.support import assert_rows


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) <= 1
    return shorter in (longer[:pos] + longer[pos + 1 :] for pos in range(len(longer)))


def brute_force_dedup(
    texts: list[str | None], min_near_chars: float
) -> list[str | None]:
    seen_by_length: dict[int, set[str]] = {}

    def should_keep(line: str) -> bool:
        lengths = [
            length
            for length in range(len(line) - 1, len(line) + 2)
            if min(length, len(line)) >= min_near_chars
        ]
        is_duplicate = line in seen_by_length.get(len(line), ()) or any(
            within_one_edit(line, other)
            for length in lengths
            for other in seen_by_length.get(length, ())
        )
        seen_by_length.setdefault(len(line), set()).add(line)
        return not is_duplicate or not words_in(line)

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def apply_random_edit(line: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("min_near_chars", [1, 10])
def test_random_edits_on_small_alphabet_match_brute_force(spark, min_near_chars):
    rng = random.Random(min_near_chars)
    originals = [
        "".join(rng.choices("ab 😀", k=length))
        for length in (1, 2, 3, 5, 9, 10, 11, 26, 27, 28, 64, 150)
    ]
    texts = [
        "\n".join(apply_random_edit(rng.choice(originals), rng) for _ in range(8))
        for _ in range(90)
    ] + EDGE_CASE_TEXTS
    result = dedup_lines(documents(spark, texts), min_near_chars=min_near_chars)
    assert collect_ordered_by_id(result, "text") == brute_force_dedup(
        texts, min_near_chars
    )


def test_matches_one_edit_but_not_two_at_every_position(spark):
    pairs = []
    for pos in range(49):
        replaced, deleted, inserted, swapped = (
            generate_text(4 * pos + edit_type, words=7) + "." for edit_type in range(4)
        )
        pairs += [
            (replaced, replaced[:pos] + "X" + replaced[pos + 1 :]),
            (deleted, deleted[:pos] + deleted[pos + 1 :]),
            (inserted, inserted[:pos] + "X" + inserted[pos:]),
            (
                swapped[:pos] + "XY" + swapped[pos:],
                swapped[:pos] + "YX" + swapped[pos:],
            ),
        ]
    assert (
        collect_ordered_by_id(
            dedup_lines(documents(spark, map("\n".join, pairs))), "n_removed"
        )
        == [1, 1, 1, 0] * 49
    )


def test_long_lines_are_compared_without_truncation(spark):
    line = generate_text(1, words=40_000, line_words=40_000)
    char_run = "a" * 20_000
    texts = [
        line,
        line[:200_001] + line[200_002:],
        "X" + line[1:-1] + "X",
        char_run,
        char_run + "a",
        char_run + "aaa",
    ]
    assert collect_ordered_by_id(dedup_lines(documents(spark, texts)), "n_removed") == [
        0,
        1,
        0,
        0,
        1,
        0,
    ]


def test_keeps_first_of_thousands_of_near_duplicates(spark):
    texts = [
        f"Copyright {chr(0x4E00 + offset)} all rights reserved"
        for offset in range(3_000)
    ]
    assert_rows(drop_duplicate_lines(documents(spark, texts)), [(0, texts[0])])


def test_zero_max_edits_removes_only_exact_duplicates(spark):
    docs = documents(
        spark, ["a line of some length\nok\n\nok", "a line of some length!\n \nok"]
    )
    expected = [
        (0, "a line of some length\nok\n", 3, 1),
        (1, "a line of some length!\n ", 2, 1),
    ]
    assert_rows(dedup_lines(docs, max_edits=0), expected)
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(docs, max_edits=2)


@pytest.mark.usefixtures("either_join")
def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a\nz"),
        (5, "a\nb"),
        (5, "a\nb"),
        (7, "b"),
        (7, "c"),
        (8, None),
        (9, ""),
        (-1, " "),
    ]
    docs = make_documents_with_ids(spark, rows)
    retained_rows = [
        (None, "z", 2, 1),
        (5, "a\nb", 2, 0),
        (5, "a\nb", 2, 0),
        (7, "c", 1, 0),
    ]
    retained_rows += [(8, None, 0, 0), (9, "", 0, 0), (-1, " ", 0, 0)]
    assert_rows(dedup_lines(docs), [*retained_rows, (7, "", 1, 1)])
    assert_rows(drop_duplicate_lines(docs), [row[:2] for row in retained_rows])


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    texts = [
        row["text"]
        for row in sorted(
            corpora.read_sample_rows(small_data, "documents"),
            key=lambda row: row["doc_id"],
        )
    ]
    assert collect_ordered_by_id(
        queries.deduplicated_lines(spark, small_data), "text"
    ) == brute_force_dedup(texts, 10)
