"""Text and array column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 128


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.size(split_words(text)).cast("long")


def split_lines(text: Column) -> Column:
    """Split text on line feeds, preserving carriage returns."""
    return F.split(text, "\n")


def has_word(line: Column) -> Column:
    """Check whether a line contains at least one word."""
    return line.rlike(WORD_PATTERN)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    Spark would otherwise re-evaluate it for every array element when it is referenced inside a lambda.
    """
    return F.transform(F.array(value), func)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an integer array. `combine` must be associative with 0 as its identity.

    Appending to an array copies it, so the scan runs in blocks to avoid quadratic cost on long arrays.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        prefixes = scan(
            F.transform(blocks, lambda block: F.element_at(scan(block, F.lit(0)), -1)),
            F.lit(0),
        )
        prefixes = F.slice(prefixes, 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 2, _SCAN_BLOCK_SIZE),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)
