"""Corpus-wide deduplication of lines that match an earlier line exactly or within one edit. Spark SQL only.

Near-duplicates are found by a deletion-neighbourhood join (Bocek, Hunt and Stiller, "Fast Similarity Search
in Large Dictionaries", 2007). Two distinct lines are one edit apart if and only if deleting the same position
makes them equal, or deleting a character from one gives the other.

A line has one deletion variant per character, and shuffling them all would move twenty times the corpus size.
Each variant's join key therefore has two parts: the *context*, a hash of the line outside the block containing
the deletion, and the remainder of that block. Variants can only match if their contexts do. Contexts are joined
first, for half-lines and then for short blocks, and variants are generated only for shared contexts.
This pruning causes no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.expressions import has_word, let, split_lines
from lodgelens.llm.frames import (
    DOCUMENT_KEY,
    LookupTable,
    pack_documents,
    materialize,
    unpack,
)
from lodgelens.operators.joins import salted_join

MIN_NEAR_DUPLICATE_CHARS = 10

# Identifies a line and defines its sort order in the corpus.
_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
# Each line is compared with lines of the same length (`extra` = 0) and lines one character shorter (`extra` = 1).
_EXTRA_CHAR_COUNTS = (0, 1)


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_near_chars: int = MIN_NEAR_DUPLICATE_CHARS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines that are within `max_edits` (0 or 1) of any earlier line in the corpus.

    An edit inserts, deletes or replaces one code point. Lines are ordered by document id, then line number,
    and an earlier line counts even if it is itself removed. Lines shorter than `min_near_chars` only match
    exactly, since one edit is a large change for them. Lines are never truncated for comparison, and blank
    lines are always kept. Adds `n_lines` (original lines containing a word) and `n_removed` (lines removed).

    No rows are dropped. Null and empty texts are unchanged, and empty input gives empty output. Null ids sort
    last. Different texts sharing an id are ordered by hash; rows with the same id and text are treated as one
    document and get the same result. Existing columns with the same names as the added ones are overwritten.
    """
    deduped_df = _with_deduplicated_text(docs, max_edits, min_near_chars, doc_id, text)
    return unpack(
        deduped_df,
        **{text: F.col("new.text")},
        n_lines=F.col("new.lines"),
        n_removed=F.col("new.removed"),
    )


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_near_chars: int = MIN_NEAR_DUPLICATE_CHARS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Like `dedup_lines`, but add no columns and drop documents that had words and lose them all to deduplication."""
    deduped_df = _with_deduplicated_text(docs, max_edits, min_near_chars, doc_id, text)
    had_words = F.coalesce(has_word(F.col("row")[text]), F.lit(False))
    return unpack(
        deduped_df.filter(F.col("line_nos").isNotNull() | ~had_words),
        **{text: F.col("new.text")},
    )


def _with_deduplicated_text(
    docs: DataFrame, max_edits: int, min_near_chars: int, doc_id: str, text: str
) -> DataFrame:
    """Pack documents and add `line_nos` (retained non-blank lines, null if none) and `new` (rebuilt text and counts)."""
    if max_edits not in (0, 1):
        raise ValueError(
            "max_edits must be 0 or 1: a line of n characters has n to the power of max_edits variants."
        )
    packed_df = pack_documents(docs, doc_id, text)
    lines = split_lines(F.col("row")[text])
    retained_df = materialize(_find_first_occurrences(packed_df, lines, min_near_chars))
    if max_edits:
        candidates_df = materialize(
            _find_candidate_lines(retained_df, packed_df, lines)
        )
        retained_df = LookupTable.of(_find_near_duplicate_lines(candidates_df)).join_to(
            retained_df.select(*_LINE_KEY), _LINE_KEY, "left_anti"
        )

    line_nos = F.coalesce("line_nos", F.array().cast("array<int>"))
    # The line-number table has a row for nearly every document, so it is never broadcast.
    joined_df = salted_join(
        packed_df, _collect_line_numbers(retained_df), DOCUMENT_KEY, "left"
    )
    return joined_df.withColumn(
        "new", let(lines, lambda line_array: _rebuild_text(line_array, line_nos))
    )


def _find_first_occurrences(
    packed_df: DataFrame, lines: Column, min_near_chars: int
) -> DataFrame:
    """Return the key and half-line context hashes of each distinct line's first occurrence. No text is shuffled."""
    line = F.col("line")
    half_hashes = [
        _context_hash(F.lit(extra_chars), F.lit(half), F.lit(2))
        for extra_chars in _EXTRA_CHAR_COUNTS
        for half in (0, 1)
    ]
    occurrence = F.struct(
        *_LINE_KEY,
        F.when(F.col("chars") >= min_near_chars, F.array(*half_hashes)).alias("halves"),
    )
    return (
        packed_df.select(*DOCUMENT_KEY, F.posexplode(lines).alias("line_no", "line"))
        .filter(has_word(line))
        .withColumn("chars", F.length(line))
        .select(F.unhex(F.md5(line)).alias("digest"), occurrence.alias("occurrence"))
        .groupBy("digest")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _find_candidate_lines(
    first_occurrences_df: DataFrame, packed_df: DataFrame, lines: Column
) -> DataFrame:
    """Return the key and text of each distinct line that shares a half with another line of similar length."""
    halves_df = first_occurrences_df.select(
        *_LINE_KEY, F.posexplode("halves").alias("slot", "context")
    )
    candidate_keys_df = _filter_shared_contexts(
        halves_df.withColumn("extra", F.expr("slot DIV 2"))
    )
    candidate_lines = let(
        lines,
        lambda line_array: F.transform(
            "line_nos", lambda line_no: F.struct(line_no, line_array[line_no])
        ),
    )
    candidate_docs_df = LookupTable.of(
        _collect_line_numbers(candidate_keys_df)
    ).join_to(packed_df, DOCUMENT_KEY)
    return candidate_docs_df.select(
        *DOCUMENT_KEY, F.inline(candidate_lines).alias("line_no", "line")
    )


def _find_near_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Return the keys of lines that are one edit from an earlier line. `lines_df` must hold distinct lines.

    Within a variant group, a line without an extra character is one edit from all the others. Each line is
    therefore verified only against its earliest eligible match, which avoids generating all pairs in a group.
    """
    variants_df = _generate_deletion_variants(lines_df)
    line_key = F.col("place")
    has_no_extra = F.col("extra") == 0
    earliest_df = (
        variants_df.groupBy("variant")
        .agg(
            F.min(line_key).alias("first"),
            F.max(line_key).alias("last"),
            F.min(F.when(has_no_extra, line_key)).alias("first_plain"),
        )
        .filter("first < last AND first_plain IS NOT NULL")
        .drop("last")
    )
    pair_keys_df = (
        LookupTable.of(earliest_df)
        .join_to(variants_df, ["variant"])
        .select(
            "place",
            F.when(has_no_extra, F.col("first"))
            .otherwise(F.col("first_plain"))
            .alias("partner"),
            "head",
            "tail",
        )
        .filter("partner < place")
        .distinct()
    )
    texts_df = lines_df.select(F.struct(*_LINE_KEY), "line")
    pairs_df = pair_keys_df.join(texts_df.toDF("place", "line"), "place").join(
        texts_df.toDF("partner", "other"), "partner"
    )
    return (
        pairs_df.filter(_is_one_edit_apart(F.col("line"), F.col("other")))
        .select("place.*")
        .distinct()
    )


def _generate_deletion_variants(lines_df: DataFrame) -> DataFrame:
    """Generate hashed deletion variants for blocks with a shared context, with its prefix and suffix lengths."""
    extra_chars = F.col("extra")
    block = F.col("block")
    delete_pos = F.col("at")
    # This block count balances hashing the whole line once per block against hashing a block once per character.
    num_blocks = F.ceil(2 * F.cbrt(F.greatest(F.col("chars") - extra_chars, F.lit(1))))
    start, end = _block_bounds(extra_chars, F.col("part"), num_blocks)
    blocks_df = (
        lines_df.withColumn("chars", F.length("line"))
        .withColumn("extra", F.explode(F.lit(list(_EXTRA_CHAR_COUNTS))))
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            F.struct(*_LINE_KEY).alias("place"),
            extra_chars,
            _context_hash(extra_chars, F.col("part"), num_blocks).alias("context"),
            F.substr("line", start + 1, end - start).alias("block"),
            start.alias("head"),
            (F.col("chars") - end).alias("tail"),
        )
    )
    # Position 0 deletes nothing; it yields the variant that lines with an extra character must match.
    remainder = F.concat(F.left(block, delete_pos - 1), F.substr(block, delete_pos + 1))
    variant_key = F.xxhash64(
        "context", remainder, F.when(extra_chars == 0, delete_pos).otherwise(0)
    )
    return (
        _filter_shared_contexts(blocks_df)
        .withColumn("at", F.explode(F.sequence(extra_chars, F.length(block))))
        .select("place", "extra", "head", "tail", variant_key.alias("variant"))
    )


def _block_bounds(
    extra_chars: Column, block_index: Column, num_blocks: Column
) -> tuple[Column, Column]:
    """Return the start and end offsets of a block in an evenly split line, assuming it holds any extra character."""
    length = (F.col("chars") - extra_chars).cast("long")
    start, end = (
        F.call_function("div", length * boundary, num_blocks).cast("int")
        for boundary in (block_index, block_index + 1)
    )
    return start, end + extra_chars


def _context_hash(
    extra_chars: Column, block_index: Column, num_blocks: Column
) -> Column:
    start, end = _block_bounds(extra_chars, block_index, num_blocks)
    return F.xxhash64(
        F.col("chars") - extra_chars,
        block_index,
        F.left("line", start),
        F.substr("line", end + 1),
    )


def _filter_shared_contexts(blocks_df: DataFrame) -> DataFrame:
    """Keep blocks whose context occurs more than once, including at least once without an extra character."""
    context_counts_df = blocks_df.groupBy("context").agg(
        F.count("*").alias("lines"), F.min("extra").alias("least_extra")
    )
    shared_contexts_df = context_counts_df.filter(
        "lines > 1 AND least_extra = 0"
    ).select("context")
    return LookupTable.of(shared_contexts_df).join_to(
        blocks_df, ["context"], "left_semi"
    )


def _is_one_edit_apart(line: Column, other: Column) -> Column:
    """Verify a candidate pair on its text. Levenshtein is quadratic, so prefixes and suffixes are compared separately."""
    prefix_len = F.col("head")
    suffix_len = F.col("tail")
    blocks = (
        F.substr(side, prefix_len + 1, F.length(side) - prefix_len - suffix_len)
        for side in (line, other)
    )
    contexts_match = (F.left(line, prefix_len) == F.left(other, prefix_len)) & (
        F.right(line, suffix_len) == F.right(other, suffix_len)
    )
    return contexts_match & (F.levenshtein(*blocks, 1) >= 0)


def _collect_line_numbers(line_keys_df: DataFrame) -> DataFrame:
    return line_keys_df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("line_no").alias("line_nos")
    )


def _rebuild_text(lines: Column, retained_line_nos: Column) -> Column:
    blank_line_nos = F.array_compact(
        F.transform(lines, lambda line, line_no: F.when(~has_word(line), line_no))
    )

    def build_result(line_nos: Column) -> Column:
        num_removed = F.coalesce(
            F.array_size(lines) - F.array_size(line_nos), F.lit(0)
        ).cast("long")
        return F.struct(
            F.array_join(
                F.transform(line_nos, lambda line_no: lines[line_no]), "\n"
            ).alias("text"),
            (num_removed + F.size(retained_line_nos)).alias("lines"),
            num_removed.alias("removed"),
        )

    return let(F.sort_array(F.concat(retained_line_nos, blank_line_nos)), build_result)
