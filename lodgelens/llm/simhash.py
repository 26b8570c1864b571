"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Exact duplicates share a fingerprint and are searched once. Fingerprints that differ in r bits match in at least two
of any r + 2 blocks (Manku, Jain and Das Sarma, 2007), so they are bucketed by block pair and compared only within
a bucket, using bit-sliced counters. Oversized buckets are split recursively by the same rule. No near-duplicate
pair is missed, and document text is not shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.bit_slices import FINGERPRINT_BITS, find_near_pairs
from lodgelens.llm.components import connected_components
from lodgelens.llm.frames import (
    DOCUMENT_KEY,
    LookupTable,
    pack_documents,
    materialize,
    unpack,
)
from lodgelens.llm.workers import apply_text_udf
from lodgelens.operators.combining import union_all

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
MAX_BUCKET_ROWS = 2_048
SHINGLE_BATCH_SIZE = 1 << 15

_BUCKET_KEY = ["mask", "bits"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed integer: the bits set in over half of its XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than `shingle_words` words forms a
    single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + shift : start + shift + SHINGLE_BATCH_SIZE]
            for shift in range(shingle_size)
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, full-text `fingerprint` and `component_id` for each row of `docs`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component, including the document's own.

    Null and empty texts have fingerprint 0 and are matched like any other. Rows with the same id are grouped
    independently by their text. A group with only null ids has a null `component_id`. Empty input returns an
    empty DataFrame, and other columns are not read.
    """
    members = _with_group_representatives(
        pack_documents(docs, doc_id, text), shingle_words, max_distance, doc_id, text
    )
    return members.select("member.doc_id", "fingerprint", "leader.doc_id").toDF(
        doc_id, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, then by the other columns.
    """
    packed = pack_documents(docs, doc_id, text)
    duplicate_keys = (
        _with_group_representatives(packed, shingle_words, max_distance, doc_id, text)
        .groupBy("member.id", "member.stamp", F.expr("member = leader AS leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    duplicate_keys = LookupTable.of(duplicate_keys.drop("count"))
    flagged = duplicate_keys.join_to(packed, DOCUMENT_KEY, "left")
    deduplicated = flagged.filter("leads IS NULL").select("row")
    if not duplicate_keys.rows.filter("leads").isEmpty():
        representatives = (
            flagged.filter("leads")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
        deduplicated = deduplicated.union(representatives.select("row"))
    return unpack(deduplicated)


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Build edges (`a`, `b`) with the same connected components as all `fingerprint` pairs within `max_distance`.

    Each bucket emits at most one edge per member. Bucket size is capped at the larger of `max_bucket_rows` and
    2 ** (max_distance + 1).
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS - 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 2}.")
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    buckets = _assign_buckets(
        distinct_fingerprints,
        max_distance,
        max(max_bucket_rows, 2 ** (max_distance + 1)),
    )
    sort_columns = [*_BUCKET_KEY, "fingerprint"]
    sorted_buckets = (
        buckets.select(*sort_columns)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*sort_columns)
    )
    return sorted_buckets.mapInArrow(
        partial(_build_bucket_edges, radius=max_distance), "a long, b long"
    )


def _with_group_representatives(
    packed: DataFrame, shingle_words: int, max_distance: int, doc_id: str, text: str
) -> DataFrame:
    """Return each row's `fingerprint`, its key as `member`, and the smallest key in its group as `leader`."""
    member_key = F.struct(*DOCUMENT_KEY, F.col("row")[doc_id].alias("doc_id"))
    fingerprint_expr = apply_text_udf(
        F.col("row")[text],
        "bigint",
        lambda: partial(fingerprint, shingle_words=shingle_words),
    )
    members = materialize(
        packed.select(member_key.alias("member"), fingerprint_expr.alias("fingerprint"))
    )

    components = connected_components(build_fingerprint_edges(members, max_distance))
    labelled = LookupTable.measure(components.toDF("fingerprint", "label")).join_to(
        members, ["fingerprint"], "left"
    )
    labelled = labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    groups = labelled.groupBy("label").agg(
        F.min("member").alias("leader"), F.count("*").alias("members")
    )
    with_representatives = LookupTable.of(
        groups.filter("members > 1").drop("members")
    ).join_to(labelled, ["label"], "left")
    return with_representatives.select(
        "member", "fingerprint", F.coalesce("leader", "member").alias("leader")
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_rows: int
) -> DataFrame:
    """Bucket fingerprints by `mask` and masked `bits`, so that every pair within `radius` shares a bucket."""
    completed, pending, masks = (
        [],
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
    )
    while True:
        refinements_json = json.dumps(
            {mask: _refine_mask(mask, radius) for mask in masks}
        )
        refined_masks = F.from_json(
            F.lit(refinements_json), "map<string, array<long>>"
        )[F.col("mask").cast("string")]
        bucketed = pending.withColumn("finer", F.explode(refined_masks))
        bucketed = bucketed.selectExpr(
            "finer AS mask", "finer & fingerprint AS bits", "fingerprint"
        )
        # Deduplicate after the first pass, since different masks can produce the same refined mask.
        bucketed = bucketed.distinct() if completed else bucketed
        oversized = LookupTable.of(
            bucketed.groupBy(*_BUCKET_KEY)
            .count()
            .filter(F.col("count") > max_bucket_rows)
            .drop("count")
        )
        if not oversized.size:
            return union_all([*completed, bucketed])
        completed.append(oversized.join_to(bucketed, _BUCKET_KEY, "left_anti"))
        pending = materialize(oversized.join_to(bucketed, _BUCKET_KEY, "left_semi"))
        masks = [row.mask for row in oversized.rows.select("mask").distinct().collect()]


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split a signed 64-bit mask's unset bits into `radius` + 2 blocks and return one extended mask per block pair."""
    unset_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    bit_values = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in unset_bits
    ]
    block_masks = [
        sum(bit_values[offset :: radius + 2]) for offset in range(radius + 2)
    ]
    return [
        mask | block_a | block_b for block_a, block_b in combinations(block_masks, 2)
    ]


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Build edges from sorted (mask, bits, fingerprint) rows.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    rows = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [rows, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        last_bucket_start = _bucket_start_indices(rows).max(initial=0)
        yield _build_spanning_edges(rows[:last_bucket_start], radius)
        rows = rows[last_bucket_start:]
    yield _build_spanning_edges(rows, radius)


def _bucket_start_indices(rows: np.ndarray) -> np.ndarray:
    is_bucket_start = np.ones(len(rows), bool)
    is_bucket_start[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return np.maximum.accumulate(np.arange(len(rows)) * is_bucket_start)


def _build_spanning_edges(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Use union-find to link each fingerprint to the first member of its connected component within the bucket."""
    fingerprints = rows[:, 2]
    src_indices, dst_indices = find_near_pairs(
        fingerprints.astype(np.uint64), _bucket_start_indices(rows), radius
    )
    roots = np.arange(len(rows))
    while (roots[src_indices] != roots[dst_indices]).any():
        endpoint_roots = roots[src_indices], roots[dst_indices]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    non_root_indices = np.flatnonzero(roots != np.arange(len(rows)))
    return pa.record_batch(
        {
            "a": fingerprints[roots[non_root_indices]],
            "b": fingerprints[non_root_indices],
        }
    )
