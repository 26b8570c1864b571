"""Tests for SimHash, bit-sliced Hamming distances and connected components against reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lodgelens.llm import queries, simhash
from lodgelens.llm.bit_slices import find_near_pairs
from lodgelens.llm.components import connected_components
from lodgelens.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
    read_sample_rows,
    make_documents_with_ids,
    words_in,
)
from tests.support import assert_rows


def reference_fingerprint(text: str | None) -> int:
    words = words_in(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def reference_groups(fingerprints: dict[int, int], radius: int = 2) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= radius
    )
    return reference_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(
    rng: random.Random, num_clusters: int, size: int, max_bit_flips: int
) -> list[int]:
    """Generate distinct signed fingerprints within `max_bit_flips` bits of random cluster centres."""
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    values = set()
    while len(values) < size:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
        )
        values.add((rng.choice(centres) ^ flip_mask) - 2**63)
    return sorted(values)


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "ÀB Àb àb ab", "a b c d", generate_text(1, 70_000)],
    ids="{!a:.20}".format,
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(
        (text or "").encode()
    ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", range(9))
def test_bit_sliced_pair_search_matches_popcount(radius):
    values = np.array(
        generate_clustered_fingerprints(random.Random(radius), 2, 300, 5) * 2
    ).astype(np.uint64)
    bucket_starts = np.repeat([0, 1, 64, 70, 200], [1, 63, 6, 130, 400])
    pairs = ((i, j) for i in range(600) for j in range(bucket_starts[i], i))
    expected = {
        (i, j) for i, j in pairs if int(values[i] ^ values[j]).bit_count() <= radius
    }
    assert (
        expected
        and set(zip(*find_near_pairs(values, bucket_starts, radius), strict=True))
        == expected
    )


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize(
    ("radius", "bucket_rows"), [(1, 4), (2, 8), (2, 2_048), (3, 40)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, bucket_rows
):
    values = generate_clustered_fingerprints(random.Random(radius), 3, 500, radius + 2)
    fingerprints_df = create_small_df(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, radius, bucket_rows
    ).collect()
    assert reference_connected_components(values, edges) == reference_groups(
        {value: value for value in values}, radius
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    values = [1 << a | 1 << b for a in range(63) for b in range(a + 1)]
    fingerprints_df = create_small_df(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(fingerprints_df, 2).collect()
    assert set(reference_connected_components(values, edges).values()) == {1}
    assert len(edges) < 6 * len(values)


@pytest.mark.usefixtures("either_join")
def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(60)] + [
        (-1, -node) for node in range(2, 200)
    ]
    edges += [tuple(rng.sample(range(100, 300), 2)) for _ in range(90)] * 2
    labels = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )
    nodes = {node for edge in edges for node in edge}
    assert reference_connected_components(
        nodes, labels.items()
    ) == reference_connected_components(nodes, edges)
    assert all(labels[a] == labels[b] for a, b in edges)


def test_groups_near_duplicates_of_long_text(spark):
    text = generate_text(1, 3_000)
    texts = [text.replace(word, "changed", 1) for word in words_in(text)[::60]] + [
        generate_text(2),
        generate_text(3),
        *EDGE_CASE_TEXTS,
    ]
    expected = reference_groups(
        {doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)}
    )
    assert list(expected.values()).count(0) > 40
    assert collect_ordered_by_id(
        simhash.find_near_duplicate_groups(documents(spark, texts)), "component_id"
    ) == list(expected.values())


@pytest.mark.usefixtures("either_join")
def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (3, "a"),
        (3, "a"),
        (4, "A"),
        (4, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (6, ""),
        (5, None),
    ]
    docs = make_documents_with_ids(spark, rows)
    expected_groups = [
        (3, 3),
        (3, 3),
        (4, 3),
        (4, 4),
        (None, 4),
        (None, None),
        (None, None),
        (6, 5),
        (5, 5),
    ]
    assert_rows(
        simhash.find_near_duplicate_groups(docs).drop("fingerprint"), expected_groups
    )
    deduplicated_df = simhash.drop_near_duplicates(
        docs.withColumn("tags", F.create_map(F.lit("key"), F.lit(1)))
    )
    assert_rows(
        deduplicated_df.drop("tags"), [(3, "a"), (4, "b"), (None, "c"), (5, None)]
    )


def test_simhash_groups_query_matches_brute_force(spark, medium_data):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_sample_rows(medium_data, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_groups(fingerprints).items()
    ]
    assert_rows(queries.simhash_groups(spark, medium_data), expected)
