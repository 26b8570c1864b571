"""Tests for Hilbert curve nearest-neighbour search against a brute-force baseline."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from lodgelens.llm import neighbours, queries
from lodgelens.llm.hilbert import hilbert_keys, find_probe_masks
from lodgelens.llm.key_windows import SearchScope
from lodgelens.llm.neighbours import (
    CurveIndex,
    IndexSettings,
    find_nearest_neighbours,
    filter_valid_vectors,
)
from lodgelens.sources.tables import create_small_df
from tests.llm.corpora import read_sample_rows, with_clashing_columns
from tests.support import assert_rows

RESULT_COLUMNS = ["query_id", "rank", "vec_id", "score"]
SMALL_BLOCKS = IndexSettings(block_rows=128, probe_queries=100)


def table(spark, rows, element_type="float"):
    return create_small_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


def validate_and_compute_recall(
    result_df, vectors: np.ndarray, query_ids: range, k: int = 20
) -> float:
    """Assert that each query has k ranked rows with exact scores, and return recall@k."""
    rows = sorted(result_df.select(*RESULT_COLUMNS).collect())
    vectors = vectors.astype(np.float64)
    hits = 0
    assert [row[:2] for row in rows] == list(product(query_ids, range(1, k + 1)))
    for i, query_id in enumerate(query_ids):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        actual = [(-row.score, row.vec_id) for row in rows[i * k : (i + 1) * k]]
        assert actual == sorted({(-scores[vec_id], vec_id) for _, vec_id in actual})
        hits += len(
            {vec_id for _, vec_id in actual}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("count", [1, 5, 64, 100])
def test_probe_masks_are_ordered_by_total_boundary_distance(count):
    distances = np.random.default_rng(0).random((20, 6))
    total_distances = distances @ (np.arange(64)[:, None] >> np.arange(6) & 1).T
    assert (
        find_probe_masks(distances, count)
        == np.argsort(total_distances, axis=1)[:, :count]
    ).all()


def test_clustered_vectors_reach_target_recall_with_narrow_window(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((200, 32))[
        rng.integers(200, size=8_000)
    ] + 0.2 * rng.standard_normal((8_000, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    items_df = table(spark, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        items_df, items_df.filter("vec_id % 10 = 0"), settings=SMALL_BLOCKS
    )
    assert validate_and_compute_recall(result_df, vectors, range(0, 8_000, 10)) >= 0.9
    assert result_df.first().compared < 200 * SMALL_BLOCKS.curves


def test_random_vectors_reach_target_recall_with_under_half_of_all_comparisons(spark):
    vectors = np.random.default_rng(4).standard_normal((20_000, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    items_df = table(spark, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(items_df, items_df.filter("vec_id % 50 = 0"))
    assert validate_and_compute_recall(result_df, vectors, range(0, 20_000, 50)) >= 0.9
    assert result_df.first().compared < 10_000


@pytest.mark.usefixtures("spread_out")
def test_each_item_is_in_one_window_per_curve_at_max_windows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_WINDOWS", 7)
    vectors = np.random.default_rng(5).standard_normal((300, 6)).astype(np.float32)
    settings = IndexSettings(curves=1, block_rows=16)
    index = CurveIndex.build(
        filter_valid_vectors(table(spark, enumerate(vectors.tolist()))), 5, settings
    )
    assert index.directory.windows == 7
    extra_dim_df = filter_valid_vectors(
        table(spark, [(i, [*vectors[i].tolist(), 9.0]) for i in range(3)], "double")
    )
    assert (
        validate_and_compute_recall(
            index.search(extra_dim_df, 299, SearchScope(keys=1, span=6)),
            vectors,
            range(3),
            k=299,
        )
        == 1
    )
    assert index.search(
        extra_dim_df.filter("id = 0"),
        299,
        SearchScope(keys=1, span=0),
        skip_own_id=False,
    ).count() in (42, 43)


@pytest.mark.parametrize("shape", ["uniform", "uneven lengths", "a third are copies"])
def test_recall_generalises_beyond_probe_queries(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3_000, 24)).astype(np.float32)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(3_000, 1)).astype(np.float32)
    if shape == "a third are copies":
        vectors[::3] = vectors[0]
    items_df = table(spark, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        items_df,
        items_df.filter("vec_id % 5 = 0"),
        settings=IndexSettings(block_rows=256),
    )
    assert validate_and_compute_recall(result_df, vectors, range(0, 3_000, 5)) >= 0.9


def test_result_is_independent_of_partitions_batches_blocks_and_window_splits(
    spark, request
):
    items_df = table(
        spark,
        enumerate(np.random.default_rng(3).standard_normal((400, 8)).tolist()),
        "double",
    )
    expected = find_nearest_neighbours(
        items_df, items_df.filter("vec_id % 7 = 0"), k=5, recall=0.7
    ).collect()
    request.getfixturevalue("spread_out")
    request.getfixturevalue("tiny_batches")
    settings = IndexSettings(block_rows=16, queries_per_task=3)
    result_df = find_nearest_neighbours(
        items_df.repartition(5),
        items_df.filter("vec_id % 7 = 0"),
        k=5,
        recall=0.7,
        settings=settings,
    )
    assert_rows(result_df, expected, tolerance=0)


def test_handles_invalid_vectors_ties_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [9.0, 9.0]),
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
    ]
    rows += [
        (4, [3.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [-1.0, 0.0]),
        (3, [5.0, 0.0]),
        (5, [0.0, -1.0]),
    ]
    items_df = with_clashing_columns(table(spark, rows), "vector", "score", "rank")
    result_df = find_nearest_neighbours(
        items_df, items_df.filter("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL")
    )
    assert_rows(
        result_df.select(*RESULT_COLUMNS),
        [(0, 1, 3, 5.0), (0, 2, 2, 3.0), (0, 3, 4, 3.0), (0, 4, 5, -2.0)],
    )


def test_handles_empty_tables_and_single_vector(spark):
    single_df = table(spark, [(1, [2.0])])
    empty_df = table(spark, [])
    results = [
        find_nearest_neighbours(*dfs)
        for dfs in [
            (single_df, single_df),
            (empty_df, single_df),
            (single_df, empty_df),
        ]
    ]
    assert [result_df.collect() for result_df in results] == [[], [], []]
    assert results[0].dtypes == results[1].dtypes
    assert_rows(
        find_nearest_neighbours(single_df, single_df, skip_own_id=False).select(
            *RESULT_COLUMNS
        ),
        [(1, 1, 1, 4.0)],
    )


def test_embedding_neighbours_query_reports_true_recall(spark, medium_data):
    rows = sorted(
        read_sample_rows(medium_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    result_df = queries.embedding_neighbours(spark, medium_data)
    recall = validate_and_compute_recall(
        result_df, np.array([row["embedding"] for row in rows]), range(0, len(rows), 20)
    )
    assert recall == pytest.approx(result_df.first().probe_recall) and recall >= 0.9
