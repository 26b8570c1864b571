"""Keeping each query's best matches by inner product, on blocks of vectors inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LISTS_SCHEMA = "query_id long, ids array<long>, scores array<double>"
RANKS_SCHEMA = "query_id long, rank int, vec_id long, score double"


class Block(NamedTuple):
    """Vectors in double precision, with their ids."""

    ids: np.ndarray
    vectors: np.ndarray


class Matches(NamedTuple):
    """Scored pairs of a query and an item."""

    queries: np.ndarray = np.empty(0, np.int64)
    items: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.float64)

    def take(self, positions: np.ndarray) -> Matches:
        """The pairs at some positions, or under a mask."""
        return Matches(*(values[positions] for values in self))

    def ranks(self) -> np.ndarray:
        """Each pair's place within its query, from 1. The pairs must be sorted by query."""
        return np.arange(1, len(self.queries) + 1) - np.searchsorted(
            self.queries, self.queries
        )

    def as_lists(self) -> pa.RecordBatch:
        """One row of `LISTS_SCHEMA` per query. The pairs must be sorted by query."""
        queries, starts = np.unique(self.queries, return_index=True)
        offsets = np.append(starts, len(self.queries)).astype(np.int32)
        ids, scores = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.items, self.scores)
        )
        return pa.record_batch({"query_id": queries, "ids": ids, "scores": scores})


def joined(blocks: Iterable[Block], rows: int) -> Iterator[Block]:
    """Put consecutive blocks together until each has at least `rows` rows, or there are no more."""
    waiting, size = [], 0
    for block in blocks:
        waiting.append(block)
        size += len(block.ids)
        if size >= rows:
            yield Block(*map(np.concatenate, zip(*waiting, strict=True)))
            waiting, size = [], 0
    if waiting:
        yield Block(*map(np.concatenate, zip(*waiting, strict=True)))


def best(parts: Iterable[Matches], k: int) -> Matches:
    """Each query's `k` best distinct items, sorted by query, falling score and item."""
    found = Matches(*map(np.concatenate, zip(*parts, strict=True)))
    found = found.take(np.lexsort((-found.scores, found.items, found.queries)))
    new = np.ones(len(found.items), bool)
    new[1:] = (found.items[1:] != found.items[:-1]) | (
        found.queries[1:] != found.queries[:-1]
    )
    found = found.take(new)
    found = found.take(np.lexsort((-found.scores, found.queries)))
    return found.take(found.ranks() <= k)


def compare(queries: Block, items: Block, k: int, skip_own_id: bool) -> Matches:
    """Each query's `k` best of the items.

    A matrix product finds them. Its rounding depends on a vector's place in the block, so the finalists are
    scored again, adding their products in order. Equal vectors thus always tie.
    """
    allowed = (queries.ids[:, None] != items.ids) | (not skip_own_id)
    rough = np.where(allowed, queries.vectors @ items.vectors.T, -np.inf)
    # Rows that repeat an id must not crowd out other items.
    finalists = min(len(items.ids), k + len(items.ids) - len(np.unique(items.ids)))
    magnitude = np.abs(queries.vectors) @ np.abs(items.vectors).max(axis=0)
    rounding = 2 * items.vectors.shape[1] * np.finfo(float).eps * magnitude
    bar = np.partition(rough, -finalists, axis=1)[:, -finalists] - rounding
    rows, columns = np.nonzero(allowed & (rough >= bar[:, None]))

    scores = np.zeros(len(rows))
    for query_axis, item_axis in zip(
        queries.vectors.T.copy(), items.vectors.T.copy(), strict=True
    ):
        scores += query_axis[rows] * item_axis[columns]
    return best([Matches(queries.ids[rows], items.ids[columns], scores)], k)


def merge_lists(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge rows of `LISTS_SCHEMA`, sorted by query, into rows of `RANKS_SCHEMA`, holding one batch at a time."""

    def ranked(found: Matches) -> pa.RecordBatch:
        ranks = found.ranks().astype(np.int32)
        return pa.record_batch(
            {
                "query_id": found.queries,
                "rank": ranks,
                "vec_id": found.items,
                "score": found.scores,
            }
        )

    unfinished = Matches()
    for batch in filter(len, batches):
        queries = np.repeat(
            batch["query_id"].to_numpy(), batch["ids"].value_lengths().to_numpy()
        )
        lists = Matches(
            queries,
            batch["ids"].flatten().to_numpy(),
            batch["scores"].flatten().to_numpy(),
        )
        found = best([unfinished, lists], k)
        unfinished = found.take(found.queries == queries[-1])
        yield ranked(found.take(found.queries != queries[-1]))
    yield ranked(unfinished)
