"""Select the key windows each query probes, and calibrate how many are needed for a target recall."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

from lodgelens.llm.hilbert import HilbertCurves

# Maximum probe keys per curve. Beyond this limit, recall is raised by widening the span.
MAX_PROBE_KEYS = 4_096
PROBE_KEYS_GROWTH_FACTOR = 1.2


@dataclass(frozen=True)
class SearchScope:
    """The windows a query searches per curve: those of its first `keys` probe keys, plus `span` on each side of its own."""

    keys: int
    span: int


@dataclass(frozen=True)
class Calibration:
    """A search scope (`reach`), its `recall` on the calibration queries and the mean items `compared` per query."""

    reach: SearchScope
    recall: float
    compared: float


@dataclass(frozen=True)
class WindowDirectory:
    """An index that splits `items` into equal-sized windows along each curve. `borders` holds each window's last key."""

    curves: HilbertCurves
    borders: np.ndarray
    items: int

    @property
    def windows(self) -> int:
        """The number of windows on each curve."""
        return self.borders.shape[1]

    def visits(
        self, queries: np.ndarray, reach: SearchScope
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each curve, yield the distinct (window, query index) pairs to search, sorted by window."""
        for probe_windows in self._landed(queries, reach.keys):
            adjacent_windows = np.clip(
                probe_windows[:, :1] + np.arange(-reach.span, reach.span + 1),
                0,
                self.windows - 1,
            )
            yield _deduplicate_window_probes(
                np.hstack([probe_windows, adjacent_windows])
            )

    def cheapest_reach(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        neighbour_windows: np.ndarray,
        target_recall: float,
    ) -> Calibration:
        """Find the search scope that achieves `target_recall` on `queries` with the fewest comparisons.

        True neighbour i belongs to query `query_indices[i]` and is in window `neighbour_windows[c, i]` of curve c.
        """
        candidates, keys = [], 1
        while keys <= min(MAX_PROBE_KEYS, 2 ** self.curves.shifts.shape[1]):
            candidates.append(
                self._shortest_span(
                    queries, query_indices, neighbour_windows, target_recall, keys
                )
            )
            if not candidates[-1].reach.span:
                break
            keys = math.ceil(keys * PROBE_KEYS_GROWTH_FACTOR)
        return min(candidates, key=attrgetter("compared"))

    def _shortest_span(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        neighbour_windows: np.ndarray,
        target_recall: float,
        keys: int,
    ) -> Calibration:
        required_spans = []
        query_windows = []
        probe_distances = []
        for probe_windows, neighbour_window in zip(
            self._landed(queries, keys), neighbour_windows, strict=True
        ):
            query_window, (windows, rows) = probe_windows[
                :, 0
            ], _deduplicate_window_probes(probe_windows)
            is_probed = np.isin(
                neighbour_window * len(queries) + query_indices,
                windows * len(queries) + rows,
            )
            required_spans.append(
                np.where(
                    is_probed, 0, np.abs(neighbour_window - query_window[query_indices])
                )
            )
            query_windows.append(query_window)
            probe_distances.append(np.abs(windows - query_window[rows]))

        required_spans = np.sort(np.min(required_spans, axis=0))
        query_windows = np.concatenate(query_windows)
        span = int(
            required_spans[: math.ceil(target_recall * len(required_spans))].max(
                initial=0
            )
        )
        windows_in_span = np.minimum(
            query_windows + span + 1, self.windows
        ) - np.maximum(query_windows - span, 0)
        windows_searched = (
            windows_in_span.sum() + (np.concatenate(probe_distances) > span).sum()
        )
        miss_rate = (required_spans > span).sum() / max(len(required_spans), 1)
        mean_comparisons = windows_searched / len(queries) * self.items / self.windows
        return Calibration(
            SearchScope(keys, span), float(1 - miss_rate), float(mean_comparisons)
        )

    def _landed(self, queries: np.ndarray, num_probes: int) -> Iterator[np.ndarray]:
        """For each curve, yield the window of every probe key. A key in several windows maps to the one with the smallest ids."""
        for boundaries, keys in zip(
            self.borders, self.curves.query_keys(queries, num_probes), strict=True
        ):
            yield np.searchsorted(boundaries[:-1], keys)


def _deduplicate_window_probes(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    num_queries = len(windows)
    return np.divmod(
        np.unique(windows * num_queries + np.arange(num_queries)[:, None]), num_queries
    )
