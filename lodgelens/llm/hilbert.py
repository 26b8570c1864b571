"""Shifted Hilbert curves over random projections of vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KEY_BITS = 63
# Shift each curve's grid by up to this fraction of its side length, so cell boundaries differ between curves.
MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below 2 ** `bits`.

    Follows Skilling, "Programming the Hilbert curve" (2004): starting at the coarsest level, the lower bits are
    reflected and swapped to match the orientation of their cell. The interleaved bits then form a Gray code.
    """
    axes = cells.T.astype(np.int64)
    keys, parity = np.zeros((2, len(cells)), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            parity ^= level_bit
            keys = keys << 1 | parity
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= low_mask * level_bit | swap_mask
            axis ^= swap_mask
    return keys


def find_probe_masks(distances: np.ndarray, num_probes: int) -> np.ndarray:
    """For each row, return bit masks of the `num_probes` axis subsets with the smallest total distance, mask 0 first."""
    sums, masks = np.zeros((len(distances), 1)), np.zeros((len(distances), 1), np.int64)
    for axis, distance in enumerate(distances.T):
        sums, masks = np.hstack([sums, sums + distance[:, None]]), np.hstack(
            [masks, masks | 1 << axis]
        )
        best_indices = np.argsort(sums, axis=1, kind="stable")[:, :num_probes]
        sums, masks = (
            np.take_along_axis(values, best_indices, axis=1) for values in (sums, masks)
        )
    return masks


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert orderings in which vectors with a large inner product are likely to be close together.

    Inner product search is reduced to nearest neighbour search as in Neyshabur and Srebro (2015): items are divided by
    the maximum norm, `radius`, and lifted onto the unit sphere with an extra coordinate. Queries are scaled to unit norm.
    """

    radius: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, curves: int, num_axes: int, seed: int
    ) -> HilbertCurves:
        """Draw orthogonal directions for each curve and scale them by the standard deviation of the projected sample."""
        rng = np.random.default_rng(seed)
        radius = float(np.hypot.reduce(sample, axis=1, initial=0).max())
        lifted = _lift_to_unit_sphere(sample / radius)
        num_axes = min(num_axes, lifted.shape[1])
        directions = _sample_orthogonal_directions(
            rng, lifted.shape[1], curves, num_axes
        )
        std_devs = (lifted @ directions).std(axis=1, keepdims=True)
        shifts = rng.uniform(0, MAX_SHIFT, (curves, num_axes))
        return cls(
            radius, lifted.mean(axis=0), directions / np.maximum(std_devs, 1e-6), shifts
        )

    @property
    def bits(self) -> int:
        """The order of each curve, in bits per axis."""
        return min(KEY_BITS // self.shifts.shape[1], 24)

    def item_keys(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the Hilbert keys of the item vectors for each curve."""
        return (
            hilbert_keys(cells, self.bits)
            for cells, _ in self._placed(vectors, self.radius)
        )

    def query_keys(self, vectors: np.ndarray, num_probes: int) -> Iterator[np.ndarray]:
        """For each curve, yield up to `num_probes` keys per query: its own, then those just across the nearest boundaries.

        A boundary bisects an axis, and nearby points on opposite sides can be far apart along the curve.
        The nearest boundaries are probed first, following Lv et al., "Multi-Probe LSH" (2007).
        """
        midpoint = 1 << self.bits - 1
        num_axes = self.shifts.shape[1]
        for cells, boundary_distances in self._placed(vectors, np.finfo(float).tiny):
            crosses_boundary = (
                find_probe_masks(boundary_distances, num_probes)[:, :, None]
                >> np.arange(num_axes)
                & 1
            )
            probe_cells = np.where(
                crosses_boundary,
                (midpoint - (cells >= midpoint))[:, None],
                cells[:, None],
            )
            yield hilbert_keys(probe_cells.reshape(-1, num_axes), self.bits).reshape(
                probe_cells.shape[:2]
            )

    def _placed(
        self, vectors: np.ndarray, min_norm: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each curve, yield the vectors' grid cells and their distances to the boundary that bisects each axis."""
        norms = np.hypot.reduce(
            vectors.astype(np.float64), axis=1, keepdims=True, initial=0
        )
        centred = (
            _lift_to_unit_sphere(vectors / np.maximum(norms, min_norm)) - self.centre
        )
        for projection, shift in zip(self.projections, self.shifts, strict=True):
            projected = centred @ projection
            # tanh spreads items roughly evenly across cells and keeps outliers inside the grid.
            unit_coords = ((1 + np.tanh(projected)) / 2 + shift) / (1 + MAX_SHIFT)
            yield (unit_coords * 2**self.bits).astype(np.int64), np.abs(
                projected - np.arctanh(MAX_SHIFT - 2 * shift)
            )


def _sample_orthogonal_directions(
    rng: np.random.Generator, dimension: int, curves: int, num_axes: int
) -> np.ndarray:
    """Assign random orthogonal directions to the curves round-robin, so their leading axes are complementary."""
    num_directions = curves * num_axes
    bases = np.linalg.qr(
        rng.standard_normal(
            (
                math.ceil(num_directions / dimension),
                dimension,
                min(num_directions, dimension),
            )
        )
    )[0]
    directions = np.hstack(bases)[:, :num_directions].reshape(
        dimension, num_axes, curves
    )
    return np.linalg.qr(directions.transpose(2, 0, 1))[0]


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))]
    )
