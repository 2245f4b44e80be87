"""p-stable LSH tables (Datar et al., 2004) with multi-probe querying (Lv et al., 2007)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np


def perturbation_sets(n_hashes: int) -> Iterator[tuple[int, ...]]:
    """Yield all perturbation sets by increasing expected squared distance, the empty set first.

    Each set lists the slot boundaries to cross. A query has ``2 * n_hashes`` boundaries, numbered
    from the nearest. Boundaries ``j`` and ``2 * n_hashes - 1 - j`` belong to the same hash
    function, so no set contains both.
    """
    n_boundaries = 2 * n_hashes
    ranks = np.arange(1, n_hashes + 1)
    near_scores = ranks * (ranks + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    expected = np.concatenate(
        (near_scores, (1 - ranks / (n_hashes + 1) + near_scores)[::-1])
    ).tolist()
    yield ()
    heap = [(expected[0], (0,))]
    while heap:
        score, boundaries = heapq.heappop(heap)
        *prefix, last = boundaries
        is_valid = n_boundaries - 1 - last not in prefix
        if is_valid:
            yield boundaries
        if last + 1 < n_boundaries:
            expanded_score = score + expected[last + 1]
            heapq.heappush(heap, (expanded_score - expected[last], (*prefix, last + 1)))
            if is_valid:
                heapq.heappush(heap, (expanded_score, (*boundaries, last + 1)))


@dataclass(frozen=True)
class PStableTables:
    """LSH tables that bucket by the slots ``floor((a . x) / width + b)``, with Gaussian ``a``."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    templates: np.ndarray
    width: float

    @classmethod
    def random(
        cls,
        n_axes: int,
        n_tables: int,
        n_hashes: int,
        width: float,
        max_probes: int,
        seed: int,
    ) -> "PStableTables":
        """Create random tables that support up to ``max_probes`` probes each."""
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_hashes)
        perturbations = list(islice(perturbation_sets(n_hashes), max_probes))
        templates = np.zeros((2 * n_hashes, len(perturbations)))
        for probe, boundaries in enumerate(perturbations):
            templates[list(boundaries), probe] = 1
        # Multipliers are small enough that their sums are exact in double precision.
        multipliers = rng.integers(1 << 36, size=shape).astype(float)
        directions = rng.normal(size=(*shape, n_axes))
        return cls(directions, rng.random(shape), multipliers, templates, width)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return bucket ids with shape (point, table). Ids are unique across tables."""
        return self._numbered(
            (np.floor(self._positions(points)) * self.multipliers).sum(axis=2)
        )

    def probes(self, points: np.ndarray, n_probes: int | None = None) -> np.ndarray:
        """Return the buckets most likely to hold a point's neighbours, as (point, probe, table).

        Probes are ordered by the squared distance from the point to the boundaries they cross.
        """
        slots, fractions = np.divmod(self._positions(points), 1)
        distances = np.concatenate((fractions, 1 - fractions), axis=2)
        steps = np.concatenate((-self.multipliers, self.multipliers), axis=1)
        order = np.argsort(distances, axis=2, kind="stable")
        scores = np.take_along_axis(distances, order, 2) ** 2 @ self.templates
        deltas = np.take_along_axis(steps[None], order, 2) @ self.templates
        deltas = np.take_along_axis(
            deltas, np.argsort(scores, axis=2)[:, :, :n_probes], 2
        )
        base_codes = (slots * self.multipliers).sum(axis=2, keepdims=True)
        return self._numbered((base_codes + deltas).swapaxes(1, 2))

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) / self.width + self.shifts

    def _numbered(self, codes: np.ndarray) -> np.ndarray:
        n_tables = len(self.shifts)
        return codes.astype(np.int64) * n_tables + np.arange(n_tables)
