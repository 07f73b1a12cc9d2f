"""Bags of word shingles and their BagMinHash signatures (Ertl, KDD 2018)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialbook.llm.words import (
    GOLDEN_GAMMA,
    Words,
    sizes_to_bounds,
    mix64,
    bounds_to_group_ids,
    concat_ranges,
    sum_by_group,
)


@dataclass(frozen=True)
class WeightedBags:
    """Multisets with integer weights. Bag ``b`` holds ``elements[bounds[b]:bounds[b + 1]]``."""

    bounds: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> WeightedBags:
        """Count each text's lowercased ``width``-word shingles. A shorter text is one shingle."""
        words = Words.split(pc.utf8_lower(texts))
        hashes = words.hashes[words.ids]
        sizes = np.maximum(words.counts - width + 1, 0)
        short_indices = np.flatnonzero((sizes == 0) & (words.counts > 0))
        short_lengths = words.counts[short_indices]
        positional_hashes = mix64(
            hashes[concat_ranges(words.bounds[short_indices], short_lengths)]
            ^ mix64(concat_ranges(0, short_lengths))
        )
        shingles = words.windows(hashes, width)[1]
        shingles = np.insert(
            shingles,
            sizes_to_bounds(sizes)[short_indices],
            sum_by_group(positional_hashes, sizes_to_bounds(short_lengths)),
        )
        sizes[short_indices] = 1

        bounds = sizes_to_bounds(sizes)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            np.searchsorted(run_starts, bounds),
            shingles[run_starts[:-1]],
            np.diff(run_starts),
        )

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint of each bag's contents as two 64-bit hashes."""
        entry_hashes = mix64(self.elements ^ mix64(self.weights))
        return np.stack(
            [
                sum_by_group(entry_hashes, self.bounds),
                sum_by_group(mix64(entry_hashes), self.bounds),
            ],
            axis=1,
        )

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one hash per unit of weight and the bag bounds. Set overlap equals bag overlap."""
        unit_hashes = np.repeat(self.elements, self.weights) ^ mix64(
            concat_ranges(0, self.weights)
        )
        return unit_hashes, sizes_to_bounds(self.weights)[self.bounds]

    def signatures(self, size: int) -> np.ndarray:
        """Return ``size`` hashes per bag, whose collision probability is the weighted Jaccard.

        Every element has a Poisson process for each of the weight ranges (0, 1], (1, 2], (2, 4],
        ..., with the range's width as its rate. Each point uses random bits to pick a uniform
        weight level in its range, and is accepted if the element's weight is at least that level.
        It is assigned to a random component, which keeps its earliest point. Points depend only on
        the element, so two bags match exactly where the earliest point of their union is in both.

        A process stops once its time exceeds that of every component of its bag. For a large bag
        this takes one point, so the cost is about the bag's size plus ``size * log(size)``.
        """
        tier_counts = np.frexp(self.weights - 1)[1] + 1
        element_ids = bounds_to_group_ids(sizes_to_bounds(tier_counts))
        tiers = concat_ranges(0, tier_counts)
        lower_bounds = (1 << tiers) >> 1
        seeds = mix64(self.elements[element_ids] + tiers.astype(np.uint64))
        rates, residual_weights = (
            np.maximum(lower_bounds, 1),
            self.weights[element_ids] - lower_bounds,
        )
        bag_ids, current_times = bounds_to_group_ids(self.bounds)[
            element_ids
        ], np.zeros(len(element_ids))

        min_times = np.full((len(self.bounds) - 1) * size, np.inf)
        components = np.zeros(len(min_times), np.uint64)
        num_draws = 0
        while len(seeds):
            draw_indices = np.arange(
                num_draws,
                num_draws := num_draws + max(1, num_draws // 2),
                dtype=np.uint64,
            )
            points = mix64(seeds + (draw_indices * GOLDEN_GAMMA)[:, None])
            wait_times = (
                -np.log1p((points >> np.uint64(11)).view(np.int64) * -(2.0**-53))
                / rates
            )
            arrival_times = current_times + (
                wait_times.cumsum(axis=0) if len(draw_indices) > 1 else wait_times
            )
            bits = mix64(points).view(np.int64)
            accepted_times = np.where(
                bits & (rates - 1) < residual_weights, arrival_times, np.inf
            ).ravel()
            slots = (bag_ids * size + ((bits >> 32 & 0xFFFFFFFF) * size >> 32)).ravel()
            np.minimum.at(min_times, slots, accepted_times)
            min_indices = np.flatnonzero(accepted_times == min_times[slots])
            components[slots[min_indices]] = points.ravel()[min_indices]

            active_indices = np.flatnonzero(
                arrival_times[-1] < min_times.reshape(-1, size).max(axis=1)[bag_ids]
            )
            seeds, rates, residual_weights, bag_ids, current_times = (
                values[active_indices]
                for values in (
                    seeds,
                    rates,
                    residual_weights,
                    bag_ids,
                    arrival_times[-1],
                )
            )
        return components.reshape(-1, size)

    def band_keys(self, num_bands: int, rows_per_band: int) -> np.ndarray:
        """Return each bag's LSH keys: a hash per band of ``rows_per_band`` signature components."""
        components = mix64(
            self.signatures(num_bands * rows_per_band)
            + np.arange(num_bands * rows_per_band, dtype=np.uint64)
        )
        return components.reshape(-1, num_bands, rows_per_band).sum(axis=2)
