"""A single island of a grouping genetic algorithm for bin packing, in which each gene is a bin.

A packing is an array of each item's bin ID, numbered consecutively from 0. See Falkenauer, "A Hybrid Grouping
Genetic Algorithm for Bin Packing" (1996).
"""

from collections import defaultdict

import numpy as np

_CROSSOVER_BINS = 6
_MUTATION_BINS = 48
_LENGTH_NOISE = 0.2


class Island:
    """Evolves packings of items with the given `lengths`, using `rng` as the only source of randomness."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = self._lower_bound()

    def _lower_bound(self) -> int:
        """Compute the Martello-Toth lower bound on the number of bins.

        For any k, items shorter than k are ignored, and items leaving less than k free count as a full bin.
        """
        sizes, counts = np.unique(self.lengths, return_counts=True)
        max_weight = max(
            np.where(sizes > self.capacity - k, self.capacity, sizes * (sizes >= k))
            @ counts
            for k in (0, *sizes[2 * sizes <= self.capacity])
        )
        return max(
            -(-max_weight // self.capacity), counts[2 * sizes > self.capacity].sum()
        )

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing, self.lengths).astype(np.int64)

    def fitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Score a packing. Fewer bins score higher; ties favor uneven loads, which make a bin easier to eliminate."""
        loads = self.loads(packing)
        return -len(loads), int(loads @ loads)

    def best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Place unassigned items (bin -1) using best-fit decreasing, with the order perturbed by `noise`."""
        is_assigned = packing >= 0
        unassigned = np.flatnonzero(packing < 0)
        loads = np.bincount(packing[is_assigned], self.lengths[is_assigned], 1).astype(
            np.int64
        )
        packing = (np.cumsum(loads > 0) - 1).astype(np.int32)[packing]
        residuals = self.capacity - loads[loads > 0]
        unassigned = unassigned[
            np.argsort(
                -self.lengths[unassigned]
                * (1 + noise * self.random.random(len(unassigned))),
                kind="stable",
            )
        ]

        # Bit r of `residual_mask` is set if some bin has residual capacity r, so the best fit is the lowest
        # set bit at or above the item's length.
        bins_by_residual = defaultdict(list)
        residual_mask = 0
        next_bin_id = len(residuals)
        assignments = []
        usable_bins = np.flatnonzero(
            residuals >= self.lengths[unassigned].min(initial=self.capacity)
        )
        for bin_id, residual in zip(
            usable_bins.tolist(), residuals[usable_bins].tolist()
        ):
            bins_by_residual[residual].append(bin_id)
            residual_mask |= 1 << residual
        for length in self.lengths[unassigned].tolist():
            if fit_mask := residual_mask >> length:
                remaining = (fit_mask & -fit_mask).bit_length() - 1
                bin_id = bins_by_residual[length + remaining].pop()
                if not bins_by_residual[length + remaining]:
                    residual_mask ^= 1 << length + remaining
            else:
                bin_id = next_bin_id
                remaining = self.capacity - length
                next_bin_id = next_bin_id + 1
            bins_by_residual[remaining].append(bin_id)
            residual_mask |= 1 << remaining
            assignments.append(bin_id)
        packing[unassigned] = assignments
        return packing

    def _pairs_and_triples(self) -> np.ndarray:
        """Combine each item, longest first, with one or two others to fill a bin exactly.

        Frequent lengths are preferred. Items with no exact fit remain unassigned.
        """
        packing = np.full(len(self.lengths), -1)
        length_counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        by_length = np.argsort(self.lengths, kind="stable")
        length_offsets = np.cumsum(length_counts) - length_counts

        def pop_item(length: int) -> int:
            length_counts[length] -= 1
            return by_length[length_offsets[length] + length_counts[length]]

        for length in np.flatnonzero(length_counts)[::-1].tolist():
            residual = self.capacity - length
            while length_counts[length]:
                first_item = pop_item(length)
                pair_counts = length_counts[: residual + 1] * (
                    length_counts[residual::-1]
                    - (2 * np.arange(residual + 1) == residual)
                )
                if length_counts[residual] or pair_counts.any():
                    fill_lengths = (
                        [residual]
                        if length_counts[residual]
                        else [pair_counts.argmax(), residual - pair_counts.argmax()]
                    )
                    packing[[first_item, *map(pop_item, fill_lengths)]] = first_item
        return packing

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing with increasing noise, plus one seeded with full bins."""
        empty_packing = np.full(len(self.lengths), -1)
        best_fit_packings = [
            self.best_fit(empty_packing, _LENGTH_NOISE * i / population_size)
            for i in range(max(1, population_size - 1))
        ]
        return [*best_fit_packings, self.best_fit(self._pairs_and_triples(), 0)]

    def _slack_bins(self, loads: np.ndarray, num_samples: int) -> np.ndarray:
        """Sample bins with replacement, weighted by residual capacity."""
        cumulative_slack = np.cumsum(self.capacity - loads)
        return np.searchsorted(
            cumulative_slack,
            self.random.integers(cumulative_slack[-1], size=num_samples),
            "right",
        )

    def _fill_exactly(self, packing: np.ndarray) -> np.ndarray:
        """Open a bin for each unassigned item, longest first, if a subset of the remaining ones fills it exactly."""
        packing, unassigned = packing.copy(), np.flatnonzero(packing < 0)
        pending = sorted(
            zip(self.lengths[unassigned].tolist(), unassigned.tolist()), reverse=True
        )
        next_bin_id = packing.max() + 1
        while pending:
            length, item = pending.pop(0)
            # Bit s of `subset_sums[n]` is set if a subset of the first n pending items sums to s.
            residual = self.capacity - length
            subset_sums = [1]
            while len(subset_sums) <= len(pending) and not subset_sums[-1] >> residual:
                subset_sums.append(
                    (
                        subset_sums[-1]
                        | subset_sums[-1] << pending[len(subset_sums) - 1][0]
                    )
                    & (2 << residual) - 1
                )
            if subset_sums[-1] >> residual:
                packing[item] = next_bin_id
                for index in reversed(range(len(subset_sums) - 1)):
                    if not subset_sums[index] >> residual & 1:
                        length, item = pending.pop(index)
                        packing[item], residual = next_bin_id, residual - length
                next_bin_id += 1
        return packing

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove some underfilled and some random bins, then repack their items by exact fill followed by best fit."""
        loads = self.loads(packing)
        num_samples = self.random.integers(min(len(loads), _MUTATION_BINS)) + 1
        is_removed = np.zeros(len(loads), bool)
        is_removed[self._slack_bins(loads, num_samples)] = is_removed[
            self.random.integers(len(loads), size=num_samples // 2)
        ] = True
        return self.best_fit(
            self._fill_exactly(np.where(is_removed[packing], -1, packing)), 0
        )

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject bins from `donor`, remove overlapping bins, and repack displaced items by best fit.

        The injected bins are the fullest donor bins that contain items from underfilled bins of `receiver`.
        """
        loads = self.loads(receiver)
        candidates = np.unique(
            donor[
                np.isin(
                    receiver, self._slack_bins(loads, 2 * _CROSSOVER_BINS), kind="table"
                )
            ]
        )
        fullest = np.argsort(-self.loads(donor)[candidates], kind="stable")[
            : self.random.integers(_CROSSOVER_BINS) + 1
        ]
        is_injected = np.isin(donor, candidates[fullest], kind="table")
        is_removed = np.zeros(len(loads), bool)
        is_removed[receiver[is_injected]] = True
        child = np.where(
            is_injected,
            donor + len(loads),
            np.where(is_removed[receiver], -1, receiver),
        )
        return self.best_fit(child, _LENGTH_NOISE * self.random.integers(6))

    def evolve(
        self, population: list[np.ndarray], population_size: int, max_crossovers: int
    ) -> list[np.ndarray]:
        """Return the `population_size` fittest packings, best first, after up to `max_crossovers` crossovers.

        Stops early once the best packing reaches the lower bound on the number of bins.
        """
        packings_by_fitness = {self.fitness(packing): packing for packing in population}
        for _ in range(max_crossovers):
            ranked = sorted(packings_by_fitness, reverse=True)
            if -ranked[0][0] <= self.fewest_bins:
                break
            mate_fitness = ranked[self.random.integers(len(ranked))]
            receiver_fitness, donor_fitness = (
                (ranked[0], mate_fitness)
                if self.random.random() < 0.5
                else (mate_fitness, ranked[0])
            )
            # A child replaces only its own parent, which preserves population diversity.
            parent = packings_by_fitness[receiver_fitness]
            child = max(
                self.cross(parent, packings_by_fitness[donor_fitness]),
                parent,
                key=self.fitness,
            )
            if child.max() >= self.fewest_bins:
                child = max(self.mutate(child), child, key=self.fitness)
            if (
                fitness := self.fitness(child)
            ) == receiver_fitness or fitness not in packings_by_fitness:
                del packings_by_fitness[receiver_fitness]
                packings_by_fitness[fitness] = child
        return [
            packings_by_fitness[fitness]
            for fitness in sorted(packings_by_fitness, reverse=True)[:population_size]
        ]
