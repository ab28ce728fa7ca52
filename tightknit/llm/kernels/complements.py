"""Build a bin-packing plan from a length histogram. Runtime depends on the capacity, not on the number of items."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from copy import deepcopy

import numpy as np

# The item lengths in a sequence, in order, run-length encoded as (length, count) pairs.
Pattern = tuple[tuple[int, int], ...]
Plan = list[tuple[Pattern, int]]

# Limits how finely start lengths are split into spans to isolate exact fits that make other items harder to pack.
_MAX_SPANS = 128


class LengthInventory:
    """Remaining item counts per length, with an index of the sums reachable with one, two or three lengths."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        singles = (counts > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: len(counts)]
        self._singles = singles
        self._pairs = pairs
        self._triples = np.convolve(pairs, singles)[: len(counts)]

    def histogram(self) -> Counter:
        return Counter(
            {
                length: int(self.counts[length])
                for length in np.flatnonzero(self.counts).tolist()
            }
        )

    def longest(self, limit: int, reserved: Counter) -> int:
        """Return the longest available length up to ``limit``, excluding ``reserved`` items, or 0 if there is none."""
        return int(np.flatnonzero(self._besides(reserved)[: limit + 1]).max(initial=0))

    def complement(self, gap: int, reserved: Counter) -> list[int]:
        """Return the fewest available lengths (at most three) that sum to ``gap``, or an empty list if none do.

        Prefers lengths of similar size, to save short items for the gaps that need them.
        """
        available = self._besides(reserved)
        if self._singles[gap] and available[gap]:
            return [gap]
        if self._pairs[gap] and (pair := _find_balanced_pair(available, gap)):
            return pair
        if self._triples[gap]:
            candidates = np.flatnonzero(
                (available[:gap] > 0) & (self._pairs[gap:0:-1] > 0)
            )
            for third in candidates[
                np.argsort(np.abs(3 * candidates - gap), kind="stable")
            ].tolist():
                available[third] -= 1
                if pair := _find_balanced_pair(available, gap - third):
                    return [*pair, third]
                available[third] += 1
        return []

    def consume(self, lengths: Counter) -> int:
        """Remove as many copies of a combination of lengths as are available, and return the number of copies."""
        n_copies = int(min(self.counts[length] // n for length, n in lengths.items()))
        for length, n in lengths.items():
            self.counts[length] -= n_copies * n
            if not self.counts[length]:
                self._unindex(length)
        return n_copies

    def _besides(self, reserved: Counter) -> np.ndarray:
        available = self.counts.copy()
        for length, n in reserved.items():
            available[length] -= n
        return available

    def _unindex(self, length: int) -> None:
        """Remove from the index all ordered combinations that use ``length`` one, two or three times."""
        self._singles[length] = 0
        empty_sum = np.eye(1, len(self.counts), dtype=np.int64)[0]
        for sums, other_sums, n_uses, n_orderings in (
            (self._pairs, self._singles, 1, 2),
            (self._pairs, empty_sum, 2, 1),
            (self._triples, self._pairs, 1, 3),
            (self._triples, self._singles, 2, 3),
            (self._triples, empty_sum, 3, 1),
        ):
            affected = sums[n_uses * length :]
            affected -= n_orderings * other_sums[: len(affected)]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Return ``(pattern, n_sequences)`` pairs that pack every item once: exact fits, then best fit for the rest."""
    exact_fits, residuals = pack_exact_fits(histogram, capacity)
    return exact_fits + pack_best_fit(residuals, capacity)


def pack_exact_fits(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Plan, Counter]:
    """Return a plan of exactly filled sequences and a histogram of the residual items.

    Two items that fill a sequence are paired in some optimal packing, so they are packed first. A two- or three-item
    complement, however, may take the only gap that fits a longer item. These are tried one span of start lengths at a
    time, and accepted only if the sequence count, including residuals, does not grow. Rejected spans are bisected
    and retried.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    inventory, plan, residuals = LengthInventory(counts), [], Counter()
    for start_length in range(capacity, (capacity - 1) // 2, -1):
        lengths = Counter(filter(None, (start_length, capacity - start_length)))
        if all(inventory.counts[length] >= n for length, n in lengths.items()):
            plan.append((tuple(lengths.items()), inventory.consume(lengths)))

    spans = [range(capacity, 0, -1)]
    n_needed = _count_sequences(pack_best_fit(inventory.histogram(), capacity))
    while spans:
        start_lengths = spans.pop()
        trial = deepcopy(inventory)
        filled, unmatched = _pack_from_start_lengths(start_lengths, trial, capacity)
        n_left = (
            _count_sequences(
                pack_best_fit(residuals + unmatched + trial.histogram(), capacity)
            )
            if filled
            else n_needed
        )
        if _count_sequences(filled) + n_left <= n_needed:
            inventory, plan, residuals, n_needed = (
                trial,
                plan + filled,
                residuals + unmatched,
                n_left,
            )
        elif len(start_lengths) > max(capacity // _MAX_SPANS, 1):
            spans += [
                start_lengths[len(start_lengths) // 2 :],
                start_lengths[: len(start_lengths) // 2],
            ]
    return plan, residuals + inventory.histogram()


def pack_best_fit(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Pack items using best-fit decreasing. Sequences with identical patterns are filled as a group."""
    groups: list[tuple[int, Pattern, int]] = []
    for length, n_left in sorted(histogram.items(), reverse=True):
        while n_left:
            index = bisect_left(groups, (length,))
            free_space, pattern, n_open = (
                groups.pop(index) if index < len(groups) else (capacity, (), n_left)
            )
            per_sequence = min(free_space // length, n_left)
            n_filled = min(n_open, n_left // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    n_filled,
                ),
            )
            if pattern and n_open > n_filled:
                insort(groups, (free_space, pattern, n_open - n_filled))
            n_left -= per_sequence * n_filled
    return [(pattern, n_sequences) for _, pattern, n_sequences in groups]


def _pack_from_start_lengths(
    start_lengths: range, inventory: LengthInventory, capacity: int
) -> tuple[Plan, Counter]:
    """Build exact fits from each start length in turn. Return the plan and the start items left without an exact fit.

    While a gap is too large for three items, the longest available items are added first.
    """
    filled, unmatched = [], Counter()
    while (
        start_length := inventory.longest(start_lengths[0], Counter())
    ) in start_lengths:
        reserved = Counter([start_length])
        gap = capacity - start_length
        while gap and not (complement := inventory.complement(gap, reserved)):
            longest = inventory.longest(gap, reserved)
            if not longest or gap <= 3 * longest:
                break
            n = int(
                min(
                    inventory.counts[longest] - reserved[longest],
                    -(-gap // longest) - 3,
                )
            )
            reserved[longest] += n
            gap -= n * longest
        else:
            reserved.update(complement if gap else [])
            filled.append((tuple(reserved.items()), inventory.consume(reserved)))
            continue
        unmatched[start_length] = inventory.consume(Counter([start_length]))
    return filled, unmatched


def _count_sequences(plan: Plan) -> int:
    return sum(n_sequences for _, n_sequences in plan)


def _find_balanced_pair(available: np.ndarray, gap: int) -> list[int]:
    """Return the two closest available lengths that sum to ``gap``, or an empty list if none do."""
    shorter = np.arange(gap // 2, 0, -1)
    fits = np.minimum(available[shorter], available[gap - shorter]) > (
        2 * shorter == gap
    )
    return (
        [gap - int(shorter[fits.argmax()]), int(shorter[fits.argmax()])]
        if fits.any()
        else []
    )
