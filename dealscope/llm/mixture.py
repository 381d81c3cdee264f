"""Parallel deficit round-robin scheduling (Shreedhar and Varghese, 1996) over token queues."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)


class Mixture:
    """A schedule that serves queues of ``sizes`` tokens in proportion to positive integer ``weights``.

    When a queue is exhausted, its share is redistributed among the others in proportion to their weights.
    """

    def __init__(self, sizes: Sequence[int], weights: Sequence[int]) -> None:
        self.sizes = list(sizes)
        self.weights = list(weights)
        self.total = sum(sizes)
        self._by_exhaustion = sorted(
            range(len(sizes)), key=lambda queue: Fraction(sizes[queue], weights[queue])
        )

    def served(self, n_tokens: int) -> list[int]:
        """Return how many of the first ``n_tokens`` tokens come from each queue at a task boundary.

        The counts sum exactly and never decrease as ``n_tokens`` grows, so each task can compute its own share.
        """
        counts = [0] * len(self.sizes)
        remaining = min(n_tokens, self.total)
        remaining_weight = sum(self.weights)
        remaining_size = self.total
        for queue in self._by_exhaustion:
            rounded_share = (
                2 * remaining * self.weights[queue] + remaining_weight
            ) // (2 * remaining_weight)
            remaining_weight -= self.weights[queue]
            remaining_size -= self.sizes[queue]
            counts[queue] = max(
                min(rounded_share, self.sizes[queue]), remaining - remaining_size
            )
            remaining -= counts[queue]
        return counts

    def owed(self, n_tokens: int) -> list[float]:
        """Return each queue's unrounded share of the first ``n_tokens`` tokens."""
        shares = [0.0] * len(self.sizes)
        remaining = float(min(n_tokens, self.total))
        remaining_weight = sum(self.weights)
        for queue in self._by_exhaustion:
            shares[queue] = min(
                remaining * self.weights[queue] / remaining_weight, self.sizes[queue]
            )
            remaining_weight -= self.weights[queue]
            remaining -= shares[queue]
        return shares

    def rounds(self, start: int, end: int, window: int) -> Iterator[list[int]]:
        """Yield the per-queue token allocations for each window between two token positions.

        Every round credits each queue with its quantum and serves the integer part of its deficit. Slots left by
        rounding go to the queues with the largest deficits, so windows are full. Deficits carry over to the next
        window, and are initialised from the windows before ``start``.
        """
        served, targets = self.served(start), self.owed(start)
        pending = [
            end_count - start_count
            for start_count, end_count in zip(served, self.served(end))
        ]
        deficits = [target - count for target, count in zip(targets, served)]
        queues = range(len(pending))
        for position in range(start, min(end, self.total), window):
            previous_targets, targets = targets, self.owed(position + window)
            free_slots, allocations = min(window, sum(pending)), [0] * len(pending)
            for queue in queues:
                deficits[queue] += targets[queue] - previous_targets[queue]
                allocations[queue] = max(
                    0, min(int(deficits[queue]), pending[queue], free_slots)
                )
                free_slots -= allocations[queue]
            for _ in range(free_slots):
                backlogged = (
                    queue for queue in queues if allocations[queue] < pending[queue]
                )
                allocations[
                    max(
                        backlogged,
                        key=lambda queue: deficits[queue] - allocations[queue],
                    )
                ] += 1
            for queue in queues:
                deficits[queue] -= allocations[queue]
                pending[queue] -= allocations[queue]
            yield allocations
