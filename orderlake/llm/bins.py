"""Bin packing for the few thousand items in one task: best-fit decreasing, then local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

Items = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Place each item, largest first, in the fullest bin it fits. Return item indices per bin."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        pos = bisect_left(open_bins, (sizes[item], 0))
        free_space, bin_id = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_id))
    return bins


def improve_by_exchanges(
    bins: Iterable[list[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Exchange items between underfull bins until the sum of squared fills stops increasing.

    An exchange is a single-item move, a one-for-one swap or a two-for-one swap. It is accepted if
    the target ends up fuller than the source was, concentrating free space until some bins empty.
    """
    search = _ExchangeSearch(bins, sizes, capacity)
    while search.sweep():
        pass
    return [items for items in search.bins if items]


class _ExchangeSearch:
    """Local search state: the bins and an index of candidate items and pairs in underfull bins."""

    def __init__(self, bins: Iterable[list[int]], sizes: Sequence[int], capacity: int):
        self.bins = [list(items) for items in bins]
        self.sizes = sizes
        self.capacity = capacity
        self.fills = [0] * len(self.bins)
        self.offers: list[dict[tuple[int, int], Items]] = [{} for _ in self.bins]
        self.holders: dict[tuple[int, int], set[int]] = defaultdict(set)
        for bin_id, items in enumerate(self.bins):
            self._refill(bin_id, items)

    def sweep(self) -> bool:
        """Try to fill each underfull bin, fullest first. Return whether any exchange was made."""
        changed = False
        for bin_id in sorted(
            range(len(self.bins)), key=lambda bin_id: -self.fills[bin_id]
        ):
            while 0 < self.fills[bin_id] < self.capacity and self._top_up(bin_id):
                changed = True
        return changed

    def _top_up(self, target: int) -> bool:
        """Apply the highest-gain exchange for ``target``, using the emptiest matching source."""
        candidates = [((0, 0), ()), *self.offers[target].items()]
        for gain in range(self.capacity - self.fills[target], 0, -1):
            for (count, size), outgoing in candidates:
                for key in ((1, size + gain), (2, size + gain))[
                    : 2 if count == 1 else 1
                ]:
                    source_bins = self.holders.get(key)
                    if not source_bins or source_bins == {target}:
                        continue
                    source = min(source_bins - {target}, key=self.fills.__getitem__)
                    if self.fills[source] < self.fills[target] + gain:
                        incoming = self.offers[source][key]
                        self._trade(target, outgoing, incoming)
                        self._trade(source, incoming, outgoing)
                        return True
        return False

    def _trade(self, bin_id: int, outgoing: Items, incoming: Items) -> None:
        remaining = [item for item in self.bins[bin_id] if item not in outgoing]
        self._refill(bin_id, [*remaining, *incoming])

    def _refill(self, bin_id: int, items: list[int]) -> None:
        for key in self.offers[bin_id]:
            self.holders[key].remove(bin_id)
        self.bins[bin_id], self.fills[bin_id] = items, sum(
            self.sizes[item] for item in items
        )
        self.offers[bin_id] = (
            self._offers(items) if self.fills[bin_id] < self.capacity else {}
        )
        for key in self.offers[bin_id]:
            self.holders[key].add(bin_id)

    def _offers(self, items: list[int]) -> dict[tuple[int, int], Items]:
        """Return one candidate item or pair per (count, total size). Two items per size suffice."""
        by_size = defaultdict(list)
        for item in items:
            by_size[self.sizes[item]].append(item)
        representatives = [item for group in by_size.values() for item in group[:2]]
        candidates = {(1, self.sizes[item]): (item,) for item in representatives}
        for first, second in combinations(representatives, 2):
            candidates[2, self.sizes[first] + self.sizes[second]] = (first, second)
        return candidates
