"""Min-cost flow solver that allocates membership pattern capacity to source quotas with minimal repetition."""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping
from typing import TypeVar

Source = TypeVar("Source", bound=Hashable)
Pattern = tuple[Source, ...]


def allocate_capped_budget(
    budget: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate a budget by weight, redistributing any excess over a source's cap to the remaining sources."""
    allocations = dict.fromkeys(weights, 0.0)
    active_sources = sorted(
        (source for source in weights if weights[source] > 0),
        key=lambda s: caps[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in active_sources:
        allocations[source] = float(
            min(caps[source], budget * weights[source] / remaining_weight)
        )
        budget -= allocations[source]
        remaining_weight -= weights[source]
    return allocations


class _FlowNetwork:
    """Bipartite flow network from membership patterns to their sources."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.unmet = Counter(quotas)
        self.inflow: dict[Source, Counter] = defaultdict(Counter)
        # Sources with no path to an unmet quota. Adding flow elsewhere never unblocks them.
        self.blocked: set[Source] = set()

    def find_path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path by BFS and return its edges, ordered from an unmet quota back to ``start``.

        Each edge's pattern reroutes flow away from the next edge's source.
        """
        parent_pattern: dict[Source, Pattern] = {}
        parent_source: dict[Pattern, Source] = {start: None}
        queue = deque([start])
        while queue:
            pattern = queue.popleft()
            for source in pattern:
                if source in parent_pattern or source in self.blocked:
                    continue
                parent_pattern[source] = pattern
                if self.unmet[source] > 0:
                    path = [(pattern, source)]
                    while path[-1][0] != start:
                        source = parent_source[path[-1][0]]
                        path.append((parent_pattern[source], source))
                    return path
                suppliers = [
                    other
                    for other, amount in self.inflow[source].items()
                    if amount and other not in parent_source
                ]
                parent_source.update(dict.fromkeys(suppliers, source))
                queue.extend(suppliers)
        self.blocked.update(parent_pattern)
        return []

    def push(self, pattern: Pattern, supply: int) -> None:
        """Push up to ``supply`` units of flow from a pattern to unmet quotas, rerouting other patterns if needed."""
        while supply and (path := self.find_path(pattern)):
            reverse_edges = [
                (supplier, source) for (supplier, _), (_, source) in zip(path, path[1:])
            ]
            amount = min(
                supply,
                self.unmet[path[0][1]],
                *(self.inflow[source][supplier] for supplier, source in reverse_edges),
            )
            for supplier, source in path:
                self.inflow[source][supplier] += amount
            for supplier, source in reverse_edges:
                self.inflow[source][supplier] -= amount
            self.unmet[path[0][1]] -= amount
            supply -= amount


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int,
) -> dict[tuple[Pattern, Source], int]:
    """Solve the min-cost max-flow problem and return the flow from each pattern to each of its sources.

    A pattern's capacity (``max_epochs`` times its size) is added in equal steps, with unit cost ``k`` at step
    ``k``. Its total cost is therefore convex, roughly its size times the square of its epochs. All other edges
    have zero cost, so the cheapest augmenting path always starts at the lowest step that can still reach an
    unmet quota, and the successive shortest path algorithm reduces to processing the steps in order.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_epochs * steps_per_epoch):
        for pattern, size in sizes.items():
            network.push(
                pattern,
                size * (step + 1) // steps_per_epoch - size * step // steps_per_epoch,
            )
    edges = (
        (pattern, source, amount)
        for source, flow in network.inflow.items()
        for pattern, amount in flow.items()
    )
    return {(pattern, source): amount for pattern, source, amount in edges if amount}
