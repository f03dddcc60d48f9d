"""Plan transfers from old shards to new ones by solving a minimum-cost flow problem.

Each phase finds the shortest paths in the residual network and pushes a blocking flow along them.
"""

from collections import Counter, deque
from collections.abc import Sequence
from math import inf

import numpy as np

_START, _END, _HUB = range(3)

# (path cost, arc count). Breaking ties by arc count keeps zero-cost cycles off shortest paths.
_Distance = tuple[float, int]


def solve_min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray | None = None
) -> Counter[tuple[int, int]]:
    """Return the flow per (source, target) pair that assigns all supply at minimum total cost.

    ``costs`` is an integer matrix indexed by source and target. If omitted, a transfer is free when
    source and target have the same index, and has unit cost otherwise. Unit-cost transfers go
    through a hub, so network size and solve time scale with the number of shards, not shard pairs.
    """
    if sum(supplies) > sum(capacities):
        raise ValueError("the targets have too little room")
    sources = range(_HUB + 1, _HUB + 1 + len(supplies))
    targets = range(sources.stop, sources.stop + len(capacities))
    network = _ResidualNetwork(targets.stop)
    for source, supply in zip(sources, supplies):
        network.add(_START, source, supply, 0)
    for target, cap in zip(targets, capacities):
        network.add(target, _END, cap, 0)
    if costs is None:
        routes = (
            ((shard, shard), 0) for shard in range(min(len(supplies), len(capacities)))
        )
        to_hub = [
            network.add(source, _HUB, supply, 1)
            for source, supply in zip(sources, supplies)
        ]
        from_hub = [
            network.add(_HUB, target, cap, 0)
            for target, cap in zip(targets, capacities)
        ]
    else:
        routes, to_hub, from_hub = np.ndenumerate(costs[: len(supplies)]), [], []
    direct_arcs = {
        (source, target): network.add(
            sources[source], targets[target], supplies[source], int(cost)
        )
        for (source, target), cost in routes
    }
    network.solve()
    flow = Counter({pair: network.flow(arc) for pair, arc in direct_arcs.items()})
    return flow + _pair_hub_transfers(
        [*map(network.flow, to_hub)], [*map(network.flow, from_hub)]
    )


def _pair_hub_transfers(
    sent: list[int], received: list[int]
) -> Counter[tuple[int, int]]:
    """Match hub inflows to outflows, using fewer transfers than there are participating shards."""
    flow, target = Counter(), 0
    for source, remaining in enumerate(sent):
        while remaining:
            flow[source, target] = amount = min(remaining, received[target])
            remaining -= amount
            received[target] -= amount
            target += not received[target]
    return flow


class _ResidualNetwork:
    """A residual network. Arcs are numbered in pairs, so ``arc ^ 1`` is the reverse of ``arc``."""

    def __init__(self, num_nodes: int) -> None:
        self._leaving: list[list[int]] = [[] for _ in range(num_nodes)]
        self._heads: list[int] = []
        self._room: list[int] = []
        self._costs: list[int] = []

    def add(self, tail: int, head: int, capacity: int, cost: int) -> int:
        """Add an arc and its reverse, and return the index of the forward arc."""
        arc = len(self._heads)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc ^ 1)
        self._heads += head, tail
        self._room += capacity, 0
        self._costs += cost, -cost
        return arc

    def flow(self, arc: int) -> int:
        """Return the flow on an arc."""
        return self._room[arc ^ 1]

    def solve(self) -> None:
        """Compute the minimum-cost maximum flow from the start node to the end node."""
        while (distances := self._distances())[_END][0] < inf:
            self._fill(
                [self._cheapest_arcs(node, distances) for node in range(len(distances))]
            )

    def _distances(self) -> list[_Distance]:
        """Return shortest distances from the start node, using queue-based Bellman-Ford."""
        distances = [(inf, 0)] * len(self._leaving)
        distances[_START], queue, in_queue = (0, 0), deque([_START]), {_START}
        while queue:
            in_queue.remove(node := queue.popleft())
            cost, hops = distances[node]
            for arc in self._leaving[node]:
                head = self._heads[arc]
                candidate = (cost + self._costs[arc], hops + 1)
                if self._room[arc] and candidate < distances[head]:
                    distances[head] = candidate
                    if head not in in_queue:
                        in_queue.add(head)
                        queue.append(head)
        return distances

    def _cheapest_arcs(self, node: int, distances: list[_Distance]) -> list[int]:
        cost, hops = distances[node]
        return [
            arc
            for arc in self._leaving[node]
            if distances[self._heads[arc]] == (cost + self._costs[arc], hops + 1)
        ]

    def _fill(self, admissible_arcs: list[list[int]]) -> None:
        """Push a blocking flow along each node's admissible arcs (Dinic 1970)."""
        path = []
        while admissible_arcs[_START]:
            node = self._heads[path[-1]] if path else _START
            if node == _END:
                bottleneck = min(self._room[arc] for arc in path)
                for arc in path:
                    self._room[arc] -= bottleneck
                    self._room[arc ^ 1] += bottleneck
                path = []
            elif not admissible_arcs[node]:
                admissible_arcs[self._heads[path.pop() ^ 1]].pop()
            elif self._room[admissible_arcs[node][-1]]:
                path.append(admissible_arcs[node][-1])
            else:
                admissible_arcs[node].pop()
