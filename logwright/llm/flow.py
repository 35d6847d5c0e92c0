"""Minimum-cost flow on a small graph, such as one with a few nodes per shard.

Uses the primal-dual method: compute shortest distances in the residual graph, push a blocking flow along
the shortest paths, and repeat. It needs few iterations when there are few distinct costs.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass, field


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    back: "_Arc" = field(init=False, repr=False)


def min_cost_max_flow(
    edges: Iterable[tuple[Hashable, Hashable, int, int]],
    source: Hashable,
    sink: Hashable,
) -> list[tuple[list[Hashable], int]]:
    """Return the minimum-cost maximum flow from ``source`` to ``sink`` as ``(path, flow)`` pairs.

    ``edges`` are ``(tail, head, capacity, cost)``. They must not form a cycle.
    """
    residual = defaultdict(list)
    reverse_arcs = defaultdict(list)
    for tail, head, capacity, cost in edges:
        forward = _Arc(head, capacity, cost)
        reverse = _Arc(tail, 0, -cost)
        forward.back, reverse.back = reverse, forward
        residual[tail].append(forward)
        residual[head].append(reverse)
        reverse_arcs[head].append(reverse)

    while sink in (distance := _shortest_distances(residual, source)):
        admissible_arcs = {
            tail: [
                arc
                for arc in residual[tail]
                if distance.get(arc.head) == (cost + arc.cost, hops + 1)
            ]
            for tail, (cost, hops) in distance.items()
        }
        deque(_find_blocking_flow(admissible_arcs, source, sink), maxlen=0)
    # A reverse arc's residual capacity is its edge's flow, so pushing it all back decomposes the flow into paths.
    return [
        (path[::-1], flow)
        for path, flow in _find_blocking_flow(reverse_arcs, sink, source)
    ]


def _shortest_distances(
    residual: dict[Hashable, list[_Arc]], source: Hashable
) -> dict[Hashable, tuple[int, int]]:
    """Return the minimum ``(cost, hops)`` to each reachable node. Counting hops rules out zero-cost cycles."""
    distance, updated = {source: (0, 0)}, [source]
    while updated:
        tails, updated = dict.fromkeys(updated), []
        for tail in tails:
            cost, hops = distance[tail]
            for arc in residual[tail]:
                candidate = (cost + arc.cost, hops + 1)
                if arc.room and (
                    arc.head not in distance or candidate < distance[arc.head]
                ):
                    distance[arc.head] = candidate
                    updated.append(arc.head)
    return distance


def _find_blocking_flow(
    arcs: dict[Hashable, list[_Arc]], source: Hashable, sink: Hashable
) -> Iterator[tuple[list, int]]:
    """Saturate and yield augmenting paths in acyclic ``arcs`` until none remain, consuming the adjacency lists."""
    path: list[_Arc] = []
    while True:
        node = path[-1].head if path else source
        if node == sink:
            bottleneck = min(arc.room for arc in path)
            for arc in path:
                arc.room -= bottleneck
                arc.back.room += bottleneck
            yield [source, *(arc.head for arc in path)], bottleneck
            path = []
        elif not arcs[node]:
            if not path:
                return
            arcs[path.pop().back.head].pop()
        elif arcs[node][-1].room:
            path.append(arcs[node][-1])
        else:
            arcs[node].pop()
