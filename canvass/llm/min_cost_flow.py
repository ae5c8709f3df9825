"""Plan data transfers between shards by solving a minimum-cost flow problem."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass

Zones = Callable[[int], Hashable]

_SOURCE = "source"
_SINK = "sink"
_BACKBONE = "backbone"


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    get_zone: Zones | None = None,
) -> dict[tuple[int, int], int]:
    """Return bytes per (old shard, new shard), minimizing data movement within the capacities.

    Data that stays in its shard costs nothing. A transfer costs one to enter and one to leave a
    zone's hub, and more between hubs, so ties on bytes moved are broken by the least cross-zone
    traffic. Hubs keep the network size linear in the number of shards.
    """
    total = sum(sizes.values())
    if total > sum(capacities.values()):
        raise ValueError(
            f"{total} bytes do not fit a capacity of {sum(capacities.values())}."
        )
    hub_by_shard = {
        shard: ("hub", get_zone and get_zone(shard)) for shard in (*sizes, *capacities)
    }
    network = _FlowNetwork()
    for shard, size in sizes.items():
        network.connect(_SOURCE, ("old", shard), size, 0)
        network.connect(("old", shard), ("new", shard), size, 0)
        network.connect(("old", shard), hub_by_shard[shard], size, 1)
    for hub in dict.fromkeys(hub_by_shard.values()):
        network.connect(hub, _BACKBONE, total, 1)
        network.connect(_BACKBONE, hub, total, 0)
    for shard, capacity in capacities.items():
        network.connect(hub_by_shard[shard], ("new", shard), capacity, 1)
        network.connect(("new", shard), _SINK, capacity, 0)
    network.saturate()

    transfers: Counter[tuple[int, int]] = Counter()
    for path, flow in network.flow_paths():
        transfers[path[0].head[1], path[-2].head[1]] += flow
    return dict(transfers)


@dataclass(slots=True, eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int = 0
    reverse: _Arc | None = None


class _FlowNetwork:
    def __init__(self) -> None:
        self._residual: defaultdict[Hashable, list[_Arc]] = defaultdict(list)
        self._forward: defaultdict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> None:
        arc = _Arc(head, capacity, cost)
        arc.reverse = _Arc(tail, 0, -cost, arc)
        self._forward[tail].append(arc)
        self._residual[tail].append(arc)
        self._residual[head].append(arc.reverse)

    def saturate(self) -> None:
        """Augment along successive shortest paths, reusing distances for paths of equal length."""
        while _SINK in (distance := self._distances()):
            admissible_arcs = {
                node: [
                    arc
                    for arc in self._residual[node]
                    if distance.get(arc.head) == (cost + arc.cost, hops + 1)
                ]
                for node, (cost, hops) in distance.items()
            }
            for path, flow in _push_blocking_flow(admissible_arcs):
                for arc in path:
                    arc.reverse.room += flow

    def flow_paths(self) -> Iterator[tuple[list[_Arc], int]]:
        """Decompose the flow into source-to-sink paths."""
        flow_arcs = {
            tail: [_Arc(arc.head, arc.reverse.room) for arc in arcs]
            for tail, arcs in self._forward.items()
        }
        return _push_blocking_flow(flow_arcs)

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hops) per node. Counting hops keeps shortest paths acyclic."""
        distance = {_SOURCE: (0, 0)}
        queue = deque([_SOURCE])
        while queue:
            node = queue.popleft()
            cost, hops = distance[node]
            for arc in self._residual[node]:
                new_distance = cost + arc.cost, hops + 1
                if arc.room and (
                    arc.head not in distance or new_distance < distance[arc.head]
                ):
                    distance[arc.head] = new_distance
                    queue.append(arc.head)
        return distance


def _push_blocking_flow(
    arcs: Mapping[Hashable, list[_Arc]],
) -> Iterator[tuple[list[_Arc], int]]:
    """Push a blocking flow through an acyclic graph, yielding each path and its flow."""
    pending_arcs = {node: deque(outgoing) for node, outgoing in arcs.items()}
    path: list[_Arc] = []
    while path or pending_arcs.get(_SOURCE):
        node = path[-1].head if path else _SOURCE
        if node == _SINK:
            flow = min(arc.room for arc in path)
            for arc in path:
                arc.room -= flow
            yield path, flow
            path = []
        elif not pending_arcs.get(node):
            path.pop()
            pending_arcs[path[-1].head if path else _SOURCE].popleft()
        elif pending_arcs[node][0].room:
            path.append(pending_arcs[node][0])
        else:
            pending_arcs[node].popleft()
