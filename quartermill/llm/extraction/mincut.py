"""Minimum s-t cut of a sparse graph in which every node is connected to the source or the sink."""

from collections.abc import Iterable, Sequence


def find_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties favour the smallest source side.

    A positive terminal capacity is an edge from the source to the node, a negative one from the node to the sink.
    Edges are undirected ``(u, v, capacity)`` tuples. Flow is pushed along shortest augmenting paths. Once a node's
    excess cannot reach the sink, all nodes reachable from it join the source side and are never searched again.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
            else:
                _augment(start, end, predecessors, excess, residual)
    return on_source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict], on_source_side: list[bool]
) -> tuple[dict, int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None


def _augment(
    start: int, end: int, predecessors: dict, excess: list[int], residual: list[dict]
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
