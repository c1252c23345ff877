"""Binary node labelling for small graphs using a minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    node_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties in favour of the fewest True labels.

    A positive score is the cost of labelling a node False; the magnitude of a negative score is the
    cost of labelling it True. An edge ``(a, b, cost)`` adds its cost if the two labels differ.
    """
    source = len(node_scores)
    sink = len(node_scores) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]

    def add_edge(a: int, b: int, capacity: int, reverse_capacity: int) -> None:
        residual[a][b] = residual[a].get(b, 0) + capacity
        residual[b][a] = residual[b].get(a, 0) + reverse_capacity

    for node, score in enumerate(node_scores):
        add_edge(*((source, node) if score > 0 else (node, sink)), abs(score), 0)
    for a, b, cost in edges:
        add_edge(a, b, cost, cost)

    # Dinic's algorithm: saturate all shortest augmenting paths until the sink is unreachable.
    while sink in (levels := _build_level_graph(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _build_level_graph(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    successors = {
        node: [
            neighbour
            for neighbour in residual[node]
            if levels.get(neighbour) == level + 1
        ]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            flow = min(residual[a][b] for a, b in zip(path, path[1:]))
            for a, b in zip(path, path[1:]):
                residual[a][b] -= flow
                residual[b][a] += flow
            path = [source]
        elif not successors[node]:
            path.pop()
            if path:
                successors[path[-1]].pop()
        elif residual[node][successors[node][-1]]:
            path.append(successors[node][-1])
        else:
            successors[node].pop()
