"""Pure Python reference implementations of graph algorithms."""

from collections.abc import Iterable


def connected_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
