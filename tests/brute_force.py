"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

from farelake.functions.sizes import SizeBand

Edges = Sequence[tuple[int, int, float]]


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in the edge list to the smallest node ID in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for start in sorted(neighbours):
        frontier = {start} - labels.keys()
        while frontier:
            labels.update(dict.fromkeys(frontier, start))
            frontier = (
                set().union(*(neighbours[node] for node in frontier)) - labels.keys()
            )
    return labels


def clipped_mean(values: Sequence[float]) -> tuple[int, int, int, float]:
    """Apply iterative 3-sigma clipping and return (input count, retained count, iterations, final mean)."""
    retained, iterations = np.array(values), 0
    while not (
        inlier_mask := np.abs(retained - retained.mean()) <= 3 * retained.std() + 0.001
    ).all():
        retained = retained[inlier_mask]
        iterations = iterations + 1
    return len(values), len(retained), iterations, float(retained.mean())


def linear_fit(rows: np.ndarray) -> list[float]:
    """Regress the last column on the others and return the intercept, coefficients and RMSE."""
    means = rows.mean(axis=0)
    features = (rows - means)[:, :-1]
    target = (rows - means)[:, -1]
    slopes = np.linalg.lstsq(features, target)[0]
    return [
        means[-1] - slopes @ means[:-1],
        *slopes,
        np.sqrt(np.mean((target - features @ slopes) ** 2)),
    ]


def pagerank(edges: Edges) -> dict[int, float]:
    """Compute exact PageRank scores by solving the linear system with a damping factor of 0.85."""
    index = {
        node: n for n, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix.T,
        np.full(len(index), 0.15 / len(index)),
    )
    return dict(zip(index, scores.tolist()))


def shortest_paths(edges: Edges) -> list[tuple[int, int, float, int]]:
    """Compute all-pairs shortest paths with Dijkstra's algorithm, breaking cost ties by hop count."""
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    paths = []
    for start in list(adjacency):
        shortest, queue = {}, [(0, 0, start)]
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if node not in shortest:
                shortest[node] = (cost, hops)
                for dst, edge_cost in adjacency[node]:
                    if dst not in shortest:
                        heapq.heappush(queue, (cost + edge_cost, hops + 1, dst))
        paths += [
            (start, node, *path) for node, path in shortest.items() if node != start
        ]
    return paths


def modularity(edges: Edges, community: Mapping[int, object]) -> float:
    """Compute weighted modularity at resolution 1."""
    labels = np.array(list(community.values()))
    return _modularity_matrix(edges, list(community))[labels[:, None] == labels].sum()


def max_modularity_gain(edges: Edges, community: Mapping[int, int]) -> float:
    """Return the largest modularity gain from moving a single node to another community."""
    matrix = _modularity_matrix(edges, list(community))
    labels = np.array(list(community.values()))
    indices = np.arange(len(labels))
    candidates = (
        np.where(indices == index, target, labels)
        for index in indices
        for target in set(labels)
    )
    return max(
        matrix[labeling[:, None] == labeling].sum() for labeling in candidates
    ) - modularity(edges, community)


def _modularity_matrix(edges: Edges, nodes: Sequence[int]) -> np.ndarray:
    """Return each node pair's normalized edge weight minus the weight expected from the nodes' degrees."""
    index = {node: n for n, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] += weight
    normalized = (weights + weights.T) / (2 * weights.sum())
    return normalized - np.outer(normalized.sum(axis=0), normalized.sum(axis=0))


def compaction_passes(sizes: Sequence[int], band: SizeBand) -> tuple[int, list[int]]:
    """Simulate compaction until it converges and return the number of passes and the final file sizes."""
    passes = 0
    while True:
        undersized = [size for size in sizes if size < band.min_bytes]
        oversized = [size for size in sizes if size > band.max_bytes]
        if not oversized and len(undersized) < 2:
            return passes, list(sizes)
        in_range = [size for size in sizes if band.min_bytes <= size <= band.max_bytes]
        halves = [half for size in oversized for half in (size // 2, size - size // 2)]
        sizes = (
            in_range
            + halves
            + [sum(undersized[n : n + 2]) for n in range(0, len(undersized), 2)]
        )
        passes += 1
