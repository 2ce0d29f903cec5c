"""Directed neighbour graph for a single shard, based on the Vamana algorithm (Subramanya et al., 2019).

Points are inserted in batches of increasing size (Manohar et al., 2024), so each search and pruning step is vectorised
over hundreds of points. A graph is stored as a matrix with one row of neighbours per point, padded with -1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_VALUES_PER_BATCH = 1 << 14
_ENTRY_POINTS = 64


class GraphSettings(NamedTuple):
    """Graph construction parameters."""

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2
    """Vamana's alpha: an edge is pruned only if a retained neighbour is closer to its target by this factor."""


def _get_batch_size(points: np.ndarray) -> int:
    return int(np.clip(_VALUES_PER_BATCH // points.shape[1], 16, 256))


def _search_batch(
    points: np.ndarray,
    graph: np.ndarray,
    biases: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a batched beam search that minimises cost: a point's bias minus its inner product with the query."""
    n_entry_points = min(_ENTRY_POINTS, len(points))
    # The last column is a sentinel for the -1 padding value.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, :n_entry_points] = seen[:, -1] = True
    nodes = np.full((len(queries), beam_width), -1)
    costs = np.full(nodes.shape, np.inf, np.float32)
    unexpanded = np.zeros(nodes.shape, bool)
    active = np.arange(len(queries))
    candidates = np.tile(np.arange(n_entry_points), (len(queries), 1))
    while len(active):
        products = (points[candidates] @ queries[active, :, None])[..., 0]
        merged_costs = np.hstack(
            [
                costs[active],
                np.where(candidates >= 0, biases[candidates] - products, np.inf),
            ]
        )
        best = (
            np.arange(len(active))[:, None],
            np.argsort(merged_costs, axis=1, kind="stable")[:, :beam_width],
        )
        costs[active] = merged_costs[best]
        nodes[active] = np.hstack([nodes[active], candidates])[best]
        unexpanded[active] = np.hstack([unexpanded[active], candidates >= 0])[best]
        active = active[unexpanded[active].any(axis=1)]
        nearest = unexpanded[active].argmax(axis=1)
        unexpanded[active, nearest] = False
        neighbours = graph[nodes[active, nearest]]
        candidates = np.where(seen[active[:, None], neighbours], -1, neighbours)
        seen[active[:, None], neighbours] = True
    return nodes


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return each query's approximate top ``beam_width`` points by inner product, padded with -1.

    The search uses the graph's first points as entry points, then expands the best unexpanded node until every node in
    the beam has been expanded.
    """
    batch_size = _get_batch_size(points)
    biases = np.zeros(len(points), np.float32)
    return np.vstack(
        [
            _search_batch(
                points, graph, biases, queries[start : start + batch_size], beam_width
            )
            for start in range(0, len(queries), batch_size)
        ]
    )


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each source's edges from its distinct candidates, nearest first, pruning any a selected edge occludes."""
    rows = np.arange(len(sources))[:, None]
    deltas = points[candidates] - points[sources, None]
    sq_dists = np.einsum("ijk,ijk->ij", deltas, deltas)
    order = rows, np.argsort(np.where(candidates >= 0, sq_dists, np.inf), axis=1)
    candidates = candidates[order]
    deltas = deltas[order]
    sq_dists = sq_dists[order]
    pairwise_sq_dists = (
        sq_dists[:, :, None]
        + sq_dists[:, None, :]
        - 2 * deltas @ deltas.transpose(0, 2, 1)
    )
    not_occluded = settings.relaxation**2 * pairwise_sq_dists > sq_dists[:, None, :]
    keep_mask = candidates >= 0
    for column in range(candidates.shape[1] - 1):
        keep_mask[:, column + 1 :] &= (
            not_occluded[:, column, column + 1 :] | ~keep_mask[:, column, None]
        )
    return np.where(keep_mask, candidates, -1)[
        rows, np.argsort(~keep_mask, axis=1, kind="stable")[:, : settings.degree]
    ]


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add edges back to ``new_nodes`` from their neighbours, pruning full rows to make room for pending edges."""
    rows, columns = np.nonzero(graph[new_nodes] >= 0)
    order = np.argsort(graph[new_nodes[rows], columns], kind="stable")
    sources = graph[new_nodes[rows], columns][order]
    targets = new_nodes[rows][order]
    while len(sources):
        positions = (
            (graph[sources] >= 0).sum(axis=1)
            + np.arange(len(sources))
            - np.searchsorted(sources, sources)
        )
        fits = positions < graph.shape[1]
        graph[sources[fits], positions[fits]] = targets[fits]
        sources, targets = sources[~fits], targets[~fits]
        full_nodes = np.unique(sources)
        for batch in np.array_split(
            full_nodes, len(full_nodes) // _get_batch_size(points) + 1
        ):
            graph[batch, : settings.degree] = robust_prune(
                points, batch, graph[batch], settings
            )
        graph[full_nodes, settings.degree :] = -1


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build a Euclidean neighbour graph over distinct points, inserting them in the given order.

    Pruning caps a node at ``degree`` edges, and it can exceed that by about 50% before it is pruned again.
    """
    graph = np.full(
        (len(points), settings.degree + settings.degree // 2 + 1), -1, np.int32
    )
    half_sq_norms = (points * points).sum(axis=1) / 2
    beam_width = max(settings.build_beam, settings.degree)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = np.arange(
            n_inserted,
            min(
                n_inserted + min(n_inserted // 4 + 1, _get_batch_size(points)),
                len(points),
            ),
        )
        candidates = _search_batch(
            points[:n_inserted],
            graph,
            half_sq_norms[:n_inserted],
            points[new_nodes],
            beam_width,
        )
        graph[new_nodes, : settings.degree] = robust_prune(
            points, new_nodes, candidates, settings
        )
        _add_reverse_edges(points, graph, new_nodes, settings)
        n_inserted += len(new_nodes)
    return graph
