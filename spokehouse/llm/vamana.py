"""A flat Vamana proximity graph over the unit vectors of one shard, based on Subramanya et al. (2019).

Each step is vectorized over a batch of points. A graph is a matrix with one row of out-neighbours per point,
padded with -1.
"""

import numpy as np

from spokehouse.llm.arrays import lengths_to_offsets, get_run_offsets, spans

# A candidate is pruned if it is this many times closer to a selected neighbour than to the source point.
ALPHA = 1.2
# Searches start from up to this many medoids, because a single one may lie in a cluster with no outgoing edges.
MAX_ENTRY_POINTS = 8
# An edge is short if its squared length is below this fraction of the remaining squared distance to the query.
SHORT_EDGE = 0.15
# Range search expands the points within this multiple of the squared radius.
RANGE_EXPANSION_FACTOR = 1.5
_PAIR_BATCH_SIZE = 1 << 10
_POINT_BATCH_SIZE = 256


def paired_dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the dot product of `left[left_indices[i]]` and `right[right_indices[i]]` for each i."""
    dots = np.empty(len(left_indices), left.dtype)
    for start in range(0, len(left_indices), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        dots[batch] = np.vecdot(
            left.take(left_indices[batch], axis=0),
            right.take(right_indices[batch], axis=0),
        )
    return dots


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the medoid indices of up to `MAX_ENTRY_POINTS` clusters seeded by farthest-point sampling."""
    seeds = [0]
    while len(seeds) < MAX_ENTRY_POINTS:
        seeds.append((points @ points[seeds].T).max(axis=1).argmin())
    cluster_ids = (points @ points[seeds].T).argmax(axis=1)
    clusters = (
        np.flatnonzero(cluster_ids == cluster_id)
        for cluster_id in np.unique(cluster_ids)
    )
    return np.array(
        [
            members[np.argmax(points[members] @ points[members].sum(axis=0))]
            for members in clusters
        ]
    )


def _encode_beam_entries(similarities: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
    """Pack entries into integers that sort by similarity. The low 32 bits hold the point id and an unexpanded flag (bit 0)."""
    return (
        (similarities + np.float32(2)).view(np.int32).astype(np.int64) << 32
        | point_ids << 1
        | 1
    )


def greedy_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Run a beam search from the medoids for each query. Return each point's similarity, or -inf if it was not visited.

    The search expands the best unexpanded point among the top `beam_width` visited so far, until none remain. It follows
    a short edge only if that is the best improving move; otherwise a dense cluster along the path would fill the beam.
    """
    entry_points = find_medoids(points)
    active_queries = np.arange(len(queries))
    width = len(points) + 1
    # The -1 padding maps to column 0, which is marked as visited.
    scores = np.full((len(queries), width), -np.inf, np.float32)
    scores[:, entry_points + 1], scores[:, 0] = queries @ points[entry_points].T, 0
    is_unvisited = (scores == -np.inf).ravel()
    edge_lengths = 1 - np.vecdot(points[graph], points[:, None])
    beams = np.sort(_encode_beam_entries(scores[:, entry_points + 1], entry_points))[
        :, : -beam_width - 1 : -1
    ]
    while len(active_queries):
        best = np.arange(len(active_queries)), np.argmax(beams & 1, axis=1)
        beams[best] -= 1
        current = (beams[best] & 0xFFFFFFFF) >> 1
        neighbours = graph[current]
        flat_indices = neighbours + (active_queries * width + 1)[:, None]
        unvisited = np.flatnonzero(is_unvisited.take(flat_indices))
        flat_indices = flat_indices.take(unvisited)
        point_ids = neighbours.take(unvisited)
        similarities = paired_dot_products(
            queries, flat_indices // width, points, point_ids
        )
        scores.ravel()[flat_indices], is_unvisited[flat_indices] = similarities, False

        candidates = np.zeros(neighbours.shape, np.int64)
        candidates.ravel()[unvisited] = _encode_beam_entries(similarities, point_ids)
        is_short = edge_lengths[current] < SHORT_EDGE * (
            1 - scores[active_queries, current + 1, None]
        )
        candidates[
            is_short
            & (candidates < np.maximum(candidates.max(axis=1), beams[best])[:, None])
        ] = 0
        beams = np.sort(np.hstack([beams, candidates]))[:, : -beam_width - 1 : -1]
        is_active = (beams & 1).any(axis=1)
        active_queries = active_queries[is_active]
        beams = beams[is_active]
    return scores[:, 1:]


def robust_prune(
    points: np.ndarray, sources: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select each source's out-neighbours: the nearest candidates not occluded by a closer selected neighbour."""
    neighbours = np.full((len(sources), degree), -1)
    for start in range(0, len(sources), _POINT_BATCH_SIZE):
        batch = slice(start, start + _POINT_BATCH_SIZE)
        candidate_ids = candidates[batch]
        distances = np.where(
            candidate_ids >= 0,
            1 - np.einsum("ijk,ik->ij", points[candidate_ids], points[sources[batch]]),
            np.inf,
        )
        distance_order = np.argsort(distances, axis=1)
        candidate_ids = np.take_along_axis(candidate_ids, distance_order, 1)
        distances = np.take_along_axis(distances, distance_order, 1)
        vectors = points[candidate_ids]
        # For unit vectors, half the squared distance equals one minus the similarity.
        occludes = (
            ALPHA**2 * (1 - vectors @ vectors.transpose(0, 2, 1)) + 1e-6
            < distances[:, None, :]
        )
        is_selected = candidate_ids >= 0
        for rank in range(candidate_ids.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                is_selected[:, rank, None] & occludes[:, rank, rank + 1 :]
            )
        selected = np.take_along_axis(
            np.where(is_selected, candidate_ids, -1),
            np.argsort(~is_selected, axis=1, kind="stable")[:, :degree],
            1,
        )
        neighbours[batch, : selected.shape[1]] = selected
    return neighbours


def build_padded_adjacency(
    sources: np.ndarray,
    targets: np.ndarray,
    n_points: int,
    max_degree: int | None = None,
) -> np.ndarray:
    """Build a graph of `n_points` points from edges sorted by source. If `max_degree` is set, truncate each row to it."""
    counts = np.bincount(sources, minlength=n_points)
    columns = spans(np.zeros_like(counts), counts)
    graph = np.full((n_points, max_degree or max(counts.max(), 1)), -1)
    in_bounds = columns < graph.shape[1]
    graph[sources[in_bounds], columns[in_bounds]] = targets[in_bounds]
    return graph


def build_graph(points: np.ndarray, degree: int, beam_width: int) -> np.ndarray:
    """Build the graph in batches of increasing size: search for each point, prune its candidates and add reverse edges."""
    graph = np.full((len(points), degree), -1)
    pending = np.delete(np.arange(len(points)), find_medoids(points))
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(points) - len(pending), _POINT_BATCH_SIZE)]
        )
        scores = greedy_search(points, graph, points[batch], beam_width)
        nearest = np.argpartition(-scores, min(2 * degree, len(points)) - 1, axis=1)[
            :, : 2 * degree
        ]
        candidates = np.where(
            np.take_along_axis(scores, nearest, 1) > -np.inf, nearest, -1
        )
        graph[batch] = robust_prune(points, batch, candidates, degree)

        columns, rows = np.nonzero(graph[batch].T >= 0)
        target_order = np.argsort(graph[batch[rows], columns], kind="stable")
        targets = graph[batch[rows], columns][target_order]
        sources = batch[rows][target_order]
        unique_targets = targets[get_run_offsets(targets)[:-1]]
        merged = -np.sort(
            -np.hstack(
                [graph, build_padded_adjacency(targets, sources, len(points), degree)]
            )[unique_targets],
            axis=1,
        )
        graph[unique_targets], exceeds_degree = (
            merged[:, :degree],
            merged[:, degree] >= 0,
        )
        max_width = (merged >= 0).sum(axis=1).max()
        graph[unique_targets[exceeds_degree]] = robust_prune(
            points,
            unique_targets[exceeds_degree],
            merged[exceeds_degree, :max_width],
            degree,
        )
    return graph


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    query_point_ids: np.ndarray,
    beam_width: int,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, point) pairs found with a similarity of at least `min_similarity`.

    After the greedy search, a breadth-first expansion follows edges in both directions from every point in or near
    range until it finds no more. The beam width therefore does not limit a query with thousands of matches.
    `query_point_ids` holds each query's own index in `points`, or -1 if it has none, and also seeds the expansion.
    """
    scores = greedy_search(points, graph, queries, beam_width)
    scores[query_point_ids >= 0, query_point_ids[query_point_ids >= 0]] = 1
    sources = np.nonzero(graph >= 0)[0]
    targets = graph[graph >= 0]
    edges = np.unique(
        np.append(sources * len(points) + targets, targets * len(points) + sources)
    )
    degrees = np.bincount(edges // len(points), minlength=len(points))
    neighbours = edges % len(points)
    starts = lengths_to_offsets(degrees)

    expansion_threshold = 1 - RANGE_EXPANSION_FACTOR * (1 - min_similarity)
    rows, columns = np.nonzero(scores >= expansion_threshold)
    while len(rows):
        reached = np.zeros(scores.shape, bool)
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            query_ids = rows[start : start + _PAIR_BATCH_SIZE]
            point_ids = columns[start : start + _PAIR_BATCH_SIZE]
            reached[
                np.repeat(query_ids, degrees[point_ids]),
                neighbours[spans(starts[point_ids], degrees[point_ids])],
            ] = True
        rows, columns = np.nonzero(reached & (scores == -np.inf))
        scores[rows, columns] = similarities = paired_dot_products(
            queries, rows, points, columns
        )
        rows = rows[similarities >= expansion_threshold]
        columns = columns[similarities >= expansion_threshold]
    return np.nonzero(scores >= min_similarity)
