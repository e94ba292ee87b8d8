"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np


def connected_components(num_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def smallest(ids):
    return min((row_id for row_id in ids if row_id is not None), default=None)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_groups(rows, width, threshold):
    """Return (ID, shingle count, minimum ID in the component, component size) for each row."""
    shingle_sets = [shingles(row[1], width) for row in rows]
    inverted_index = defaultdict(list)
    for index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair for indices in inverted_index.values() for pair in combinations(indices, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = connected_components(len(rows), edges)
    return [
        (
            row[0],
            len(shingle_set),
            smallest(rows[member][0] for member in component),
            len(component),
        )
        for row, shingle_set, component in zip(rows, shingle_sets, components)
    ]


def remove_repeated_spans(texts, width):
    """Yield (removed spans, remaining bytes) for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[start : start + width])
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            if counts[hash(text[start : start + width])] > 1:
                removed_mask[start : start + width] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def cosine_links(rows, threshold):
    """Return (ID, degree, minimum ID in the component) for each (ID, embedding, label) row."""
    blocks, edges = defaultdict(list), []
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            blocks[label, len(vector)].append(index)
    for indices in blocks.values():
        vectors = np.array([rows[index][1] for index in indices], np.float32).astype(
            float
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(np.triu(vectors @ vectors.T >= threshold, 1))
        ]
    degrees = Counter(node for edge in edges for node in edge)
    components = connected_components(len(rows), edges)
    return [
        (row[0], degrees[i], smallest(rows[j][0] for j in components[i]))
        for i, row in enumerate(rows)
    ]


def top_k(queries, corpus, k):
    """Yield (query ID, rank, ID, score) for each query's top k matches, given rows of (ID, {term: weight})."""
    for query_id, query in queries:
        candidates = (
            (doc_id, vector) for doc_id, vector in corpus if doc_id != query_id
        )
        scores = [
            (-sum(query.get(t, 0) * w for t, w in vector.items()), doc_id)
            for doc_id, vector in candidates
        ]
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        )


def maximal_segments(scores, offset=0):
    """Find the maximum-sum segment, preferring the shortest on ties, then recurse to its left and right."""
    ranges = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        ranges, key=lambda r: (sum(scores[r[0] : r[1]]), r[0] - r[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *maximal_segments(scores[:a], offset),
        (offset + a, offset + b),
        *maximal_segments(scores[b:], offset + b),
    ]
