"""Exact top-k search by integer inner product with MaxScore (Turtle and Flood, 1995).

Each query term has an upper bound on its score contribution. Terms whose combined bounds cannot exceed the current
k-th best score are non-essential: a vector is a candidate only if it is in the posting list of an essential term,
and the other posting lists are probed only while it can still enter the top k. Weights may be negative.

The corpus is partitioned into shards and the queries into blocks. Each task searches one shard for one block, and
the per-shard results are merged. Neither side is broadcast.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.arrays import flatten_lists, get_parent_indices, get_run_offsets
from spokehouse.llm.frames import Batches, Columns, map_groups

# Vectors are scanned in geometrically growing windows. The essential terms are recomputed for each window.
FIRST_WINDOW, WINDOW_GROWTH = 512, 8


class _Postings(NamedTuple):
    """The slice of a term's posting list within one window. `factor` is the term's weight in the query."""

    vectors: np.ndarray
    weights: np.ndarray
    factor: int


class Shard:
    """An inverted index of sparse vectors. The input vectors must be sorted by `ids`."""

    def __init__(
        self,
        ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ):
        self.ids = ids
        order = np.argsort(terms, kind="stable")
        self._vectors = get_parent_indices(offsets)[order]
        self._weights = weights[order]
        term_offsets = get_run_offsets(terms[order])
        self._terms = terms[order[term_offsets[:-1]]]
        self._highest = np.maximum.reduceat(self._weights, term_offsets[:-1])
        self._lowest = np.minimum.reduceat(self._weights, term_offsets[:-1])
        self._edges = [0]
        while self._edges[-1] < len(ids):
            self._edges.append(
                min(len(ids), max(FIRST_WINDOW, WINDOW_GROWTH * self._edges[-1]))
            )
        boundary_keys = np.add.outer(
            np.arange(len(self._terms)) * len(ids), self._edges
        )
        self._cuts = np.searchsorted(
            get_parent_indices(term_offsets) * len(ids) + self._vectors, boundary_keys
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, skip_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k vectors by descending score, excluding those with `skip_id`."""
        _, term_indices, query_positions = np.intersect1d(
            self._terms, terms, assume_unique=True, return_indices=True
        )
        factors = weights[query_positions]
        bounds = np.maximum(
            np.maximum(
                factors * self._highest[term_indices],
                factors * self._lowest[term_indices],
            ),
            0,
        )
        order = np.argsort(bounds)
        term_indices, factors, cum_bounds = (
            term_indices[order],
            factors[order].tolist(),
            np.cumsum(bounds[order]),
        )

        top_indices = np.empty(0, np.int64)
        top_scores = np.empty(0, np.int64)
        for window, (start, end) in enumerate(zip(self._edges, self._edges[1:])):
            ranges = self._cuts[term_indices, window : window + 2].tolist()
            postings = [
                _Postings(self._vectors[a:b], self._weights[a:b], f)
                for (a, b), f in zip(ranges, factors)
            ]
            threshold = int(top_scores[-1]) if len(top_indices) == k else None
            hits, scores = _search_window(postings, cum_bounds, threshold, start, end)
            eligible = self.ids[hits] != skip_id
            top_indices = np.append(top_indices, hits[eligible])
            top_scores = np.append(top_scores, scores[eligible])
            ranking = np.lexsort((top_indices, -top_scores))[:k]
            top_indices = top_indices[ranking]
            top_scores = top_scores[ranking]
        return self.ids[top_indices], top_scores


def _search_window(
    postings: list[_Postings],
    cum_bounds: np.ndarray,
    threshold: int | None,
    start: int,
    end: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the vectors in `[start, end)` that score above `threshold`.

    `cum_bounds[i]` is an upper bound on the total contribution of terms 0 to i. Ties with the threshold are
    pruned, since earlier windows have smaller ids and win the tie-break.
    """
    # While a score of 0 can enter the top k, vectors with none of the query terms are candidates too.
    full_scan = threshold is None or threshold < 0
    n_non_essential = (
        0 if full_scan else int(np.searchsorted(cum_bounds, threshold, side="right"))
    )
    scores = np.zeros(end - start, np.int64)
    is_candidate = np.full(end - start, full_scan)
    for vectors, weights, factor in postings[n_non_essential:]:
        positions = slice(None) if len(vectors) == end - start else vectors - start
        scores[positions] += factor * weights
        is_candidate[positions] = True

    candidates = np.flatnonzero(is_candidate)
    scores = scores[is_candidate]
    for term_index in reversed(range(n_non_essential)):
        competitive = np.flatnonzero(scores + cum_bounds[term_index] > threshold)
        candidates = candidates[competitive]
        scores = scores[competitive]
        vectors, weights, factor = postings[term_index]
        if len(vectors) == end - start:
            scores += factor * weights[candidates]
        elif len(vectors):
            positions = np.minimum(
                np.searchsorted(vectors, start + candidates), len(vectors) - 1
            )
            scores += np.where(
                vectors[positions] == start + candidates, factor * weights[positions], 0
            )
    above_threshold = slice(None) if threshold is None else scores > threshold
    return start + candidates[above_threshold], scores[above_threshold]


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert `vec_id` and `embedding` to sparse vectors: `id`, `terms` (indices) and `weights` (`floor(scale * x)`).

    Components that are null, non-finite or too large for 64 bits become null weights, so `top_k` skips the vector.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < float(1 << 62), F.floor(scaled))

    terms = F.transform("embedding", lambda _, position: position)
    return embeddings.select("vec_id", terms, F.transform("embedding", quantize)).toDF(
        "id", "terms", "weights"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_well_formed(vector: Column) -> Column:
        terms = vector["terms"]
        weights = vector["weights"]
        size = F.size(vector["terms"])
        lengths = F.array(
            *map(
                F.size,
                (
                    F.array_distinct(F.array_compact(terms)),
                    F.array_compact(weights),
                    weights,
                ),
            )
        )
        max_abs = F.greatest(
            F.array_max(weights).cast("double"),
            -F.array_min(weights).cast("double"),
            F.lit(0.0),
        )
        # Within this bound, neither a score nor a sum of bounds can overflow.
        return (lengths == F.array(size, size, size)) & (
            max_abs * max_abs * size < float(1 << 62)
        )

    typed_vectors = vectors.selectExpr(
        "bigint(id)", "CAST(terms AS array<bigint>)", "CAST(weights AS array<bigint>)"
    )
    # Wrap the vector in a single-element array so it is evaluated once, however often the predicate references it.
    is_valid = F.forall(F.array(F.struct("terms", "weights")), is_well_formed)
    return typed_vectors.toDF("id", "terms", "weights").where(
        F.isnotnull("id") & is_valid
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    postings_per_shard: int = 1 << 20,
    postings_per_block: int = 1 << 19,
) -> DataFrame:
    """Return the top k vectors by inner product for each query, as `query_id`, 1-based `rank`, `id` and `score`.

    Both inputs hold sparse vectors: an integer `id`, distinct integer `terms`, and their integer `weights`. Missing
    terms have weight 0. Ties go to the smaller id, and all candidates are returned if there are fewer than k. With
    `exclude_self`, corpus rows with the query's id are excluded. Duplicate corpus rows are ranked separately,
    while queries are deduplicated. Other columns are ignored.

    A row is dropped if it contains a null, its arrays do not match, or its weights could overflow a 64-bit score.
    """
    queries = _filter_valid_vectors(queries).distinct()
    corpus = _filter_valid_vectors(corpus)
    inputs = corpus.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True))
    )
    posting_counts = dict(
        inputs.groupBy("is_query").agg(F.sum(F.size("terms") + 1)).collect()
    )
    n_shards = math.ceil(posting_counts.get(False, 1) / postings_per_shard)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(posting_counts.get(True, 1) / postings_per_block),
        math.ceil(parallelism / n_shards),
    )

    row_hash = F.xxhash64("id", "terms", "weights")
    shard = F.pmod(F.xxhash64(row_hash, F.spark_partition_id()), F.lit(n_shards))
    block = F.pmod(row_hash, F.lit(n_blocks))
    corpus_tile_ids = F.sequence(
        F.col("shard") * n_blocks, F.col("shard") * n_blocks + (n_blocks - 1)
    )
    query_tile_ids = F.sequence(
        block, F.lit(n_shards * n_blocks - 1).cast("long"), F.lit(n_blocks).cast("long")
    )
    tile = F.explode(
        F.when(F.col("is_query"), query_tile_ids).otherwise(corpus_tile_ids)
    )
    tiles = inputs.withColumn("shard", shard).select(
        *inputs.columns, row_hash.alias("identity"), tile.alias("tile")
    )

    def search_tile(batches: Batches) -> Iterator[Columns]:
        rows = pa.concat_batches(list(batches))
        n_vectors = rows["is_query"].false_count
        vectors = rows.slice(0, n_vectors)
        query_rows = rows.slice(n_vectors)
        if not len(vectors) or not len(query_rows):
            return
        index = Shard(
            vectors["id"].to_numpy(),
            flatten_lists(vectors["terms"])[0],
            *flatten_lists(vectors["weights"]),
        )
        results = [
            index.search(
                terms.values.to_numpy(),
                weights.values.to_numpy(),
                k,
                qid.as_py() if exclude_self else None,
            )
            for qid, terms, weights in zip(
                query_rows["id"], query_rows["terms"], query_rows["weights"]
            )
        ]
        indices = np.repeat(
            np.arange(len(query_rows)), [len(ids) for ids, _ in results]
        )
        yield query_rows["id"].take(indices), query_rows["identity"].take(
            indices
        ), *map(np.concatenate, zip(*results))

    schema = "query_id long, identity long, id long, score long"
    hits = map_groups(
        tiles,
        "tile",
        search_tile,
        schema,
        order=["is_query", "id"],
        tasks=min(n_shards * n_blocks, 64 * parallelism),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "identity").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )
