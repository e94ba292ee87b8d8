"""Near-duplicate embedding detection using range search over a proximity graph built in overlapping shards.

1. Identical vectors are deduplicated into one node. The nodes of each label are partitioned into bounded-size
   shards by hierarchical k-means. Each node is indexed in its two nearest shards and probes a few more.
2. Each shard builds a robust-pruned graph (`vamana`), and each node's adjacency lists are merged.
3. In every shard it probes, a node searches the merged graph starting from the shard's medoids.
4. Each candidate pair is verified in double precision, so there are no false positives.
5. Recall is estimated by comparing a sample of nodes with all others. If it is too low, the search is retried
   with more probes and a wider beam.

Links are counted and merged into components within each task. Pairs are never materialized, however large a
cluster of duplicates is.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    flatten_lists,
    build_list_array,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    get_run_offsets,
)
from spokehouse.llm.frames import (
    Batches,
    Columns,
    BroadcastModel,
    join_document_lookup,
    pack_passthrough_columns,
    map_batches,
    map_groups,
    unpacked,
)
from spokehouse.llm.vamana import (
    build_graph,
    build_padded_adjacency,
    paired_dot_products,
    range_search,
)
from spokehouse.operators.components import find_component_roots
from spokehouse.scratch import Scratch, materialize, materialize_with_metrics

log = logging.getLogger(__name__)

OVERLAP = 2
MAX_FAN_OUT = 256
SAMPLES_PER_CLUSTER = 32
NODES_PER_TASK = 200_000

_KMEANS_STEPS = 8
_QUERY_BATCH_SIZE = 512
# Candidate search runs in single precision, so allow this much rounding error.
_SIMILARITY_TOLERANCE = 1e-4
# A node's role in a shard: query only, indexed member, or primary (home) member.
# Each role implies the preceding ones, and each node has exactly one home shard.
_ASKING, _MEMBER, _HOME = range(3)


@dataclass(frozen=True)
class GraphSearchConfig:
    """Search parameters: target members per shard, shards probed per node, graph out-degree and beam width."""

    shard_size: int = 1500
    probes: int = 3
    degree: int = 24
    beam: int = 32


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as float64, scaled by a power of two to avoid overflow or underflow when squared."""
    vectors = (
        flatten_lists(batch["embedding"])[0].astype(np.float64).reshape(len(batch), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _compute_cosine_similarities(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    norm_products = (
        np.linalg.norm(left, axis=1)[left_idx]
        * np.linalg.norm(right, axis=1)[right_idx]
    )
    return paired_dot_products(left, left_idx, right, right_idx) / norm_products


def _split_by_flag(
    batches: Batches, flag_column: str
) -> tuple[list[pa.RecordBatch], Batches]:
    """Split a group sorted by a flag (true first) into a list of flagged batches and an iterator over the rest."""
    flagged = []
    for batch in batches:
        flagged.append(batch.slice(0, batch[flag_column].true_count))
        if batch[flag_column].false_count:
            return flagged, chain([batch.slice(batch[flag_column].true_count)], batches)
    return flagged, batches


def _slice_query_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(batch), _QUERY_BATCH_SIZE)
        )


def _compute_jittered_similarities(
    batch: pa.RecordBatch, centroids: np.ndarray
) -> np.ndarray:
    """Compute centroid similarities, with jitter to spread same-direction vectors evenly over identical centroids."""
    jitter = mix64(
        batch["draw"].to_numpy().view(np.uint64)[:, None]
        + np.arange(len(centroids), dtype=np.uint64)
    )
    return _normalize_vectors(_vectors(batch)) @ centroids.T + jitter * (
        _SIMILARITY_TOLERANCE / 2.0**64
    )


def _cluster_and_assign(
    batches: Batches, threshold: float, probes: int
) -> Iterator[Columns]:
    """Fit k-means on the sample rows at the start of the group, then assign the remaining rows to the new shards."""
    sample_batches, node_batches = _split_by_flag(batches, "is_sample")
    sample = pa.concat_batches(sample_batches)
    points = _normalize_vectors(_vectors(sample))
    centroids = points[: sample["clusters"][0].as_py()]
    for _ in range(_KMEANS_STEPS):
        sums = centroids * 1e-3
        np.add.at(
            sums,
            _compute_jittered_similarities(sample, centroids).argmax(axis=1),
            points,
        )
        centroids = _normalize_vectors(sums)

    for batch in _slice_query_batches(node_batches):
        similarities = _compute_jittered_similarities(batch, centroids)
        parent_role = batch["role"].to_numpy()[:, None]
        ranks = np.argsort(np.argsort(-similarities, axis=1), axis=1)
        roles = np.where(
            ranks == 0,
            parent_role,
            np.where((ranks < OVERLAP) & (parent_role == _HOME), _MEMBER, _ASKING),
        )
        # Reduce fan-out outside a node's home shard so that its replicas do not multiply at every level.
        is_near = ranks < np.maximum(max(probes, OVERLAP) - (_HOME - parent_role), 1)
        # A dense cluster spanning several shards has all their centroids in range, so its nodes probe each of them.
        rows, clusters = np.nonzero(is_near | (similarities >= threshold))
        shards = mix64(
            batch["shard"].to_numpy().view(np.uint64)[rows]
            + clusters.view(np.uint64)
            + 1
        ).view(np.int64)
        yield *batch.select(["node", "draw", "copies", "embedding"]).take(
            rows
        ).columns, shards, roles[rows, clusters]


def _assign_shards(
    nodes: DataFrame, threshold: float, search: GraphSearchConfig, tasks: int
) -> DataFrame:
    """Assign nodes to shards, returning one row per node and `shard` with the node's `role` in that shard."""
    pending = nodes.selectExpr(
        "node", "draw", "copies", "embedding", "space AS shard", f"{_HOME} AS role"
    )
    finalized = pending.limit(0)
    while True:
        sizes = (
            pending.where(F.col("role") >= _MEMBER)
            .groupBy("shard")
            .agg(F.count("*").alias("n"), F.min("draw"))
        )
        splits = sizes.where(F.col("n") > 2 * search.shard_size).select(
            "shard",
            F.least(
                F.ceil(OVERLAP * F.col("n") / search.shard_size), F.lit(MAX_FAN_OUT)
            ).alias("clusters"),
            F.ceil(F.col("n") / NODES_PER_TASK).alias("parts"),
            F.col("n"),
            F.col("min(draw)").alias("first_draw"),
        )
        splits, metrics = materialize_with_metrics(splits, shards=F.count("*"))
        if not metrics["shards"]:
            return finalized.union(pending)
        finalized = finalized.unionByName(
            join_document_lookup(pending, splits, "shard", "anti")
        )

        # A large shard is processed in several parts, each of which fits the same centroids to the same sample.
        oversized = join_document_lookup(pending, splits, "shard", "inner")
        is_sampled = F.pmod(
            F.xxhash64("draw", "shard"), "n"
        ) < SAMPLES_PER_CLUSTER * F.col("clusters")
        sample = oversized.where(
            (F.col("role") >= _MEMBER)
            & (is_sampled | (F.col("draw") == F.col("first_draw")))
        )
        sample = sample.selectExpr(
            "*", "true AS is_sample", "explode(sequence(0, parts - 1)) AS part"
        )
        clustering_input = sample.union(
            oversized.selectExpr("*", "false AS is_sample", "pmod(draw, parts) AS part")
        )
        assignments = map_groups(
            clustering_input.withColumn("part", F.xxhash64("shard", "part")),
            "part",
            lambda batches: _cluster_and_assign(batches, threshold, search.probes),
            pending.schema.toDDL(),
            [F.desc("is_sample"), "draw"],
            tasks,
        )
        pending = materialize(assignments)


def _build_shard_graph(
    batches: Batches, search: GraphSearchConfig
) -> Iterator[Columns]:
    members = pa.concat_batches(list(batches))
    graph = build_graph(
        _normalize_vectors(_vectors(members)), search.degree, search.beam
    )
    neighbours = build_list_array(
        members["node"].to_numpy()[graph[graph >= 0]],
        lengths_to_offsets((graph >= 0).sum(axis=1)),
    )
    yield members["node"], members["shard"], members["role"], neighbours


class _ShardSearch:
    """Search the merged graph restricted to one shard's members, accumulating their link counts and components."""

    def __init__(self, members: pa.RecordBatch, threshold: float, beam: int):
        self._members = members
        self._threshold = threshold
        self._beam = beam
        self._nodes = members["node"].to_numpy()
        self._vectors = _vectors(members)
        neighbours, offsets = flatten_lists(members["neighbours"])
        targets = self._positions(neighbours)
        self._graph = build_padded_adjacency(
            get_parent_indices(offsets)[targets >= 0],
            targets[targets >= 0],
            len(members),
        )
        self._links, self._groups = np.zeros(len(members), np.int64), self._nodes.copy()

    def _positions(self, nodes: np.ndarray) -> np.ndarray:
        return pc.index_in(nodes, self._members["node"]).fill_null(-1).to_numpy()

    def _met_before(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return a mask of query-member pairs that also occur in a lower-numbered shard and are counted there."""
        member_shards, member_offsets = flatten_lists(self._members["member_of"])
        probed_shards, probe_offsets = flatten_lists(queries["asks_in"])
        in_lower_shard = np.zeros((len(queries), len(self._members)), bool)
        for shard in np.intersect1d(
            member_shards[member_shards < self._members["shard"][0].as_py()],
            probed_shards,
        ):
            in_lower_shard[
                np.ix_(
                    get_parent_indices(probe_offsets)[probed_shards == shard],
                    get_parent_indices(member_offsets)[member_shards == shard],
                )
            ] = True
        return in_lower_shard

    def ask(self, queries: pa.RecordBatch) -> Columns:
        """Return each matched query's `node`, its `links` in this shard, and its matches' component as `other`."""
        nodes = queries["node"].to_numpy()
        vectors = _vectors(queries)
        query_positions = self._positions(nodes)
        min_similarity = self._threshold - _SIMILARITY_TOLERANCE
        query_idx, member_idx = range_search(
            _normalize_vectors(self._vectors),
            self._graph,
            _normalize_vectors(vectors),
            query_positions,
            self._beam,
            min_similarity,
        )
        # Count each pair once for both endpoints: when the node with the higher `draw` finds the other.
        should_count = (
            queries["draw"].to_numpy()[query_idx]
            > self._members["draw"].to_numpy()[member_idx]
        )
        should_count &= ~self._met_before(queries)[query_idx, member_idx]
        query_idx = query_idx[should_count]
        member_idx = member_idx[should_count]
        verified = (
            _compute_cosine_similarities(vectors, query_idx, self._vectors, member_idx)
            >= self._threshold
        )
        query_idx = query_idx[verified]
        member_idx = member_idx[verified]

        np.add.at(self._links, member_idx, queries["copies"].to_numpy()[query_idx])
        run_offsets = get_run_offsets(query_idx)
        for start, end in pairwise(run_offsets):
            if (
                len(matched_groups := np.unique(self._groups[member_idx[start:end]]))
                > 1
            ):
                self._groups[np.isin(self._groups, matched_groups)] = matched_groups[0]
        link_counts = np.add.reduceat(
            self._members["copies"].to_numpy()[member_idx], run_offsets[:-1]
        )
        return (
            nodes[query_idx[run_offsets[:-1]]],
            link_counts,
            self._groups[member_idx[run_offsets[:-1]]],
        )

    def totals(self) -> Columns:
        """Return `node`, `links` and `other` for the members matched by any query."""
        has_links = self._links > 0
        return self._nodes[has_links], self._links[has_links], self._groups[has_links]


def _find_links(
    nodes: DataFrame, threshold: float, search: GraphSearchConfig, tasks: int
) -> DataFrame:
    """Return partial `links` counts per `node`, with enough edges to `other` nodes to connect its component."""
    assignments = _assign_shards(nodes, threshold, search, tasks).withColumn(
        "is_member", F.col("role") >= _MEMBER
    )
    schema = "node long, shard long, role int, neighbours array<long>"
    adjacency = map_groups(
        assignments.where("is_member"),
        "shard",
        lambda batches: _build_shard_graph(batches, search),
        schema,
        ["draw"],
        tasks,
    )
    query_only = assignments.where("NOT is_member").select("node", "shard", "role")
    merged_graph = (
        adjacency.unionByName(query_only, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            ),
            F.collect_list(F.when(F.col("role") >= _MEMBER, F.col("shard"))).alias(
                "member_of"
            ),
            F.collect_list("shard").alias("asks_in"),
        )
    )

    def search_shard(batches: Batches) -> Iterator[Columns]:
        members, non_members = _split_by_flag(batches, "is_member")
        if sum(map(len, members)):
            searcher = _ShardSearch(pa.concat_batches(members), threshold, search.beam)
            yield from map(
                searcher.ask, _slice_query_batches(chain(members, non_members))
            )
            yield searcher.totals()

    schema = "node long, links long, other long"
    return map_groups(
        assignments.join(merged_graph, "node"),
        "shard",
        search_shard,
        schema,
        [F.desc("is_member"), "draw"],
        tasks,
    )


def _count_exact_links(
    nodes: DataFrame, threshold: float, audit_size: int
) -> DataFrame:
    """Count the `true_links` of a sample of nodes by brute-force comparison with every node."""
    sample = (
        nodes.select("node", "space", "embedding")
        .orderBy(F.xxhash64("embedding"))
        .limit(audit_size)
        .toArrow()
    )
    broadcast_sample = BroadcastModel(nodes.sparkSession, lambda: sample)

    def count_links(batches: Batches) -> Iterator[Columns]:
        audit_sample = broadcast_sample.get()
        spaces = audit_sample["space"].to_numpy()
        link_counts = np.zeros(len(audit_sample), np.int64)
        for batch in batches:
            for space in np.intersect1d(spaces, batch["space"].to_numpy()):
                query_idx = np.flatnonzero(spaces == space)
                candidates = batch.filter(batch["space"].to_numpy() == space)
                queries = audit_sample.take(query_idx).combine_chunks().to_batches()[0]
                left = _vectors(queries)
                right = _vectors(candidates)
                norm_products = np.outer(
                    np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
                )
                is_not_self = (
                    queries["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
                )
                link_counts[query_idx] += (
                    (left @ right.T / norm_products >= threshold) & is_not_self
                ) @ candidates["copies"].to_numpy()
        yield audit_sample["node"].to_numpy()[link_counts > 0], link_counts[
            link_counts > 0
        ]

    return map_batches(
        nodes.select("node", "space", "copies", "embedding"),
        count_links,
        "node long, true_links long",
    )


def _estimate_recall(found_links: DataFrame, ground_truth: DataFrame) -> float:
    """The share of the audited links that were found, or the mean share per node if a clump makes that the lower."""
    link_counts = (
        found_links.unionByName(ground_truth, allowMissingColumns=True)
        .groupBy("node")
        .sum("links", "true_links")
    )
    audited = (
        link_counts.toDF("node", "found", "all_links").where("all_links > 0").fillna(0)
    )
    return audited.selectExpr(
        "least(1D, sum(found) / sum(all_links), avg(found / all_links))"
    ).first()[0]


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    search: GraphSearchConfig = GraphSearchConfig(),
    min_recall: float = 0.95,
    audit_size: int = 1000,
    attempts: int = 4,
    keep: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Link vectors of the same label and dimension whose cosine similarity is at least `threshold`.

    Expects the columns `vec_id`, `embedding` and `label`. Each output row has `n_links` (the number of other rows
    directly linked to it), `component_id` (the smallest id in its connected component), `kept` (whether that is
    its own id) and `audited_recall` (the recall of the whole search, measured on `audit_size` vectors). The search
    is widened on each retry, and raises `RuntimeError` if it does not reach `min_recall` within `attempts` tries.

    A vector that is null, empty or zero, contains a null or non-finite value, or has a null label is never
    linked. Duplicate rows are linked to each other. Rows that share an id are treated as separate vectors, and
    other columns are ignored. Centroids are fitted to at most `SAMPLES_PER_CLUSTER` vectors each, on average.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    # Two independent hashes identify a vector. The first doubles as a pseudorandom sort key (`draw`).
    fingerprint = F.struct(
        *(
            F.xxhash64(F.lit(seed), "label", "embedding").alias(f"h{seed}")
            for seed in (1, 2)
        )
    )
    rows = embeddings.select(
        pack_passthrough_columns(keep),
        "vec_id",
        F.when(is_valid, fingerprint).alias("identity"),
    )
    valid_embeddings = embeddings.where(is_valid).select(
        fingerprint.alias("identity"),
        F.xxhash64("label", F.size("embedding")).alias("space"),
        "embedding",
        "vec_id",
    )
    nodes = valid_embeddings.groupBy("identity", "space", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )

    with Scratch(embeddings.sparkSession) as scratch:
        nodes = nodes.select(
            "*",
            F.monotonically_increasing_id().alias("node"),
            F.col("identity.h1").alias("draw"),
        )
        nodes, metrics = materialize_with_metrics(nodes, nodes=F.count("*"))
        ground_truth = materialize(_count_exact_links(nodes, threshold, audit_size))
        for _ in range(attempts):
            found_links = materialize(
                _find_links(
                    nodes,
                    threshold,
                    search,
                    metrics["nodes"] // (10 * search.shard_size),
                )
            )
            recall = _estimate_recall(found_links, ground_truth)
            log.info("Recall %.4f with %s", recall, search)
            if recall >= min_recall:
                break
            search = replace(search, probes=3 * search.probes, beam=2 * search.beam)
        else:
            raise RuntimeError(
                f"The search found only {recall:.1%} of the audited links."
            )

        link_counts = found_links.groupBy("node").agg(F.sum("links").alias("links"))
        linked = nodes.join(link_counts, "node", "left").join(
            find_component_roots(found_links.select("node", "other")), "node", "left"
        )
        linked = linked.selectExpr(
            "identity",
            "first_id",
            "nvl(links, 0) + copies - 1 AS n_links",
            "nvl(root, node) AS root",
        )
        linked = materialize(linked.where("n_links > 0"))
        linked = join_document_lookup(
            linked,
            linked.groupBy("root").agg(F.min("first_id").alias("component_id")),
            "root",
        )
        with scratch.keeping():
            rows = join_document_lookup(
                rows, linked.drop("root", "first_id"), "identity"
            )

    component_id = F.coalesce("component_id", "vec_id")
    output_columns = {
        "n_links": F.zeroifnull("n_links"),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("vec_id")),
        "audited_recall": F.lit(recall),
    }
    return unpacked(
        rows.select(
            "row", *(value.alias(name) for name, value in output_columns.items())
        )
    )
