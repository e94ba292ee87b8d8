"""Near-duplicate grouping using an exact Jaccard similarity self-join on word n-grams.

Links are found by T-occurrence search (`divide_skip`) in shards of bounded size. This module ensures that any two
texts that could be linked are co-located in at least one shard:

1. A text's shingle hashes are sorted, and each adjacent pair forms a signature. One change to the set invalidates
   at most two, so similar texts must share several of their lowest signatures. Unrelated texts rarely do, however
   common their words are. Texts with too few shared signatures are pruned, and their content is never shuffled.
2. The remaining candidates are clustered by shared signature. Large clusters are split across several shards.
3. After the search within each shard, a text probes any other shard that holds a text from a larger group with
   which it shares a sufficiently rare shingle. Texts already in the same group are not compared again, so a large
   group takes linear time. A text that differs too much from its cluster has only its own edits as rare shingles,
   and probes no other shard.

Shingles are identified by 64-bit hashes, as are texts while they are routed to shards.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.numbers import varies
from spokehouse.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    pack_records,
    get_run_offsets,
    spans,
    is_run_start,
    iter_partial_counts,
)
from spokehouse.llm.divide_skip import ShardIndex
from spokehouse.llm.frames import (
    Batches,
    Columns,
    BroadcastModel,
    join_document_lookup,
    pack_passthrough_columns,
    collect_most_frequent,
    map_batches,
    map_groups,
    text_key,
    slice_text_batches,
    unpacked,
    get_min_shuffle_partitions,
    sanitize_text,
)
from spokehouse.llm.words import normalize_whitespace_and_case, split_words
from spokehouse.operators.components import find_component_roots
from spokehouse.scratch import Scratch, materialize, materialize_with_metrics

TEXT_BYTES_PER_BUCKET = 16 << 20
# The target shard size is the number of candidate shingles per task, clamped to these bounds.
SHINGLES_PER_SHARD = 1 << 20
_SMALLEST_SHARD = 1 << 15
BROADCAST_SHINGLES = 1 << 20

_SLICES_PER_BLOCK = 16
_POSTINGS_AT_A_TIME = 1 << 21
# Fixed overhead per text, in shingles, which bounds the number of texts in a shard.
_TEXT_OVERHEAD = 256
# One in this many texts is replicated to a second shard of its cluster, to connect large groups across shards.
_BRIDGE_RATE = 8

_POSTING = np.dtype([("value", "<i8"), ("route", "<i8")])
# Block kinds: signatures that may be shared, signatures known to be shared, and shingle set sizes.
_UNDECIDED, _SHARED, _SIZES = range(3)
_BLOCKS = "bucket long, kind byte, postings binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length in `words` and the minimum Jaccard similarity (`threshold`) for linking two texts.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle length
    produces a single shingle of all its words, and a text with no words is never linked.
    """

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.words < 1 or not Fraction(1, 2) < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 1/2 and at most 1."
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and their offsets."""
        words = split_words(normalize_whitespace_and_case(texts))
        word_counts = np.diff(words.offsets)
        starts = lengths_to_offsets(np.maximum(word_counts, self.words))
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        padded[spans(starts[:-1], word_counts)] = words.hashes
        rolling_hashes = padded[: starts[-1]]
        for position in range(1, self.words):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA + padded[position : position + starts[-1]]
            )

        shingle_counts = np.maximum(word_counts - self.words + 1, word_counts > 0)
        hashes = mix64(rolling_hashes[spans(starts[:-1], shingle_counts)])
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = is_run_start(hashes, get_parent_indices(offsets))
        return hashes[is_new], lengths_to_offsets(is_new)[offsets]

    def _spoiled(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's signatures that can be missing from a similar set."""
        return (
            2
            * sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )

    def _margin(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many signatures a set emits beyond `_spoiled`. Similar sets share at least the smaller margin."""
        return np.minimum(2 + sizes // 32, sizes - self._spoiled(sizes))

    def signatures_needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of emitted signatures that a set shares with any similar set."""
        return self._margin(
            -(-sizes * self.threshold.numerator // self.threshold.denominator)
        )

    def signatures(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures to emit and their count per set."""
        sizes = np.diff(offsets)
        next_idx = np.arange(1, len(hashes) + 1)
        next_idx[offsets[1:][sizes > 0] - 1] = offsets[:-1][sizes > 0]
        signatures = mix64(hashes * GOLDEN_GAMMA + hashes[next_idx])
        for start, end in pairwise(offsets.tolist()):
            signatures[start:end].sort()
        signature_counts = self._spoiled(sizes) + self._margin(sizes)
        return (
            signatures[spans(offsets[:-1], signature_counts)].view(np.int64),
            signature_counts,
        )


def _pack_posting_blocks(
    kind: int, values: np.ndarray, routing_keys: np.ndarray, buckets: np.ndarray
) -> Columns:
    order = np.argsort(buckets, kind="stable")
    postings = np.empty(len(values), _POSTING)
    postings["value"], postings["route"] = values[order], routing_keys[order]
    offsets = get_run_offsets(buckets[order])
    return (
        buckets[order[offsets[:-1]]],
        np.full(len(offsets) - 1, kind),
        pack_records(postings, offsets),
    )


def _is_surplus(signatures: np.ndarray) -> np.ndarray:
    """Flag all but two postings of each signature. A signature's postings must come from distinct texts."""
    order = np.argsort(signatures)
    is_surplus = np.zeros(len(signatures), bool)
    is_surplus[order[2:]] = signatures[order[2:]] == signatures[order[:-2]]
    return is_surplus


def _emit_postings(
    batches: Batches, similarity: SimilarityConfig, n_buckets: int
) -> Iterator[Columns]:
    """Yield posting blocks. Only two postings per signature go to its bucket, which is enough to prove it is shared."""
    slices = slice_text_batches(batches)
    while block := list(islice(slices, _SLICES_PER_BLOCK)):
        chunks, seen_keys = [], np.empty(0, np.int64)
        for batch in block:
            routing_keys, first_idx = np.unique(
                batch["route"].to_numpy(), return_index=True
            )
            is_new = ~np.isin(routing_keys, seen_keys)
            hashes, offsets = similarity.shingles(batch["text"].take(first_idx[is_new]))
            chunks.append((np.diff(offsets), *similarity.signatures(hashes, offsets)))
            seen_keys = np.append(seen_keys, routing_keys[is_new])
        sizes, signatures, signature_counts = map(np.concatenate, zip(*chunks))
        yield _pack_posting_blocks(
            _SIZES,
            sizes,
            seen_keys,
            np.full(len(seen_keys), seen_keys.sum() % n_buckets),
        )

        routing_keys = np.repeat(seen_keys, signature_counts)
        is_surplus = _is_surplus(signatures)
        yield _pack_posting_blocks(
            _SHARED,
            signatures[is_surplus],
            routing_keys[is_surplus],
            routing_keys[is_surplus] % n_buckets,
        )
        yield _pack_posting_blocks(
            _UNDECIDED,
            signatures[~is_surplus],
            routing_keys[~is_surplus],
            signatures[~is_surplus] % n_buckets,
        )


def _sort_and_flag_shared(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort postings by signature and flag those whose signature also occurs in another text."""
    postings = postings[np.argsort(postings["value"])]
    offsets = get_run_offsets(postings["value"])
    routing_keys = postings["route"]
    is_shared = np.minimum.reduceat(routing_keys, offsets[:-1]) != np.maximum.reduceat(
        routing_keys, offsets[:-1]
    )
    return postings, np.repeat(is_shared, np.diff(offsets))


def _filter_shared_postings(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Yield the postings of shared signatures, plus rows with a null signature that hold the set sizes."""

    def to_columns(shared_postings: np.ndarray) -> Columns:
        return (
            shared_postings["route"],
            shared_postings["value"],
            pa.nulls(len(shared_postings)),
            pa.nulls(len(shared_postings)),
        )

    pending = []
    remaining_capacity = _POSTINGS_AT_A_TIME
    for batch in batches:
        payload, offsets = flatten_bytes(batch["postings"])
        postings = payload.view(_POSTING)
        kinds = batch["kind"].to_numpy()[
            get_parent_indices(offsets // _POSTING.itemsize)
        ]
        sizes = postings[kinds == _SIZES]
        yield sizes["route"], pa.nulls(len(sizes)), sizes[
            "value"
        ], similarity.signatures_needed(sizes["value"])
        yield to_columns(postings[kinds == _SHARED])
        pending.append(postings[kinds == _UNDECIDED])
        # A signature that is common across the corpus arrives from every block, so compact the buffer when it fills.
        if (remaining_capacity := remaining_capacity - len(pending[-1])) < 0:
            buffered = np.unique(np.concatenate(pending))
            is_surplus = _is_surplus(buffered["value"])
            yield to_columns(buffered[is_surplus])
            pending = [buffered[~is_surplus]]
            remaining_capacity = _POSTINGS_AT_A_TIME

    postings, is_shared = _sort_and_flag_shared(np.concatenate(pending))
    yield to_columns(postings[is_shared])


def _sum_text_weights() -> Column:
    return F.sum(F.col("n_shingles") + _TEXT_OVERHEAD)


def _find_candidates(
    postings: DataFrame, sizes: DataFrame, shard_shingles: int
) -> DataFrame:
    """Return each candidate text's `route`, the `signatures` it could match on, and its assigned `shards`."""
    posting_stats = postings.groupBy("signature").agg(
        F.count("*").alias("length"), F.min("route").alias("first")
    )
    longest_first = F.sort_array(
        F.collect_set(F.struct("length", "signature", "first")), asc=False
    )
    texts = (
        join_document_lookup(postings, posting_stats, "signature")
        .groupBy("route")
        .agg(longest_first.alias("lists"))
        .join(sizes, "route")
    )
    # If two texts share `needed` posting lists, the shortest is not among the `needed - 1` longest of either text.
    texts = texts.where("size(lists) >= needed").withColumn(
        "lists", F.expr("slice(lists, needed, size(lists))")
    )
    texts = texts.selectExpr(
        "route",
        "n_shingles",
        "array_min(lists.first) AS crowd",
        "lists.signature AS signatures",
    )
    texts, metrics = materialize_with_metrics(texts, weight=_sum_text_weights())

    weight_per_task = max(
        (metrics["weight"] or 0) / get_min_shuffle_partitions(texts.sparkSession),
        _SMALLEST_SHARD,
    )
    shard_counts = texts.groupBy("crowd").agg(
        F.ceil(_sum_text_weights() / min(shard_shingles, weight_per_task)).alias(
            "parts"
        )
    )
    primary_shard, secondary_shard = (
        F.xxhash64("crowd", F.pmod(F.xxhash64("route", F.lit(seed)), "parts"))
        for seed in (1, 2)
    )
    shards = F.array_distinct(
        F.array(
            primary_shard,
            F.when(F.col("route") % _BRIDGE_RATE == 0, secondary_shard).otherwise(
                primary_shard
            ),
        )
    )
    return join_document_lookup(texts, shard_counts, "crowd").select(
        "route", "signatures", shards.alias("shards")
    )


def _search_shards(
    texts: DataFrame, similarity: SimilarityConfig, tasks: int
) -> DataFrame:
    """Query each `shard` with its `is_query` rows, and link each text to the first text of its group in that shard."""

    def search_shard(batches: Batches) -> Iterator[Columns]:
        keys, chunks, first_query = [], [], 0
        for batch in slice_text_batches(batches):
            hashes, offsets = similarity.shingles(batch["text"])
            keys += batch["text_key"].to_pylist()
            chunks.append((hashes, np.diff(offsets)))
            first_query += batch["is_query"].false_count
        if len(keys) < 2:
            return
        hashes, sizes = map(np.concatenate, zip(*chunks))
        index = ShardIndex(hashes, lengths_to_offsets(sizes), similarity.threshold)
        for query in range(max(first_query, 1), len(keys)):
            index.link(query)
        linked_idx = np.flatnonzero(index.groups != np.arange(len(keys)))
        yield [keys[text_idx] for text_idx in linked_idx], [
            keys[root_idx] for root_idx in index.groups[linked_idx]
        ]

    rows = texts.select("shard", "is_query", "text_key", "text")
    return map_groups(
        rows,
        "shard",
        search_shard,
        "node binary, root binary",
        ["is_query", "text_key"],
        tasks,
    )


def _find_cross_shard_candidates(
    candidates: DataFrame, texts: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the `route`, `shards` and `rank` of texts with a signature that spans multiple shards and groups.

    Each group has a unique rank, and much larger groups rank higher.
    """
    grouped = texts.select("route", F.col("text_key").alias("node")).join(
        roots, "node", "left"
    )
    grouped = materialize(
        grouped.select("route", F.coalesce("root", "node").alias("root")).join(
            candidates, "route"
        )
    )
    rank = (
        F.shiftleft(F.length(F.bin("count")).cast("long"), 56)
        + F.monotonically_increasing_id()
    )
    ranked = join_document_lookup(
        grouped,
        grouped.groupBy("root").count().select("root", rank.alias("rank")),
        "root",
    )
    postings = ranked.select(
        "route", "shards", "rank", F.explode("signatures").alias("signature")
    )
    signature_flags = postings.groupBy("signature").agg(
        (varies(F.col("shards")[0]) & varies("rank")).alias("spans")
    )
    return (
        join_document_lookup(
            postings, signature_flags.where("spans"), "signature", "semi"
        )
        .drop("signature")
        .distinct()
    )


def _count_shared_shingles(
    texts: DataFrame, similarity: SimilarityConfig, n_buckets: int
) -> DataFrame:
    """Return each `shingle` that occurs in more than one text, with its document frequency `n`."""

    def emit_partial_counts(batches: Batches) -> Iterator[Columns]:
        hashes = (
            similarity.shingles(batch["text"])[0].view(np.int64)
            for batch in slice_text_batches(batches)
        )
        return (
            _pack_posting_blocks(_UNDECIDED, shingles, counts, shingles % n_buckets)
            for shingles, counts in iter_partial_counts(hashes)
        )

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        pairs = (
            np.concatenate([flatten_bytes(batch["postings"])[0] for batch in batches])
            .view(np.int64)
            .reshape(-1, 2)
        )
        shingles, inverse_idx = np.unique(pairs[:, 0], return_inverse=True)
        counts = np.bincount(inverse_idx, pairs[:, 1]).astype(np.int64)
        yield shingles[counts > 1], counts[counts > 1]

    blocks = map_batches(texts.select("text"), emit_partial_counts, _BLOCKS)
    return map_groups(
        blocks, "bucket", merge_counts, "shingle long, n long", tasks=n_buckets
    )


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig, n_buckets: int
) -> DataFrame:
    """Apply prefix filtering: return each `shingle` that could be the rarest one a text shares with a match.

    The overlap is then limited to shingles at least as frequent, which gives an upper bound (`largest`) on the size
    of a match for a text of `size` shingles. Any global shingle order is correct, so it is safe to broadcast only
    the counts of the most frequent shingles.
    """
    shared_shingles, metrics = materialize_with_metrics(
        _count_shared_shingles(texts, similarity, n_buckets), shingles=F.count("*")
    )
    frequent_shingles, counts = (
        column.to_numpy()
        for column in collect_most_frequent(shared_shingles, BROADCAST_SHINGLES).columns
    )
    frequency_lookup = BroadcastModel(
        texts.sparkSession, lambda: (pd.Index(frequent_shingles), np.append(counts, 1))
    )
    has_all_counts, (numerator, denominator) = (
        len(frequent_shingles) == metrics["shingles"],
        similarity.threshold.as_integer_ratio(),
    )

    def emit_prefixes(batches: Batches) -> Iterator[Columns]:
        index, frequencies = frequency_lookup.get()
        for batch in slice_text_batches(batches):
            hashes, offsets = similarity.shingles(batch["text"])
            shingles = hashes.view(np.int64)
            text_idx = get_parent_indices(offsets)
            frequency = frequencies[index.get_indexer(shingles)]
            rarest_first = np.lexsort((frequency, text_idx))
            size = np.diff(offsets)[text_idx]
            max_overlap = offsets[text_idx + 1] - np.arange(len(shingles))
            is_singleton = has_all_counts & (frequency[rarest_first] == 1)
            prefix_idx = np.flatnonzero(
                (max_overlap * denominator >= size * numerator) & ~is_singleton
            )
            max_match_size = max_overlap * (denominator + numerator) // numerator - size
            yield batch["route"].take(text_idx[prefix_idx]), shingles[
                rarest_first[prefix_idx]
            ], size[prefix_idx], max_match_size[prefix_idx]

    prefixes = map_batches(
        texts.select("route", "text"),
        emit_prefixes,
        "route long, shingle long, size long, largest long",
    )
    return prefixes.join(texts.drop("text"), "route")


def _visits(prefixes: DataFrame) -> DataFrame:
    """Return the outstanding cross-shard probes as distinct (`route`, `shard`) pairs."""
    shard_stats = prefixes.groupBy("shingle", F.col("shards")[0].alias("shard"))
    shard_stats = materialize(
        shard_stats.agg(F.max("rank").alias("top"), F.min("size").alias("smallest"))
    )
    shingle_stats = shard_stats.groupBy("shingle").agg(
        F.max("top").alias("top"),
        F.min("smallest").alias("smallest"),
        F.bit_xor(F.xxhash64("shard", "top", "smallest")).alias("hosts"),
    )
    may_link = (F.col("top") > F.col("rank")) & (F.col("smallest") <= F.col("largest"))
    # Many of a text's shingles map to identical shards and statistics, so one representative is enough.
    probe_shingles = (
        join_document_lookup(prefixes, shingle_stats, "shingle")
        .where(may_link)
        .groupBy("route", "rank", "shards", "hosts")
    )
    probe_shingles = probe_shingles.agg(
        F.min("shingle").alias("shingle"), F.max("largest").alias("largest")
    )
    probes = probe_shingles.join(shard_stats, "shingle").where(
        may_link & ~F.array_contains("shards", F.col("shard"))
    )
    return probes.select("route", "shard").distinct()


def _replicate_shards_for_queries(
    texts: DataFrame, probes: DataFrame, sizes: DataFrame, shard_shingles: int
) -> DataFrame:
    """Replicate each probed shard enough times to keep the queries per replica within the shard size."""
    n_replicas = F.ceil(_sum_text_weights() / shard_shingles).alias("n")
    replica_counts = materialize(
        probes.join(sizes, "route").groupBy("shard").agg(n_replicas)
    )
    queries = join_document_lookup(probes, replica_counts, "shard")
    queries = queries.selectExpr(
        "route", "shard", "pmod(route, n) AS copy", "true AS is_query"
    )
    shard_members = texts.selectExpr("route", "shards[0] AS shard").join(
        replica_counts, "shard"
    )
    shard_members = shard_members.selectExpr(
        "route", "shard", "explode(sequence(0, n - 1)) AS copy", "false AS is_query"
    )
    return (
        shard_members.union(queries)
        .withColumn("shard", F.xxhash64("shard", "copy"))
        .join(texts, "route")
    )


def _link_texts(
    texts: DataFrame, size: int, similarity: SimilarityConfig, shard_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return `n_shingles` per `route`, and a mapping from each linked text (`node`) to its group's lowest key (`root`)."""
    n_buckets = math.ceil(max(size, 1) / TEXT_BYTES_PER_BUCKET)
    blocks = map_batches(
        texts.select("route", "text"),
        lambda batches: _emit_postings(batches, similarity, n_buckets),
        _BLOCKS,
    )
    schema = "route long, signature long, n_shingles long, needed int"
    postings_and_sizes = materialize(
        map_groups(
            blocks,
            "bucket",
            lambda batches: _filter_shared_postings(batches, similarity),
            schema,
            tasks=n_buckets,
        )
    )
    sizes = (
        postings_and_sizes.where("signature IS NULL")
        .drop("signature")
        .dropDuplicates(["route"])
    )
    postings = postings_and_sizes.where("signature IS NOT NULL").select(
        "route", "signature"
    )
    candidates = materialize(_find_candidates(postings, sizes, shard_shingles))

    sharded_texts = join_document_lookup(
        texts, candidates.drop("signatures"), "route", "inner"
    ).select("*", text_key("text"))
    sharded_texts, metrics = materialize_with_metrics(
        sharded_texts.dropDuplicates(["text_key"]), size=F.sum(F.octet_length("text"))
    )
    tasks = (metrics["size"] or 0) // TEXT_BYTES_PER_BUCKET
    shard_members = sharded_texts.select(
        "*", F.explode("shards").alias("shard"), F.lit(True).alias("is_query")
    )
    roots = find_component_roots(_search_shards(shard_members, similarity, tasks))

    cross_shard_candidates, metrics = materialize_with_metrics(
        _find_cross_shard_candidates(candidates, sharded_texts, roots),
        texts=F.count("*"),
    )
    if metrics["texts"]:
        cross_shard_candidates = materialize(
            cross_shard_candidates.join(sharded_texts.select("route", "text"), "route")
        )
        prefixes = materialize(
            _select_prefix_shingles(cross_shard_candidates, similarity, tasks + 1)
        )
        replicated_shards = _replicate_shards_for_queries(
            sharded_texts, materialize(_visits(prefixes)), sizes, shard_shingles
        )
        roots = find_component_roots(
            roots.union(_search_shards(replicated_shards, similarity, tasks))
        )
    return sizes, roots


def _groups(
    docs: DataFrame, similarity: SimilarityConfig, shard_shingles: int
) -> DataFrame:
    """Return `text_key`, `n_shingles`, `root`, `component_id` and `group_size` for each distinct text with words."""
    # `route` is a short hash used to route texts to shards. Links use the full `text_key`.
    texts = docs.select("doc_id", sanitize_text()).withColumn(
        "route", F.xxhash64("text")
    )
    distinct_texts = texts.groupBy(text_key("text"), "route").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.sum(F.octet_length("text")).alias("size"),
    )
    distinct_texts, metrics = materialize_with_metrics(
        distinct_texts, size=F.sum("size")
    )
    sizes, roots = _link_texts(
        texts.drop("doc_id"), metrics["size"] or 0, similarity, shard_shingles
    )

    members = distinct_texts.join(sizes.where("n_shingles > 0"), "route").drop(
        "route", "size", "needed"
    )
    members = members.join(
        roots.withColumnRenamed("node", "text_key"), "text_key", "left"
    )
    members = materialize(members.withColumn("root", F.coalesce("root", "text_key")))
    groups = members.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("group_size")
    )
    return join_document_lookup(members, groups, "root").drop("first_id", "copies")


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_shingles: int = SHINGLES_PER_SHARD,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (smallest id in its connected component) and `group_size`.

    A null or empty text has no shingles and forms a singleton group. Rows that share an id are treated as separate
    documents. `component_id` is null only if every id in the group is null.
    """
    with Scratch(docs.sparkSession) as scratch:
        groups = _groups(docs, similarity, shard_shingles).drop("root")
        with scratch.keeping():
            rows = join_document_lookup(
                docs.select(
                    pack_passthrough_columns(keep), "doc_id", text_key(sanitize_text())
                ),
                groups,
                "text_key",
            )
    defaults = {
        "n_shingles": F.lit(0),
        "component_id": F.col("doc_id"),
        "group_size": F.lit(1),
    }
    return unpacked(
        rows.select(
            "row",
            *(F.coalesce(name, value).alias(name) for name, value in defaults.items()),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_shingles: int = SHINGLES_PER_SHARD,
) -> DataFrame:
    """Deduplicate documents, keeping only the row with the smallest id in each of the `near_duplicate_groups`.

    All columns are preserved. Ties on id are broken by a hash of the row. Documents with no words are always kept.
    """
    with Scratch(docs.sparkSession) as scratch:
        groups = _groups(docs, similarity, shard_shingles).where("group_size > 1")
        with scratch.keeping():
            rows = docs.select(
                pack_passthrough_columns(docs.columns),
                "doc_id",
                text_key(sanitize_text()),
            )
            rows = join_document_lookup(
                rows, groups.select("text_key", "root", "component_id"), "text_key"
            )
    # Spark also applies this window limit before the shuffle, so heavily duplicated rows do not cause task skew.
    row_number = F.row_number().over(
        Window.partitionBy("root").orderBy(F.xxhash64(F.to_json("row")))
    )
    representatives = (
        rows.where("root IS NOT NULL AND doc_id <=> component_id")
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return unpacked(
        rows.where("root IS NULL").select("row").union(representatives.select("row"))
    )
