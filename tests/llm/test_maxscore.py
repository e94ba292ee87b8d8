import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import queries
from spokehouse.llm.arrays import lengths_to_offsets
from spokehouse.llm.maxscore import Shard, quantize_embeddings, top_k
from tests.llm import brute_force
from tests.support import assert_same_rows, read_table_rows


def generate_sparse_vectors(rng, count, weights):
    return [
        (
            n,
            {
                term: rng.choice(weights)
                for term in rng.sample(range(30), rng.randint(0, 6))
            },
        )
        for n in range(count)
    ]


def make_vectors_df(spark, rows):
    records = [
        (vec_id, list(vector), list(vector.values()), "extra", "extra")
        for vec_id, vector in rows
    ]
    return spark.createDataFrame(
        records,
        "id long, terms array<long>, weights array<long>, tile string, score string",
    )


@pytest.mark.parametrize("weights", [range(1, 4), range(-9, 10), range(-3, 0)])
def test_shard_pruning_preserves_exact_top_k(weights):
    rng = random.Random(0)
    corpus = generate_sparse_vectors(rng, 5000, weights)
    terms, values = (
        np.array([x for _, vector in corpus for x in getter(vector)])
        for getter in (dict.keys, dict.values)
    )
    shard = Shard(
        np.arange(5000),
        terms,
        values,
        lengths_to_offsets([len(vector) for _, vector in corpus]),
    )
    for query_id, query in generate_sparse_vectors(rng, 30, range(-2, 9)):
        ids, scores = shard.search(
            np.array(list(query), int),
            np.array(list(query.values()), int),
            10,
            query_id,
        )
        assert list(zip(ids, scores)) == [
            row[2:] for row in brute_force.top_k([(query_id, query)], corpus, 10)
        ]


def test_merges_shards_and_blocks_breaking_ties_by_lowest_id(spark):
    corpus = generate_sparse_vectors(random.Random(1), 3000, range(-2, 3))
    sizes = {"postings_per_shard": 4000, "postings_per_block": 50}
    result_df = top_k(
        make_vectors_df(spark, corpus[::60]), make_vectors_df(spark, corpus), 7, **sizes
    )
    assert_same_rows(result_df, list(brute_force.top_k(corpus[::60], corpus, 7)))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [0.5, -0.3]),
        (1, [0.0, 0.0]),
        (2, [0.25]),
        (2, [0.25]),
        (3, []),
        (4, [-1.0, 0.001, 2.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<double>"
    ).withColumn("id", F.lit(1))
    corpus = [
        (vec_id, {term: math.floor(1024 * x) for term, x in enumerate(vector)})
        for vec_id, vector in valid_rows
    ]
    quantized_df = quantize_embeddings(embeddings_df)
    assert_same_rows(
        top_k(quantized_df, quantized_df),
        list(brute_force.top_k(dict(corpus).items(), corpus, 10)),
    )
    assert (
        top_k(quantized_df, quantized_df.limit(0)).isEmpty()
        and top_k(quantized_df.limit(0), quantized_df).isEmpty()
    )


def test_matches_brute_force_on_sample_dataset(spark, datasets):
    rows = read_table_rows(datasets["sf0.1"], "embeddings")
    corpus = [
        (
            row["vec_id"],
            {term: math.floor(1024 * x) for term, x in enumerate(row["embedding"])},
        )
        for row in rows
    ]
    expected = brute_force.top_k(
        [row for row in corpus if row[0] % 100 == 0], corpus, 10
    )
    assert_same_rows(queries.nearest_vectors(spark, datasets["sf0.1"]), list(expected))
