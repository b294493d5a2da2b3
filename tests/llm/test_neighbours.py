import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tickweir.llm import queries
from tickweir.llm.binary_codes import MultiIndex, Quantizer
from tickweir.llm.neighbours import IndexSettings, VectorIndex, _Grid, recall


def embeddings(spark, rows):
    rows = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force_knn(vectors, query_ids, k):
    top_k_scores = {}
    for query_id in query_ids:
        scores = {
            vec_id: math.fsum(vectors[query_id] * v)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        }
        for vec_id in sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]:
            top_k_scores[query_id, vec_id] = scores[vec_id]
    return top_k_scores


def collect_scores(neighbours_df):
    return {
        (row.query_id, row.vec_id): row.score for row in sorted(neighbours_df.collect())
    }


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 18, 27, 64, 99])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(1)
    bits = rng.random((4000, 64)) < rng.random((4000, 1))
    codes = np.packbits(bits, axis=1).view("<u2")
    index = MultiIndex(codes)
    for i in range(20):
        expected = np.flatnonzero((bits != bits[i]).sum(axis=1) <= radius)
        assert np.array_equal(index.within(codes[i], radius), expected)


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    rng = np.random.default_rng(2)
    data_rotation, random_rotation = np.linalg.qr(rng.normal(size=(2, 16, 16))).Q
    vertices = rng.choice([-1.0, 1.0], (500, 16)) @ data_rotation
    learned_rotation = Quantizer.fit(vertices, substrings=1, seed=0).rotation
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(16), abs=1e-9)
    assert (
        np.abs(vertices @ learned_rotation).mean()
        > np.abs(vertices @ random_rotation).mean() + 0.02
    )


def test_recall_on_sample_table(spark, large_dir):
    rows = queries.read_corpus_table(spark, large_dir, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    ground_truth = brute_force_knn(vectors, [n for n in vectors if n % 20 == 0], 20)
    actual = collect_scores(queries.nearest_neighbours(spark, large_dir))
    assert len(actual) == len(ground_truth) and len(
        actual.keys() & ground_truth
    ) >= 0.9 * len(ground_truth)
    assert actual == pytest.approx(
        {(q, n): vectors[q] @ vectors[n] for q, n in actual}, abs=1e-12
    )


def test_sharded_search_handles_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(900, 12)) + 1) * rng.lognormal(size=(900, 1))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors))
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    index = VectorIndex(
        embeddings_df,
        IndexSettings(shard_rows=300, block_rows=40, calibration_queries=45),
    )
    ground_truth_df = index.exact_search(queries_df, 8)
    expected = brute_force_knn(dict(enumerate(vectors)), range(0, 900, 10), 8)
    assert list(collect_scores(ground_truth_df)) == list(expected)
    assert recall(index.search(queries_df, 8), ground_truth_df) >= 0.9
    assert index.search(queries_df, 8, radius=0).count() == len(expected)


@pytest.mark.parametrize(
    "rows, asked, cores, expected",
    [
        (0, 0, 8, _Grid(shards=1, blocks=1, passes=1)),
        (60_000, 3000, 8, _Grid(shards=8, blocks=1, passes=1)),
        (1000, 30_000, 4, _Grid(shards=1, blocks=4, passes=1)),
        (100 << 16, 1000 << 15, 400, _Grid(shards=100, blocks=4, passes=250)),
        (5000 << 16, 500 << 15, 400, _Grid(shards=5000, blocks=1, passes=500)),
    ],
)
def test_index_replication_per_pass_is_bounded_by_core_count(
    rows, asked, cores, expected
):
    assert _Grid.plan(rows, asked, cores, IndexSettings()) == expected


def test_multi_pass_search_matches_single_pass(spark):
    embeddings_df = embeddings(
        spark, enumerate(np.random.default_rng(4).normal(size=(600, 8)))
    )
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    shard_rows = max(1, 600 // spark.sparkContext.defaultParallelism)
    single_pass_df = VectorIndex(embeddings_df).search(queries_df, 5, radius=30)
    multi_pass_index = VectorIndex(
        embeddings_df, IndexSettings(shard_rows=shard_rows, block_rows=20)
    )
    assert sorted(
        multi_pass_index.search(queries_df, 5, radius=30).collect()
    ) == sorted(single_pass_df.collect())


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
    ]
    rows = embeddings(spark, [*rows, (2, [2.0]), (1, [-1.0, 0.0]), (1, [7.0, 0.0])])
    neighbours_df = VectorIndex(rows).search(
        rows.filter("vec_id = 0 or vec_id >= 10"), 20
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_index_returns_no_results(spark):
    index = VectorIndex(embeddings(spark, []))
    assert index.search(embeddings(spark, [(1, [1.0])]), 3).count() == 0
