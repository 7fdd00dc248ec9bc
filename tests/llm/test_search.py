import numpy as np
import pytest

from skyledger.llm.queries import nearest_embeddings
from skyledger.llm.search.index import MultiprobeIndex, compute_recall
from skyledger.llm.search.pstable import PStableHash
from skyledger.llm.search.sizing import IndexSizing
from skyledger.llm.tables import read_corpus_table
from skyledger.sources.tables import literal_table
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import assert_same_rows


def make_embeddings(spark, rows):
    return with_clashing_columns(
        literal_table(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_search(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_probes_start_at_query_bucket_and_match_estimated_hit_rate():
    rng = np.random.default_rng(0)
    hasher = PStableHash(64)
    points = normalize(rng.normal(size=(1500, 64)))
    neighbours = normalize(points + 0.2 * rng.normal(size=points.shape))
    keys, hit_probs = hasher.probes(
        points, np.linalg.norm(points - neighbours, axis=1), per_table=16
    )
    hits = (keys[:, :, None] == hasher.buckets(neighbours)[:, None]).any(axis=2)
    assert (keys[:, :1] == hasher.buckets(points)).any(axis=1).all()
    assert (np.diff(hit_probs, axis=1) >= 0).all() and hits[:, :16].sum() > 2 * hits[
        :, -16:
    ].sum()
    for n_probes in (8, 128):
        assert hits[:, :n_probes].any(axis=1).mean() == pytest.approx(
            hit_probs[:, n_probes - 1].mean(), abs=0.05
        )


def test_nearest_embeddings_meets_recall_target_with_exact_scores(spark, corpus_dir):
    embeddings_df = read_corpus_table(spark, corpus_dir, "embeddings").sort("vec_id")
    vectors = np.array([row.embedding for row in embeddings_df.collect()])
    actual = nearest_embeddings(spark, corpus_dir).collect()
    exact = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_search(
            vectors, range(0, len(vectors), 20), 20
        )
    }
    assert len(actual) == len(exact) and len(
        exact & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.93 * len(exact)
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14)
        for row in actual
    )


def test_search_handles_varying_norms_and_heavily_duplicated_vector(spark, as_if_huge):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 16)) * rng.lognormal(0, 0.4, (9000, 1))
    vectors[4000:] = 4.0
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = MultiprobeIndex.build(df)
    queries_df = df.filter("vec_id % 100 = 0")
    exact_df = index.exact_search(queries_df, 10)
    assert_same_rows(exact_df, brute_force_search(vectors, range(0, 9000, 100), 10))
    assert compute_recall(index.search(queries_df, 10), exact_df) >= 0.9


def test_collision_rate_of_unrelated_points_matches_estimate():
    hasher = PStableHash(2, n_tables=20_000, n_projections=1)
    buckets_a, buckets_b = hasher.buckets(np.eye(2))
    assert (buckets_a == buckets_b).mean() == pytest.approx(
        hasher.unrelated_collision, abs=0.01
    )


def test_index_adds_projections_for_oversized_buckets_and_maintains_recall(spark):
    rng = np.random.default_rng(2)
    vectors = normalize(
        np.repeat(rng.normal(size=(150, 32)), 40, axis=0)
        + 0.2 * rng.normal(size=(6000, 32))
    )
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    sizing = IndexSizing(bucket_rows=1)
    index = MultiprobeIndex.build(df, sizing)
    queries_df = df.filter("vec_id % 50 = 0")
    assert index.hashing.n_projections >= PStableHash.n_projections + 5
    assert (
        compute_recall(index.search(queries_df, 20), index.exact_search(queries_df, 20))
        >= 0.9
    )
    assert MultiprobeIndex.build(df, sizing, n_projections=7).hashing.n_projections == 7


def test_index_keeps_default_projections_when_more_would_reduce_recall(spark):
    vectors = normalize(np.random.default_rng(3).normal(size=(2000, 64)))
    index = MultiprobeIndex.build(
        make_embeddings(spark, enumerate(vectors.tolist())), IndexSizing(bucket_rows=1)
    )
    assert index.hashing.n_projections == PStableHash.n_projections


def test_search_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [2.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0, 1.0]),
        (3, [-3.0, 0.0]),
    ]
    df = make_embeddings(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = MultiprobeIndex.build(df).search(
        df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert_same_rows(result_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])


def test_empty_index_returns_no_results(spark):
    assert (
        MultiprobeIndex.build(make_embeddings(spark, []))
        .search(make_embeddings(spark, [(0, [1.0, 2.0])]), 3)
        .isEmpty()
    )
