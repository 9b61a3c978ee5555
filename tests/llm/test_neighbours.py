from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm.neighbours import (
    build_index,
    fit_hash_tables,
    find_nearest_neighbours,
)
from tests.llm.support import with_clashing_columns
from tests.support import rows


def make_vectors_df(spark, ids, embeddings):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def search(vectors, query_filter, **options):
    lsh = fit_hash_tables(vectors)
    index = build_index(vectors, lsh)
    return rows(
        find_nearest_neighbours(vectors.where(query_filter), index, lsh, **options)
    )


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(1)
    return (
        500
        + 3 * rng.normal(size=(60, 24))[rng.integers(60, size=3_000)]
        + rng.normal(size=(3_000, 24))
    )


def test_recall_and_exact_scores_across_shards_and_blocks(spark, points):
    vectors = make_vectors_df(spark, range(len(points)), points.tolist())
    results = search(vectors, "vec_id % 30 = 0", shard_values=20_000, block_queries=40)
    assert [row[:2] for row in results] == [
        (q, n) for q in range(0, 3_000, 30) for n in range(1, 11)
    ]
    hits = 0
    for query_id, _, vec_id, score in results:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert score == pytest.approx(distances[vec_id], rel=1e-12)
        hits += vec_id in np.argsort(distances)[1:11]
    assert hits >= 0.93 * len(results)


def test_probes_are_ordered_by_hit_rate_and_prune_most_vectors(spark, points):
    lsh = fit_hash_tables(make_vectors_df(spark, range(len(points)), points.tolist()))
    codes = lsh.codes(points)
    num_tables = len(lsh.salts)
    extended_lsh = replace(lsh, probes=30 * num_tables)
    candidate_fractions = []
    hits = np.zeros(extended_lsh.probes)
    for query, query_codes in zip(points[:100], codes):
        probes = extended_lsh.probe_sequence(query)
        assert set(probes[:num_tables]) == set(query_codes) and len(set(probes)) == len(
            probes
        )
        nearest = np.argsort(np.linalg.norm(points - query, axis=1))[1:11]
        hits += np.isin(probes, codes[nearest])
        candidate_fractions.append(
            np.isin(codes, probes[: lsh.probes]).any(axis=1).mean()
        )
    hits_by_quintile = hits.reshape(5, -1).sum(axis=1).tolist()
    assert hits_by_quintile == sorted(hits_by_quintile, reverse=True)
    assert np.mean(candidate_fractions) < 0.1


def test_handles_duplicate_and_invalid_vectors(spark):
    valid = [
        (0, [1, 0]),
        (3, [1, 0]),
        (2, [1, 0]),
        (2, [1, 0]),
        (4, [1, 5]),
        (4, [1, 2]),
    ]
    valid += [(9, [1e30, 0])]
    invalid = [None, [], [0, -0.0], [1, None], [1, np.nan], [np.inf, 1], [1, 0, 0]]
    ids, embeddings = zip(*valid, (None, [1, 0]), *enumerate(invalid, 100))
    vectors = with_clashing_columns(make_vectors_df(spark, ids, embeddings))
    assert search(vectors, "vec_id = 0 OR vec_id >= 100") == [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 4, 2.0),
        (0, 4, 9, 1e30),
    ]


def test_breaks_ties_among_many_duplicates_by_lowest_id(spark):
    vectors = make_vectors_df(spark, range(2_000), [[0.1, 0.2, 0.3]] * 2_000)
    results = search(vectors, "vec_id = 5", shard_values=1_000)
    assert [row[2] for row in results] == [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]


@pytest.mark.parametrize("count", [0, 1])
def test_no_candidates(spark, count):
    assert search(make_vectors_df(spark, range(count), [[1.0]] * count), "true") == []
