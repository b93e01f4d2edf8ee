import math

import numpy as np
import pyarrow as pa
import pytest

from claimlake.llm import neighbours
from claimlake.llm.centroids import CentroidGraph, fit_balanced_centroids
from claimlake.llm.neighbours import (
    IndexSettings,
    build_index,
    measure_recall,
    find_nearest_neighbours,
    search,
    filter_valid_vectors,
)
from claimlake.llm.queries import embedding_neighbours
from tests.compare import assert_same_rows
from tests.llm.corpus import read_rows


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.coalesce(3).selectExpr(
        "*", "1 AS vector", "2 AS ids", "3 AS list", "4 AS dimensions", "5 AS score"
    )


def exact_neighbours(rows, query_ids, k=10) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[ids == query_id], axis=1)
        nearest = [
            i for i in np.lexsort([ids, distances])[: k + 1] if ids[i] != query_id
        ][:k]
        results += [
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(nearest, 1)
        ]
    return results


def recall(actual, exact) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


def test_recall_and_scores_on_generated_embeddings(spark, large_tables):
    vectors = dict(read_rows(large_tables, "embeddings", "vec_id", "embedding"))
    actual = sorted(embedding_neighbours(spark, large_tables).collect())
    exact = exact_neighbours(
        list(vectors.items()), sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in exact] and recall(
        actual, exact
    ) >= 0.9
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-14
        )


def test_search_probes_few_lists_on_clustered_vectors_with_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 8)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 8))[rng.integers(0, 40, 6000)] * 10 + rng.normal(
        size=(6000, 8)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = filter_valid_vectors(make_vectors_df(spark, rows))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    index = build_index(
        vectors_df, IndexSettings(list_size=32, sample_values=16_000, page_values=4000)
    )
    result_df = search(index, queries_df)
    exact = exact_neighbours(rows, range(0, 6000, 50))

    assert measure_recall(result_df, vectors_df, queries_df, 10) == pytest.approx(
        recall(result_df.collect(), exact)
    )
    assert recall(result_df.collect(), exact) >= 0.9
    assert_same_rows(
        result_df.filter("query_id % 3 = 0"), [row for row in exact if row[0] % 3 == 0]
    )
    assert (
        index.own_sizes.sum() == 4000 + 11 < index.sizes.sum()
        and index.sizes.max() < 200
    )
    probe_counts = [
        len(
            index.graph.within_ratio(
                point, index.ratio, index.floor, index.own_sizes, 11
            )
        )
        for point in points[:50]
    ]
    assert np.mean(probe_counts) < 0.1 * len(index.sizes)


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 1.0]),
        (9, [2.0, 1.0]),
        (4, [1.0, 2.0]),
        (-100, [1.0, 1.0]),
        (6, [0.0, 1.0]),
        (7, [900.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (4, [3.0, 3.0]),
        (None, [1.0, 1.0]),
        *((100 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = filter_valid_vectors(make_vectors_df(spark, rows))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0")
    )
    assert_same_rows(result_df, exact_neighbours(valid_rows, [-100, 0]))


def test_search_probes_more_lists_until_it_has_enough_neighbours(spark):
    rows = [(i, [1000.0 * (i // 4), 1.0 + i % 4]) for i in range(40)]
    vectors_df = filter_valid_vectors(make_vectors_df(spark, rows))
    index = build_index(vectors_df, IndexSettings(list_size=4))._replace(ratio=1.0)
    assert {
        row["count"]
        for row in search(index, vectors_df).groupBy("query_id").count().collect()
    } == {10}


@pytest.mark.parametrize(
    "rows", [[], [(0, None)], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]]
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    vectors_df = filter_valid_vectors(make_vectors_df(spark, rows))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0")
    )
    assert result_df.collect() == []
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_clusters_are_balanced_and_graph_finds_centroids_in_range():
    rng = np.random.default_rng(1)
    points = rng.exponential(size=(8000, 4))
    centroids = fit_balanced_centroids(points, 250)
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.bincount(distance_matrix.argmin(axis=1)).max() < 2 * 8000 / 250
    graph = CentroidGraph.over(centroids)
    for point, distances in zip(points[:100], distance_matrix):
        in_range = np.flatnonzero(distances <= 1.5 * distances.min())
        assert (
            sorted(graph.within_ratio(point, 1.5, 0, np.ones(250), 1))
            == in_range.tolist()
        )
