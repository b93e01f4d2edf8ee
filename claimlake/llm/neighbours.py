"""Approximate nearest neighbour search over balanced posting lists (Chen et al., *SPANN*, 2021).

Centroids are fitted by balanced clustering on a bounded sample. Each vector is assigned to the posting list of its
nearest centroid, and boundary vectors are replicated to several lists. A query traverses the centroid graph and probes
the lists whose centroid is within a ratio of the distance to the nearest one. That ratio is calibrated against a
brute-force search over all vectors.

The posting lists are concatenated and split into fixed-size pages. Each unit of work pairs one page with a bounded
block of the queries that probe it, so neither large nor frequently probed lists cause skew. Distances are Euclidean.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from claimlake.llm.arrays import (
    run_start_mask,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from claimlake.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    euclidean_distances,
    top_k_per_group,
    find_nearest_points,
)
from claimlake.llm.frames import has_duplicates, hash_sample, store
from claimlake.operators.joins import broadcast_ids_if_small

_QUERIES_PER_BLOCK = 4096
_ROUTING_BATCH_SIZE = 64
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


class IndexSettings(NamedTuple):
    neighbours: int = 10  # Maximum number of neighbours per query.
    target_recall: float = 0.97
    list_size: int = (
        128  # Target vectors per centroid, with at most one centroid per four sampled vectors.
    )
    max_replicas: int = 4
    replica_ratio: float = (
        1.1  # Replicate a vector to centroids within this ratio of its nearest centroid distance.
    )
    sample_values: int = (
        1 << 22
    )  # Maximum number of values (vectors times dimensions) used to fit the centroids.
    calibration_queries: int = 200
    page_values: int = 1 << 20  # Number of values per page.


class VectorIndex(NamedTuple):
    postings: DataFrame  # Materialized rows of ``list``, ``vector`` and the ``ids`` that share the vector.
    graph: CentroidGraph
    sizes: np.ndarray  # Number of postings in each list.
    own_sizes: (
        np.ndarray
    )  # Number of ids per centroid, counting each id only for its nearest centroid.
    ratio: float
    floor: float  # Lower bound applied to a query's distance to a centroid.
    settings: IndexSettings


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Materialize and return the ``vec_id`` and ``embedding`` of the rows that are valid for search.

    Drops rows with a null id, vectors that are null, empty, all zero or contain a null or non-finite value, and
    vectors whose dimension differs from the most common one (the larger on a tie). Duplicate ids keep their smallest
    vector. Other columns are ignored.
    """
    all_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    vectors = vectors.filter(
        isnotnull("vec_id") & all_finite & exists("embedding", lambda value: value != 0)
    )
    vectors = store(vectors.withColumn("dimensions", size("embedding")), "vectors")
    most_common = (
        vectors.groupBy("dimensions")
        .count()
        .orderBy(desc("count"), desc("dimensions"))
        .first()
    )
    vectors = vectors.filter(
        col("dimensions") == (most_common["dimensions"] if most_common else 0)
    ).drop("dimensions")
    if has_duplicates(vectors, "vec_id"):
        return store(
            vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
            "vectors",
        )
    return vectors


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Build an index over ``vectors`` and ``search`` it for ``queries``.

    Both inputs must come from ``filter_valid_vectors``. The result is empty if either input is empty.
    """
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
    return search(build_index(vectors, settings), queries)


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index over the output of ``filter_valid_vectors``, which must not be empty.

    Duplicate vectors share one posting, which keeps only as many of their smallest ids as a search can need.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    capped_vectors = vectors.withColumn("copy", duplicate_rank).filter(
        col("copy") <= settings.neighbours + 1
    )
    points = capped_vectors.groupBy(col("embedding").alias("vector")).agg(
        sort_array(collect_list("vec_id"))
    )
    points = store(points.toDF("vector", "ids"), "points")

    sample_size = max(settings.sample_values // len(points.first()["vector"]), 1)
    sample = _to_matrix(hash_sample(points, sample_size, "ids").toArrow()["vector"])
    num_lists = max(
        min(math.ceil(points.count() / settings.list_size), len(sample) // 4), 1
    )
    centroids = fit_balanced_centroids(sample, num_lists)

    schema = f"{points.schema.toDDL()}, list long, is_nearest boolean"
    postings = store(
        points.mapInArrow(
            partial(_build_postings, centroids=centroids, settings=settings), schema
        ),
        "postings",
    )
    primary_id_count = F.sum(size("ids") * col("is_nearest").cast("long"))
    list_counts = postings.groupBy("list").agg(count("*"), primary_id_count).toArrow()
    sizes, own_sizes = (
        np.bincount(list_counts[0], list_counts[i], num_lists).astype(np.int64)
        for i in (1, 2)
    )
    ratio, floor = _calibrate(
        points, sample[: settings.calibration_queries], centroids, settings
    )
    return VectorIndex(
        postings,
        CentroidGraph.over(centroids),
        sizes,
        own_sizes,
        ratio,
        floor,
        settings,
    )


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return the approximate nearest neighbours of each query, excluding the vector with the query's own id.

    ``queries`` must come from ``filter_valid_vectors``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``, the exact distance in double precision. Ties go to the smaller id. Each query gets
    ``settings.neighbours`` rows, or one per other vector if there are fewer. Queries whose dimension does not match
    the index get no rows.
    """
    spark = queries.sparkSession
    k = index.settings.neighbours
    dimensions = index.graph.centroids.shape[1]
    page_size = max(index.settings.page_values // dimensions, 1)
    offsets = lengths_to_offsets(index.sizes)
    layout = pa.table(
        {
            "list": np.arange(len(index.sizes)),
            "start": offsets[:-1],
            "size": index.sizes,
        }
    )
    page = F.floor((col("start") + pmod(xxhash64("ids"), "size")) / page_size).alias(
        "page"
    )
    postings = index.postings.join(broadcast(spark.createDataFrame(layout)), "list")

    queries = (
        queries.filter(size("embedding") == dimensions)
        .select("vec_id", "embedding")
        .toDF("query_id", "query")
    )
    route = partial(
        _route_queries, index=index._replace(postings=None), page_size=page_size
    )
    probes = store(
        queries.mapInArrow(
            route, f"{queries.schema.toDDL()}, page long, lists array<long>"
        ),
        "probes",
    )
    block_counts = store(
        probes.groupBy("page").agg(
            ceil(count("*") / _QUERIES_PER_BLOCK).alias("blocks")
        ),
        "demand",
    )
    block_counts = broadcast_ids_if_small(
        block_counts, at_most=offsets[-1] // page_size + 1
    )
    probes = probes.join(block_counts, "page").withColumn(
        "block", pmod(xxhash64("query_id"), "blocks")
    )
    pages = postings.select(page, "list", "vector", "ids").join(
        block_counts.toDF("page", "copies"), "page"
    )
    pages = pages.withColumn(
        "block", explode(sequence(lit(0).cast("long"), col("copies") - 1))
    )

    def scan(page_probes: pa.Table, page_postings: pa.Table) -> pa.Table:
        return _scan_page(page_probes, page_postings, k)

    cogrouped = probes.groupBy("page", "block").cogroup(pages.groupBy("page", "block"))
    return _rank_candidates(
        cogrouped.applyInArrow(scan, "query_id long, vec_id long, score double"), k
    )


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    at_most: int = 1000,
) -> float:
    """Compute recall@k of ``results`` against a brute-force search, on a sample of up to ``at_most`` queries."""
    sample = hash_sample(queries, at_most, "vec_id").toArrow()
    if not len(sample):
        return 1.0
    points = vectors.select(
        col("embedding").alias("vector"), col("vec_id").alias("ids")
    )
    exact = _brute_force_search(points, _to_matrix(sample["embedding"]), k + 1)
    query_ids = sample["vec_id"].to_numpy()[exact["query"].to_numpy()]
    ids = exact["ids"].to_numpy()
    non_self = np.flatnonzero(query_ids != ids)
    top_k = non_self[
        top_k_per_group(
            query_ids[non_self], k, exact["score"].to_numpy()[non_self], ids[non_self]
        )
    ]
    expected = results.sparkSession.createDataFrame(
        pa.table({"query_id": query_ids[top_k], "vec_id": ids[top_k]})
    )
    return (
        results.join(broadcast(expected), expected.columns, "semi").count() / len(top_k)
        if len(top_k)
        else 1.0
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest candidates per query, deduplicating those found in several posting lists."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _calibrate(
    points: DataFrame,
    queries: np.ndarray,
    centroids: np.ndarray,
    settings: IndexSettings,
) -> tuple[float, float]:
    """Return the smallest probe ratio that reaches the target recall on ``queries``, and the distance floor."""
    query_idx, _, distances = find_nearest_points(queries, centroids, 1)
    min_distances = distances[top_k_per_group(query_idx, 1, distances)]
    floor = max(float(np.quantile(min_distances, 0.25)), np.finfo(float).eps)
    exact = _brute_force_search(points, queries, settings.neighbours + 1)
    exact = exact.filter(exact["score"].to_numpy() > 0)
    if not len(exact):
        return 1.0, floor
    neighbour_idx, list_ids = _assign_posting_lists(
        _to_matrix(exact["vector"]), centroids, settings
    )
    query_idx = exact["query"].to_numpy()[neighbour_idx]
    ratios = euclidean_distances(queries[query_idx], centroids[list_ids]) / np.maximum(
        min_distances[query_idx], floor
    )
    required_ratios = np.minimum.reduceat(ratios, find_runs(neighbour_idx)[0])
    return (
        max(
            float(
                np.quantile(required_ratios, settings.target_recall, method="higher")
            ),
            1.0,
        ),
        floor,
    )


def _brute_force_search(points: DataFrame, queries: np.ndarray, k: int) -> pa.Table:
    """Return the exact ``k`` nearest points for a small set of queries, with the ``query`` index and ``score``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            query_idx, point_idx, distances = find_nearest_points(
                queries, _to_matrix(batch["vector"]), k
            )
            yield batch.take(point_idx).append_column(
                "query", pa.array(query_idx)
            ).append_column("score", pa.array(distances))

    candidates = points.mapInArrow(
        search_batches, f"{points.schema.toDDL()}, query long, score double"
    )
    rank = row_number().over(Window.partitionBy("query").orderBy("score", "ids"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= k).toArrow()


def _assign_posting_lists(
    vectors: np.ndarray, centroids: np.ndarray, settings: IndexSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of vector indices and assigned posting list ids, with each vector's nearest list first."""
    vector_idx, centroid_idx, distances = find_nearest_points(
        vectors, centroids, settings.max_replicas
    )
    nearest = top_k_per_group(
        vector_idx, settings.max_replicas, distances, centroid_idx
    )
    vector_idx = vector_idx[nearest]
    centroid_idx = centroid_idx[nearest]
    distances = distances[nearest]
    within_ratio = (
        distances
        <= settings.replica_ratio * distances[np.searchsorted(vector_idx, vector_idx)]
    )
    return vector_idx[within_ratio], centroid_idx[within_ratio]


def _build_postings(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, settings: IndexSettings
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        point_idx, list_ids = _assign_posting_lists(
            _to_matrix(batch["vector"]), centroids, settings
        )
        postings = batch.take(point_idx).append_column("list", pa.array(list_ids))
        yield postings.append_column("is_nearest", pa.array(run_start_mask(point_idx)))


def _route_queries(
    batches: Iterator[pa.RecordBatch], index: VectorIndex, page_size: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and page, with the posting ``lists`` to probe on that page."""
    offsets = lengths_to_offsets(index.sizes)
    min_candidates = index.settings.neighbours + 1
    batch_size = _ROUTING_BATCH_SIZE
    for batch in (
        source[i : i + batch_size]
        for source in batches
        for i in range(0, len(source), batch_size)
    ):
        select_lists = partial(
            index.graph.within_ratio,
            ratio=index.ratio,
            floor=index.floor,
            sizes=index.own_sizes,
        )
        lists_per_query = [
            select_lists(query, wanted=min_candidates)
            for query in _to_matrix(batch["query"])
        ]
        query, list_ids = lengths_to_parent_indices(
            [len(ids) for ids in lists_per_query]
        ), np.concatenate(lists_per_query)
        first_page = offsets[list_ids] // page_size
        page_counts = np.where(
            index.sizes[list_ids] > 0,
            (offsets[list_ids + 1] - 1) // page_size - first_page + 1,
            0,
        )
        routes = np.array(
            [
                np.repeat(query, page_counts),
                concat_ranges(first_page, page_counts),
                list_ids.repeat(page_counts),
            ]
        )
        query, page, list_ids = np.ascontiguousarray(
            routes[:, np.lexsort(routes[::-1])]
        )
        run_starts, counts = find_runs(query, page)
        probes = batch.take(query[run_starts]).append_column(
            "page", pa.array(page[run_starts])
        )
        yield probes.append_column(
            "lists",
            pa.ListArray.from_arrays(
                lengths_to_offsets(counts).astype(np.int32), list_ids
            ),
        )


def _scan_page(probes: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest ids from the posting lists it probes on one page."""
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(probes) and len(postings):
        queries = _to_matrix(probes["query"])
        vectors = _to_matrix(postings["vector"])
        query_lists = probes["lists"].combine_chunks()
        list_ids = postings["list"].to_numpy()
        probe_rows = lengths_to_parent_indices(list_lengths(query_lists))
        probed_lists = query_lists.flatten().to_numpy()
        for list_id in np.intersect1d(probed_lists, list_ids):
            query_rows = probe_rows[probed_lists == list_id]
            posting_rows = np.flatnonzero(list_ids == list_id)
            query_idx, point_idx, distances = find_nearest_points(
                queries[query_rows], vectors[posting_rows], k + 1
            )
            candidates.append(
                (query_rows[query_idx], posting_rows[point_idx], distances)
            )
    query_idx, point_idx, distances = (
        np.concatenate(column) for column in zip(*candidates)
    )

    id_lists = postings["ids"].combine_chunks().take(point_idx)
    id_counts = list_lengths(id_lists)
    ids = id_lists.flatten().to_numpy()
    query_ids = probes["query_id"].to_numpy()[query_idx].repeat(id_counts)
    scores = distances.repeat(id_counts)
    order = np.lexsort([ids, query_ids])
    non_self = order[
        run_start_mask(query_ids[order], ids[order]) & (query_ids[order] != ids[order])
    ]
    top_k = non_self[
        top_k_per_group(query_ids[non_self], k, scores[non_self], ids[non_self])
    ]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": ids[top_k], "score": scores[top_k]}
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return list_array.flatten().to_numpy().astype(float).reshape(len(list_array), -1)
