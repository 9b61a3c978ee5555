"""Approximate nearest neighbours by multi-probe p-stable LSH (Datar et al., 2004; Lv et al., 2007).

Each hash table quantises a few Gaussian projections of the vectors into fixed-width slots. A
neighbour outside the query's bucket most likely lies just across the nearest slot boundaries, so
perturbed buckets from all tables are probed by ascending squared distance to the boundaries crossed.

The index is sharded by row, and each shard holds all tables for its vectors. Skewed buckets
therefore cannot overload a task, and each task can merge the candidates from all tables and rank
them by exact distance before the shuffle. Queries are replicated to the shards in blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.arrays import to_list_array, concat_ranges
from matchlake.llm.storage import store

_PERTURBATIONS_PER_TABLE = 256
# Slot width, as a multiple of the distance from a typical vector to its k-th nearest neighbour.
_SLOT_WIDTH_FACTOR = 2.5


def generate_perturbation_sets(projections: int, count: int) -> np.ndarray:
    """Return the top ``count`` sets of boundaries to cross as 0/1 rows, with the empty set first.

    Boundaries are indexed by distance from the query, so boundary ``j`` and the ``j``-th from the
    end belong to the same projection, and each boundary's expected distance is known in advance.
    """
    num_boundaries = 2 * projections
    subsets = [
        subset
        for size in range(5)
        for subset in combinations(range(num_boundaries), size)
        if not any(num_boundaries - 1 - boundary in subset for boundary in subset)
    ]
    subsets.sort(
        key=lambda subset: sum((boundary + 1) * (boundary + 2) for boundary in subset)
    )
    return np.array(
        [np.isin(np.arange(num_boundaries), subset) for subset in subsets[:count]],
        np.int64,
    )


@dataclass(frozen=True)
class HashTables:
    """LSH hash functions and the total number of buckets a query probes across all tables."""

    center: np.ndarray
    # Shape (table, projection, dimension), already divided by the slot width.
    directions: np.ndarray
    shifts: np.ndarray
    # A bucket code is the dot product of its slots and these random values, plus the table's salt.
    strides: np.ndarray
    salts: np.ndarray
    perturbations: np.ndarray
    probes: int

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        positions = (
            np.tensordot(vectors - self.center, self.directions, (-1, -1)) + self.shifts
        )
        return np.clip(np.nan_to_num(positions), -(2.0**52), 2.0**52)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket code of each vector in each table."""
        slots = np.floor(self._positions(vectors)).astype(np.int64)
        return (slots * self.strides).sum(axis=-1) + self.salts

    def probe_sequence(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket codes to probe, those most likely to contain a neighbour first."""
        slot_offsets = self._positions(query) % 1
        distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=1)
        steps = np.concatenate([-self.strides, self.strides], axis=1)
        order = np.argsort(distances, axis=1)
        scores = (
            np.square(np.take_along_axis(distances, order, 1)) @ self.perturbations.T
        )
        table, row = np.unravel_index(
            np.argsort(scores, axis=None)[: self.probes], scores.shape
        )
        code_deltas = (
            np.take_along_axis(steps, order, 1)[table] * self.perturbations[row]
        )
        return self.codes(query)[table] + code_deltas.sum(axis=1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return vectors.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(len(rows), dimensions)


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def fit_hash_tables(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    tables: int = 32,
    projections: int = 10,
    sample_size: int = 8_192,
    seed: int = 0,
) -> HashTables:
    """Tune the slot width and the probe count on at most ``sample_size`` vectors.

    Uses the fewest probes with which 200 sampled queries reach the target ``recall`` of their ``k``
    nearest neighbours in the sample. Neighbours are closer in a larger dataset, so recall is
    higher there. The dimension is the most common one in the sample.
    """
    sample_rows = (
        _filter_valid_vectors(vectors)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
    )
    sizes = pc.list_value_length(sample_rows["embedding"]).to_numpy()
    dimensions = int(np.bincount(sizes, minlength=1).argmax())
    sample = _to_matrix(sample_rows.filter(sizes == dimensions), dimensions)
    queries = sample[:200]
    distances = [_euclidean_distances(sample, query) for query in queries]
    neighbours = [np.argsort(row)[1 : k + 1] for row in distances]
    radii = [
        row[neighbour_idx].max(initial=0)
        for row, neighbour_idx in zip(distances, neighbours)
    ]
    radii = [radius for radius in radii if 0 < radius < np.inf] or [1.0]

    rng = np.random.default_rng(seed)
    shape = (tables, projections)
    hash_tables = HashTables(
        center=np.median(sample, axis=0) if len(sample) else np.zeros(0),
        directions=rng.normal(size=(*shape, dimensions))
        / (_SLOT_WIDTH_FACTOR * np.quantile(radii, 0.9)),
        shifts=rng.random(shape),
        strides=rng.integers(2**63, size=shape),
        salts=rng.integers(2**63, size=tables),
        perturbations=generate_perturbation_sets(projections, _PERTURBATIONS_PER_TABLE),
        probes=tables * _PERTURBATIONS_PER_TABLE,
    )
    required_probes = [tables]
    for query, neighbour_idx in zip(queries, neighbours):
        probe_ranks = dict(
            zip(
                hash_tables.probe_sequence(query).tolist(),
                range(1, hash_tables.probes + 1),
            )
        )
        for codes in hash_tables.codes(sample[neighbour_idx]).tolist():
            required_probes.append(
                min(probe_ranks.get(code, hash_tables.probes) for code in codes)
            )
    return replace(
        hash_tables, probes=max(tables, int(np.quantile(required_probes, recall)))
    )


def build_index(vectors: DataFrame, hash_tables: HashTables) -> DataFrame:
    """Store every valid row of ``vec_id`` and ``embedding`` with its bucket ``codes``.

    A row is invalid if its id is null, or if its vector is null, is all zeros, does not match the
    tables' dimension, or has a null or non-finite component.
    """
    dimensions = len(hash_tables.center)

    def with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = hash_tables.codes(_to_matrix(batch, dimensions))
            offsets = np.arange(len(batch) + 1) * len(hash_tables.salts)
            yield batch.append_column("codes", to_list_array(codes.ravel(), offsets))

    valid_vectors = _filter_valid_vectors(vectors).where(
        F.size("embedding") == dimensions
    )
    schema = valid_vectors.withColumn("codes", F.lit(None).cast("array<long>")).schema
    return store(valid_vectors.mapInArrow(with_codes, schema))


def _search_shard(
    shard: pa.Table, queries: pa.Table, hash_tables: HashTables, k: int
) -> pa.Table:
    """Return the ``k`` nearest ids among each query's candidates in one shard."""
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard, len(hash_tables.center))
    codes = pc.list_flatten(shard["codes"]).to_numpy()
    order = np.argsort(codes)
    codes = codes[order]
    row_idx = order // len(hash_tables.salts)
    distinct_ids, inverse_idx = np.unique(ids, return_inverse=True)

    results = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _to_matrix(queries, vectors.shape[1])
    ):
        probes = hash_tables.probe_sequence(query)
        starts = np.searchsorted(codes, probes)
        ends = np.searchsorted(codes, probes, "right")
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[row_idx[concat_ranges(starts, ends - starts)]] = True
        # An outlier's buckets may be nearly empty; if so, fall back to a full scan of the shard.
        for mask in (is_candidate & (ids != query_id), ids != query_id):
            scores = np.full(len(distinct_ids), np.nan)
            np.fmin.at(
                scores, inverse_idx[mask], _euclidean_distances(vectors[mask], query)
            )
            scored_idx = np.flatnonzero(~np.isnan(scores))
            if len(scored_idx) >= k:
                scored_idx = scored_idx[
                    scores[scored_idx] <= np.partition(scores[scored_idx], k - 1)[k - 1]
                ]
                break
        top_k = scored_idx[np.argsort(scores[scored_idx], kind="stable")[:k]]
        results["query_id"] += [query_id] * len(top_k)
        results["vec_id"] += distinct_ids[top_k].tolist()
        results["score"] += scores[top_k].tolist()
    return pa.table(
        results, schema=pa.schema(zip(results, ["int64", "int64", "double"]))
    )


def find_nearest_neighbours(
    queries: DataFrame,
    index: DataFrame,
    hash_tables: HashTables,
    k: int = 10,
    shard_values: int = 2**20,
    block_queries: int = 4_096,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact Euclidean distance, with ties broken by the smaller id. A query never
    matches its own id, and returns fewer than ``k`` rows only if the index has no more. Invalid
    queries (see ``build_index``) return none. Duplicate ids count once, at their minimum distance.

    Each task processes a shard of about ``shard_values`` components and ``block_queries`` queries.
    """
    dimensions = len(hash_tables.center)
    queries = store(
        _filter_valid_vectors(queries).where(F.size("embedding") == dimensions)
    )
    num_shards = index.count() * dimensions // shard_values + 1
    num_blocks = queries.count() // block_queries + 1

    def hash_partition(num_partitions: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_partitions)).cast(
            "int"
        )

    def replicate(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    index_rows = index.withColumn("shard", hash_partition(num_shards)).withColumn(
        "block", replicate(num_blocks)
    )
    query_rows = queries.withColumn("shard", replicate(num_shards)).withColumn(
        "block", hash_partition(num_blocks)
    )
    cogrouped = index_rows.groupBy("shard", "block").cogroup(
        query_rows.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, hash_tables, k),
        "query_id long, vec_id long, score double",
    )
    merged = candidates.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = merged.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
