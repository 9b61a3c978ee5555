"""Cluster near-duplicate documents with weighted MinHash over TF-IDF shingles.

Each text is a multiset of lower-cased word shingles. A shingle's weight is its term frequency times
``1 + ln((1 + N) / (1 + df))``, where ``df`` is its document frequency among the ``N`` distinct
texts, so boilerplate is down-weighted. A near-duplicate cluster of any size adds about one to
``df``, so duplicating a text does not turn it into boilerplate. Two texts are connected by an edge
if they share an LSH band and their exact weighted Jaccard similarity meets the threshold. Clusters
are the connected components.

Buckets are never capped or expanded into all pairs. Members are first compared with a single pivot,
which matches nearly all duplicates. Unmatched members, those still outside the pivot's cluster, are
then compared with the others in bounded blocks, giving the same clusters as comparing all pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    find_run_offsets,
)
from matchlake.llm.storage import compact, store, materialize_result
from matchlake.llm.tallies import (
    NO_OWNER,
    PACKET_SCHEMA,
    split_by_shard,
    lookup_key_counts,
    pack_key_counts,
    find_recurring_keys,
    materialize_shards,
)
from matchlake.llm.weighted_minhash import (
    WeightedMinHashSampler,
    overlap,
    compute_overlap_matrix,
)
from matchlake.llm.words import WordIndex
from matchlake.operators.components import connected_components, contract
from matchlake.operators.joins import join_skewed

_SKETCH_SCHEMA = "node binary, weight double, shared double, bands array<long>, hashes binary, weights binary"
# Floating-point tolerance, so that a bound never prunes a pair exactly at the threshold.
_TOLERANCE_FACTOR = 1 + 1e-9
# Byte budget per block, and a per-set overhead that bounds the dimensions of its overlap matrix.
_BLOCK_BYTES, _SET_BYTES = 1024 * 1024, 1024
_MIN_BLOCK_SIZE = 24
# Counts are integers, so a text's fractional vote is stored in fixed point at this scale.
_VOTE_SCALE = 2**24
# Prunes members whose weight rules out a match with any of a group of candidates.
_WEIGHT_BOUND_CONDITION = "other_weight <= reach AND weight <= other_reach"


def _count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text index, hash and count of each text's distinct shingles, sorted in that order."""
    text_idx, hashes = WordIndex(pc.utf8_lower(texts)).shingles(width)
    for text_hashes in np.split(hashes, find_run_offsets(text_idx)[1:-1]):
        text_hashes.sort()
    offsets = find_run_offsets(text_idx, hashes)
    return text_idx[offsets[:-1]], hashes[offsets[:-1]], np.diff(offsets)


def _emit_shingle_counts(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in split_by_shard(batches):
        _, hashes, _ = _count_shingles(texts["text"], width)
        placeholder_owners = np.zeros(len(hashes), np.int64)
        yield pack_key_counts(
            texts["shard"][0].as_py(), hashes[:, None], placeholder_owners, buckets
        )


def _emit_weighted_counts(
    texts: pa.Table, key_counts: pa.Table, width: int, buckets: int
) -> pa.Table:
    """Emit count packets for recurring shingles, weighting each text by 1 / its number of copies.

    The number of copies is estimated as the upper quartile of its shingles' document frequencies,
    which is robust to heavy edits. The raw document frequency is passed in the owner field.
    """
    text_idx, hashes, _ = _count_shingles(texts["text"], width)
    doc_freqs, _ = lookup_key_counts(hashes[:, None], key_counts)
    freqs_by_text = np.split(doc_freqs, find_run_offsets(text_idx)[1:-1])
    num_copies = np.array(
        [np.sort(freqs)[len(freqs) * 3 // 4] for freqs in freqs_by_text]
    )
    is_recurring = doc_freqs > 1
    votes = np.maximum(_VOTE_SCALE // num_copies, 1)[text_idx[is_recurring]]
    shard = texts["shard"][0].as_py()
    return pa.table(
        pack_key_counts(
            shard, hashes[is_recurring, None], doc_freqs[is_recurring], buckets, votes
        )
    )


def compute_idf(
    dedup_freqs: np.ndarray, doc_freqs: np.ndarray, num_texts: int
) -> np.ndarray:
    """Compute the smoothed IDF of shingles from their deduplicated and raw document frequencies.

    The IDF is discounted by the fraction of other texts containing the shingle, since a corpus-wide
    template does not distinguish texts. It is floored at half the maximum IDF, so that near
    duplicates are detected even when they make up most of the corpus.
    """
    idf = (1 + np.log((1 + num_texts) / (1 + dedup_freqs))) * (
        1 - (doc_freqs - 1) / num_texts
    )
    return np.maximum(idf, (1 + np.log((1 + num_texts) / 2)) / 2)


def _sketch_shard(
    texts: pa.Table,
    key_counts: pa.Table,
    width: int,
    num_texts: int,
    threshold: float,
    sampler: WeightedMinHashSampler,
) -> pa.Table:
    """Compute TF-IDF weights and MinHash bands for texts that could have a near duplicate.

    ``shared`` is the part of a text's ``weight`` from shingles that also occur in other texts. Only
    these can overlap, so only they are kept for verification, and a text with too few cannot match.
    """
    text_idx, hashes, term_freqs = _count_shingles(texts["text"], width)
    votes, doc_freqs = lookup_key_counts(hashes[:, None], key_counts)
    doc_freqs = np.where(doc_freqs == NO_OWNER, 1, doc_freqs)
    dedup_freqs = np.maximum(votes / _VOTE_SCALE, 1)
    weights = (term_freqs * compute_idf(dedup_freqs, doc_freqs, num_texts)).astype("f4")
    total_weight = np.bincount(text_idx, weights)
    shared_weight = np.bincount(text_idx, weights * (doc_freqs > 1))
    is_candidate = shared_weight * _TOLERANCE_FACTOR >= threshold * total_weight

    offsets = find_run_offsets(text_idx)
    bands = np.zeros((is_candidate.sum(), sampler.bands), np.int64)
    for row, (start, end) in enumerate(
        zip(offsets[:-1][is_candidate], offsets[1:][is_candidate])
    ):
        bands[row] = sampler.band_hashes(hashes[start:end], weights[start:end])

    shared_mask = is_candidate[text_idx] & (doc_freqs > 1)
    shared_offsets = lengths_to_offsets(
        np.bincount(text_idx[shared_mask], minlength=len(texts))[is_candidate]
    )
    return pa.table(
        {
            "node": texts["node"].filter(is_candidate),
            "weight": total_weight[is_candidate],
            "shared": shared_weight[is_candidate],
            "bands": to_list_array(
                bands.ravel(), np.arange(len(bands) + 1) * sampler.bands
            ),
            "hashes": to_binary_array(hashes[shared_mask], shared_offsets),
            "weights": to_binary_array(weights[shared_mask], shared_offsets),
        }
    )


def _build_sketches(
    texts: DataFrame,
    width: int,
    threshold: float,
    banding: tuple[int, int],
    shard_bytes: int,
) -> DataFrame:
    """Count shingles across all distinct texts, reweight for duplicates, and sketch each shard."""
    texts, buckets = materialize_shards(texts, shard_bytes)
    num_texts = texts.count()

    def reweight(shard: pa.Table, key_counts: pa.Table) -> pa.Table:
        return _emit_weighted_counts(shard, key_counts, width, buckets)

    def sketch(shard: pa.Table, key_counts: pa.Table) -> pa.Table:
        return _sketch_shard(
            shard,
            key_counts,
            width,
            num_texts,
            threshold,
            WeightedMinHashSampler(*banding),
        )

    shingle_counts = texts.mapInArrow(
        partial(_emit_shingle_counts, width, buckets), PACKET_SCHEMA
    )
    with_counts = texts.groupBy("shard").cogroup(
        find_recurring_keys(shingle_counts).groupBy("shard")
    )
    weighted_counts = with_counts.applyInArrow(reweight, PACKET_SCHEMA)
    with_weighted_counts = texts.groupBy("shard").cogroup(
        find_recurring_keys(weighted_counts).groupBy("shard")
    )
    return store(compact(with_weighted_counts.applyInArrow(sketch, _SKETCH_SCHEMA)))


def _compute_overlaps(
    hashes: pa.Array, weights: pa.Array, other_hashes: pa.Array, other_weights: pa.Array
) -> pa.Array:
    def decode_arrays(column: pa.Array, dtype: type) -> Iterator[np.ndarray]:
        return (np.frombuffer(value.as_py(), dtype) for value in column)

    left = decode_arrays(hashes, np.uint64), decode_arrays(weights, np.float32)
    right = decode_arrays(other_hashes, np.uint64), decode_arrays(
        other_weights, np.float32
    )
    return pa.array(map(overlap, *left, *right), pa.float64())


def _verify_pairs(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Keep the (``node``, ``other``) pairs whose weighted Jaccard similarity meets the threshold."""
    left = sketches.select("node", "weight", "hashes", "weights")
    right = left.toDF("other", "other_weight", "other_hashes", "other_weights")
    joined = join_skewed(join_skewed(pairs, left, ["node"]), right, ["other"])
    overlaps = F.arrow_udf(_compute_overlaps, "double")(
        "hashes", "weights", "other_hashes", "other_weights"
    )
    min_overlap = (
        threshold / (1 + threshold) * (F.col("weight") + F.col("other_weight"))
    )
    return joined.where(overlaps * _TOLERANCE_FACTOR >= min_overlap).select(
        "node", "other"
    )


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_skewed(df, components, ["node"], "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def _find_block_edges(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Compare an unmatched block with a member block; return a minimal set of cluster edges."""
    (hashes, offsets), (weights, _) = get_bytes_and_offsets(
        block_pair["hashes"]
    ), get_bytes_and_offsets(block_pair["weights"])
    is_unmatched = np.asarray(block_pair["as_stray"])
    total_weight = block_pair["weight"].to_numpy()
    overlaps = compute_overlap_matrix(
        np.diff(offsets) // 8, hashes.view("u8"), weights.view("f4"), is_unmatched
    )
    min_overlap = (
        threshold
        / (1 + threshold)
        * np.add.outer(total_weight[is_unmatched], total_weight[~is_unmatched])
    )
    unmatched_idx, member_idx = np.nonzero(overlaps * _TOLERANCE_FACTOR >= min_overlap)
    roots = block_pair["root"].combine_chunks()
    endpoints = [
        roots.filter(is_unmatched).take(unmatched_idx),
        roots.filter(~is_unmatched).take(member_idx),
    ]
    return pa.Table.from_batches(
        contract([pa.record_batch(endpoints, ["node", "root"])])
    )


def _find_unmatched_edges(
    members: DataFrame, sketches: DataFrame, threshold: float, block_bytes: int
) -> DataFrame:
    """Find edges between a bucket's unmatched (``stray``) members and any of its other members."""

    def count_blocks(size: Column) -> Column:
        # Block size grows with sqrt(bucket size), so that mid-sized buckets are parallelised too.
        by_count = F.count(size) / (_MIN_BLOCK_SIZE + F.sqrt(F.count(size)))
        return F.ceil(F.greatest(by_count, F.sum(size) / block_bytes))

    buckets = members.groupBy("bucket").agg(
        F.expr("min(root) != max(root) AS divided"),
        F.expr("min(weight) FILTER (WHERE stray) AS other_weight"),
        F.expr("max(reach) FILTER (WHERE stray) AS other_reach"),
        count_blocks(F.when(F.col("stray"), F.col("bytes"))).alias("stray_blocks"),
        count_blocks(F.col("bytes")).alias("member_blocks"),
    )
    members = join_skewed(members, buckets.where("divided"), ["bucket"])
    members = members.where(f"stray OR {_WEIGHT_BOUND_CONDITION}")
    sides = F.when(F.col("stray"), F.lit([False, True])).otherwise(F.lit([False]))

    def assign_blocks(count_col: str, is_partitioned: Column) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("node"), count_col))
        return F.explode(
            F.when(is_partitioned, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    return (
        join_skewed(members, sketches.select("node", "hashes", "weights"), ["node"])
        .withColumn("as_stray", F.explode(sides))
        .withColumn("stray_block", assign_blocks("stray_blocks", F.col("as_stray")))
        .withColumn("member_block", assign_blocks("member_blocks", ~F.col("as_stray")))
        .groupBy("bucket", "stray_block", "member_block")
        .applyInArrow(
            lambda block_pair: _find_block_edges(block_pair, threshold),
            members.select("node", "root").schema.toNullable(),
        )
    )


def cluster_buckets(
    sketches: DataFrame, threshold: float, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Return the ``root`` of each ``node`` connected to a smaller one by verified bucket edges."""
    # The overlap is at most `shared`, which gives an upper bound on the weight of a match.
    max_match_weight = F.col("shared") * _TOLERANCE_FACTOR * (
        1 + threshold
    ) / threshold - F.col("weight")
    members = sketches.select(
        "node",
        "weight",
        max_match_weight.alias("reach"),
        (F.length("hashes") + F.length("weights") + _SET_BYTES).alias("bytes"),
        "bands",
    ).withColumn("bucket", F.explode("bands"))

    # The pivot is the member with the least unique content: the original, if there is one.
    centrality = F.struct(
        F.col("reach") / F.col("weight"), -F.col("weight"), F.col("node")
    )
    buckets = members.groupBy("bucket").agg(
        F.max(centrality)["node"].alias("other"),
        F.min("weight").alias("other_weight"),
        F.max("reach").alias("other_reach"),
        F.count("*").alias("size"),
    )
    members = join_skewed(members, buckets.where("size > 1"), ["bucket"])
    members = members.where(f"node != other AND {_WEIGHT_BOUND_CONDITION}")
    members = store(
        compact(members.select("bucket", "node", "weight", "reach", "bytes", "other"))
    )
    pivot_edges = _verify_pairs(
        members.select("node", "other").distinct(), sketches, threshold
    )
    components = connected_components(pivot_edges)

    members = join_skewed(
        members, components.toDF("other", "pivot_root"), ["other"], "left"
    )
    is_unmatched = F.col("root") != F.coalesce("pivot_root", "other")
    members = _with_roots(members, components).withColumn("stray", is_unmatched)
    members = store(compact(members.drop("other", "pivot_root")))
    remaining_edges = _find_unmatched_edges(members, sketches, threshold, block_bytes)
    return connected_components(components.union(remaining_edges))


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 20,
    rows_per_band: int = 5,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``class_size`` per document.

    With the default banding, two texts exactly at the threshold share a band with probability
    0.9996. Identical texts always share a cluster, as do all texts without words. A text shorter
    than the shingle width is a single shingle. Duplicate rows are preserved. Rows with a null id
    are clustered normally; ``class_id`` is null only if every id in the cluster is null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    documents = documents.select("doc_id", text.alias("text"))
    node = F.unhex(F.md5("text")).alias("node")

    def assign_roots() -> DataFrame:
        texts = documents.select("text").distinct().select(node, "text")
        sketches = _build_sketches(
            texts, shingle_words, threshold, (bands, rows_per_band), shard_bytes
        )
        with_roots = _with_roots(
            documents.select("doc_id", node), cluster_buckets(sketches, threshold)
        )
        return compact(with_roots.select("doc_id", "root"))

    assignments = materialize_result(documents.sparkSession, assign_roots)
    clusters = assignments.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return join_skewed(assignments, clusters, ["root"]).drop("root")


def drop_near_duplicates(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all columns.

    Rows are selected by id: null ids are dropped, and rows sharing a selected id are deduplicated.
    """
    canonical_ids = clusters.where("doc_id = class_id").select("doc_id")
    deduplicated = documents.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return deduplicated.to(documents.schema.toNullable())
