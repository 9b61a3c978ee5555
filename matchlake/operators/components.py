"""Connected components by alternating large-star and small-star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases. Before each iteration, every task also contracts its edges locally.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import join_skewed, hint_no_broadcast
from matchlake.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each component within a batch of edges into a star rooted at its minimum node."""
    for batch in batches:
        nodes = pc.unique(pa.chunked_array(batch.columns)).sort()
        endpoints = np.stack(
            [pc.index_in(column, nodes).to_numpy() for column in batch.columns]
        )
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            roots = parent[endpoints]
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(parent[non_roots])], batch.schema.names
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = join_skewed(edges, hint_no_broadcast(min_roots), ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_skewed(edges, hint_no_broadcast(min_roots), ["node"])
        .select(new_node, "lowest")
        .toDF("node", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    unconverged = (F.count("*") > 1) & (F.min("end") == 0)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum node.

    Root nodes have no row of their own in the result.
    """
    edge_cols = links.columns
    edges = links.select(
        F.greatest(*edge_cols).alias("node"), F.least(*edge_cols).alias("root")
    )
    edges = edges.where(F.col("node") != F.col("root"))
    while True:
        # Sort to co-locate a node's edges in one batch, so its neighbours can be merged locally.
        sorted_edges = (
            edges.distinct().hint("rebalance", "node").sortWithinPartitions("node")
        )
        edges = materialize(
            sorted_edges.mapInArrow(contract, edges.schema.toNullable())
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))
