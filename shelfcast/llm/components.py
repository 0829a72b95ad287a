"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode

from shelfcast.sources.staging import stage, stage_with_metrics

_BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list, with its component's smallest node as `root`.

    Each iteration contracts edges into stars within partitions, repartitions by node, contracts
    again and applies pointer jumping. Contraction emits one edge per node, which limits skew from
    high-degree nodes, and path lengths shrink geometrically. Nodes must not be null.
    """
    edges = edges.toDF("node", "root")
    while True:
        stars = stage(
            _contract_edges(_contract_edges(edges).repartition("node")), "stars"
        )
        candidate_roots = stars.select(
            explode(array("node", "root")).alias("node"), "root"
        )
        labels = candidate_roots.groupBy("node").agg(
            F.min("root").alias("root"),
            (F.min("root") != F.max("root")).alias("disputed"),
        )
        labels, metrics = stage_with_metrics(
            labels, "labels", disputed=count_if("disputed")
        )
        if not metrics["disputed"]:
            return labels.drop("disputed")
        root_lookup = labels.select(
            col("node").alias("root"), col("root").alias("further")
        )
        edges = stars.join(root_lookup, "root").select(
            "node", col("further").alias("root")
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = pa.concat_batches(chunk).columns
            nodes = pc.unique(pa.concat_arrays(endpoints)).sort()
            left, right = (
                pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints
            )
            roots = _find_component_roots(len(nodes), left, right)
            leaves = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes.take(leaves), "root": nodes.take(roots[leaves])}
            )

    return edges.mapInArrow(contract_partition, edges.schema)


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots
