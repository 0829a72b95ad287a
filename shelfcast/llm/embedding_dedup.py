"""Find near-duplicate embeddings as connected components of an NN-descent similarity graph."""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.components import connected_components
from shelfcast.llm.neighbour_graph import NNDescentConfig, run_nn_descent
from shelfcast.llm.vector_crowds import compute_degrees, find_bridges
from shelfcast.llm.vectors import iter_block_slices, to_unit_vectors
from shelfcast.models.arrow import Batches
from shelfcast.sources.staging import stage, stage_with_metrics

_POINTS_PER_BATCH = 512


@dataclass(frozen=True)
class RecallAuditConfig:
    """Settings for measuring recall by comparing up to `probes` sampled points with all points.

    The search is repeated with new trees until it reaches `recall`, for at most `passes` passes.
    """

    probes: int = 2000
    recall: float = 0.99
    passes: int = 4


class VectorGroups(NamedTuple):
    """Near-duplicate groups and the edge recall measured by the last audit."""

    vectors: DataFrame
    recall: float


def find_duplicate_vectors(
    embeddings: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    audit: RecallAuditConfig = RecallAuditConfig(),
) -> VectorGroups:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row.

    Vectors with the same label and dimension share an edge if their double-precision cosine
    similarity meets the threshold. `n_links` is a vector's degree, `component_id` is the smallest
    `vec_id` in its component, and `kept` flags vectors with that id. Identical vectors are searched
    as one point, and edges in dense clusters are counted without being materialized. A component
    containing a dense cluster is exact: it is compared with every possible neighbour.

    Null and zero vectors, and those with a null label or a null or non-finite element, have no
    edges. Duplicate rows are separate vectors connected to each other. `component_id` is null only
    if all ids in the component are null. Other columns are ignored. Empty input yields empty output.
    """
    vector = col("embedding")
    squared_norm = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    block = concat(size(vector).cast("string"), lit(":"), col("label").cast("string"))
    hash_cols = {
        name: xxhash64(lit(name), "block", "vector") for name in ("high", "low")
    }
    rows = embeddings.select(
        "vec_id",
        when((squared_norm > 0) & (squared_norm < math.inf), block).alias("block"),
        vector.alias("vector"),
    )
    points = (
        rows.filter(col("block").isNotNull())
        .withColumns(hash_cols)
        .groupBy(*hash_cols, "block", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    points = stage(points.withColumn("node", monotonically_increasing_id()), "points")

    graph = None
    for attempt in range(audit.passes):
        graph = run_nn_descent(
            points, replace(config, seed=config.seed + attempt), graph
        )
        assignments = _assign_components(points, graph, config)
        recall = measure_recall(points, assignments, config.threshold, audit.probes)
        if recall >= audit.recall:
            break

    point_groups = points.join(assignments, "node", "left").select(
        *hash_cols,
        (col("copies") - 1 + zeroifnull("degree")).alias("n_links"),
        coalesce("name", "first_id").alias("name"),
    )
    component_id = coalesce("name", "vec_id")
    vectors = rows.withColumns(hash_cols).join(
        point_groups.filter("n_links > 0"), [*hash_cols], "left"
    )
    vectors = vectors.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
    return VectorGroups(vectors, recall)


def measure_recall(
    points: DataFrame, degrees: DataFrame, threshold: float, max_probes: int
) -> float:
    """Estimate recall as the mean ratio of each probe's `degree` in `degrees` to its true degree.

    Each task compares its points with the probes by brute force. Recall is 1 if no probe has an edge.
    """
    points = points.select("node", "block", "vector", "copies")
    sample_hash = xxhash64("vector")
    modulus = max(1, points.count() // (2 * max_probes))
    sample = (
        points.filter(sample_hash % modulus == 0)
        .orderBy(sample_hash)
        .limit(max_probes)
        .toArrow()
    )
    probes_by_block = {
        chunk["block"][0].as_py(): (chunk["node"].to_numpy(), to_unit_vectors(chunk))
        for chunk in iter_block_slices(
            sample.sort_by("block").combine_chunks().to_batches(), max_probes
        )
    }
    broadcast_probes = points.sparkSession.sparkContext.broadcast(probes_by_block)

    def count_neighbours(batches: Batches) -> Batches:
        for chunk in iter_block_slices(
            (batch.sort_by("block") for batch in batches), _POINTS_PER_BATCH
        ):
            if (block := chunk["block"][0].as_py()) in broadcast_probes.value:
                nodes, unit_vectors = broadcast_probes.value[block]
                is_neighbour = unit_vectors @ to_unit_vectors(chunk).T >= threshold
                is_neighbour &= nodes[:, None] != chunk["node"].to_numpy()
                counts = is_neighbour @ chunk["copies"].to_numpy()
                yield pa.record_batch(
                    {"node": nodes[counts > 0], "links": counts[counts > 0]}
                )

    true_degrees = (
        points.mapInArrow(count_neighbours, "node long, links long")
        .groupBy("node")
        .sum("links")
    )
    comparison = true_degrees.toDF("node", "links").join(degrees, "node", "left")
    probe_recall = least(zeroifnull("degree") / col("links"), lit(1.0))
    return comparison.agg(coalesce(avg(probe_recall), lit(1.0))).first()[0]


def _assign_components(
    points: DataFrame, graph: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return each connected `node` with its component `name` and its `degree` weighted by `copies`."""
    edges = graph.filter(config.is_link)
    roots = connected_components(edges.filter("node > other").select("node", "other"))
    node_stats = (
        edges.join(points.select(col("node").alias("other"), "copies"), "other")
        .groupBy("node")
        .agg(F.sum("copies").alias("listed"), bool_or("crowded").alias("crowded"))
    )
    node_stats, metrics = stage_with_metrics(
        node_stats, "listed", crowded=count_if("crowded")
    )
    if metrics["crowded"]:
        roots = _merge_bridged_components(
            points, roots, node_stats.filter("crowded"), config.threshold
        )
    members = roots.join(node_stats, "node", "left").join(
        points.select("node", "first_id"), "node"
    )
    members = stage(members, "members")
    components = members.groupBy("root").agg(
        F.min("first_id").alias("name"), bool_or("crowded").alias("has_crowd")
    )
    members = members.join(stage(components, "components"), "root")
    degree = col("listed")
    if metrics["crowded"]:
        dense_members = members.filter("has_crowd").join(points, "node")
        dense_members = stage(
            dense_members.select("node", "root", "copies", "vector"), "crowd_members"
        )
        members = members.join(
            compute_degrees(dense_members, config.threshold), "node", "left"
        )
        degree = coalesce("degree", degree)
    return stage(members.select("node", "name", degree.alias("degree")), "linked")


def _merge_bridged_components(
    points: DataFrame, roots: DataFrame, dense_nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return `roots` after merging components that contain `dense_nodes` with all they connect to.

    Dense nodes do not exchange neighbour lists, so NN-descent can miss the few edges that leave a
    dense cluster. Newly merged points are searched in the next iteration, until no bridges remain.
    """
    root = coalesce("root", "node")
    in_dense_component = coalesce("in_crowd", lit(False))
    remaining = points = points.select("node", "block", "vector")
    while True:
        dense_roots = roots.join(dense_nodes, "node", "semi").select(
            "root", lit(True).alias("in_crowd")
        )
        assignments = stage(
            roots.join(dense_roots.distinct(), "root", "left"), "places"
        )
        candidates = remaining.join(assignments, "node", "left")
        bridges = find_bridges(
            candidates.withColumns({"root": root, "in_crowd": in_dense_component}),
            threshold,
        )
        bridges, metrics = stage_with_metrics(bridges, "bridges", rows=count("*"))
        if not metrics["rows"]:
            return roots
        roots = connected_components(roots.select("node", "root").union(bridges))
        remaining = points.join(assignments.filter("in_crowd"), "node", "anti")
