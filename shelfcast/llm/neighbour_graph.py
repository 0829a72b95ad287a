"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

The input is a DataFrame of points (`node`, `block`, `vector`). Only points in the same block are
compared. The graph has one row (node, other, cosine) per edge in a node's neighbour list. An edge
that meets the similarity threshold is a *link* and appears in the lists of both endpoints. A cosine
may be an estimate, but only if the exact value is provably on the same side of the threshold.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from shelfcast.llm.vectors import (
    iter_block_slices,
    paired_cosines,
    quantize_vectors,
    max_quantization_angles,
    to_unit_vectors,
)
from shelfcast.models.arrow import Batches, iter_key_groups, to_lists, with_keys
from shelfcast.sources.staging import stage, stage_with_metrics

_EDGE_SCHEMA = "node long, other long, cosine double"
_TREE_DEPTH = 40
_MIN_TREES = 4


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    A neighbour list has an initial capacity of `neighbours`, which doubles whenever links fill it,
    so no link is ever dropped. In each iteration, a node exchanges lists with `consulted` sampled
    neighbours. A node with at least `crowded` links stops exchanging lists and is flagged so that
    its links can be counted instead of enumerated.

    Initial edges come from random projection trees: each point is compared with `window` points on
    either side in leaf order. The number of trees is chosen so that an isolated pair at the
    threshold is missed with probability at most `miss`.
    """

    threshold: float = 0.93
    neighbours: int = 8
    consulted: int = 4
    crowded: int = 64
    window: int = 512
    miss: float = 0.001
    seed: int = 0

    @property
    def floor(self) -> float:
        """The minimum cosine to keep. Beyond twice the threshold angle, no node links to both."""
        return math.cos(min(math.pi, 2 * math.acos(self.threshold)))

    @property
    def is_link(self) -> Column:
        """Whether an edge meets the similarity threshold."""
        return col("cosine") >= self.threshold

    def trees(self, num_points: int) -> int:
        """Return the number of trees needed for a block of `num_points` points."""
        depth = math.log2(max(2, num_points / self.window))
        collision_prob = min(0.99, (1 - math.acos(self.threshold) / math.pi) ** depth)
        return max(
            _MIN_TREES, math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )


def run_nn_descent(
    points: DataFrame, config: NNDescentConfig, graph: DataFrame | None = None
) -> DataFrame:
    """Seed a new or existing graph, then search neighbours of neighbours until no link is added.

    Each edge in the result also has a `crowded` flag for its node.
    """
    seed_edges = stage(
        _build_seed_edges(points.select("node", "block", "vector"), config), "seeds"
    )
    endpoints = seed_edges.select(explode(array("node", "other")).alias("node"))
    if graph is not None:
        endpoints = endpoints.union(graph.select("node"))
    # Points without edges can never become candidates, so drop their vectors before iterating.
    points = stage(
        points.select("node", "vector").join(endpoints, "node", "semi"), "listed_points"
    )
    uncertain_pairs = seed_edges.filter("in_doubt").select("node", "other")
    candidates = _score_pairs(uncertain_pairs, points, config)
    candidates = candidates.union(seed_edges.filter(~col("in_doubt")).drop("in_doubt"))
    if graph is not None:
        candidates = _exclude_known_pairs(candidates, graph)
    new_link_count = count_if(col("fresh") & config.is_link & ~col("crowded"))
    while True:
        graph, metrics = stage_with_metrics(
            _merge_candidate_edges(graph, candidates, config),
            "graph",
            news=new_link_count,
        )
        if not metrics["news"]:
            return graph
        candidates = _score_pairs(
            _exclude_known_pairs(_neighbours_of_neighbours(graph), graph),
            points,
            config,
        )


def _merge_candidate_edges(
    graph: DataFrame | None, candidates: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Merge candidate edges into both endpoints' lists and set the flags for the next iteration."""
    edges = candidates.select(
        _explode_both_directions("node", "other"), "cosine", lit(True).alias("fresh")
    )
    if graph is not None:
        edges = edges.union(graph.select("node", "other", "cosine", lit(False)))
    node_window = Window.partitionBy("node")
    link_count = count_if(config.is_link).over(node_window)
    doublings = greatest(ceil(log2((link_count + 1) / config.neighbours)), lit(0))
    rank = row_number().over(node_window.orderBy(desc("cosine"), "other"))
    flagged_edges = edges.withColumns(
        {"fits": rank <= config.neighbours * 2**doublings, "links": link_count}
    )
    sample_rank = row_number().over(
        node_window.orderBy(xxhash64("node", "other", "links"))
    )
    return flagged_edges.filter("fits").select(
        *edges.columns,
        bool_or("fresh").over(node_window).alias("changed"),
        (sample_rank <= config.consulted).alias("consulted"),
        (col("links") >= config.crowded).alias("crowded"),
    )


def _neighbours_of_neighbours(graph: DataFrame) -> DataFrame:
    """Generate two-hop candidate pairs through sampled neighbours whose lists have changed."""
    active_edges = graph.filter(~col("crowded"))
    first_hops = (
        active_edges.filter("consulted")
        .select(_explode_both_directions("node", "other"))
        .toDF("node", "via")
    )
    second_hops = active_edges.filter("changed").select(
        col("node").alias("via"), "other"
    )
    return _in_order(
        first_hops.join(second_hops, "via").drop("via").filter("node != other")
    ).distinct()


def _exclude_known_pairs(pairs: DataFrame, graph: DataFrame) -> DataFrame:
    return pairs.join(_in_order(graph), ["node", "other"], "anti")


def _score_pairs(
    pairs: DataFrame, points: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Compute each pair's cosine similarity and keep those at or above `config.floor`."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            cosine = paired_cosines(batch["a"], batch["b"])
            edges = batch.select(["node", "other"]).append_column(
                "cosine", pa.array(cosine)
            )
            yield edges.filter(pa.array(cosine >= config.floor))

    vectors = points.select("node", "vector")
    vector_pairs = pairs.join(vectors.toDF("node", "a"), "node").join(
        vectors.toDF("other", "b"), "other"
    )
    return vector_pairs.mapInArrow(score_batches, _EDGE_SCHEMA)


def _build_seed_edges(points: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Build initial edges with estimated cosines, flagging those near the threshold as `in_doubt`.

    Each vector is shuffled once per tree, so it is quantized to one byte per component. Sorting by
    tree path lets oversized leaves be split across partitions like any other rows.
    """
    num_trees = config.trees(
        points.groupBy("block").count().agg(F.max("count")).first()[0] or 0
    )

    def compute_tree_paths(batches: Batches) -> Batches:
        hyperplanes = {}
        for chunk in iter_block_slices(
            (batch.sort_by("block") for batch in batches), config.window
        ):
            unit_vectors = to_unit_vectors(chunk)
            if (dim := unit_vectors.shape[1]) not in hyperplanes:
                rng = np.random.default_rng(config.seed)
                hyperplanes[dim] = rng.normal(size=(dim, num_trees * _TREE_DEPTH))
            sign_bits = (unit_vectors @ hyperplanes[dim] > 0).reshape(
                len(unit_vectors), num_trees, _TREE_DEPTH
            )
            paths = to_lists(sign_bits @ 2 ** np.arange(_TREE_DEPTH))
            columns = [
                chunk["node"],
                chunk["block"],
                to_lists(quantize_vectors(unit_vectors)),
                paths,
            ]
            yield pa.record_batch(columns, names=["node", "block", "vector", "paths"])

    def compare_within_windows(batches: Batches) -> Batches:
        for group in iter_key_groups(batches, ["tree", "block"]):
            previous = []
            for chunk in iter_block_slices(group, config.window):
                candidates = pa.concat_batches([chunk, *previous])
                yield _select_initial_neighbours(chunk, candidates, config)
                previous = [candidates.slice(0, config.window)]

    schema = with_keys(
        points, ["node", "block"], "vector array<tinyint>, paths array<long>"
    )
    points_with_paths = points.mapInArrow(compute_tree_paths, schema)
    path = posexplode("paths").alias("tree", "path")
    leaves = stage(points_with_paths, "paths").select(*points.columns, path)
    sorted_leaves = leaves.orderBy("tree", "block", "path", xxhash64("node", "tree"))
    edges = _in_order(
        sorted_leaves.mapInArrow(
            compare_within_windows, f"{_EDGE_SCHEMA}, in_doubt boolean"
        )
    )
    return edges.groupBy("node", "other").agg(
        F.min("cosine").alias("cosine"), bool_or("in_doubt").alias("in_doubt")
    )


def _select_initial_neighbours(
    points: pa.RecordBatch, candidates: pa.RecordBatch, config: NNDescentConfig
) -> pa.RecordBatch:
    """Select each point's links and nearest non-links, up to `config.neighbours` of each.

    Links are sampled evenly from nearest to farthest. The nearest alone would all lie in one tight
    cluster, which NN-descent could never escape.
    """
    nodes = points["node"].to_numpy()
    candidate_nodes = candidates["node"].to_numpy()
    cosines = to_unit_vectors(points) @ to_unit_vectors(candidates).T
    max_neighbours = config.neighbours
    angle_errors = max_quantization_angles(points)
    candidate_angle_errors = max_quantization_angles(candidates)
    max_angles = np.minimum(
        math.acos(config.floor) + angle_errors + candidate_angle_errors.max(), math.pi
    )
    eligible = (cosines >= np.cos(max_angles)[:, None]) & (
        nodes[:, None] != candidate_nodes
    )
    rows, columns = [], []
    for row in np.flatnonzero(eligible.any(axis=1)):
        nearest = np.flatnonzero(eligible[row])
        nearest = nearest[np.argsort(-cosines[row, nearest])]
        link_count = np.count_nonzero(cosines[row, nearest] >= config.threshold)
        sample_indices = (
            np.linspace(0, link_count - 1, min(link_count, max_neighbours))
            .round()
            .astype(int)
        )
        columns += [
            *nearest[sample_indices],
            *nearest[link_count : link_count + max_neighbours],
        ]
        rows += [row] * (len(columns) - len(rows))
    edges = {
        "node": nodes[rows],
        "other": candidate_nodes[columns],
        "cosine": cosines[rows, columns],
    }
    margin = np.abs(
        np.arccos(edges["cosine"].clip(-1, 1)) - math.acos(config.threshold)
    )
    edges["in_doubt"] = margin <= angle_errors[rows] + candidate_angle_errors[columns]
    return pa.record_batch(edges)


def _in_order(pairs: DataFrame) -> DataFrame:
    endpoints = "node", "other"
    return pairs.withColumns({"node": least(*endpoints), "other": greatest(*endpoints)})


def _explode_both_directions(a: str, b: str) -> Column:
    return inline(array(struct(a, b), struct(col(b).alias(a), col(a).alias(b))))
