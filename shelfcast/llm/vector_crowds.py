"""Exact degrees and bridging edges for connected components too dense to list their edges."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.vectors import paired_cosines, to_unit_vectors
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.staging import stage, stage_with_metrics

_TILE_SIZE = 2048
_COSINE_TOLERANCE = 1e-9
_ANGLE_TOLERANCE = 1e-5
_SIDES = ("row", "column")


def compute_degrees(
    members: DataFrame, threshold: float, tile_side: int = _TILE_SIZE
) -> DataFrame:
    """Compute the `degree` of `members` (node, root, copies, vector): their neighbours' total copies.

    Members within half the threshold angle of their component's centroid form its *core*, which is
    a clique. A component of near-duplicates is all core, so it takes linear time. Only non-core
    members are compared with the rest, using tiled matrix products that emit only counts.
    """
    members = stage(
        _with_core_flag(members, _compute_centroids(members), threshold).drop("cosine"),
        "crowds",
    )
    sizes = members.groupBy("root").agg(
        F.sum(when(col("core"), col("copies"))).alias("core_copies"),
        ceil(count_if(~col("core")) / tile_side).alias("rows"),
        ceil(count("*") / tile_side).alias("columns"),
    )
    members = lookup_join(members, stage(sizes, "crowd_sizes"), ["root"])

    def compute_tile_degrees(tile: pa.Table) -> pa.Table:
        non_core, candidates = _split_tile(tile)
        adjacency = np.zeros((len(non_core), len(candidates)), bool)
        if adjacency.size:
            adjacency = (
                to_unit_vectors(non_core) @ to_unit_vectors(candidates).T >= threshold
            )
        nodes = non_core["node"].to_numpy(), candidates["node"].to_numpy()
        adjacency &= nodes[0][:, None] != nodes[1]
        non_core_degrees = adjacency @ candidates["copies"].to_numpy()
        core_degrees = (
            non_core["copies"].to_numpy() @ adjacency * candidates["core"].to_numpy()
        )
        return pa.table(
            {
                "node": np.concatenate(nodes),
                "degree": np.append(non_core_degrees, core_degrees),
            }
        )

    non_core = _replicate_to_tiles(members.filter(~col("core")), "row", "column")
    candidates = _replicate_to_tiles(members.filter(col("rows") > 0), "column", "row")
    tiles = (
        non_core.unionByName(candidates).drop("core_copies").groupBy("root", *_SIDES)
    )
    intra_core_degrees = members.filter("core").select(
        "node", col("core_copies") - col("copies")
    )
    partial_degrees = tiles.applyInArrow(
        compute_tile_degrees, "node long, degree long"
    ).union(intra_core_degrees)
    return partial_degrees.groupBy("node").agg(F.sum("degree").alias("degree"))


def find_bridges(
    points: DataFrame, threshold: float, tile_side: int = _TILE_SIZE
) -> DataFrame:
    """Return component pairs (root, other) connected by an edge, where the first is dense (`in_crowd`).

    `points` has columns (node, block, vector, root, in_crowd); an isolated point is its own root.
    A dense component's core and non-core members are each compared with all external points within
    their own search radius, so a few outliers do not widen the search for the whole component.
    Tiles emit only roots.
    """
    members = points.filter("in_crowd").drop("in_crowd")
    centroids = _compute_centroids(members)
    members = stage(_with_core_flag(members, centroids, threshold), "crowd_parts")
    radius = acos(greatest(least(F.min("cosine"), lit(1.0)), lit(-1.0)))
    search_radius = (radius + math.acos(threshold) + _ANGLE_TOLERANCE).alias("reach")
    regions = members.groupBy("block", "root", "core").agg(
        F.min("node").alias("node"), search_radius
    )
    regions = stage(regions.join(centroids.toDF("root", "vector"), "root"), "reaches")
    candidates, metrics = stage_with_metrics(
        _find_bridge_candidates(regions, points, tile_side), "in_reach", rows=count("*")
    )
    if not metrics["rows"]:
        return candidates.select("root", "other")

    def find_tile_bridges(tile: pa.Table) -> pa.Table:
        internal, external = _split_tile(tile)
        has_edge = np.zeros(len(external), bool)
        if len(internal) and len(external):
            has_edge = (
                to_unit_vectors(internal) @ to_unit_vectors(external).T >= threshold
            ).any(axis=0)
        return external.select(["root", "other"]).filter(pa.array(has_edge))

    candidate_vectors = candidates.join(points.select("node", "vector"), "node")
    tiles = _build_tiles(
        members.drop("block", "cosine"), candidate_vectors, ["root", "core"], tile_side
    )
    return tiles.applyInArrow(find_tile_bridges, "root long, other long").distinct()


def _find_bridge_candidates(
    regions: DataFrame, points: DataFrame, tile_side: int
) -> DataFrame:
    """For each region (root, core), find every `node` of an `other` root within its search radius."""

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        centroids, tile_points = _split_tile(tile)
        roots = centroids["root"].to_numpy()[:, None]
        other_roots = tile_points["root"].to_numpy()
        # Either of two dense components would find all edges between them, so search from only one.
        is_candidate = np.where(
            tile_points["in_crowd"].to_numpy(), roots < other_roots, True
        )
        if is_candidate.size:
            search_radius = centroids["reach"].to_numpy()[:, None]
            min_cosine = np.where(
                search_radius < math.pi, np.cos(search_radius), -np.inf
            )
            # A zero-length centroid gives NaN cosines, so it prunes no candidates.
            is_candidate &= ~(
                to_unit_vectors(centroids) @ to_unit_vectors(tile_points).T < min_cosine
            )
        region_idx, point_idx = np.nonzero(is_candidate)
        columns = centroids.select(["root", "core"]).take(region_idx).columns
        columns += tile_points.select(["node", "root"]).take(point_idx).columns
        return pa.table(columns, names=["root", "core", "node", "other"])

    tiles = _build_tiles(regions, points, ["block"], tile_side)
    return tiles.applyInArrow(
        find_tile_candidates, "root long, core boolean, node long, other long"
    )


def _build_tiles(
    rows: DataFrame, columns: DataFrame, keys: list[str], tile_side: int
) -> GroupedData:
    """Group `rows` and `columns` into tiles so that each pair with matching `keys` occurs once."""
    row_tile_counts, column_tile_counts = (
        points.groupBy(keys).agg(ceil(count("*") / tile_side).alias(f"{side}s"))
        for points, side in zip((rows, columns), _SIDES)
    )
    tile_counts = stage(row_tile_counts.join(column_tile_counts, keys), "tile_counts")
    rows = _replicate_to_tiles(
        lookup_join(rows, tile_counts, keys, "inner"), "row", "column"
    )
    columns = _replicate_to_tiles(
        lookup_join(columns, tile_counts, keys, "inner"), "column", "row"
    )
    return rows.unionByName(columns, allowMissingColumns=True).groupBy(*keys, *_SIDES)


def _replicate_to_tiles(points: DataFrame, side: str, other_side: str) -> DataFrame:
    replica_index = explode(sequence(lit(0), col(f"{other_side}s") - 1)).alias(
        other_side
    )
    hash_bucket = pmod(xxhash64("node"), col(f"{side}s")).alias(side)
    return points.select("*", lit(side).alias("side"), hash_bucket, replica_index).drop(
        "rows", "columns"
    )


def _split_tile(tile: pa.Table) -> list[pa.Table]:
    return [tile.filter(pc.field("side") == side) for side in _SIDES]


def _compute_centroids(members: DataFrame) -> DataFrame:
    coordinates = members.select("root", posexplode("vector").alias("axis", "value"))
    means = coordinates.groupBy("root", "axis").agg(avg("value").alias("mean"))
    centroid = sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre")
    return stage(means.groupBy("root").agg(centroid), "centres")


def _with_core_flag(
    members: DataFrame, centroids: DataFrame, threshold: float
) -> DataFrame:
    min_cosine = math.cos(math.acos(threshold) / 2) + _COSINE_TOLERANCE
    cosine = nanvl(_cosine(col("vector"), col("centre")), lit(-1.0))
    scored = lookup_join(members, centroids, ["root"]).withColumn("cosine", cosine)
    return scored.withColumn("core", col("cosine") >= min_cosine).drop("centre")


def _cosine(left: Column, right: Column) -> Column:
    @arrow_udf("double")
    def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(paired_cosines(a, b))

    return cosine(left, right)
