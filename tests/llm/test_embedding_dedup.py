"""Tests for NN-Descent embedding deduplication against a brute-force all-pairs reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries, vector_crowds
from shelfcast.llm.embedding_dedup import RecallAuditConfig, find_duplicate_vectors
from shelfcast.llm.neighbour_graph import NNDescentConfig
from shelfcast.llm.vector_crowds import compute_degrees
from shelfcast.llm.vectors import (
    paired_cosines,
    quantize_vectors,
    max_quantization_angles,
)
from shelfcast.models.arrow import to_lists
from tests.helpers import assert_same_rows, to_rows
from tests.llm.corpus import get_component_ids, make_dataframe, write


def deduplicate_brute_force(rows: list[tuple]) -> list[tuple]:
    blocks, edges = {}, []
    for index, (_, vector, label) in enumerate(rows):
        if label is not None and vector and None not in vector:
            values = np.array(vector, np.float32).astype(float)
            if np.isfinite(values).all() and values.any():
                unit_vector = values / np.linalg.norm(values)
                blocks.setdefault((label, len(vector)), []).append((index, unit_vector))
    for members in blocks.values():
        indices, unit_vectors = map(np.array, zip(*members))
        similar_pairs = indices[np.argwhere(unit_vectors @ unit_vectors.T >= 0.93)]
        edges += [(a, b) for a, b in similar_pairs.tolist() if a != b]
    ids = [row[0] for row in rows]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows))
    return [
        (vec_id, degree, component, vec_id == component)
        for vec_id, degree, component in zip(
            ids, degrees.tolist(), get_component_ids(ids, edges)
        )
    ]


def make_vector_with_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def make_embedding_rows(vectors: list[np.ndarray], label: int = 1) -> list[tuple]:
    ids = np.random.default_rng(1).permutation(len(vectors)).tolist()
    return [(vec_id, vector.tolist(), label) for vec_id, vector in zip(ids, vectors)]


def test_matches_brute_force_on_pairs_chains_dense_clusters_and_edge_cases(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(1500, 32)))
    vectors += [
        3 * make_vector_with_cosine(rng, vectors[n], (0.9301, 0.9299)[n % 2])
        for n in range(40)
    ]
    for _ in range(12):
        vectors.append(make_vector_with_cosine(rng, vectors[-1], 0.94))
    for centre in (
        vectors[50],
        *(
            make_vector_with_cosine(rng, vectors[50], cosine)
            for cosine in (0.95, 0.931)
        ),
    ):
        vectors += [make_vector_with_cosine(rng, centre, 0.999) for _ in range(60)]
    vectors += [make_vector_with_cosine(rng, vectors[51], 0.965) for _ in range(60)]
    vectors += [vectors[0]] * 200
    base_vector = vectors[0].tolist()
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        *([value, *base_vector[1:]] for value in (None, math.nan, math.inf)),
    ]
    edge_cases = [(5000 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    edge_cases += [
        (6000, base_vector, 2),
        (6001, base_vector, None),
        (6002, base_vector, None),
        (None, base_vector, 1),
    ]
    edge_cases += [
        (6003, [1.0, 2.0], 1),
        (6003, [1.0, 2.0], 1),
        (6004, [1e30, 2e30], 1),
    ]
    edge_cases += [(None, None, None)]
    rows = make_embedding_rows(vectors) + edge_cases
    result_df = queries.near_duplicate_vectors(spark, write(tmp_path, embeddings=rows))
    assert_same_rows(result_df, [(*row, 1.0) for row in deduplicate_brute_force(rows)])


@pytest.mark.parametrize("length", [1, 2, 64, 1000])
def test_quantization_angular_error_is_within_bound(length):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=(500, length)), rng.standard_cauchy((500, length))]
    )
    quantized_batch = pa.record_batch({"vector": to_lists(quantize_vectors(vectors))})
    cosines = paired_cosines(to_lists(vectors), quantized_batch["vector"])
    assert (cosines >= np.cos(max_quantization_angles(quantized_batch))).all()


def test_pairs_near_threshold_are_verified_at_full_precision(spark):
    rng = np.random.default_rng(0)
    base_vectors = list(rng.normal(size=(300, 64)))
    cosines = 0.93 + rng.choice([-1, 1], 300) * 10 ** rng.uniform(-7, -1.5, 300)
    rows = make_embedding_rows(
        base_vectors
        + [make_vector_with_cosine(rng, *pair) for pair in zip(base_vectors, cosines)]
    )
    result = find_duplicate_vectors(make_dataframe(spark, "embeddings", rows))
    assert_same_rows(result.vectors, deduplicate_brute_force(rows))


def test_nn_descent_recovers_edges_missed_by_small_seed_window(spark):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=32)
    rows = make_embedding_rows(
        [make_vector_with_cosine(rng, centre, 0.97) for _ in range(150)]
    )
    small_window_config = NNDescentConfig(window=2, miss=0.5, crowded=1000)
    result = find_duplicate_vectors(
        make_dataframe(spark, "embeddings", rows),
        small_window_config,
        RecallAuditConfig(passes=1),
    )
    assert_same_rows(result.vectors, deduplicate_brute_force(rows))


def test_audit_measures_recall_and_triggers_another_pass(spark):
    rng = np.random.default_rng(0)
    base_vectors = list(rng.normal(size=(500, 64)))
    rows = make_embedding_rows(
        base_vectors
        + [make_vector_with_cosine(rng, vector, 0.935) for vector in base_vectors]
    )
    embeddings_df = make_dataframe(spark, "embeddings", rows)
    low_recall_config = NNDescentConfig(window=2, miss=0.5)
    one_pass, two_passes = (
        find_duplicate_vectors(
            embeddings_df, low_recall_config, RecallAuditConfig(passes=n)
        )
        for n in (1, 2)
    )
    assert one_pass.recall == pytest.approx(
        one_pass.vectors.filter("n_links = 1").count() / len(rows)
    )
    assert one_pass.recall < two_passes.recall


def test_dense_cluster_degrees_are_exact_across_tiles(spark):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    unit_vectors = np.array(
        [make_vector_with_cosine(rng, centre, rng.uniform(0.94, 1)) for _ in range(100)]
    )
    roots = np.arange(100) % 2
    copies = 1 + np.arange(100) % 3
    rows = zip(range(100), roots.tolist(), copies.tolist(), unit_vectors.tolist())
    members_df = spark.createDataFrame(
        rows, "node long, root long, copies long, vector array<double>"
    )
    degrees = (
        (unit_vectors @ unit_vectors.T >= 0.93) & (roots[:, None] == roots)
    ) @ copies - copies
    assert_same_rows(
        compute_degrees(members_df, 0.93, tile_side=3),
        list(enumerate(degrees.tolist())),
    )


def test_finds_bridge_edges_from_cluster_much_larger_than_window(spark):
    rng = np.random.default_rng(0)
    axes = np.eye(64)
    angle_step = math.acos(0.9301)

    def rotate_towards(axis: int, angle: float) -> np.ndarray:
        return math.cos(angle) * axes[0] + math.sin(angle) * axes[axis]

    vectors = [
        make_vector_with_cosine(rng, axes[0], math.cos(0.1)) for _ in range(1000)
    ]
    vectors += [
        rotate_towards(axis, 0.1 + n * angle_step)
        for axis in range(1, 9)
        for n in range(3)
    ]
    vectors += [
        make_vector_with_cosine(rng, rotate_towards(9, 0.2 + angle_step), math.cos(0.1))
        for _ in range(400)
    ]
    vectors += [
        rotate_towards(9, 0.1),
        rotate_towards(9, 0.1 + angle_step),
        rotate_towards(10, 0.1 + angle_step),
    ]
    rows = [*make_embedding_rows(vectors), (5000, axes[0].tolist(), 2)]
    small_window_config = NNDescentConfig(window=8, miss=0.5, crowded=16)
    result = find_duplicate_vectors(
        make_dataframe(spark, "embeddings", rows),
        small_window_config,
        RecallAuditConfig(passes=1),
    )
    expected = deduplicate_brute_force(rows)
    assert sum(is_canonical for *_, is_canonical in expected) == 3
    assert_same_rows(result.vectors, expected)


def test_find_bridges_is_exact_across_tiles(spark):
    rng = np.random.default_rng(0)
    roots = np.arange(122) // 4
    centres = rng.normal(size=(31, 3))
    unit_vectors = np.array(
        [
            make_vector_with_cosine(rng, centres[root], rng.uniform(0.95, 1))
            for root in roots
        ]
    )
    unit_vectors[-1] = -unit_vectors[-2]
    blocks = roots % 2
    in_dense_cluster = roots % 3 == 0
    columns = (
        np.arange(122),
        blocks.astype(str),
        unit_vectors,
        roots,
        in_dense_cluster,
    )
    points_df = spark.createDataFrame(
        zip(*(column.tolist() for column in columns)),
        "node long, block string, vector array<double>, root long, in_crowd boolean",
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (blocks[:, None] == blocks)
        & in_dense_cluster[:, None]
    )
    expected = {
        frozenset((a, b)) for a, b in roots[np.argwhere(adjacency)].tolist() if a != b
    }
    actual = to_rows(vector_crowds.find_bridges(points_df, 0.93, tile_side=3))
    assert any(roots[-1] in pair for pair in expected)
    assert len(actual) == len(expected) and set(map(frozenset, actual)) == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert to_rows(queries.near_duplicate_vectors(spark, write(tmp_path))) == []
