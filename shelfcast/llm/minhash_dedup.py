"""Near-duplicate document detection with circulant MinHash (Li and Li, "C-MinHash", 2021).

1. Compute one sketch per document and collapse exact duplicates.
2. Assign texts to the same LSH bucket when their signatures match on a band.
3. Compare each bucket member with the bucket's most central text, using the full shingle sets. This
   resolves a near-duplicate group of any size with a few comparisons per member.
4. Run an exact prefix-filter join on buckets that still span several groups, since they may contain
   more matches. No bucket is capped or expanded into all of its pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from shelfcast.functions.moments import quoted
from shelfcast.llm.columns import or_empty, text_hash, temp_column_name
from shelfcast.llm.components import connected_components
from shelfcast.llm.shingles import (
    Similarity,
    verify_candidate_pairs,
    find_cross_group_candidates,
)
from shelfcast.llm.udfs import make_row_udf
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.staging import stage, stage_with_metrics

_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of length `bands` x `band_rows`, from two permutations of 2^`bits` slots.

    A pair with similarity s shares no band with probability (1 - s^band_rows)^bands. With the
    defaults, that is 5 in a million at 0.75 and less than 1 in 20 million at 0.8 or above.
    """

    bands: int = 32
    band_rows: int = 4
    bits: int = 20
    seed: int = 0

    def signer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a non-empty, sorted set of 64-bit hashes to its signature.

        The first permutation randomises the set. Coordinate k is the minimum under the second
        permutation, circularly shifted by k, so an element's coordinates form a contiguous window.

        The signature stores the element that attains each minimum (the argmin). Large sets have
        small minima, which would collide by chance for unrelated long texts in a large corpus.
        """
        length = self.bands * self.band_rows
        rng = np.random.default_rng(self.seed)
        initial_perm, circulant_perm = (
            rng.permutation(2**self.bits).astype(np.int32) for _ in range(2)
        )
        windows = sliding_window_view(
            np.concatenate([circulant_perm, circulant_perm[: length - 1]]), length
        )
        slot_to_bin = _invert_permutation(initial_perm)
        value_to_slot = _invert_permutation(circulant_perm)
        shifts = np.arange(length)

        def compute_signature(hashes: np.ndarray) -> np.ndarray:
            bins = (hashes >> np.uint64(64 - self.bits)).astype(np.int32)
            slots = initial_perm[bins]
            batch_starts = range(0, len(slots), _SHINGLES_PER_BATCH)
            minima = [
                windows[slots[start : start + _SHINGLES_PER_BATCH]].min(axis=0)
                for start in batch_starts
            ]
            argmin_bins = slot_to_bin[value_to_slot[np.minimum.reduce(minima)] - shifts]
            return hashes[bins.searchsorted(argmin_bins)]

        return compute_signature

    def sketcher(self, similarity: Similarity) -> Callable[[bytes], tuple]:
        """Return a function that maps a text to its shingle count and one LSH bucket per band."""
        compute_signature = self.signer()
        shape = (self.bands, self.band_rows)
        weights = np.random.default_rng([self.seed, 1]).integers(2**63, size=shape) | 1

        def compute_sketch(text: bytes) -> tuple:
            hashes = similarity.hashes(text)
            if not len(hashes):
                return 0, []
            return len(hashes), (
                compute_signature(hashes).view(np.int64).reshape(shape) * weights
            ).sum(axis=1)

        return compute_sketch


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of `docs` (doc_id, text).

    `component_id` is the smallest `doc_id` in the document's connected component, and `kept` is
    true when it equals the document's own id. Null texts and texts without words have no shingles
    and match nothing. Texts are never truncated. Matching uses only the text: duplicate rows get
    the same result, and rows that share only an id are separate documents. `component_id` is null
    only if all ids in the component are null. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    sketches = _compute_sketches(docs, similarity, minhash)
    groups = _find_duplicate_groups(docs, sketches, similarity).select(
        "key", "component_id"
    )
    component_id = coalesce("component_id", "doc_id")
    return sketches.join(groups, "key", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Deduplicate `docs` to one row per near-duplicate group, preserving all columns.

    Grouping and edge cases follow `find_near_duplicates`; rows without words are always kept. Each
    group keeps the row with the smallest id, with ties broken by a hash of the content.

    The texts are joined to the deduplication results once. The join key includes both id and
    content, so exact duplicates do not create a hot key.
    """
    row_key_col = temp_column_name("row")
    rank_col = temp_column_name("rank")
    sketches = _compute_sketches(docs, similarity, minhash)
    is_representative = col("leads") & col("component_id").eqNullSafe(col("doc_id"))
    duplicate_keys = (
        sketches.join(_find_duplicate_groups(docs, sketches, similarity), "key")
        .groupBy(
            _row_key(col("key")).alias(row_key_col), is_representative.alias("stays")
        )
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    duplicate_keys, metrics = stage_with_metrics(
        duplicate_keys, "surplus", repeated=count_if("stays")
    )
    keyed_docs = docs.withColumn(row_key_col, _row_key(text_hash(or_empty("text"))))
    deduplicated = lookup_join(
        keyed_docs, duplicate_keys.select(row_key_col), [row_key_col], "anti"
    )
    if metrics["repeated"]:
        tied_rows = lookup_join(
            keyed_docs,
            duplicate_keys.filter("stays").select(row_key_col),
            [row_key_col],
            "semi",
        )
        content_hash = xxhash64(to_json(struct(*map(quoted, docs.columns))))
        tiebreak_window = Window.partitionBy(row_key_col).orderBy(content_hash)
        ranked = tied_rows.withColumn(rank_col, row_number().over(tiebreak_window))
        deduplicated = deduplicated.union(
            ranked.filter(col(rank_col) == 1).drop(rank_col)
        )
    return deduplicated.drop(row_key_col)


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _row_key(text_key: Column) -> Column:
    """Build a non-null composite key from the text hash and `doc_id`."""
    return concat(text_key, or_empty("doc_id").cast("binary"))


def _with_text_key(docs: DataFrame) -> DataFrame:
    text = or_empty("text")
    return docs.select(
        "doc_id", text_hash(text).alias("key"), text.cast("binary").alias("text")
    )


def _compute_sketches(
    docs: DataFrame, similarity: Similarity, minhash: CirculantMinHash
) -> DataFrame:
    sketch = make_row_udf(
        lambda: minhash.sketcher(similarity),
        "n_shingles long, buckets array<long>",
        col("text"),
    )
    sketches = _with_text_key(docs).select("doc_id", "key", sketch.alias("sketch"))
    return stage(sketches.select("doc_id", "key", "sketch.*"), "sketches")


def _find_duplicate_groups(
    docs: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (key, component_id, leads) per duplicate text; `leads` marks the representative."""
    distinct_texts = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("key", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    distinct_texts = stage(distinct_texts, "texts")
    components = _cluster_candidates(
        _find_lsh_candidates(docs, distinct_texts), similarity
    ).toDF("key", "root")
    members = (
        distinct_texts.join(components, "key", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .select("key", "doc_id", coalesce("root", "key").alias("root"))
    )
    members = stage(members, "members")
    representatives = members.groupBy("root").agg(
        F.min(struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias(
            "leader"
        )
    )
    groups = members.join(stage(representatives, "leaders"), "root").select(
        "key",
        col("leader.doc_id").alias("component_id"),
        (col("leader.key") == col("key")).alias("leads"),
    )
    return stage(groups, "groups")


def _find_lsh_candidates(docs: DataFrame, distinct_texts: DataFrame) -> DataFrame:
    """Return texts that share a bucket: key, text, shared `buckets` and their total size, `reach`."""
    members = distinct_texts.select("key", "doc_id", explode("buckets").alias("bucket"))
    shared_buckets = stage(
        members.groupBy("bucket").count().filter(col("count") > 1), "shared_buckets"
    )
    candidates = (
        lookup_join(members, shared_buckets, ["bucket"], "inner")
        .groupBy("key", "doc_id")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("reach"))
    )
    candidates = stage(candidates, "suspects")
    # Look up one id per text to avoid shuffling its exact duplicates.
    row_hash = xxhash64("key", "doc_id").alias("row")
    candidate_texts = lookup_join(
        _with_text_key(docs).select("key", "text", row_hash),
        candidates.select(row_hash),
        ["row"],
        "semi",
    )
    candidate_texts = candidate_texts.groupBy("key").agg(first("text").alias("text"))
    return stage(
        candidates.drop("doc_id").join(candidate_texts, "key"), "suspect_texts"
    )


def _cluster_candidates(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the connected components of verified candidate pairs as (node, root) text keys."""
    members = candidates.select("key", "reach", explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(
        F.max(struct("reach", "key"))["key"].alias("other")
    )
    centre_pairs = members.join(stage(centres, "centres"), "bucket").filter(
        "key != other"
    )
    edges = verify_candidate_pairs(
        centre_pairs.select("key", "other").distinct(), candidates, similarity
    )
    # Stage the edges, since two Python operators in one task would double each executor's workers.
    components = connected_components(stage(edges, "links"))

    unresolved = _find_unresolved_candidates(candidates, components)
    extra_edges = verify_candidate_pairs(
        find_cross_group_candidates(unresolved, similarity), unresolved, similarity
    )
    extra_edges, metrics = stage_with_metrics(
        extra_edges, "further_links", links=count("*")
    )
    return (
        connected_components(components.union(extra_edges))
        if metrics["links"]
        else components
    )


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return (key, group, text) for texts in buckets that have unchecked cross-group pairs."""
    members = candidates.join(components.toDF("key", "root"), "key", "left").select(
        "key",
        coalesce("root", "key").alias("group"),
        explode("buckets").alias("bucket"),
    )
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(((count("*") > 2) & (F.min("group") != F.max("group"))).alias("unsettled"))
        .filter("unsettled")
    )
    unresolved_members = members.join(
        stage(unresolved_buckets, "unsettled_buckets"), "bucket", "semi"
    )
    texts = (
        unresolved_members.select("key", "group")
        .distinct()
        .join(candidates.select("key", "text"), "key")
    )
    return stage(texts, "unsettled_texts")
