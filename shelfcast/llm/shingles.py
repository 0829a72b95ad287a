"""Word shingling and exact Jaccard similarity joins.

A text's shingle set holds its distinct n-grams of `width` words, after ASCII lowercasing. A shorter
text yields a single shingle of all its words, and a text without words yields none. Texts are
passed as UTF-8 bytes, so Python's lowercasing and splitting only consider ASCII characters.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, greatest, least, row_number
from xxhash import xxh3_64_intdigest

from shelfcast.llm.udfs import make_row_udf
from shelfcast.sources.staging import stage

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their shingle sets have a Jaccard similarity of at least `percent`%."""

    width: int = 5
    percent: int = 75

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's shingle set."""
        words = text.lower().split()
        return set(zip(*(words[i:] for i in range(min(self.width, len(words))))))

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the text's shingles as sorted, distinct 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.width, len(word_hashes))
        count = len(word_hashes) - width + 1
        hashes = np.zeros(count, np.uint64)
        for i in range(width):
            hashes *= _ODD_MULTIPLIER
            hashes += word_hashes[i : i + count]
        hashes.sort()
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    def reached(
        self, overlap: int | Column, size: int | Column, other_size: int | Column
    ):
        """Return whether sets of the given sizes sharing `overlap` elements meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `pairs` (key, other) whose `texts` (key, text) match on their full shingle sets."""

    def make_matcher():
        get_shingles = lru_cache(2)(similarity.shingles)

        def is_match(text: bytes, other_text: bytes) -> bool:
            shingles = get_shingles(text)
            other_shingles = get_shingles(other_text)
            return similarity.reached(
                len(shingles & other_shingles), len(shingles), len(other_shingles)
            )

        return is_match

    other_texts = texts.select(
        col("key").alias("other"), col("text").alias("other_text")
    )
    text_pairs = pairs.join(other_texts, "other").join(
        texts.select("key", "text"), "key"
    )
    is_match = make_row_udf(make_matcher, "boolean", col("text"), col("other_text"))
    return (
        text_pairs.select("key", "other", is_match.alias("linked"))
        .filter("linked")
        .drop("linked")
    )


def find_cross_group_candidates(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidates (key, other) covering all cross-group matches in `texts` (key, group, text).

    Uses prefix filtering. With shingles ordered from rare to common, the overlap of two sets is at
    most the number of shingles remaining in either set at their first shared shingle. Widely quoted
    passages sort last, where too few shingles remain, so they produce no candidates. Texts are
    joined to other groups first and then to their members, so no within-group pair is generated.
    """
    prefix_index = _build_prefix_index(texts, similarity).join(
        texts.select("key", "group"), "key"
    )
    prefix_index = stage(prefix_index, "prefixes")
    size, remaining = col("size"), col("left")
    smaller = prefix_index.filter(similarity.reached(remaining, size, size))
    larger = prefix_index.select(
        "shingle",
        col("key").alias("other"),
        *(col(name).alias(f"other_{name}") for name in ("group", "size", "left")),
    )
    group_bounds = larger.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("other_size"), F.max("other_left").alias("other_left")
    )
    can_match = similarity.reached(
        least(remaining, "other_left"), size, col("other_size")
    )
    return (
        smaller.join(group_bounds, "shingle")
        .filter((col("group") != col("other_group")) & can_match)
        .drop("other_size", "other_left")
        .join(larger, ["shingle", "other_group"])
        .filter((size <= col("other_size")) & can_match)
        .select(
            greatest("key", "other").alias("key"), least("key", "other").alias("other")
        )
        .distinct()
    )


def _build_prefix_index(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Index each text's prefix shingles, with the number of shingles remaining at each as `left`."""

    def compute_signed_hashes(text: bytes) -> np.ndarray:
        return similarity.hashes(text).view(np.int64)

    hashes = make_row_udf(lambda: compute_signed_hashes, "array<long>", col("text"))
    text_shingles = texts.select("key", hashes.alias("set")).select(
        "key", F.size("set").cast("long").alias("size"), explode("set").alias("shingle")
    )
    shared_shingles = (
        text_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("size").alias("smallest"))
        .filter(col("holders") > 1)
    )
    frequency_window = Window.partitionBy("key").orderBy(desc("holders"), "shingle")
    size, remaining = col("size"), col("left")
    return (
        text_shingles.join(stage(shared_shingles, "shared_shingles"), "shingle")
        .withColumn("left", row_number().over(frequency_window).cast("long"))
        .filter(similarity.reached(remaining, size, greatest(remaining, "smallest")))
        .select("shingle", "key", "size", "left")
    )
