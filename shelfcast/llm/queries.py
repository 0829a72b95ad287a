"""Predefined queries that apply each text operator to a full table in a data directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    transform,
)

from shelfcast.llm import (
    bpe,
    embedding_dedup,
    minhash_dedup,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    toxicity,
)
from shelfcast.llm.columns import or_empty, split_words
from shelfcast.llm.labels import is_held_out
from shelfcast.llm.pii_scanner import KINDS
from shelfcast.plans.tables import get_table_path
from shelfcast.sources.staging import stage

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir` with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, table))


def build_default_mix(docs: DataFrame, size: Column) -> mixing.MixPlan:
    """Plan a mix with the corpus token count as budget, assigning `SOURCE_WEIGHTS` round-robin."""
    source_stats = mixing.collect_source_stats(docs, size)
    weights = dict(zip(source_stats, cycle(SOURCE_WEIGHTS)))
    budget = sum(stats.tokens for stats in source_stats.values())
    return mixing.MixPlan(
        source_stats, mixing.allocate_token_budget(source_stats, weights, budget)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether it is kept.

    The documents have no URL, so the source is used as the host and the language as the path.
    """
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels")
    scored = quality_classifier.classify_quality(
        docs, labels, col("source"), col("lang")
    )
    return scored.select("doc_id", "quality.*")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches and group at cosine similarity 0.93, with measured recall."""
    result = embedding_dedup.find_duplicate_vectors(
        load_table(spark, data_dir, "embeddings")
    )
    return result.vectors.withColumn("audited_recall", lit(result.recall))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first slot under `build_default_mix`."""
    size = F.size(split_words(or_empty("text"))).alias("size")
    sizes = stage(
        load_table(spark, data_dir, "documents").select("doc_id", "source", size),
        "sizes",
    )
    segments = mixing.mix_segments(
        sizes, col("size"), build_default_mix(sizes, col("size"))
    )
    return (
        segments.groupBy("doc_id", "size", "source_size", "target", "source", "row")
        .agg(F.sum("tokens").alias("taken"), F.min("slot").alias("first_slot"))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with a third of the labels held out."""
    docs = load_table(spark, data_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    lexicon = toxicity.learn_lexicon(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the known kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return pii.find_pii(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(serialize_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("pii")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the prose rules.

    `base_failed` flags the two basic failures: fewer than 50 words, or more than half repeated.
    """
    evaluated = quality_rules.apply_rules(load_table(spark, data_dir, "documents"))
    base_failed = (col("n_words") < 50) | (2 * col("n_repeat_words") > col("n_words"))
    return evaluated.select(
        "doc_id",
        *quality_rules.COUNTS,
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        "failed_rules",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, Jaccard similarity >= 0.75)."""
    return minhash_dedup.find_near_duplicates(load_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 contiguous shards of similar byte size, with per-document checksums."""
    manifest = load_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(or_empty("text").cast("binary")).alias("text_crc32"),
    )
    manifest = stage(manifest, "manifest")
    return sharding.assign_shards(
        manifest, SHARDS, col("size"), ties=["text_crc32"]
    ).select(
        *manifest.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, bpe.load_vocabulary(), packed=True, decoded=True).select(
        "doc_id",
        (octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
