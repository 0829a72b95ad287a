"""Utilities for manually annotated document labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, when, xxhash64

from shelfcast.llm.columns import or_empty
from shelfcast.sources.staging import stage


def resolve_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) row per document whose 0/1 labels in `label_col` all agree."""
    label = col(label_col).cast("int")
    labels_by_doc = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1)).groupBy(
        "doc_id"
    )
    resolved = labels_by_doc.agg(
        when(F.min(label) == F.max(label), F.min(label)).alias("label")
    )
    return stage(resolved.filter(col("label").isNotNull()), "labels")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to `max_docs` rows of `resolve_labels` output by id hash and join their text.

    The limit makes the labels safe to broadcast, which avoids shuffling the document text.
    """
    sample_hash = xxhash64("doc_id")
    modulus = max(1, labels.count() // (2 * max_docs))
    sample = (
        labels.filter(sample_hash % modulus == 0).orderBy(sample_hash).limit(max_docs)
    )
    texts = docs.select("doc_id", or_empty("text").alias("text"))
    return texts.join(broadcast(sample), "doc_id")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set used for model evaluation."""
    return (crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)
