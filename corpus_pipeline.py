"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns, regardless of name. Every stage handles texts of any length
without truncation, and returns an empty table for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from shelfcast.llm import bpe, minhash_dedup, mixing, pii, quality_classifier
from shelfcast.llm.columns import or_empty, split_words
from shelfcast.llm.queries import load_table, build_default_mix
from shelfcast.session import session_builder
from shelfcast.sources.staging import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, using source and language as the site key.

    Null text is scored as empty, and a null source or language counts as a separate site.
    Duplicate rows are kept or dropped together, and a score equal to the threshold passes.
    """
    labels = load_table(spark, sf_dir, "labels")
    return quality_classifier.filter_quality_documents(
        docs, labels, col("source"), col("lang")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null ids sort last, and identical rows are reduced to one. All null or wordless texts are kept.
    """
    return minhash_dedup.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`.

    All rows are kept, including duplicates. Null text stays null and gets a null `n_chars`.
    """
    return pii.redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample whole documents to match the source weights, in shuffled order.

    Null and wordless texts are dropped. A null source is treated like any other. Duplicate rows,
    and rows with a null or shared id, count as separate documents.
    """
    word_count = size(split_words(or_empty("text")))
    return mixing.mix_documents(docs, word_count, build_default_mix(docs, word_count))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text and flag whether it round-trips through decoding.

    Returns one row per input row, even if its id or source is null. Null or empty text has no tokens.
    """
    texts = docs.select(
        "doc_id", "source", "text", sha2(or_empty("text"), 256).alias("digest")
    )
    return bpe.encode(texts, bpe.load_vocabulary(), decoded=True).select(
        "doc_id",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (sha2("decoded", 256) == col("digest")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_dedup", deduplicate),
    ("pii", redact),
    ("source_mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the `STAGES` on the documents in `sf_dir`, materializing the output of each stage."""
    docs = load_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a directory of tables and write the token ids as a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path")
    arguments = parser.parse_args(argv)
    spark = session_builder("corpus_pipeline").getOrCreate()
    run(spark, arguments.data_dir).write.parquet(arguments.output_path)


if __name__ == "__main__":
    main()
