"""Tests for low-quality document filtering and shrinkage of site priors by sample size."""

import os
import random

import pytest
from pyspark.sql.functions import col

from shelfcast.llm import queries
from shelfcast.llm.labels import is_held_out
from shelfcast.llm.quality_classifier import (
    classify_quality,
    filter_quality_documents,
    extract_host_and_path,
)
from tests.helpers import assert_same_rows, get_executed_plan, to_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_dataframe,
    generate_text,
    write,
)

SITE_COLUMNS = "source", "lang"


def test_held_out_accuracy_with_capped_training_sample(spark):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs_df, labels_df = (
        queries.load_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    held_out = is_held_out(col("doc_id"))
    classified_df = classify_quality(
        docs_df, labels_df.filter(~held_out), *map(col, SITE_COLUMNS), max_examples=200
    )
    predictions_df = classified_df.select("doc_id", "quality.kept")
    pairs = to_rows(
        predictions_df.join(labels_df.filter(held_out), "doc_id").select(
            "kept", "quality"
        )
    )
    assert (
        sum(prediction == label for prediction, label in pairs)
        >= 0.97 * len(pairs)
        > 100
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(predictions_df)


def test_site_priors_separate_identical_texts_and_shrink_for_sparse_sites(spark):
    sites = {
        ("good", "news"): (200, 0.9),
        ("good", "blog"): (200, 0.9),
        ("good", "forum"): (200, 0.2),
        ("bad", "news"): (200, 0.1),
        ("bad", "blog"): (200, 0.1),
        ("tiny", "news"): (1, 0),
    }
    rng = random.Random(0)
    rows = [
        (site, rng.random() < rate)
        for site, (n, rate) in sites.items()
        for _ in range(n)
    ]
    labels = [(doc_id, int(label), None) for doc_id, (_, label) in enumerate(rows)]
    docs = [
        make_document(doc_id, generate_text(0), *site)
        for doc_id, (site, _) in enumerate(rows)
    ]
    eval_sites = [*sites, ("good", "new"), ("bad", "new"), ("new", "new")]
    docs += [make_document(-1, generate_text(0), *site) for site in eval_sites]
    input_dfs = make_dataframe(spark, "documents", docs), make_dataframe(
        spark, "labels", labels
    )
    classified_df = classify_quality(*input_dfs, *map(col, SITE_COLUMNS)).filter(
        "doc_id < 0"
    )
    site_scores = {
        row[:2]: row[2]
        for row in to_rows(classified_df.select(*SITE_COLUMNS, "quality.score"))
    }

    base_rate = sum(label for _, label in rows) / len(rows)
    assert site_scores["new", "new"] == pytest.approx(base_rate, abs=0.005)
    assert site_scores["good", "news"] > 0.5 > site_scores["good", "forum"]
    assert site_scores["good", "new"] > base_rate > site_scores["bad", "new"]
    # The tiny site (one negative label) is shrunk far more than the large one (90% negative).
    assert base_rate > site_scores["tiny", "news"] > base_rate / 2
    assert site_scores["bad", "news"] == pytest.approx(0.1, abs=0.03)


def test_filter_handles_edge_case_documents_and_labels(spark, tight_limits):
    high_quality_docs = [make_document(n, generate_text(n, 20 + n)) for n in range(40)]
    low_quality_docs = [
        make_document(n, generate_text(n, n).upper().replace(" ", "!! "))
        for n in range(40, 50)
    ]
    labels = [(n, int(n < 40), None) for n in range(2, 48)] * 2
    labels += [
        (None, 0, 0),
        (0, None, 0),
        (1, 0, 0),
        (1, 1, 0),
        (9001, 1, 0),
        (777, 0, 0),
    ]
    docs_df = make_dataframe(
        spark, "documents", high_quality_docs + low_quality_docs + EDGE_CASE_DOCUMENTS
    )
    filtered_df = filter_quality_documents(
        docs_df, make_dataframe(spark, "labels", labels), *map(col, SITE_COLUMNS)
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select(docs_df.columns[:5]), high_quality_docs + EDGE_CASE_DOCUMENTS
    )


def test_keeps_all_documents_without_labels(spark, tmp_path):
    classified_df = queries.document_quality(
        spark, write(tmp_path, documents=EDGE_CASE_DOCUMENTS)
    )
    assert to_rows(classified_df.select("score", "kept")) == [(0.5, True)] * len(
        EDGE_CASE_DOCUMENTS
    )


def test_extracts_host_and_path_from_urls(spark):
    urls = [
        "https://WWW.Example.org/en/7?x=/y/",
        "http://m.example.org/index.html",
        "::",
        None,
    ]
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    expected = [("example.org", "en"), ("example.org", ""), (None, None), (None, None)]
    assert [
        tuple(row)
        for row in urls_df.select(*extract_host_and_path(col("url"))).collect()
    ] == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert to_rows(queries.document_quality(spark, write(tmp_path))) == []
