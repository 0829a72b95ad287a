"""Tests that each pipeline stage affects the tokenized output. The email address is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.llm import bpe
from tests.helpers import assert_same_rows, to_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_dataframe,
    generate_text,
    collect_records,
    tokenize,
    write,
)


def test_pipeline_end_to_end_with_edge_cases(spark, tmp_path, monkeypatch):
    high_quality_docs = [make_document(n, generate_text(n), "books") for n in range(30)]
    low_quality_docs = [
        make_document(n, generate_text(n).replace(" ", " | "), "books")
        for n in range(30, 40)
    ]
    duplicate_docs = [
        make_document(40, generate_text(0), "books"),
        make_document(41, f"{generate_text(1)} more", "books"),
    ]
    pii_docs = [make_document(42, f"{generate_text(42)} ann@example.org", "books")]
    labels = [(n, int(n < 30), 0) for n in range(38)]
    docs = (
        high_quality_docs
        + low_quality_docs
        + duplicate_docs
        + pii_docs
        + EDGE_CASE_DOCUMENTS
    )
    input_schemas = []

    def record_input_schema(stage_fn):
        def wrapper(spark, docs, sf_dir):
            input_schemas.append(docs.dtypes)
            return stage_fn(spark, docs, sf_dir)

        return wrapper

    stages = [
        (name, record_input_schema(stage_fn))
        for name, stage_fn in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens_df = corpus_pipeline.run(
        spark, write(tmp_path, documents=docs, labels=labels)
    )
    rows = collect_records(bpe.decode(tokens_df, bpe.load_vocabulary()))

    # The books source is tiny relative to the one very long document, so it is upsampled 3x.
    book_counts = Counter(
        (row["doc_id"], row["decoded"]) for row in rows if row["source"] == "books"
    )
    expected = [(n, generate_text(n)) for n in range(30)] + [
        (42, f"{generate_text(42)} [EMAIL]")
    ]
    assert book_counts == dict.fromkeys(expected, 3)
    assert all(row["round_trips"] and row["n_tokens"] > 0 for row in rows)
    assert input_schemas == [input_schemas[0]] * 5


@pytest.fixture
def odd_rows_after(spark, tmp_path, tight_limits):
    """Return a helper that runs one stage on all edge-case rows, even those filtered upstream."""

    def run_stage(stage_fn, rows: list[tuple] = EDGE_CASE_DOCUMENTS) -> list[tuple]:
        docs_df = make_dataframe(spark, "documents", rows)
        result_df = stage_fn(spark, docs_df, write(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        result_rows = to_rows(result_df)
        assert {value for row in result_rows for value in row[5:]} == {"extra"}
        return [row[:5] for row in result_rows]

    return run_stage


def test_quality_filter_keeps_all_rows_without_labels(odd_rows_after):
    assert_same_rows(
        odd_rows_after(corpus_pipeline.filter_by_quality), EDGE_CASE_DOCUMENTS
    )


def test_deduplicate_removes_only_the_duplicate_edge_case_row(odd_rows_after):
    assert_same_rows(
        odd_rows_after(corpus_pipeline.deduplicate), list(set(EDGE_CASE_DOCUMENTS))
    )


def test_redact_leaves_edge_case_rows_unchanged(odd_rows_after):
    assert_same_rows(odd_rows_after(corpus_pipeline.redact), EDGE_CASE_DOCUMENTS)


def test_mix_with_only_null_source_samples_each_non_blank_document_once(odd_rows_after):
    rows = [
        make_document(doc_id, text, None) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    non_blank_rows = [row for row in rows if tokenize(row[1])]
    assert_same_rows(odd_rows_after(corpus_pipeline.mix, rows), non_blank_rows)


def test_tokenizes_all_edge_case_rows(spark, tmp_path):
    docs_df = make_dataframe(spark, "documents", EDGE_CASE_DOCUMENTS)
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, write(tmp_path))
    expected = [
        (doc_id, source, not text, True)
        for doc_id, text, _, source, _ in EDGE_CASE_DOCUMENTS
    ]
    actual_df = tokens_df.select(
        "doc_id", "source", tokens_df.n_tokens == 0, "round_trips"
    )
    assert_same_rows(actual_df, expected)


def test_cli_handles_empty_tables(spark, tmp_path):
    corpus_pipeline.main([write(tmp_path), f"{tmp_path}/tokens"])
    assert to_rows(spark.read.parquet(f"{tmp_path}/tokens")) == []
