"""Tests that source mixing meets exact token targets and maintains proportions throughout."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.llm import mixing, queries
from shelfcast.llm.mixing import MixPlan, SourceStats
from tests.helpers import assert_same_rows, to_rows, override_spark_conf
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_dataframe,
    generate_text,
    collect_records,
    tokenize,
    write,
)

DOCS = [
    make_document(n, generate_text(n, 1 + n % 40), ("big", "big", "small", None)[n % 4])
    for n in range(200)
]


def test_redistributes_budget_from_capped_sources():
    source_stats = {
        name: SourceStats(1, tokens)
        for name, tokens in dict(a=10, b=100, c=890, d=0, e=7).items()
    }
    targets = mixing.allocate_token_budget(
        source_stats, dict(a=5, b=2, c=1, d=5), budget=1000
    )
    assert targets == pytest.approx(dict(a=30, b=300, c=670, d=0, e=0))


def test_source_mix_handles_edge_cases_and_code_point_ordering(spark, tmp_path):
    docs = [
        *DOCS,
        *EDGE_CASE_DOCUMENTS,
        make_document(1, "one word", "Z"),
        make_document(2, "", "é"),
    ]
    result = collect_records(queries.source_mix(spark, write(tmp_path, documents=docs)))
    expected_sizes = [(doc_id, len(tokenize(text))) for doc_id, text, *_ in docs]
    assert_same_rows([(row["doc_id"], row["size"]) for row in result], expected_sizes)
    assert all(row["taken"] <= 3 * row["size"] for row in result)

    available_tokens = Counter()
    sampled_tokens = Counter()
    for row in result:
        available_tokens[row["source"]] += row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    targets = {
        source: 3 * tokens
        for source, tokens in available_tokens.items()
        if source != "web"
    }
    targets["web"] = available_tokens.total() - sum(targets.values())
    assert sampled_tokens == targets
    assert {(r["source"], r["source_size"], r["target"]) for r in result} == {
        (source, available_tokens[source], targets[source])
        for source in available_tokens
    }


def test_default_weights_are_assigned_round_robin(spark):
    sources = "b", None, "é", "Z", "a"
    docs_df = make_dataframe(
        spark, "documents", [make_document(0, "x" * 150, source) for source in sources]
    )
    mix_plan = queries.build_default_mix(docs_df, col("n_chars"))
    assert list(mix_plan.targets) == ["Z", "a", "b", "é", None]
    assert list(mix_plan.targets.values()) == pytest.approx([250, 100, 50, 250, 100])


def test_every_schedule_prefix_tracks_source_weights(spark):
    block_counts = dict(a=1250, b=500, c=249, d=1, e=0)
    mix_plan = MixPlan(
        dict.fromkeys(block_counts, SourceStats(1, 2000)), block_counts, block_tokens=1
    )
    slots, streams, block_indices = zip(
        *sorted(to_rows(mixing.build_schedule(spark, mix_plan)))
    )
    assert slots == tuple(range(2000))
    for stream, count in enumerate(block_counts.values()):
        stream_mask = np.array(streams) == stream
        assert sorted(np.array(block_indices)[stream_mask]) == list(range(count))
        assert (
            np.abs(stream_mask.cumsum() - np.arange(1, 2001) * count / 2000).max() < 5
        )


def test_segments_fill_fixed_size_blocks_regardless_of_partitioning(spark):
    docs_df = make_dataframe(spark, "documents", DOCS)
    size_col = col("n_chars")
    source_stats = mixing.collect_source_stats(docs_df, size_col)
    mix_plan = MixPlan(
        source_stats, {"big": 3000, "small": 12_000, None: 500}, block_tokens=100
    )
    segments_df = mixing.mix_segments(docs_df, size_col, mix_plan)
    block_offsets = defaultdict(list)
    doc_offsets = defaultdict(list)
    for segment in collect_records(segments_df.filter("tokens > 0")):
        offsets = range(segment["tokens"])
        block_offsets[segment["slot"]] += [
            segment["position"] + offset for offset in offsets
        ]
        doc_offsets[segment["doc_id"], segment["epoch"]] += [
            segment["start"] + offset for offset in offsets
        ]
    assert sorted(block_offsets) == list(range(155))
    assert all(
        sorted(offsets) == list(range(100)) for offsets in block_offsets.values()
    )
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in doc_offsets.values()
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            mixing.mix_segments(docs_df.repartition(5), size_col, mix_plan), segments_df
        )


def test_mix_documents_approximates_targets_and_interleaves_sources(spark):
    docs_df = make_dataframe(spark, "documents", DOCS)
    size_col = col("n_chars")
    mix_plan = MixPlan(
        mixing.collect_source_stats(docs_df, size_col),
        {"big": 6000, "small": 12_000, None: 0},
        100,
    )
    mixed_df = mixing.mix_documents(docs_df, size_col, mix_plan)
    assert mixed_df.columns == docs_df.columns
    rows = [row[:5] for row in to_rows(mixed_df)]
    assert set(rows) <= set(DOCS)
    for source, target in mix_plan.targets.items():
        sampled_size = sum(row[4] for row in rows if row[3] == source)
        assert abs(sampled_size - target) <= max(row[4] for row in DOCS) / 2
    assert all(
        len({row[3] for row in rows[start : start + 20]}) == 2
        for start in range(len(rows) - 20)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert to_rows(queries.source_mix(spark, write(tmp_path))) == []
