"""Tests that shards are contiguous, balanced and independent of input order and partitioning."""

import re
import zlib
from collections import Counter

from pyspark.sql.functions import col, spark_partition_id

from shelfcast.llm import queries, sharding
from shelfcast.llm.queries_sql import SHARD_MANIFEST
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    to_rows,
    override_spark_conf,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_dataframe,
    generate_text,
    write,
)


def test_manifest_matches_reference_sql(spark, data_dir):
    manifest_df = queries.document_shards(spark, data_dir)
    assert_matches_sql(manifest_df.drop("text_crc32"), data_dir, SHARD_MANIFEST)
    assert not re.search("SinglePartition|Python|Arrow", get_executed_plan(manifest_df))


def test_assigns_a_slot_to_each_edge_case_row(spark, tmp_path):
    manifest = to_rows(
        queries.document_shards(spark, write(tmp_path, documents=EDGE_CASE_DOCUMENTS))
    )
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    assert_same_rows([row[:3] for row in manifest], expected)
    rows_per_shard = Counter(row[4] for row in manifest)
    expected_slots = [
        (shard, slot)
        for shard in sorted(rows_per_shard)
        for slot in range(rows_per_shard[shard])
    ]
    assert sorted(row[4:6] for row in manifest) == expected_slots


def test_balances_skewed_and_null_ids_regardless_of_partitioning(spark):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN 777 WHEN 1 THEN id END AS doc_id"
    docs_df = spark.range(9000).selectExpr(
        doc_id_expr, "id AS text", "1 + id % 50 AS size"
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = sharding.assign_shards(docs_df, 7, col("size"))
        sharded_rows = to_rows(sharded_df.select("*", spark_partition_id()))
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        resharded_df = sharding.assign_shards(docs_df.repartition(5), 7, col("size"))
        assert_same_rows(resharded_df, [row[:-1] for row in sharded_rows])
    ids_in_shard_order = [
        -1 if row[0] is None else row[0]
        for row in sorted(sharded_rows, key=lambda r: r[3:5])
    ]
    assert ids_in_shard_order == sorted(ids_in_shard_order)
    shard_sizes = [
        sum(row[2] for row in sharded_rows if row[3] == shard) for shard in range(7)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 2 * 50
    assert max(Counter(row[-1] for row in sharded_rows).values()) < 9000 / 4


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    docs_df = make_dataframe(
        spark, "documents", [make_document(n, generate_text(0)) for n in range(6)]
    )
    written_df = sharding.write_shards(docs_df, 3, f"{tmp_path}/shards")
    expected = [(n, generate_text(0), "extra", *divmod(n, 2)) for n in range(6)]
    assert_same_rows(
        written_df.select("doc_id", "text", "size", "shard", "slot"), expected
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert to_rows(queries.document_shards(spark, write(tmp_path))) == []
