"""Tests that BPE encoding and decoding match the `tokenizers` library."""

import os
import random
import struct
import sys
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from shelfcast.llm import bpe, queries
from tests.helpers import assert_same_rows, get_executed_plan, to_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_dataframe,
    collect_records,
    write,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.load_vocabulary()


def test_token_digests_match_reference_tokenizer(spark, library, tmp_path):
    fragments = [
        *" \n\t\r\x1c\x85  ﻿'.9½é字😀́",
        "  ",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 30))
        for seed in range(600)
    ]
    long_words = ["a" * 100_000, " " * 5000 + "x", "thequick" * 900, "字" * 3000]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *(make_document(*row) for row in enumerate(random_texts + long_words)),
    ]

    def compute_expected_digests(text: str | None) -> tuple:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest()

    result = queries.token_digests(spark, write(tmp_path, documents=docs))
    assert_same_rows(
        result, [(doc_id, *compute_expected_digests(text)) for doc_id, text, *_ in docs]
    )
    assert "Exchange" not in get_executed_plan(result)


def test_pre_tokenization_matches_reference_across_code_points(library, vocabulary):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    expected = [
        text[start:end]
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert vocabulary.word_pattern.findall(text) == expected


def test_heap_merge_matches_linear_scan_merge(vocabulary):
    for seed in range(300):
        word = bytes(random.Random(seed).choices(b"aaathein ", k=seed % 60 + 1))
        token_ids = [vocabulary.byte_ids[byte] for byte in word]
        assert bpe.merge_long_word(token_ids, vocabulary) == bpe.merge_short_word(
            token_ids, vocabulary
        )


def test_round_trip_preserves_text_and_other_columns(spark, library, vocabulary):
    docs = make_dataframe(spark, "documents", [make_document(1, "Héllo wörld")])
    encoded = bpe.encode(docs.withColumnRenamed("key", "token_ids"), vocabulary)
    assert collect_records(encoded)[0]["token_ids"] == library.encode("Héllo wörld").ids
    [row] = collect_records(bpe.decode(encoded, vocabulary))
    assert (row["doc_id"], row["decoded"], row["a.b"]) == (1, "Héllo wörld", "extra")


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, library, vocabulary):
    id_sequences = [
        random.Random(seed).choices([*range(300), 50_256, 70_000], k=seed % 9)
        for seed in range(600)
    ]
    rows = [*enumerate(id_sequences), (-1, None), (-2, [None, 64, -5])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "id int, token_ids array<int>"), vocabulary
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert_same_rows(decoded, [*enumerate(expected), (-1, ""), (-2, "a")])


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.load_vocabulary("word_bpe_49k.json")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert to_rows(queries.token_digests(spark, write(tmp_path))) == []
