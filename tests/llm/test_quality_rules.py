"""Tests that quality rule metrics match a pure-Python reference and run in a single projection."""

import random
import re
from collections import Counter

import pytest

from shelfcast.llm import queries
from shelfcast.llm.quality_rules import Rule, apply_rules
from tests.helpers import assert_same_rows, get_executed_plan, to_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_dataframe,
    generate_text,
    collect_records,
    tokenize,
    write,
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = tokenize(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_python_reference(spark, tmp_path):
    fragments = ["a", "a ", "b ", "1 ", "é😀 ", "#|", "\n", "\r\n", "\t", "\x01 ", " "]
    fuzz_texts = ["".join(random.Random(n).choices(fragments, k=n)) for n in range(200)]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *(make_document(*row) for row in enumerate(["a " * 50_000, *fuzz_texts])),
    ]
    result_df = queries.rule_verdicts(spark, write(tmp_path, documents=docs))
    expected = [(doc_id, *compute_expected_metrics(text)) for doc_id, text, *_ in docs]
    assert_same_rows(result_df.drop("kept", "failed_rules"), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert not re.search("Exchange|Python|Arrow|Generate", get_executed_plan(result_df))


def test_each_rule_rejects_only_its_target_violation(spark):
    lines = [generate_text(n, 12) for n in range(12)]
    text_by_rule = {
        None: generate_text(1),
        "n_words": generate_text(1, 49),
        "mean_word_length": re.sub(
            r"\w{6}", lambda match: match[0] * 4, generate_text(1)
        ),
        "symbols_per_word": generate_text(1).replace(" ", "# ", 9),
        "capital_share": re.sub(
            r"\w{6}", lambda match: match[0].upper(), generate_text(1)
        ),
        "stop_word_share": re.sub(r"\b(the|of|and) ", "", generate_text(1)),
        "repeat_word_share": generate_text(1, 40) + " " + generate_text(1, 40),
        "dup_line_share": generate_text(1, 200) + "\nmore" * 5,
        "bullet_line_share": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_share": "..\n".join(lines),
    }
    docs_df = make_dataframe(
        spark,
        "documents",
        [make_document(*row) for row in enumerate(text_by_rule.values())],
    )
    actual = to_rows(
        apply_rules(docs_df).orderBy("doc_id").select("failed_rules", "kept")
    )
    assert actual == [([rule] if rule else [], rule is None) for rule in text_by_rule]


def test_supports_custom_thresholds_and_preserves_input_columns(spark):
    docs_df = make_dataframe(spark, "documents", [make_document(1, "two words")])
    [row] = collect_records(apply_rules(docs_df, [Rule("n_words", least=2, most=2)]))
    assert (row["kept"], row["score"], row["a.b"]) == (True, "extra", "extra")
    with pytest.raises(ValueError, match="no such measure: colour"):
        apply_rules(docs_df, [Rule("colour")])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert to_rows(queries.rule_verdicts(spark, write(tmp_path))) == []
