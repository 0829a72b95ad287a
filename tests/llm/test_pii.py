"""Tests for format-based and context-based PII detection. All personal data is synthetic."""

import random
import re
from hashlib import sha256

from shelfcast.llm import pii, pii_scanner, queries
from tests.helpers import assert_same_rows, to_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_dataframe,
    generate_text,
    collect_records,
    write,
)

# A fake credential in the AWS access key ID format.
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def find_pii_reference(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(char) for char in candidate if char in "0123456789"]

    def is_valid_card_number(candidate: str) -> bool:
        weighted_digits = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return (
            13 <= len(weighted_digits) <= 19
            and sum(n - 9 * (n > 9) for n in weighted_digits) % 10 == 0
        )

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def generate_fuzz_text(seed: int) -> str:
    fragments = [*"@.-+ _(a1😀٣", "a@b.c", "1.2.", "255", "256", "0007"]
    fragments += ["4111 1111 1111 1111", "+49 30 12"]
    return "".join(random.Random(seed).choices(fragments, k=seed % 25))


def test_scanner_matches_reference_regexes():
    actual = [
        pii_scanner.find_known_spans(generate_fuzz_text(seed)) for seed in range(20_000)
    ]
    assert actual == [
        find_pii_reference(generate_fuzz_text(seed)) for seed in range(20_000)
    ]
    assert {kind for spans in actual for kind, _, _ in spans} == set(pii_scanner.KINDS)


def test_mention_prefilter_has_no_false_negatives(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("1111aa  .-+/(_", k=rng.randint(1, 20)))
        for _ in range(20_000)
    ]
    texts += [
        *map(generate_fuzz_text, range(20_000)),
        "+1 2 3 4 5 6 7 8 9",
        " ".join("4111111111111111"),
    ]
    docs_df = make_dataframe(
        spark,
        "documents",
        [make_document(0, text) for text in [*texts, "3.5 tons in 2024"]],
    )
    skipped_rows = collect_records(
        docs_df.filter(~docs_df.text.rlike(pii_scanner.MENTION_PREFILTER)).select(
            "text"
        )
    )
    assert {"text": "3.5 tons in 2024"} in skipped_rows
    assert not any(pii_scanner.extract_mentions(row["text"]) for row in skipped_rows)


def test_very_long_runs_are_scanned_in_linear_time():
    runs = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "+1" + " " * 300_000,
        "9" * 5000 + ".1.1.1",
    ]
    runs += ["1-a" * 99_999]
    assert [span[0] for span in pii_scanner.extract_mentions(" x ".join(runs))] == [
        "identifier"
    ] * 3


def test_counts_and_digests_match_reference_with_edge_cases(spark, tmp_path):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *(
            make_document(seed % 400, generate_fuzz_text(seed % 450))
            for seed in range(500)
        ),
    ]

    def compute_expected_summary(text: str) -> tuple:
        spans = find_pii_reference(text)
        counts = (sum(span[0] == kind for span in spans) for kind in pii_scanner.KINDS)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        return *counts, sha256(serialized_spans.encode()).hexdigest(), serialized_spans

    result = to_rows(queries.personal_data(spark, write(tmp_path, documents=docs)))
    known_format_rows = [
        (*row[:-1], row[-1].partition("identifier")[0].rstrip(",")) for row in result
    ]
    assert_same_rows(
        known_format_rows,
        [(doc_id, *compute_expected_summary(text or "")) for doc_id, text, *_ in docs],
    )


def test_bootstrapping_discovers_unseen_identifiers_and_ignores_benign_numbers(spark):
    handles = [f"{n}{'x' * n}_chat" for n in range(1, 9)]
    pii_phrases = [f"reach me at user{n}@example.org" for n in range(60)]
    pii_phrases += [
        f"{prefix} {handle}"
        for handle in handles
        for prefix in ("reach me at", "signed by")
    ]
    pii_phrases += ["signed by 77_unseen", "password=hunter22", "badge no 0042-17"]
    pii_phrases += [ACCESS_KEY, "4111111111111111 10.0.0.3"]
    benign_phrases = [f"order number {n}00000" for n in range(1, 20)] + [
        "order number 10.0.0.1"
    ] * 50
    texts = [
        f"{generate_text(n, 5)} {text} {generate_text(~n, 5)}"
        for n, text in enumerate(pii_phrases + benign_phrases)
    ]
    docs_df = make_dataframe(
        spark, "documents", [make_document(*row) for row in enumerate(texts)]
    )
    result = collect_records(
        pii.find_pii(docs_df, pii.BootstrapConfig(seed_entities=("0042-17",)))
    )
    detected_identifiers = {
        row["text"][span["start"] : span["end"]]
        for row in result
        for span in row["pii"]
        if span["kind"] == "identifier"
    }
    seed_identifiers = {"hunter22", "0042-17", ACCESS_KEY, "4111111111111111"}
    assert detected_identifiers == {*handles, "77_unseen", *seed_identifiers}


def test_redaction_replaces_only_pii_spans(spark, tight_limits):
    pii_text = "😀 a@10.0.0.1, +1 (555) 555-0100; 4111-1111-1111-1111"
    pii_text += ' token = "ab12cd34" at 10.0.0.2.'
    docs_df = make_dataframe(
        spark,
        "documents",
        [make_document(1, pii_text), make_document(1, pii_text), *EDGE_CASE_DOCUMENTS],
    )
    redacted_df = pii.redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    redacted_row = (1, '😀 [EMAIL], [PHONE]; [CARD] token = "[IDENTIFIER]" at [IP].')
    expected = [redacted_row, redacted_row, *(row[:2] for row in EDGE_CASE_DOCUMENTS)]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_redacts_numbers_adjacent_to_other_digits(spark):
    expected_redactions = {
        "4111 1111 1111 1111 12/29": "[IDENTIFIER] 12/29",
        "03/2029 3782 822463 10005": "03/2029 [IDENTIFIER]",
        "+1 (555) 555-0100 10.20.30.40": "[IDENTIFIER] [IP]",
        "+44 20 7946 0000 2024-01-05": "[IDENTIFIER] 2024-01-05",
    }
    benign_texts = [
        "4111 1111 1111 1112 12/29",
        "+1 000 000 more",
        "+0.1234567890123456 7",
    ]
    benign_texts += [" ".join(map(str, range(1990, 2030)))]
    docs_df = make_dataframe(
        spark,
        "documents",
        [
            make_document(*row)
            for row in enumerate([*expected_redactions, *benign_texts])
        ],
    )
    expected = list(enumerate([*expected_redactions.values(), *benign_texts]))
    assert_same_rows(pii.redact_pii(docs_df).select("doc_id", "text"), expected)


def test_redacts_seeds_regardless_of_length_or_digit_count(spark):
    # These credentials and names are synthetic test data.
    expected_redactions = {
        "password=correcthorse": "password=[IDENTIFIER]",
        "Passwd : x1, then": "Passwd : [IDENTIFIER], then",
        "(secret=p@ß'wörd!).": "(secret=[IDENTIFIER]).",
        "password=hunter22#tail": "password=[IDENTIFIER]",
        '{"token":"correct \\" horse","a":"b"}': '{"token":"[IDENTIFIER]","a":"b"}',
        "?token=abc&page=two&ssn=7": "?token=[IDENTIFIER]&page=two&ssn=[IDENTIFIER]",
        "password='unclosed quote": "password='[IDENTIFIER] quote",
        "use AKIA" + "MADEUPXX" * 2: "use [IDENTIFIER]",
        "ghp_" + "madeup" * 6 + " xoxb-made-up": "[IDENTIFIER] [IDENTIFIER]",
        "ask Zed, not Zedekiah": "ask [IDENTIFIER], not Zedekiah",
        "by Zed Q. Nobody (Jr.)": "by [IDENTIFIER]",
        "PIN: abc": "PIN: [IDENTIFIER]",
    }
    benign_texts = [
        "a password is secret",
        'password="" here',
        "betoken: this",
        "password=",
        "AKIAX",
    ]
    docs_df = make_dataframe(
        spark,
        "documents",
        [
            make_document(*row)
            for row in enumerate([*expected_redactions, *benign_texts])
        ],
    )
    seed_entities = ("Zed", "Zed Q. Nobody", "Nobody (Jr.)")
    redacted_df = pii.redact_pii(
        docs_df, pii.BootstrapConfig(seed_entities, (*pii.SENSITIVE_FIELDS, "pin"))
    )
    expected = list(enumerate([*expected_redactions.values(), *benign_texts]))
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_long_run_of_sensitive_fields_is_scanned_once():
    text = "token=" * 100_000
    assert pii.BootstrapConfig().seeds.spans(text) == {("identifier", 6, len(text))}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert to_rows(queries.personal_data(spark, write(tmp_path))) == []
