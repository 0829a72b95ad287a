"""Tests that insults are detected despite misspellings, unless quoted. Examples are synthetic."""

import os
import random
import zlib

import numpy as np

from shelfcast.llm import queries, toxicity
from shelfcast.llm.lexicon_automaton import LexiconAutomaton, max_edit_distance
from tests.helpers import assert_same_rows, to_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_dataframe,
    generate_text,
    collect_records,
    write,
)


def edit_distance(a: str, b: str) -> int:
    prev_row, row = [], list(range(len(b) + 1))
    for i, x in enumerate(a):
        prev_prev_row = prev_row
        prev_row = row
        row = [i + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
            if i and j and (a[i - 1], x) == (y, b[j - 1]):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


def test_automaton_matches_brute_force_edit_distance():
    rng = random.Random(0)
    words = {"".join(rng.choices("abc", k=rng.randint(1, 11))) for _ in range(4000)}
    words = sorted(
        word for word in words if not any(3 * letter in word for letter in "abc")
    )
    terms = rng.sample(words, 40)
    automaton = LexiconAutomaton(terms)
    for word in words:
        distances = [(edit_distance(word, term), term) for term in terms]
        matches = [
            (edits, term)
            for edits, term in distances
            if edits <= max_edit_distance(term)
        ]
        assert automaton.match(word) == (min(matches)[::-1] if matches else None)


def test_fuzzy_matching_allows_first_character_edits(spark):
    # These misspellings are synthetic test data.
    toxic_texts = ["timwit", "imwit", "xdimwit", "idmwit"]
    benign_texts = ["mwit", "timwig", "af"]
    docs_df = make_dataframe(
        spark,
        "documents",
        [make_document(*row) for row in enumerate(toxic_texts + benign_texts)],
    )
    lexicon = toxicity.Lexicon({"dimwit": 0.95, "oaf": 0.95})
    scored_rows = collect_records(
        toxicity.score_toxicity(docs_df, lexicon).orderBy("doc_id")
    )
    assert [row["text"] for row in scored_rows if row["score"] >= 0.7] == toxic_texts
    assert [match["edits"] for row in scored_rows for match in row["matches"]] == [
        1
    ] * len(toxic_texts)


def test_flags_misspellings_but_not_quotations(spark):
    toxic_texts = [
        "what a dimwit",
        "DIMWIT!!",
        "such a dimwt",
        "d1mw1t",
        "diiiimwiiit",
        "d*mwit",
    ]
    toxic_texts += [
        '"Hello", you dimwit, "bye"',
        f"{generate_text(1, 30_000)} dimwit",
        "dimiwt",
        "dim\u200bwit",
    ]
    benign_texts = [
        'He wrote "you dimwit" and left',
        "the word dimwit is old",
        "> you dimwit\nRude.",
    ]
    benign_texts += ["a dim light", "dimwig", "a 'dimwit' twice 'dimwit'"]
    docs_df = make_dataframe(
        spark,
        "documents",
        [make_document(*row) for row in enumerate(toxic_texts + benign_texts)],
    )
    lexicon = toxicity.Lexicon({"dimwit": 0.95}, harmless=frozenset({"dimwig"}))
    scored_rows = collect_records(
        toxicity.score_toxicity(docs_df, lexicon).orderBy("doc_id")
    )
    assert [row["text"] for row in scored_rows if row["score"] >= 0.7] == toxic_texts
    [match] = scored_rows[2]["matches"]
    assert (match["word"], match["term"], match["edits"]) == ("dimwt", "dimwit", 1)
    assert scored_rows[0]["kept"] == "extra"


def test_training_excludes_held_out_fold_and_downweights_duplicates(spark, tmp_path):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1

    def get_insult(doc_id: int) -> str:
        return "" if doc_id % 5 else "nitwit" if is_held_out(doc_id) else "dimwit"

    docs = [make_document(n, f"{generate_text(n)} {get_insult(n)}") for n in range(300)]
    docs += [make_document(n, "zebra crossing dimwit") for n in range(300, 330)]
    labels = [(doc_id, None, int("wit" in text)) for doc_id, text, *_ in docs]
    labels += [
        labels[0],
        (None, 1, 1),
        (9001, 1, 1),
        (9002, 1, None),
        (9007, 1, 1),
        (9007, 1, 0),
    ]
    docs += [
        make_document(400, "zebra crossing"),
        make_document(401, "dimmwit"),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = queries.document_toxicity(
        spark, write(tmp_path, documents=docs, labels=labels)
    )
    expected = [(n, is_held_out(n), int("dim" in (text or ""))) for n, text, *_ in docs]
    assert_same_rows(result_df.drop("score"), expected)
    assert result_df.filter("score BETWEEN 0 AND 1").count() == len(docs)


def test_word_that_merely_cooccurs_with_insults_gets_low_weight(spark):
    insults = ["dimwit", "lunkhead", "numbskull", "blockhead", "clodpole"]
    toxic_texts = [
        f"{insults[n % 5]} {'frankly' if n < 16 else ''}" for n in range(150)
    ]
    texts = [*toxic_texts, "frankly fine", "frankly good"]
    docs_df = make_dataframe(
        spark, "documents", [make_document(*row) for row in enumerate(texts)]
    )
    labels_df = make_dataframe(
        spark,
        "labels",
        [(n, None, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    term_weights = toxicity.learn_lexicon(docs_df, labels_df).terms
    assert 0 < term_weights["frankly"] < 0.6 and all(
        term_weights[insult] > 0.9 for insult in insults
    )


def test_held_out_precision_and_recall(spark):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    label_by_id = dict(read_table_rows(sf_dir, "labels", "doc_id", "toxic"))
    scored_rows = to_rows(queries.document_toxicity(spark, sf_dir).filter("held_out"))
    y_true, y_pred = np.array(
        [(label_by_id[row[0]], row[3]) for row in scored_rows if row[0] in label_by_id]
    ).T
    assert (
        y_true @ y_pred >= 0.85 * y_true.sum()
        and y_true @ y_pred >= 0.95 * y_pred.sum()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert to_rows(queries.document_toxicity(spark, write(tmp_path))) == []
