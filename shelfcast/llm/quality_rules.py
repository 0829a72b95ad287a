"""Rule-based quality filtering: a table of thresholds, compiled into one projection."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.columns import WORD, let, or_empty, split_words, temp_column_name

# The most common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on are as with be at by this from or an have not
    de la le et les des en un une du que qui dans pour pas sur au avec par est
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la que el en y a los se del las un por con no una su para es al
""".split()

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

_NGRAM_SIZE = 3


class Rule(NamedTuple):
    """A text passes if its `measure`, one of `COUNTS` or `RATIOS`, is within the bounds."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


PROSE_RULES = (
    Rule("n_words", least=50),
    Rule("mean_word_length", least=3, most=12),
    Rule("symbols_per_word", most=0.1),
    Rule("capital_share", most=0.4),
    Rule("stop_word_share", least=0.02),
    Rule("repeat_word_share", most=0.5),
    Rule("dup_line_share", most=0.5),
    Rule("bullet_line_share", most=0.9),
    Rule("ellipsis_line_share", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the `COUNTS` and `RATIOS` of each full text, its `failed_rules` and a `kept` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. `n_symbols` counts the
    characters `#*$%&|<>`, `n_dup_lines` counts lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a trigram that occurs more than once in the text.

    Each row is evaluated independently, without a shuffle and in O(n log n) time for n words, so
    duplicate rows and nulls in other columns pass through. Null text is treated as empty, with all
    counts and ratios 0. Existing columns with the same name as an output column are overwritten.
    Empty input produces empty output.
    """
    if unknown := {rule.measure for rule in rules} - {*COUNTS, *RATIOS}:
        raise ValueError(f"no such measure: {', '.join(sorted(unknown))}")
    result_col = temp_column_name("verdict")
    evaluated = docs.withColumn(
        result_col,
        let(
            _compute_text_counts(or_empty(text_col), stop_words),
            lambda counts: _evaluate_rules(counts, rules),
        ),
    )
    results = {
        name: col(result_col)[name] for name in (*COUNTS, *RATIOS, "failed_rules")
    }
    results["kept"] = size(results["failed_rules"]) == 0
    return evaluated.withColumns(results).drop(result_col)


def _evaluate_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    measures = {name: counts[name] for name in COUNTS}
    for name, (numerator, denominator) in RATIOS.items():
        measures[name] = counts[numerator] / greatest(counts[denominator], lit(1))
    violations = [
        when(~measures[rule.measure].between(rule.least, rule.most), rule.measure)
        for rule in rules
    ]
    measures["failed_rules"] = array_compact(array(*violations).cast("array<string>"))
    return struct(*(value.alias(name) for name, value in measures.items()))


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def build_counts(tokens: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(tokens, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting the n-grams by hash, with the position packed into the low bits, cheaply eliminates most
    of them. The remaining candidates are re-sorted as strings, so hash collisions cannot affect the
    count.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(tokens, start + offset) for offset in range(_NGRAM_SIZE)]

    def hash_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def serialize_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return concat_ws(" ", *get_ngram(start), start.cast("string"))

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - get(starts, i - 1), lit(_NGRAM_SIZE))

        return aggregate(
            transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
        )

    entries = transform(sequence(lit(0), size(tokens) - _NGRAM_SIZE), hash_ngram)
    candidates = transform(
        _find_duplicates_by_prefix(entries, lambda entry: shiftright(entry, 32)),
        serialize_ngram,
    )
    duplicates = _find_duplicates_by_prefix(
        candidates, lambda entry: substring_index(entry, " ", _NGRAM_SIZE)
    )
    starts = transform(
        duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return when(
        size(tokens) > _NGRAM_SIZE, let(sort_array(starts), count_covered_words)
    ).otherwise(0)


def _find_duplicates_by_prefix(
    entries: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the entries that share a prefix, as extracted by `get_prefix`, with another entry."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return get_prefix(entry).isin(
                get_prefix(get(sorted_entries, i - 1)),
                get_prefix(get(sorted_entries, i + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), filter_duplicates)
