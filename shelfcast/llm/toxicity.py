"""Toxicity scoring using a learned lexicon, fuzzy matching, and the context of each match."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from shelfcast.llm.columns import or_empty, temp_column_name
from shelfcast.llm.labels import sample_labelled_documents, resolve_labels
from shelfcast.llm.lexicon_automaton import LexiconAutomaton
from shelfcast.llm.udfs import make_row_udf
from shelfcast.sources.staging import stage

# Words that report or discuss what was said, in English, French, German and Spanish.
REPORTING_WORDS = frozenset(
    """said says wrote writes called calling quoted quote word term insult slur
    dit écrit traité appelé cité mot terme insulte
    sagte sagt schrieb nannte zitiert wort begriff beleidigung
    dijo dice escribió llamó citó palabra término insulto""".split()
)

# Words that address the reader, in the same languages.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself tu toi vous bist dich dein tú eres usted".split()
)

# Spark and Python patterns for a word: letters and digits, with masking characters allowed inside.
_SPARK_WORD = r"[\p{L}\p{N}]++(?:[@$*!]++[\p{L}\p{N}]++)*+"
_WORD = re.compile(r"[^\W_]++(?:[@$*!]++[^\W_]++)*+")

# Invisible characters that can split a word: the soft hyphen and zero-width spaces and joiners.
_INVISIBLE = re.compile(r"[\u00ad\u200b-\u200d\u2060\ufeff]")

# Text in double or single quotation marks on one line, or an email-style quoted line.
_QUOTATION = re.compile(
    r"""["“„«][^"“”„«»\n]*+["”“»]|(?<!\w)['‘][^'‘’\n]*+['’](?!\w)|^>.*""", re.MULTILINE
)

_SCORE_SCHEMA = "score double, matches array<struct<word string, term string, edits int, weight double>>"

_MAX_CONFIDENCE = 0.95
_MIN_SUPPORT = 3
_MIN_DISTINCT_CONTEXTS = 3
_EM_ITERATIONS = 3
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 40


@dataclass(frozen=True)
class Lexicon:
    """The probability that a text is toxic given a lowercase term, or given no term (`background`).

    `trust` maps a term to the probability that a fuzzy match is a misspelling rather than another
    word; other terms use `default_trust`. `harmless` is an allowlist of words that resemble a term
    but never match.
    """

    terms: Mapping[str, float]
    trust: Mapping[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()
    default_trust: float = 0.85
    background: float = 0.01


@dataclass(frozen=True)
class ContextWeights:
    """Context adjustments added to the log-odds that a match is abusive."""

    window: int = 4
    quoted: float = -4.5
    reported: float = -2.5
    addressed: float = 1.0


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_words: int = 100_000,
) -> Lexicon:
    """Learn a lexicon from at most `max_examples` of the `docs` with a `toxic` value in `labels`.

    A candidate is a word that occurs in several toxic texts and few clean ones. Duplicates of one
    toxic text would turn all its rare words into candidates, so a candidate becomes a term only if
    it is the strongest in some toxic text or co-occurs with several distinct strongest candidates.
    The terms in a text then share the credit for it, so a term that never occurs alone weighs less.

    `max_words` caps both the candidates and the allowlist. The lexicon is empty if there are no
    toxic examples. Null and conflicting labels are ignored.
    """
    sample = sample_labelled_documents(
        docs, resolve_labels(labels, "toxic"), max_examples
    )
    normalized_text = regexp_replace(lower("text"), _INVISIBLE.pattern, "")
    words = array_distinct(regexp_extract_all(normalized_text, lit(_SPARK_WORD), 0))
    examples = stage(sample, "examples").select("label", words.alias("words"))
    word_counts = (
        examples.select("label", explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    word_counts = stage(word_counts, "word_counts")
    terms = _terms(examples.filter("label = 1"), word_counts, max_words)
    return _calibrate_fuzzy_matches(Lexicon(terms), word_counts, max_words)


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    context: ContextWeights = ContextWeights(),
    text: str = "text",
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each full text, and the contributing `matches`.

    Each match (word, term, edits, weight) is weighted by its term, spelling and context: much lower
    inside quotation marks or after a reporting word, and higher near a second-person word.
    The score is the probability that any term is abusive, using the strongest match of each term.

    Null or empty text gets the lexicon's background probability. Rows are scored independently on
    their text only, so duplicate rows and other columns are preserved. Existing `score` and
    `matches` columns are overwritten. Empty input returns an empty DataFrame.
    """
    result_col = temp_column_name("toxicity")
    score_expr = make_row_udf(
        lambda: _Scorer(lexicon, context), _SCORE_SCHEMA, or_empty(text)
    )
    return (
        docs.withColumn(result_col, score_expr)
        .withColumns({name: col(result_col)[name] for name in ("score", "matches")})
        .drop(result_col)
    )


def _terms(
    toxic_examples: DataFrame, word_counts: DataFrame, max_words: int
) -> dict[str, float]:
    toxic, clean = col("toxic"), col("clean")
    candidates = (
        word_counts.filter(toxic - 3 * clean >= _MIN_SUPPORT)
        .select("word", (toxic / (toxic + clean + 1)).alias("precision"))
        .orderBy(desc("precision"), "word")
        .limit(max_words)
    )
    precision = dict(map(tuple, candidates.collect()))

    def rank_candidates(words: list[str]) -> list[str]:
        return sorted(
            precision.keys() & words, key=lambda word: (-precision[word], word)
        )

    ranked = make_row_udf(lambda: rank_candidates, "array<string>", col("words"))
    ranked = stage(toxic_examples.select(ranked.alias("held")), "held_words")
    cooccurrences = ranked.select(
        get("held", 0).alias("strongest"), explode("held").alias("word")
    )
    is_term = (count("*") >= _MIN_DISTINCT_CONTEXTS) | bool_or(
        col("word") == col("strongest")
    )
    terms = (
        cooccurrences.distinct()
        .groupBy("word")
        .agg(is_term.alias("proven"))
        .filter("proven")
    )
    weights = {
        row.word: min(precision[row.word], _MAX_CONFIDENCE) for row in terms.collect()
    }
    for _ in range(_EM_ITERATIONS):
        weights = _run_em_step(ranked, weights, precision)
    return weights


def _run_em_step(
    toxic_texts: DataFrame, weights: Mapping[str, float], precision: Mapping[str, float]
) -> dict[str, float]:
    """Run one expectation-maximisation step on the candidate words (`held`) of the toxic texts.

    A term's credit for a text is the posterior probability that it is abusive, given that the text
    is toxic. A few steps are enough: at convergence, rare terms would lose all their weight to
    common ones.
    """

    def compute_posteriors(words: list[str]) -> list[tuple[str, float]]:
        term_probs = {word: weights[word] for word in words if word in weights}
        toxic_prob = _noisy_or([Lexicon.background, *term_probs.values()])
        return [(word, prob / toxic_prob) for word, prob in term_probs.items()]

    posteriors_expr = make_row_udf(
        lambda: compute_posteriors,
        "array<struct<word string, credit double>>",
        col("held"),
    )
    posteriors = toxic_texts.select(posteriors_expr.alias("credits")).select(
        inline("credits")
    )
    means = posteriors.groupBy("word").agg(F.round(avg("credit"), 9))
    return {
        word: min(posterior * precision[word], _MAX_CONFIDENCE)
        for word, posterior in means.collect()
    }


def _noisy_or(probabilities: Iterable[float]) -> float:
    return 1 - math.prod(1 - prob for prob in probabilities)


def _calibrate_fuzzy_matches(
    lexicon: Lexicon, word_counts: DataFrame, max_words: int
) -> Lexicon:
    """Estimate each term's `trust` and build the allowlist. Fuzzy matches in clean texts lower trust."""
    terms = list(lexicon.terms)
    match_expr = make_row_udf(
        lambda: LexiconAutomaton(terms).match, "term string, edits int", col("word")
    )
    fuzzy_matches = (
        word_counts.withColumn("near", match_expr)
        .select(
            "word",
            "clean",
            "near.term",
            (col("clean") >= col("toxic")).alias("harmless"),
        )
        .filter("word != term")
    )
    fuzzy_matches = stage(fuzzy_matches, "neighbours")
    trust = (count_if(col("clean") == 0) + lexicon.default_trust) / (count("*") + 1)
    allowlist = (
        fuzzy_matches.filter("harmless").orderBy(desc("clean"), "word").limit(max_words)
    )
    return Lexicon(
        lexicon.terms,
        dict(map(tuple, fuzzy_matches.groupBy("term").agg(trust).collect())),
        frozenset(row.word for row in allowlist.collect()),
    )


class _Scorer:
    """Per-task scorer that caches non-matching tokens to skip repeated lookups."""

    def __init__(self, lexicon: Lexicon, context: ContextWeights) -> None:
        self._lexicon, self._context = lexicon, context
        self._automaton = LexiconAutomaton(lexicon.terms)
        self._innocent: set[str] = set()

    def __call__(self, text: str) -> tuple[float, list[tuple]]:
        text = _INVISIBLE.sub("", text.lower())
        word_matches = self._spellings(text)
        matches = list(self._weighed(text, word_matches)) if word_matches else []
        max_weights = {
            term: weight for _, term, _, weight in sorted(matches, key=lambda m: m[3])
        }
        return _noisy_or([self._lexicon.background, *max_weights.values()]), matches

    def _spellings(self, text: str) -> dict[str, tuple[str, int]]:
        """Map each matching word in the text to its term and edit distance."""
        if len(self._innocent) > _WORD_CACHE_SIZE:
            self._innocent.clear()
        word_matches = {}
        for token in set(text.split()) - self._innocent:
            matched = False
            for word in _WORD.findall(token):
                if word not in self._lexicon.harmless and (
                    match := self._automaton.match(word)
                ):
                    word_matches[word], matched = match, True
            if not matched and len(token) <= _MAX_CACHED_WORD_LENGTH:
                self._innocent.add(token)
        return word_matches

    def _weighed(
        self, text: str, word_matches: dict[str, tuple[str, int]]
    ) -> Iterator[tuple]:
        lexicon, context = self._lexicon, self._context
        quote_mask = bytearray(len(text))
        for quotation in _QUOTATION.finditer(text):
            quote_mask[quotation.start() : quotation.end()] = b"\1" * len(quotation[0])
        words = _WORD.findall(text)
        for i, occurrence in enumerate(_WORD.finditer(text)):
            if words[i] not in word_matches:
                continue
            term, edits = word_matches[words[i]]
            trust = lexicon.trust.get(term, lexicon.default_trust) if edits else 1
            prob = lexicon.terms[term] * trust
            preceding_words = words[max(0, i - context.window) : i]
            context_words = preceding_words + words[i + 1 : i + 1 + context.window]
            odds_factor = math.exp(
                context.quoted * quote_mask[occurrence.start()]
                + context.reported * (not REPORTING_WORDS.isdisjoint(preceding_words))
                + context.addressed
                * (not SECOND_PERSON_WORDS.isdisjoint(context_words))
            )
            yield words[i], term, edits, prob * odds_factor / (
                prob * odds_factor + 1 - prob
            )
