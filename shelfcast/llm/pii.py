"""PII detection and redaction using bootstrapped contextual extraction.

Spans in known formats are the seeds. Seeds and all other identifier-like tokens are *instances*,
linked to the lexical *patterns* they occur in. A pattern is scored by the instances it extracts,
and an instance by its best pattern. Spark alternates between the two scores over the whole corpus,
so identifiers with no known format can be detected from their context.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from shelfcast.llm import pii_scanner
from shelfcast.llm.columns import or_empty, text_hash, temp_column_name
from shelfcast.llm.pii_scanner import (
    CARD_FORM,
    IDENTIFIER,
    KINDS,
    PHONE_FORM,
    SEED_FORM,
)
from shelfcast.llm.udfs import make_row_udf
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.staging import stage, stage_with_metrics

# Field names whose value, after "=" or ":", is sensitive regardless of its format.
SENSITIVE_FIELDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "ssn",
    "passport",
    "iban",
)

# The published formats of AWS access key ids, GitHub tokens and Slack tokens.
CREDENTIAL_FORMATS = (
    r"A[KS]IA[A-Z0-9]{16}",
    r"gh[pousr]_[A-Za-z0-9]{36,}",
    r"xox[abpr]-[\w-]+",
)

_MENTION_SCHEMA = (
    "struct<kind string, start int, end int, instance string, patterns array<string>>"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Seeds to use in addition to the built-in `KINDS`, and limits on seed expansion.

    Seeds can be literal entities, field names whose values are sensitive, or regexes that behave
    the same in Java and Python. They match at any length, with or without digits.

    A pattern's confidence is sum(confidence) / (count + `doubt`) over its distinct instances. This
    smoothing means it takes several instances to reach the `confidence` threshold. An instance
    inherits the confidence of its best qualifying pattern. Confidence therefore decays with each
    iteration, and there are at most `rounds` iterations; both limit drift into harmless numbers.
    """

    seed_entities: tuple[str, ...] = ()
    seed_fields: tuple[str, ...] = SENSITIVE_FIELDS
    seed_formats: tuple[str, ...] = CREDENTIAL_FORMATS
    confidence: float = 0.6
    doubt: float = 1.5
    rounds: int = 4

    @property
    def seeds(self) -> pii_scanner.SeedMatcher:
        """A matcher for the configured seeds."""
        return pii_scanner.SeedMatcher(
            self.seed_entities, self.seed_fields, self.seed_formats
        )


def find_pii(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    output_col: str = "pii",
) -> DataFrame:
    """Scan each `text` in full and add its PII spans (kind, start, end) as the array `output_col`.

    Offsets are in code points, and `end` is exclusive. Spans are sorted by kind (`KINDS` order,
    followed by discovered `IDENTIFIER` spans) and then by start. Spans can overlap.

    Null texts are treated as empty and have no spans. Identical texts get identical spans, and
    duplicates do not increase a pattern's confidence. Other columns pass through. Empty input
    returns an empty DataFrame.
    """
    text = or_empty("text")
    scan = partial(pii_scanner.extract_mentions, seeds=config.seeds)
    scanned = docs.select(
        text_hash(text).alias("key"),
        make_row_udf(lambda: scan, f"array<{_MENTION_SCHEMA}>", text).alias("mentions"),
    )
    mentions = stage(scanned.select("key", inline("mentions")).distinct(), "mentions")

    is_known_kind = col("kind") != IDENTIFIER
    discovered = mentions.filter(~is_known_kind).join(
        _expand_seeds(mentions, config), "instance", "semi"
    )
    kind_order = array_position(lit([*KINDS, IDENTIFIER]), col("kind"))
    sortable_span = struct(
        kind_order.alias("place"), struct("kind", "start", "end").alias("span")
    )
    key_col = temp_column_name("key")
    spans_col = temp_column_name("spans")
    spans = (
        mentions.filter(is_known_kind)
        .unionByName(discovered)
        .groupBy(col("key").alias(key_col))
        .agg(sort_array(collect_list(sortable_span))["span"].alias(spans_col))
    )
    return (
        lookup_join(
            docs.withColumn(key_col, text_hash(text)), stage(spans, "spans"), [key_col]
        )
        .withColumn(output_col, coalesce(col(spans_col), array()))
        .drop(key_col, spans_col)
    )


def redact_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder. Texts without spans, including nulls, are
    unchanged. Rows that match no prefilter skip the scan and its join, so they are never shuffled.
    """
    spans_col = temp_column_name("spans")
    text_to_redact = when(size(spans_col) > 0, col("text"))
    redacted_text = make_row_udf(
        lambda: _redact_spans, "string", text_to_redact, col(spans_col)
    )
    may_contain_pii = or_empty("text").rlike(pii_scanner.MENTION_PREFILTER)
    for prefilter in config.seeds.signs:
        may_contain_pii |= or_empty("text").rlike(prefilter)
    annotated_docs = find_pii(docs.filter(may_contain_pii), config, spans_col)
    redacted_docs = annotated_docs.withColumn(
        "text", coalesce(redacted_text, "text")
    ).drop(spans_col)
    return docs.filter(~may_contain_pii).union(redacted_docs)


def _expand_seeds(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return (instance, confidence) for the seeds and all instances bootstrapped from them."""
    field_patterns = [
        f"{name} {separator} <>" for name in config.seed_fields for separator in "=:"
    ]
    is_seed = (
        (col("kind") != IDENTIFIER)
        | col("instance").isin(*config.seed_entities)
        | col("instance").rlike(f"^(?:{'|'.join(config.seed_formats)})$")
        | exists(
            "patterns",
            lambda pattern: pattern.isin(
                *field_patterns, CARD_FORM, PHONE_FORM, SEED_FORM
            ),
        )
    )
    seeds = (
        mentions.filter(is_seed)
        .select("instance", lit(1.0).alias("confidence"))
        .distinct()
    )
    accepted, previous_metrics = stage_with_metrics(
        seeds, "seeds", instances=count("*")
    )
    edges = mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    edges = stage(edges, "edges")

    pattern_confidence = F.sum("confidence") / (count("*") + config.doubt)
    for _ in range(config.rounds):
        patterns = (
            edges.join(accepted, "instance", "left")
            .groupBy("pattern")
            .agg(F.round(pattern_confidence, 9).alias("confidence"))
            .filter(col("confidence") >= config.confidence)
        )
        extracted = edges.join(stage(patterns, "patterns"), "pattern").drop("pattern")
        scores_by_instance = accepted.union(extracted).groupBy("instance")
        best_scores = scores_by_instance.agg(F.max("confidence").alias("confidence"))
        accepted, metrics = stage_with_metrics(
            best_scores, "trusted", instances=count("*")
        )
        if metrics == previous_metrics:
            break
        previous_metrics = metrics
    return accepted


def _redact_spans(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
