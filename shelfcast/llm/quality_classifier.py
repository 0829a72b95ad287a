"""Document quality scoring with hierarchical empirical Bayes, combining text and site signals.

Documents are grouped by path, and paths by host. Each host's rate of good documents is shrunk
toward the corpus rate, and each path's toward its host's, with the shrinkage estimated from the
between-host and between-path variance. That posterior is the prior for a document's text evidence,
so a site can decide borderline cases, while a site with few documents has little effect.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    try_parse_url,
    when,
)

from shelfcast.llm.columns import or_empty, temp_column_name
from shelfcast.llm.labels import resolve_labels
from shelfcast.llm.text_classifier import TextClassifier, fit_classifier
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.staging import stage, stage_with_metrics

_MAX_PRIOR_STRENGTH = 1e9
_PROBABILITY_EPSILON = 0.001


@dataclass(frozen=True)
class HierarchicalPrior:
    """The corpus-wide `rate` and the prior strength at each level, in document pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float

    def host_rate(self, positives: Column, total: Column) -> Column:
        """Return the posterior rate of a host with `positives` good documents out of `total`."""
        return (positives + self.host_strength * self.rate) / (
            total + self.host_strength
        )

    def path_rate(self, positives: Column, total: Column, host_rate: Column) -> Column:
        """Return a path's posterior rate, clipped so that text evidence always has an effect."""
        rate = (positives + self.path_strength * host_rate) / (
            total + self.path_strength
        )
        return greatest(
            least(rate, lit(1 - _PROBABILITY_EPSILON)), lit(_PROBABILITY_EPSILON)
        )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host and first directory, the `host` and `path` for `classify_quality`."""
    host = lower(try_parse_url(url, lit("HOST")))
    folder = regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)
    return regexp_replace(host, r"^(www|m)\.", ""), folder


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    *,
    threshold: float = 0.5,
    max_examples: int = 20_000,
    output: str = "quality",
) -> DataFrame:
    """Add the struct column `output` (text_score, site_prior, score, kept) to `docs` (doc_id, text).

    The text classifier is fitted on at most `max_examples` of the `labels` (doc_id, quality). Site
    priors are estimated from all documents, using the label where available and otherwise the
    `text_score` weighted by the classifier's skill. A document's own text is excluded from its
    `site_prior` to avoid double counting. `score` is the probability that the document is good, and
    `kept` is true when it is at least `threshold`. The texts are rescanned rather than shuffled, as
    long as the site table can be broadcast.

    Null text is treated as empty, and a null host or path forms its own site. Null and conflicting
    labels are ignored; with no labels every score is 0.5. Duplicate rows are each counted and get
    the same result. Other columns pass through, and empty input produces empty output.
    """
    labels = resolve_labels(labels, "quality")
    classifier = fit_classifier(docs, labels, max_examples)
    host, path = _site_key(host), _site_key(host, path)
    hierarchy, sites = _fit_site_priors(
        _build_observations(docs, labels, classifier, host, path)
    )

    join_key, site_col, evidence_col = map(
        temp_column_name, ("path", "site", "evidence")
    )
    sites = sites.select(col("path").alias(join_key), struct("*").alias(site_col))
    joined = lookup_join(docs.withColumn(join_key, path), sites, [join_key])
    counts = col(site_col)
    text_score = _posterior_probability(lit(classifier.base_rate), col(evidence_col))
    doc_positives, doc_weight = _score_to_pseudo_counts(text_score, classifier)
    host_rate = hierarchy.host_rate(
        counts["host_good"] - doc_positives, counts["host_seen"] - doc_weight
    )
    prior = hierarchy.path_rate(
        counts["good"] - doc_positives, counts["seen"] - doc_weight, host_rate
    )
    score = _posterior_probability(prior, col(evidence_col))
    result = struct(
        text_score.alias("text_score"),
        prior.alias("site_prior"),
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )
    return (
        joined.withColumn(evidence_col, classifier.evidence(or_empty("text")))
        .withColumn(output, result)
        .drop(join_key, site_col, evidence_col)
    )


def filter_quality_documents(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column
) -> DataFrame:
    """Return the rows of `docs` that pass `classify_quality`, with the schema unchanged."""
    quality_col = temp_column_name("quality")
    scored = classify_quality(docs, labels, host, path, output=quality_col)
    return scored.filter(col(quality_col)["kept"]).drop(quality_col)


def _site_key(*levels: Column) -> Column:
    return to_json(array(*(level.cast("string") for level in levels)))


def _posterior_probability(prior: Column, evidence: Column) -> Column:
    """Update the `prior` probability with `evidence`, a log-likelihood ratio."""
    return 1 / (1 + (1 - prior) / prior * exp(-evidence))


def _score_to_pseudo_counts(
    text_score: Column, classifier: TextClassifier
) -> tuple[Column, Column]:
    """Convert a text score to the (good, seen) pseudo-counts it contributes to its site.

    Relative to the true labels, the classifier's scores are shrunk toward its base rate by a factor
    of `skill`. Weighting each score as that fraction of an observation corrects for this.
    """
    return text_score - (1 - classifier.skill) * classifier.base_rate, lit(
        classifier.skill
    )


def _build_observations(
    docs: DataFrame,
    labels: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
) -> DataFrame:
    """Return one (host, path, good, seen) row per document."""
    evidence = classifier.evidence(or_empty("text")).alias("evidence")
    predictions = docs.select(
        "doc_id", host.alias("host"), path.alias("path"), evidence
    )
    text_score = _posterior_probability(lit(classifier.base_rate), col("evidence"))
    doc_positives, doc_weight = _score_to_pseudo_counts(text_score, classifier)
    return predictions.join(labels, "doc_id", "left").select(
        "host",
        "path",
        coalesce("label", doc_positives).alias("good"),
        when(col("label").isNull(), doc_weight).otherwise(1).alias("seen"),
    )


def _fit_site_priors(observations: DataFrame) -> tuple[HierarchicalPrior, DataFrame]:
    """Return the fitted prior and a table with the path-level and host-level counts of each path."""
    positives, total = col("good"), col("seen")
    paths = observations.groupBy("host", "path").agg(
        F.sum(positives).alias("good"), F.sum(total).alias("seen")
    )
    paths, metrics = stage_with_metrics(
        paths, "paths", good=F.sum(positives), seen=F.sum(total)
    )
    hosts = paths.groupBy("host").agg(
        F.sum(positives).alias("host_good"), F.sum(total).alias("host_seen")
    )
    hosts = stage(hosts, "hosts")
    sites = stage(paths.join(hosts, "host").drop("host"), "sites")

    # Laplace smoothing keeps the rate away from 0 and 1.
    count = metrics["seen"] or 0
    rate = (min(max(metrics["good"] or 0, 0), count) + 1) / (count + 2)
    host_positives = col("host_good")
    host_total = col("host_seen")
    variance = rate * (1 - rate)
    host_strength = _estimate_prior_strength(
        hosts, host_positives, host_total, lit(rate), variance
    )
    host_rate = HierarchicalPrior(rate, host_strength, 0).host_rate(
        host_positives, host_total
    )
    path_strength = _estimate_prior_strength(
        sites, positives, total, host_rate, variance
    )
    return HierarchicalPrior(rate, host_strength, path_strength), sites


def _estimate_prior_strength(
    groups: DataFrame,
    positives: Column,
    total: Column,
    parent_rate: Column,
    variance: float,
) -> float:
    """Estimate the strength k of a beta prior by the method of moments.

    The observed rate of n documents has variance v (1 + (n - 1) r) / n around the parent rate,
    where v is the per-document variance and r = 1 / (k + 1). If there is no overdispersion, the
    groups are fully pooled.
    """
    overdispersion = total * (positives / total - parent_rate) ** 2 / variance - 1
    correlation = (
        groups.filter(total > 1)
        .agg(F.sum(overdispersion) / F.sum(total - 1))
        .first()[0]
        or 0
    )
    return max(1.0, 1 / max(correlation, 1 / _MAX_PRIOR_STRENGTH) - 1)
