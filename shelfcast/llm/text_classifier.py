"""A logistic regression text classifier based on language-agnostic surface features."""

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.llm.labels import sample_labelled_documents
from shelfcast.llm.udfs import make_row_udf
from shelfcast.models.arrow import to_matrix

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&",
    "|<>{}[]=_~^\\",
)
_BYTE_CLASS_TABLE = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
        for byte in range(256)
    ]
)

_DIVERSITY_WINDOW_WORDS = 100
# Added to the word count in ratio denominators to avoid extreme values for very short texts.
_PADDING_WORDS = 10
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 50


def extract_text_features(text: bytes) -> np.ndarray:
    """Extract length, word and line repetition, and character class features from a UTF-8 text."""
    words, lines = text.split(), text.splitlines()
    windows = (
        words[start : start + _DIVERSITY_WINDOW_WORDS]
        for start in range(0, len(words), _DIVERSITY_WINDOW_WORDS)
    )
    counts = [
        len(words) - sum(len(set(window)) for window in windows),
        sum(map(operator.eq, words, words[1:])),
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_TABLE,
    ]
    ratios = np.array(counts) / (len(words) + _PADDING_WORDS)
    duplicate_line_ratio = (sum(map(len, lines)) - sum(map(len, set(lines)))) / (
        len(text) + 1
    )
    return np.log1p(
        [len(words), len(text) / (len(words) + 1), duplicate_line_ratio, *ratios]
    )


@dataclass(frozen=True)
class TextClassifier:
    """A linear model mapping `extract_text_features` to the log-likelihood ratio of label 1 to 0.

    `base_rate` is the fraction of positive labels. `skill` is the fraction of label variance the
    classifier explains, used as the weight of a prediction where a true label has weight 1.
    """

    base_rate: float
    skill: float = 0.0
    weights: np.ndarray | float = 0.0
    bias: float = 0.0
    seen: tuple[np.ndarray | float, np.ndarray | float] = (0.0, 0.0)

    def evidence(self, text: Column) -> Column:
        """Return the text's log-likelihood ratio: 0 if it is equally likely under both labels.

        Features are clipped to the range `seen` in training. Otherwise even a small weight on, say,
        length would dominate the score of a text a thousand times longer than any training example.
        """

        def score_text(content: bytes) -> float:
            features = extract_text_features(content).clip(*self.seen)
            return float((features * self.weights).sum()) + self.bias

        return make_row_udf(lambda: score_text, "double", text.cast("binary"))


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> TextClassifier:
    """Fit on at most `max_examples` of the `labels` (doc_id, label), sampled by a hash of the id.

    Unless both classes are present, the classifier returns zero evidence for every text.
    """
    features = make_row_udf(
        lambda: extract_text_features, "array<double>", col("text").cast("binary")
    )
    examples = (
        sample_labelled_documents(docs, labels, max_examples)
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    targets = examples["label"].to_numpy()
    base_rate = float((targets.sum() + 1) / (len(targets) + 2))
    if len(set(targets)) < 2:
        return TextClassifier(base_rate)
    matrix = to_matrix(examples["features"])
    weights, bias = _fit_logistic_regression(matrix, targets)
    skill = float(_sigmoid(matrix @ weights + bias).var() / targets.var())
    prior_log_odds = math.log(base_rate / (1 - base_rate))
    return TextClassifier(
        base_rate, skill, weights, bias - prior_log_odds, (matrix.min(0), matrix.max(0))
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression with Newton's method.

    The scale has a lower bound so that standardization does not amplify near-constant features.
    """
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design = np.column_stack([(features - mean) / scale, np.ones(len(targets))])
    penalty = np.diag([_RIDGE_PENALTY] * len(mean) + [1e-6])
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design @ coefficients)
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (targets - probabilities) - penalty @ coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    weights = coefficients[:-1] / scale
    return weights, float(coefficients[-1] - mean @ weights)
