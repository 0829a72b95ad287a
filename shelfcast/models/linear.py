"""Weighted linear least squares on small training sets held in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# A feature with a standard deviation this small relative to its mean varies only by rounding error.
_CONSTANT_TOLERANCE = 1e-12
# Eigenvalues below this fraction of the largest have lost too much precision to be used directly.
_SMALL_EIGENVALUE_THRESHOLD = 1e-8


class Examples(NamedTuple):
    """Feature rows and their targets, each representing `weight` panel rows."""

    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray

    def split_off(self, n_rows: int) -> tuple["Examples", "Examples"]:
        """Split the examples into a head and a tail holding the last `n_rows`."""
        head, tail = zip(*((column[:-n_rows], column[-n_rows:]) for column in self))
        return Examples(*head), Examples(*tail)


class Moments(NamedTuple):
    """Total weight of a set of examples, with the means and covariances of features and target."""

    weight: float
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, examples: Examples) -> "Moments":
        means, deviations = _centre_examples(examples)
        return cls(examples.weight.sum(), means, deviations.T @ deviations)

    def merge(self, other: "Moments") -> "Moments":
        weight = self.weight + other.weight
        delta = other.means - self.means
        self_fraction = self.weight / weight
        other_fraction = other.weight / weight
        within = self_fraction * self.covariance + other_fraction * other.covariance
        between = self_fraction * other_fraction * np.outer(delta, delta)
        return Moments(weight, self.means + other_fraction * delta, within + between)


class LinearModel(NamedTuple):
    """A fitted model, in terms of uncentred and unscaled features."""

    intercept: float
    coefficients: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.intercept + x @ self.coefficients

    def mse(self, examples: Examples) -> float:
        errors = self.predict(examples.x) - examples.y
        return float(np.average(errors**2, weights=examples.weight))


def fit_least_squares(examples: Examples, cutoff: float) -> LinearModel:
    """Fit the minimum-norm least-squares model.

    The features are collinear by construction: a rolling sum is usually a multiple of the rolling
    mean. The solver therefore ignores singular values below `cutoff` times the largest. If the
    features overflow, the model is all NaN, so that one series does not fail the whole job.
    """
    if not np.ptp(examples.y):
        return LinearModel(float(examples.y[0]), np.zeros(examples.x.shape[1]))
    means, deviations = _centre_examples(examples)
    x, y = deviations[:, :-1], deviations[:, -1]
    variances = np.einsum("ij,ij->j", x, x)
    if not np.isfinite(variances.sum() + y.sum()):
        return _model_from_means(means, np.full(len(variances), np.nan))
    coefficients = np.zeros(len(variances))
    if (non_constant := variances > 0).any():
        coefficients[non_constant] = _solve_min_norm(x[:, non_constant], y, cutoff)
    return _model_from_means(means, coefficients)


def fit_ridge(moments: Moments, penalties: Sequence[float]) -> list[LinearModel]:
    """Fit one ridge model per penalty, minimising MSE + penalty * sum of squared coefficients.

    The penalty applies to standardised features. Constant features get a coefficient of 0.
    """
    _, means, covariance = moments
    stddev = np.sqrt(np.diag(covariance)[:-1])
    non_constant = stddev > _CONSTANT_TOLERANCE * np.maximum(1, np.abs(means[:-1]))
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=non_constant)
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    target_cov = covariance[:-1, -1] * scale
    return [
        _model_from_means(
            means,
            scale
            * np.linalg.solve(correlation + penalty * np.eye(len(scale)), target_cov),
        )
        for penalty in penalties
    ]


def condense(examples: Examples) -> Examples:
    """Reduce to at most two weighted rows per column, preserving weight, means and covariances.

    The fits above depend only on these statistics, so their results are unchanged. The output rows
    are the mean plus and minus the scaled rows of the QR factor R, which avoids the precision loss
    of forming the covariance matrix. Condensed rows can be concatenated and condensed again.
    """
    if len(examples.y) <= 2 * (examples.x.shape[1] + 1):
        return examples
    means, deviations = _centre_examples(examples)
    offsets = np.linalg.qr(deviations, mode="r") * np.sqrt(len(means))
    rows = np.vstack([means + offsets, means - offsets])
    weight = np.full(len(rows), examples.weight.sum() / len(rows))
    return Examples(rows[:, :-1], rows[:, -1], weight)


def _solve_min_norm(x: np.ndarray, y: np.ndarray, cutoff: float) -> np.ndarray:
    """Solve minimum-norm least squares accurately, even if feature scales differ by 1e9 times.

    Data entry errors cause such differences. An eigendecomposition of the small Gram matrix x'x is
    much cheaper than decomposing x, but its error is proportional to the largest eigenvalue.
    Components with small eigenvalues are therefore split off, orthogonalised against the dominant
    ones, and decomposed again at their own scale.
    """
    remaining, basis, blocks, tol = x.T, None, [], 0.0
    while np.einsum("ij,ij->", remaining, remaining) > tol:
        eigvals, eigvecs = _eigenpairs(remaining @ remaining.T)
        tol = max(tol, max(cutoff, np.finfo(float).eps) ** 2 * eigvals[-1])
        split = np.searchsorted(
            eigvals, max(tol, _SMALL_EIGENVALUE_THRESHOLD * eigvals[-1]), "right"
        )
        if split == len(eigvals):
            break
        remaining = eigvecs.T @ remaining
        basis = eigvecs.T if basis is None else eigvecs.T @ basis
        minor = remaining[:split]
        major = remaining[split:]
        major_eigvals = eigvals[split:]
        coupling = (
            minor
            @ major.T
            / np.maximum(major_eigvals - eigvals[:split, None], 0.1 * major_eigvals)
        )
        blocks.append(
            (
                basis[split:] + coupling.T @ basis[:split],
                major + coupling.T @ minor,
                major_eigvals,
            )
        )
        remaining = minor - coupling @ major
        basis = basis[:split] - coupling @ basis[split:]
    solution = np.zeros(x.shape[1])
    # The components are orthogonal to about eight digits; iterative refinement recovers the rest.
    for directions, components, eigvals in blocks * 3:
        step = components @ y / eigvals
        solution = solution + step @ directions
        y = y - step @ components
    return solution


def _eigenpairs(gram_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in ascending order with their eigenvectors.

    LAPACK occasionally fails to converge, and one failure among many series would abort the job.
    In that case, fall back to SVD, which gives the same decomposition.
    """
    try:
        return np.linalg.eigh(gram_matrix)
    except np.linalg.LinAlgError:
        eigvecs, eigvals, _ = np.linalg.svd(gram_matrix)
        return eigvals[::-1], eigvecs[:, ::-1]


def _centre_examples(examples: Examples) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and target means, and the deviations scaled by sqrt(normalised weight).

    Subtracting the first row before averaging keeps constant columns at exactly 0.
    """
    matrix = np.vstack([examples.x.T, examples.y]).T
    normalised_weights = examples.weight / examples.weight.sum()
    first_row = matrix[0].copy()
    matrix -= first_row
    offset = normalised_weights @ matrix
    matrix -= offset
    matrix *= np.sqrt(normalised_weights)[:, None]
    return first_row + offset, matrix


def _model_from_means(means: np.ndarray, coefficients: np.ndarray) -> LinearModel:
    return LinearModel(float(means[-1] - means[:-1] @ coefficients), coefficients)
