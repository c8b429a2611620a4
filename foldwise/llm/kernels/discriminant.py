"""Text features and Gaussian class densities for discriminant analysis."""

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "distinct_words",
    "repeated_words",
    "shouted_words",
    "symbols",
    "digits",
    "punctuation",
)

_PUNCTUATION = b".,"
_DIGITS = string.digits.encode()
_SYMBOLS = bytes(
    code
    for code in range(128)
    if not chr(code).isalnum() and code not in _PUNCTUATION + string.whitespace.encode()
)

# Additive smoothing: pseudo-counts of plain prose that stabilize the ratios for short texts.
_EXTRA_WORDS, _EXTRA_BYTES = 2, 12

_MIN_VARIANCE = 1e-6


def text_statistics(text: bytes) -> list[float]:
    """Compute the ``STATISTICS`` features, transformed to be approximately Gaussian.

    Sizes use a log transform and ratios use an arcsine square root transform.
    """
    words = text.split()
    n_words = len(words) + _EXTRA_WORDS
    n_bytes = len(text) + _EXTRA_BYTES
    sizes = [n_words, n_bytes / n_words, n_words / (text.count(b"\n") + 1)]
    word_counts = [
        len(set(words)) + 1,
        sum(map(operator.eq, words, words[1:])),
        sum(map(bytes.isupper, words)),
    ]
    char_classes = (_SYMBOLS, _DIGITS, _PUNCTUATION)
    byte_counts = [
        len(text) - len(text.translate(None, chars)) for chars in char_classes
    ]
    ratios = [count / n_words for count in word_counts] + [
        count / n_bytes for count in byte_counts
    ]
    return [*map(math.log, sizes), *(math.asin(math.sqrt(ratio)) for ratio in ratios)]


def to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    """Convert lists of statistics to a feature matrix with one row per text."""
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class ClassDensity:
    """A class's prior and Gaussian density. Covariance is stored as its lower Cholesky factor."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        mahalanobis_sq = np.square(whitened).sum(axis=0)
        return (
            self.log_prior - np.log(np.diag(self.cholesky)).sum() - mahalanobis_sq / 2
        )


def fit_class_densities(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> tuple[ClassDensity, ClassDensity]:
    """Fit and return the positive (good) and negative (bad) class densities, in that order.

    ``moments`` holds the summed outer products of (1, statistics) for each label.
    """
    counts = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    estimates = [_mean_and_covariance(m if m[0, 0] else total_moments) for m in moments]
    priors = (counts + 1) / (counts.sum() + 2)
    pooled_cov = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, estimates)
    )
    shrinkage_target = np.diag(np.diag(_mean_and_covariance(total_moments)[1]))

    def fit_density(label: int) -> ClassDensity:
        mean, covariance = estimates[label]
        covariance = (1 - pooling) * covariance + pooling * pooled_cov
        covariance = (1 - shrinkage) * covariance + shrinkage * shrinkage_target
        cholesky = np.linalg.cholesky(covariance + _MIN_VARIANCE * np.eye(len(mean)))
        return ClassDensity(np.log(priors[label]), mean, cholesky)

    return fit_density(1), fit_density(0)


def posterior(
    positive: ClassDensity, negative: ClassDensity, features: np.ndarray
) -> np.ndarray:
    """Return the positive class probability: the sigmoid of the difference in log joint density."""
    return (
        1 + np.tanh((positive.log_joint(features) - negative.log_joint(features)) / 2)
    ) / 2


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
