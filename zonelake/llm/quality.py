"""Quality classifier: a regularised quadratic discriminant over document statistics.

Statistics of each whole text are transformed to be roughly normal. Each class
has a mean and a covariance shrunk towards its diagonal; a document's score
compares the two log densities, whose Mahalanobis distances use the inverse
Cholesky factors computed once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of each covariance that is replaced by its diagonal, and the least variance of a statistic.
SHRINKAGE, LEAST_VARIANCE = 0.1, 1e-3


def document_statistics(text: Column) -> dict[str, Column]:
    """Transformed statistics of a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars, words, lines = F.length(text), F.split(text, r"\s+", -1), F.split(text, "\n", -1)

    def share(outside: str) -> Column:
        return F.sqrt(F.length(F.regexp_replace(text, outside, "")) / (chars + 1))

    return {
        "chars": F.log1p(chars),
        "word_length": F.log1p(chars / (F.size(words) + 1)),
        "line_length": F.log1p(chars / F.size(lines)),
        "capitals": share(r"[^\p{Lu}]+"),
        "digits": share(r"[^0-9]+"),
        "symbols": share(r"[\p{L}\p{M}\s0-9.,;:'\"()-]+"),
        "stops": share(r"[^.,;:]+"),
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(F.size(words)) / F.log1p(F.size(words) + 1),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


class Discriminant(NamedTuple):
    """Means, inverse Cholesky factors and constants of the log densities of class 0 and class 1."""

    names: list[str]
    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray


def fit_discriminant(rows: DataFrame, names: list[str], label: str) -> Discriminant:
    """Fit both classes from all rows whose label is 0 or 1.

    One aggregation gives each class's count, means and covariances, so only
    these reach the driver. Rows with another or no label are left out. A class
    without rows gets the other's shape and the weight of one row; with no
    labelled rows at all, every score is one half.
    """
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = [F.count("*").alias("n"), *(F.avg(a).alias(f"mean_{a}") for a in names), *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs)]
    found = {r[label]: r for r in rows.where(F.col(label).isin(0, 1)).groupBy(label).agg(*sums).collect()}
    size, means, factors, constants = len(names), [], [], []
    for k in (0, 1):
        own = found.get(k) or found.get(1 - k)
        n = found[k]["n"] if k in found else 1
        mean, spread = np.zeros(size), np.eye(size)
        if own:
            mean = np.array([own[f"mean_{a}"] for a in names])
            for a, b in pairs:
                i, j = names.index(a), names.index(b)
                spread[i, j] = spread[j, i] = own[f"{a}_{b}"]
        spread = (1 - SHRINKAGE) * spread + SHRINKAGE * np.diag(np.diag(spread)) + LEAST_VARIANCE * np.eye(size)
        lower = np.linalg.cholesky(spread)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(n) - np.log(np.diag(lower)).sum())
    return Discriminant(names, np.array(means), np.array(factors), np.array(constants))


def quality_score(model: Discriminant) -> Column:
    """Probability of class 1, from columns named as the model's statistics."""

    def density(k: int) -> Column:
        centred = [F.col(name) - F.lit(float(m)) for name, m in zip(model.names, model.means[k], strict=True)]
        total = F.lit(0.0)
        for i in range(len(centred)):
            along = sum((centred[j] * F.lit(float(model.factors[k][i, j])) for j in range(i + 1)), F.lit(0.0))
            total = total + along * along
        return F.lit(float(model.constants[k])) - total / 2

    # Bounded, so that the exponential stays finite.
    ahead = F.least(F.greatest(density(1) - density(0), F.lit(-700.0)), F.lit(700.0))
    return 1 / (1 + F.exp(-ahead))
