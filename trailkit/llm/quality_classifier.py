"""Text quality by regularised quadratic discriminant analysis.

Each class of labelled documents is described by the mean and covariance of a
few transformed text statistics. Spark computes these moments; only they reach
the driver, where the covariances are shrunk and factored once. A document's
score is the logistic of the difference of the two log densities.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHRINKAGE = 0.5
#: Added to every variance, so that a statistic that is constant in a class keeps a density.
MIN_VARIANCE = 0.3

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "*$%&#|!?~^=<>{}[]\\/_+@"


#: Units that each proportion counts in addition at its usual value, so that short texts stay near it.
PSEUDO_COUNT = 10


def _log_odds(part: Column, whole: Column, usual: float) -> Column:
    rest = F.greatest(whole - part, F.lit(0))
    return F.log((part + PSEUDO_COUNT * usual) / (rest + PSEUDO_COUNT * (1 - usual)))


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text, transformed to be nearer to normal; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.char_length(text)
    words = F.filter(F.split(text, "[ \n\t\r]+"), lambda w: w != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))

    def found(characters: str) -> Column:
        return chars - F.char_length(F.translate(text, characters, ""))

    return {
        "size": F.log1p(n_words),
        "word_length": F.log((chars + 6 * PSEUDO_COUNT) / (n_words + PSEUDO_COUNT)),
        "distinct_words": _log_odds(n_distinct, n_words, 0.8),
        "upper_case": _log_odds(found(UPPER_CASE), chars, 0.02),
        "symbols": _log_odds(found(SYMBOLS), chars, 0.005),
        "stops": _log_odds(found(".,;:"), n_words, 0.15),
    }


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class (0, 1): the prior's log, the means, and the inverse Cholesky factor of the covariance."""

    features: list[str]
    log_priors: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def _log_density(self, k: int, row: Column) -> Column:
        factor, mean = self.factors[k], self.means[k]
        centred = [row[name] - float(m) for name, m in zip(self.features, mean)]
        distance = reduce(
            add,
            (
                F.pow(reduce(add, (centred[j] * float(factor[i, j]) for j in range(i + 1))), F.lit(2.0))
                for i in range(len(mean))
            ),
        )
        return F.lit(self.log_priors[k] + float(np.log(np.diag(factor)).sum())) - distance / 2

    def score(self, row: Column) -> Column:
        """The probability of class 1, from a struct of the features."""
        difference = self._log_density(0, row) - self._log_density(1, row)
        return 1 / (1 + F.exp(F.least(F.greatest(difference, F.lit(-700.0)), F.lit(700.0))))


def fit_discriminant(
    rows: DataFrame, features: list[str], label: str, shrinkage: float = SHRINKAGE
) -> QuadraticDiscriminant | float:
    """Fit to rows whose ``label`` is 0 or 1; with rows of one class only, that class, with none 1.0.

    A covariance is shrunk towards its diagonal, with ``MIN_VARIANCE`` added.
    Rows with another label, or none, are left out.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[: i + 1]]
    moments = (
        rows.where(F.col(label).isin(0, 1))
        .groupBy(F.col(label).cast("int").alias("label"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*(F.avg(f) for f in features)).alias("means"),
            F.array(*(F.covar_pop(a, b) for a, b in pairs)).alias("covariances"),
        )
        .orderBy("label")
        .collect()
    )
    if len(moments) < 2:
        return float(moments[0].label) if moments else 1.0
    total, d = sum(m.n for m in moments), len(features)
    factors = []
    for m in moments:
        covariance = np.zeros((d, d))
        covariance[np.tril_indices(d)] = m.covariances
        covariance += np.tril(covariance, -1).T
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance))
        factors.append(np.linalg.inv(np.linalg.cholesky(covariance + MIN_VARIANCE * np.eye(d))))
    return QuadraticDiscriminant(
        features, [math.log(m.n / total) for m in moments], [np.array(m.means) for m in moments], factors
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    score_col: str = "score",
) -> DataFrame:
    """``docs`` with ``score_col`` added (or replaced), learned from ``labels``.

    ``labels`` holds the ids and labels to learn from. Scores depend on the text
    alone: repeated rows score alike and an empty or null text gets a score too.
    If only one class has labelled rows, every score is that class; if none has, 1.
    """
    statistics = text_statistics(F.col(text_col))
    # Texts are measured before the join, so that only their statistics are shuffled.
    measured = docs.select(F.col(id_col).alias("id"), F.struct(*(c.alias(n) for n, c in statistics.items())).alias("statistics"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    training = measured.join(known, "id").select("label", "statistics.*")
    model = fit_discriminant(training, list(statistics), "label")
    if isinstance(model, float):
        return docs.withColumn(score_col, F.lit(model))
    # One struct column, so that each statistic is computed once and no name can clash.
    measured = docs.withColumn(score_col, F.struct(*(c.alias(n) for n, c in statistics.items())))
    return measured.withColumn(score_col, model.score(F.col(score_col)))
