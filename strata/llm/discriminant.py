"""Text quality by a regularised quadratic discriminant.

Each text is a point of transformed statistics.  Each class (label 1 and the
rest) is a Gaussian whose covariance is shrunk towards its diagonal.  A text's
score is the logistic of the difference of the two log densities, each a
Mahalanobis distance by the class's Cholesky factor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.statistics import text_statistics
from strata.llm.texts import stored

SHRINKAGE = 0.05
THRESHOLD = 0.3
#: Smallest spread of a statistic in either class, so that a constant one can't decide alone.
LEAST_SPREAD = 0.08


def coordinates(counts: Column) -> dict[str, Column]:
    """Transformed statistics: logarithms of sizes, square roots of shares.

    What a share is taken of has a constant added, so that one sign or one
    repeated line in a short text doesn't weigh like thousands in a long one.
    """
    words, chars = counts["n_words"] + 20, counts["n_chars"] + 100
    share = lambda part, whole: F.sqrt(counts[part] / whole)
    return {
        "length": F.log1p(counts["n_words"]),
        "word_length": F.log1p((counts["word_chars"] + 100) / words),
        "symbols": share("n_symbols", chars),
        "upper": share("n_upper", chars),
        "digits": share("n_digits", chars),
        "marks": share("n_marks", chars),
        "distinct": share("n_distinct_words", words),
        "stutters": share("n_stutters", words),
        "repeats": share("n_repeat_words", words),
        "dup_lines": share("n_dup_lines", counts["n_lines"] + 5),
    }


class Density(NamedTuple):
    """A Gaussian: its mean, the inverse of its Cholesky factor, and the log of its scale with the prior."""

    mean: np.ndarray
    whiten: np.ndarray
    level: float

    def log(self, points: np.ndarray) -> np.ndarray:
        return self.level - 0.5 * (((points - self.mean) @ self.whiten.T) ** 2).sum(1)


def density(n: float, sums: np.ndarray, products: np.ndarray, share: float, shrinkage: float = SHRINKAGE) -> Density:
    """The Gaussian of ``n`` points with these sums and sums of products."""
    mean = sums / n
    spread = products / n - np.outer(mean, mean)
    own = np.diag(np.maximum(np.diag(spread), LEAST_SPREAD**2))
    covariance = (1 - shrinkage) * (spread - np.diag(np.diag(spread)) + own) + shrinkage * own
    low = np.linalg.eigvalsh(covariance)[0]
    factor = np.linalg.cholesky(covariance + max(0.0, 1e-6 - low) * np.eye(len(mean)))
    return Density(mean, np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum()))


def fit(labelled: DataFrame, features: list[str], label: str) -> tuple[Density, Density] | None:
    """The densities of label 1 and of the other labels, from moments over all rows.

    None if either class has no row.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    rows = (
        labelled.where(F.col(label).isNotNull())
        .groupBy((F.col(label) == 1).alias("good"))
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(x) for x in features]).alias("sums"),
            F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("products"),
        )
        .collect()  # two rows
    )
    if len(rows) < 2:
        return None
    total = sum(r["n"] for r in rows)
    out = {}
    for r in rows:
        products = np.zeros((len(features), len(features)))
        products[np.triu_indices(len(features))] = r["products"]
        products = products + np.triu(products, 1).T
        out[r["good"]] = density(r["n"], np.array(r["sums"]), products, r["n"] / total)
    return out[True], out[False]


def score(models: tuple[Density, Density] | None, features: list[str]) -> Column:
    """The probability of label 1; 0.5 for all where nothing could be learned."""
    if models is None:
        return F.lit(0.5)
    good, bad = models

    def posterior(*columns: pa.Array) -> pa.Array:
        points = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])
        margin = np.clip(good.log(points) - bad.log(points), -500, 500)
        return pa.array(1 / (1 + np.exp(-margin)), pa.float64())

    posterior.__annotations__ = {"columns": pa.Array, "return": pa.Array}
    return F.arrow_udf(posterior, "double")(*features)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by what ``labels`` (doc_id, quality) marks as good.

    Returns one row for each document: doc_id; held_out, true if crc32 of the
    id's digits is divisible by 5 (such labels aren't learned from); score, 0
    to 1; predicted, 1 from a score of 0.3 on; and the transformed statistics.
    A null text counts as empty.  A repeated label row counts again, and an id
    with several texts or labels is learned from with each.
    """
    counted = docs.select(
        F.col("doc_id").cast("bigint"), text_statistics(F.coalesce("text", F.lit(""))).alias("counts")
    )
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    points = coordinates(F.col("counts"))
    placed = stored(
        counted.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), *[v.alias(k) for k, v in points.items()]),
        "quality-points",
    )
    features = list(points)
    marked = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").alias("label"))
    models = fit(placed.where(~F.col("held_out")).join(marked, "doc_id"), features, "label")
    scored = placed.withColumn("score", score(models, features))
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), *features
    )
