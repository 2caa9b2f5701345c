"""Quality scores from a regularised quadratic discriminant over document statistics.

A document is described by a dozen statistics of its characters, words and
lines. Each class is a normal distribution over them with its own covariance,
shrunk towards the common one. The score is the class probability, from the
difference of the two log densities; these are Mahalanobis distances under
Cholesky factors that are computed once, when the model is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkferry.llm.characters import DIGIT, LETTER, SPACE, UPPER, code_points, kinds
from sparkferry.llm.training import crc_remainder, labelled_texts
from sparkferry.session import read_table

N_STATISTICS = 13


def document_statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text; a null text counts as empty.

    Shares go through a shifted logit and sizes through a logarithm, which
    brings both near the normal shape that the model assumes.
    """
    codes = code_points(text or "")
    kind, words = kinds(codes), (text or "").split()
    lines = (text or "").split("\n")
    n, n_words = max(1, len(codes)), max(1, len(words))
    letters = np.count_nonzero(kind & LETTER)
    symbols = kind & (LETTER | DIGIT | SPACE) == 0
    ends = symbols[:-1] & (kind[1:] & SPACE > 0)
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    common = np.isin(codes, (0x2E, 0x2C))  # full stops and commas
    shares = np.array([
        letters / n,
        np.count_nonzero(kind & UPPER) / max(1, letters),
        np.count_nonzero(kind & DIGIT) / n,
        np.count_nonzero(symbols) / n,
        np.count_nonzero(symbols & ~common) / n,
        np.count_nonzero(ends) / n_words,
        len(set(words)) / n_words,
        len(set(lines)) / len(lines),
        np.count_nonzero(symbols[1:] & symbols[:-1]) / n,
    ])
    sizes = np.array([n_words, n / len(lines), lengths.mean(), lengths.std()])
    return np.concatenate((np.log((shares + 0.01) / (1.01 - shares)), np.log1p(sizes)))


@dataclass(frozen=True)
class Discriminant:
    """Per class: mean, inverse Cholesky factor, log determinant and log prior."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, shrinkage: float = 0.1) -> Discriminant:
        """Fit both classes; ``shrinkage`` is the weight of the common covariance.

        A class without rows takes the common mean and covariance and half a
        row as its prior, so every input gives a defined model.
        """
        dims = N_STATISTICS if not len(rows) else rows.shape[1]
        rows = rows.reshape(-1, dims)
        mean = rows.mean(axis=0) if len(rows) else np.zeros(dims)
        centred = [rows[labels == k] - (rows[labels == k].mean(axis=0) if (labels == k).any() else mean) for k in (0, 1)]
        scatter = [x.T @ x for x in centred]
        pooled = sum(scatter) / max(1, len(rows)) + 1e-3 * np.eye(dims)
        means, factors, offsets = [], [], []
        for k in (0, 1):
            n = len(centred[k])
            weight = shrinkage if n > dims else 1.0
            covariance = (1 - weight) * scatter[k] / max(1, n) + weight * pooled + 1e-4 * np.eye(dims)
            lower = np.linalg.cholesky(covariance)
            means.append(rows[labels == k].mean(axis=0) if n else mean)
            factors.append(np.linalg.inv(lower))
            offsets.append(np.log((n + 0.5) / (len(rows) + 1)) - np.log(np.diag(lower)).sum())
        return cls(np.array(means), np.array(factors), np.array(offsets))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [offset - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, *, label: str = "quality", max_rows: int = 20_000) -> Discriminant:
    """Fit the classifier on at most ``max_rows`` labelled documents.

    Their statistics are computed in tasks; the driver gets 13 numbers a document.
    """
    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [document_statistics(t).tolist() for t in batch["text"]], "label": batch["label"]})

    found = (labelled_texts(docs, labels, label, max_rows=max_rows)
             .mapInPandas(statistics, "x array<double>, label int").toPandas())
    return Discriminant.fit(np.array(found["x"].tolist(), float), found["label"].to_numpy())


def quality_score(text: Column, model: Discriminant) -> Column:
    """Probability that a text is good, 0 to 1; a null text is scored as an empty one."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = np.array([document_statistics(t) for t in batch]).reshape(-1, N_STATISTICS)
            yield pd.Series(model.score(rows))

    return score(text)


def keep_good_documents(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.3) -> DataFrame:
    """The documents, all columns unchanged, whose quality score reaches the threshold."""
    return docs.where(quality_score(F.col("text"), fit_quality(docs, labels)) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; ``held_out`` marks a fifth of them that the model never learns from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(crc_remainder("doc_id", 5) != 0))
    return (docs.select("doc_id", F.coalesce(crc_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
