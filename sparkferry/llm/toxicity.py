"""Toxicity scores from a subsequence string-kernel support vector machine.

Two words are similar when they share many subsequences of three letters,
each weighted down for every letter it skips, so a gapped or padded insult
stays close to the plain one. A support vector machine over this kernel
separates the words that mark toxic sentences from ordinary words. It works on
the similarities to some hundred landmark words (Nyström's approximation).
The kernel is a sum over subsequences, so the whole fitted machine folds into one table with a
weight per subsequence, and scoring a text takes a few look-ups a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkferry.llm.characters import LETTER, SPACE, code_points, kinds
from sparkferry.llm.pieces import in_groups
from sparkferry.llm.training import crc_remainder, labelled_texts
from sparkferry.session import checkpoint, read_table

#: How far the second and third letter of a subsequence may be from the first.
REACHES = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
#: Weight of a subsequence for each letter that it skips.
DECAY = 0.6
#: A letter takes 6 bits; one more bit marks the first letter of a word.
TABLE = 1 << 19


@dataclass(frozen=True)
class Letters:
    """The letters of a text: folded codes, whether each starts a word, and the word of each."""

    codes: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    word_at: np.ndarray

    @classmethod
    def of(cls, text: str) -> Letters:
        """Words are what white space separates, without characters other than letters.

        A run of single letters is one word, so letters that were spaced out belong together.
        """
        codes = code_points(text.lower())
        kind = kinds(codes)
        at = np.flatnonzero(kind & LETTER)
        if not len(at):
            return cls(*[np.empty(0, np.int64)] * 4)
        word = np.cumsum(kind & SPACE > 0)[at]
        new = np.append(True, word[1:] != word[:-1])
        sizes = np.diff(np.append(np.flatnonzero(new), len(at)))
        alone = np.append(False, (sizes[1:] == 1) & (sizes[:-1] == 1))
        new[np.flatnonzero(new)[alone]] = False
        c = codes[at].astype(np.int64)
        return cls(np.where((c >= 97) & (c < 123), c - 96, 27 + c % 37), new, np.cumsum(new) - 1, at[new])

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each reach: the first letters of the subsequences, their table entries and weight."""
        first = self.codes | self.starts.astype(np.int64) << 6
        for second, third in REACHES:
            if len(self.codes) > third:
                inside = np.flatnonzero(self.words[third:] == self.words[:-third])
                yield (inside, first[inside] << 12 | self.codes[inside + second] << 6 | self.codes[inside + third],
                       DECAY ** (third - 2))

    def margins(self, table: np.ndarray) -> np.ndarray:
        """Per word, the sum of its subsequences' table weights over the length of its own feature vector."""
        total, square = np.zeros(len(self.codes)), np.zeros(len(self.codes))
        for first, entry, weight in self.subsequences():
            total[first] += weight * table[entry]
            square[first] += weight * weight
        if not len(total):
            return total
        bounds = np.flatnonzero(self.starts)
        return np.add.reduceat(total, bounds) / np.sqrt(np.maximum(np.add.reduceat(square, bounds), 1e-9))


def fold_machine(words: list[str], labels: np.ndarray, landmarks: list[str], *, cost: float = 3.0) -> tuple[np.ndarray, float]:
    """Fit the machine on words with labels 0 and 1; returns its subsequence table and offset.

    The squared hinge loss is minimised by Newton steps over the landmark features.
    """
    stream, similar, features = Letters.of("\n".join(words)), [], []
    table = np.zeros(TABLE, np.float64)
    for landmark in landmarks:
        parts = [(entry, weight) for _, entry, weight in Letters.of(landmark).subsequences()]
        norm = np.sqrt(sum(len(entry) * weight ** 2 for entry, weight in parts)) or 1.0
        for entry, weight in parts:
            np.add.at(table, entry, weight / norm)
        similar.append(stream.margins(table))
        used = np.unique(np.concatenate([entry for entry, _ in parts] or [np.empty(0, np.int64)]))
        features.append((used, table[used].copy()))
        table[used] = 0
    similar = np.array(similar).T
    between = np.zeros((len(landmarks), len(landmarks)))
    for i, (used, values) in enumerate(features):
        table[used] = values
        between[i] = [values_j @ table[used_j] for used_j, values_j in features]
        table[used] = 0
    value, vector = np.linalg.eigh(between)
    whiten = vector / np.sqrt(np.maximum(value, 1e-6)) * (value > 1e-6)
    x = np.hstack((similar @ whiten, np.ones((len(words), 1))))
    y = np.where(labels > 0, 1.0, -1.0)
    weight = np.where(labels > 0, max(1.0, min(10.0, (labels == 0).sum() / max(1, (labels > 0).sum()))), 1.0) * cost
    solution, ridge = np.zeros(x.shape[1]), np.append(np.ones(x.shape[1] - 1), 1e-3)
    for _ in range(25):
        active = y * (x @ solution) < 1
        xs = x[active] * weight[active, None]
        fresh = np.linalg.solve(np.diag(ridge) + xs.T @ x[active], xs.T @ y[active])
        if np.allclose(fresh, solution, atol=1e-6):
            break
        solution = fresh
    for (used, values), beta in zip(features, whiten @ solution[:-1]):
        table[used] += beta * values
    return table.astype(np.float32), float(solution[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Subsequence weights with their offset, and the logistic weights of a document's strongest words."""

    table: np.ndarray
    offset: float
    weights: np.ndarray

    def strongest(self, texts: list[str]) -> np.ndarray:
        """Per text, the three largest word margins and the logarithm of its number of words."""
        out = np.full((len(texts), 4), -1.0)
        out[:, 3] = 0
        letters = Letters.of("\n".join(texts))
        margins = letters.margins(self.table) + self.offset
        ends = np.cumsum([len(code_points(t.lower())) + 1 for t in texts])
        bounds = np.searchsorted(letters.word_at, np.append(0, ends))
        for row, a, b in zip(out, bounds, bounds[1:]):
            if b > a:
                top = np.sort(np.partition(margins[a:b], -3)[-3:] if b - a > 3 else margins[a:b])[::-1]
                row[:len(top)] = np.clip(top, -2, 2)
                row[3] = np.log1p(b - a)
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        rows = self.strongest(texts)
        return 1 / (1 + np.exp(np.clip(-(rows @ self.weights[:-1] + self.weights[-1]), -500, 500)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    x = np.hstack((x, np.ones((len(x), 1))))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def word_labels(texts: DataFrame) -> DataFrame:
    """Words of labelled texts with the number of toxic and clean sentences that hold them.

    Equal sentences count once, so copies of a document add nothing, and a
    sentence is toxic if it occurs in toxic documents only.
    """
    sentences = (texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[.!?\n]+"))).alias("sentence"), "label")
                 .groupBy(F.xxhash64("sentence").alias("_h"), "sentence").agg(F.min("label").alias("label")))
    words = F.transform(F.split("sentence", r"\s+"), lambda w: F.regexp_replace(w, r"[^\p{L}]+", ""))
    return (sentences.select(F.explode(F.array_distinct(words)).alias("word"), "label").where(F.length("word").between(3, 40))
            .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", max_rows: int = 20_000,
                 max_words: int = 3_000, landmarks: int = 240) -> ToxicityModel:
    """Train on the sentences of at most ``max_rows`` labelled documents.

    Words that occur in toxic sentences far more often than chance explains
    are the positive examples, at most ``max_words``. As many frequent,
    arbitrary and (in a second round) wrongly suspected ordinary words are the
    negative ones. Without toxic examples every text scores near 0.
    """
    texts = checkpoint(labelled_texts(docs, labels, label, max_rows=max_rows))
    words = checkpoint(word_labels(texts))
    toxic, clean, distinct = words.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0)), F.count("*")).first()
    rate = min(max(toxic / max(1, toxic + clean), 1e-6), 1 - 1e-6)
    n = F.col("toxic") + F.col("clean")

    def information(seen: str, expected: float) -> Column:
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / (n * expected))).otherwise(0.0)

    marked = (words.withColumn("gain", information("toxic", rate) + information("clean", 1 - rate))
              .where((F.col("toxic") > n * max(0.5, rate)) & (F.col("gain") > np.log(max(distinct, 2)) - 1)))
    positive = [r.word for r in marked.orderBy(F.desc("gain"), "word").limit(max_words).collect()]
    ordinary = words.where((F.col("toxic") <= n * (rate + 1) / 2) & (F.col("clean") > 0))
    frequent = [r.word for r in ordinary.orderBy(F.desc("clean"), "word").limit(max_words).collect()]
    negative = frequent + [r.word for r in ordinary.orderBy(F.xxhash64("word"), "word").limit(max_words).collect()]
    if not positive or not negative:
        return ToxicityModel(np.zeros(TABLE, np.float32), -1.0, np.array([0, 0, 0, 0, -5.0]))

    def fit() -> tuple[np.ndarray, float]:
        half = landmarks // 2
        chosen = positive[:half] + negative[:half // 2] + negative[-(half - half // 2):]
        return fold_machine(positive + negative, np.repeat([1, 0], [len(positive), len(negative)]), chosen)

    table, offset = fit()

    @F.pandas_udf("double")
    def margin(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(Letters.of("\n".join(batch)).margins(table) + offset)

    suspected = ordinary.select("word", margin("word").alias("margin")).where(F.col("margin") > -0.7)
    negative += [r.word for r in suspected.orderBy(F.desc("margin"), "word").limit(max_words).collect()]
    table, offset = fit()
    model = ToxicityModel(table, offset, np.zeros(5))

    def strongest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in in_groups(batch["text"], 500_000):
                yield pd.DataFrame({"x": model.strongest(group).tolist()})

    rows = [np.array(texts.where(F.col("label") == k).mapInPandas(strongest, "x array<double>").toPandas()["x"].tolist(),
                     float).reshape(-1, 4) for k in (0, 1)]
    return ToxicityModel(table, offset, _logistic(np.vstack(rows), np.repeat([0.0, 1.0], list(map(len, rows)))))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, 0 to 1; a null text is scored as an empty one."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            groups = [model.score(group) for group in in_groups(batch, 500_000)]
            yield pd.Series(np.concatenate(groups or [np.empty(0)]))

    return score(text)


def drop_toxic_documents(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """The documents, all columns unchanged, whose toxicity score stays below the threshold."""
    return docs.where(toxicity_score(F.col("text"), fit_toxicity(docs, labels)) < threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks a fifth of them that the model never learns from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(crc_remainder("doc_id", 5) != 0))
    return (docs.select("doc_id", F.coalesce(crc_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                        toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
