"""Language identification with rank-order n-gram profiles.

A language is described by its most frequent letter n-grams in order of
frequency. A document gets the same kind of list, and its distance to a
language is the sum over its n-grams of how far each is out of place in the
language's list. The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkferry.llm.characters import LETTER, code_points, kinds
from sparkferry.llm.training import crc_remainder
from sparkferry.operators.clean import quoted
from sparkferry.session import read_table

UNDETERMINED = "und"
#: n-grams are hashed to this many bits.
GRAM_BITS = 18


def letter_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1-, 2- and 3-grams of the lower-cased text with their counts.

    Every run of characters other than letters counts as one word boundary;
    boundaries are part of n-grams, but not one on their own.
    """
    codes = code_points((text or "").lower())
    letters = kinds(codes) & LETTER > 0
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    c = np.where(letters, codes, 0)
    c = np.concatenate(([0], c[letters | np.append(True, letters[:-1])], [0])).astype(np.uint32)
    one = c * np.uint32(0x9E3779B1)
    two = one[:-1] ^ (c[1:] * np.uint32(0x85EBCA6B) + np.uint32(1))
    three = (two[:-1] * np.uint32(0xC2B2AE35)) ^ (c[2:] * np.uint32(0x27D4EB2F) + np.uint32(2))
    mixed = np.concatenate((one[c > 0], two, three))
    mixed ^= mixed >> np.uint32(15)
    hashed = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - GRAM_BITS)
    return np.unique(hashed, return_counts=True)


def top_grams(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties by n-gram."""
    return grams[np.lexsort((grams, -counts))[:size]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-grams per language: ``grams[i]`` is the list of ``languages[i]``."""

    languages: list[str]
    grams: list[np.ndarray]
    size: int

    def places(self) -> np.ndarray:
        """Rank of every n-gram in every language; ``size`` where it is absent."""
        out = np.full((len(self.languages), 1 << GRAM_BITS), self.size, dtype=np.int32)
        for row, grams in zip(out, self.grams):
            row[grams] = np.arange(len(grams))
        return out


def learn_profiles(docs: DataFrame, *, text: str = "text", lang: str = "lang", size: int = 400) -> LanguageProfiles:
    """Count the n-grams of all documents with a language and rank them per language.

    Documents are counted inside their partition first, so what is shuffled
    is at most one count per language, n-gram and partition. The driver gets
    ``size`` n-grams per language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, content in zip(batch["lang"], batch["text"]):
                grams, counts = letter_grams(content)
                total.setdefault(language, np.zeros(1 << GRAM_BITS, np.int64))[grams] += counts
        for language, counts in total.items():
            found = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": language, "gram": found, "n": counts[found]})

    from pyspark.sql import Window

    known = docs.select(quoted(lang).alias("lang"), quoted(text).alias("text")).dropna()
    counts = (known.mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
            .select("lang", "gram", "place").toPandas().sort_values(["lang", "place"]))
    by_language = {k: v["gram"].to_numpy() for k, v in rows.groupby("lang")}
    return LanguageProfiles(list(by_language), list(by_language.values()), size)


def identify_language(text: Column, profiles: LanguageProfiles) -> Column:
    """``struct<lang string, score double>`` for a text column.

    The score is the share of the runner-up in the two smallest distances: 0.5
    when both languages are equally near, towards 1 when only one is. Texts
    that are null or without letters, and all texts when there are no
    profiles, are ``und`` with score 0. Languages at the same distance are
    taken in alphabetical order.
    """
    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places, size = profiles.places(), profiles.size
        for batch in batches:
            found = []
            for content in batch:
                mine = top_grams(*letter_grams(content), size)
                if not len(mine) or not len(places):
                    found.append((UNDETERMINED, 0.0))
                    continue
                distance = np.abs(places[:, mine] - np.arange(len(mine))).sum(axis=1)
                best, second = [*np.argsort(distance, kind="stable")[:2], -1][:2]
                rival = distance[second] if len(distance) > 1 else size * len(mine)
                both = distance[best] + rival
                found.append((profiles.languages[best], float(rival / both) if both else 0.5))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled documents.

    ``held_out`` marks the documents that took no part in learning.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(crc_remainder("doc_id", 3) == 1, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), profiles).alias("_found"))
            .select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")))
