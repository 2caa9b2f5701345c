"""Mixing sources to target weights by Pareto order sampling.

Every source has a target in words. Its documents are first taken whole as
often as the target holds all of them. The rest of the target is filled with a sample: a
document with uniform random number u and inclusion probability p ranks by

    (u / (1 - u)) / (p / (1 - p))

and documents are taken in ascending rank until the words are used up. So the
size of the sample is fixed, while inclusion probabilities differ between
sources. Random numbers are hashes of ids, so the same table gives the same mix.

Everything is a DataFrame aggregation or join. No source is sorted as a whole:
words are summed in narrow bins of rank, and only the bin in which the target
is reached is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkferry.operators.clean import quoted
from sparkferry.session import checkpoint, read_table

#: No document is taken more often than this.
MAX_COPIES = 3
#: Bins of rank to a source.
BINS = 1 << 14
#: Tables with a row for each source are broadcast up to this number of sources, and joined by shuffling beyond it.
BROADCAST_SOURCES = 100_000


def count_words(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    marked = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marked, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share the words of all sources among them by weight.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source``
    and a positive ``weight``; a source without weight gets nothing. No
    target exceeds ``max_copies`` times the source's size; what is above goes
    to the other sources by weight. So a target is the smaller of this limit and
    weight times a level common to all. The level is the largest that
    follows from taking the sources with the lowest limits per weight as full.
    """
    joined = (sizes.join(weights.select(F.col("source").alias("_source"), "weight"),
                         F.col("source").eqNullSafe(F.col("_source")), "left")
              .select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"),
                      (F.col("source_size") * max_copies).cast("double").alias("limit")))
    order = Window.orderBy(F.expr("try_divide(limit, weight)").asc_nulls_last(), "source")  # a short row for each source
    weighted = joined.where("weight > 0")
    levels = weighted.select(
        "weight", "limit",
        F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("full"),
        F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("open"))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level = levels.agg(F.max((F.lit(total) - F.col("full")) / F.col("open"))).first()[0] or 0.0
    return joined.select("source", "source_size", F.least("limit", F.col("weight") * F.lit(float(level))).alias("target"))


def _beside(docs: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents with a checkpointed table of one row for each source; null is a source like any other."""
    few = per_source.count() <= BROADCAST_SOURCES
    other = per_source.withColumnRenamed("source", "_source")
    return docs.join(F.broadcast(other) if few else other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def mix_sources(docs: DataFrame, weights: DataFrame, *, key: str = "doc_id", source: str = "source", size: str = "size",
                max_copies: int = MAX_COPIES, rounds: int = 4, seed: int = 42) -> DataFrame:
    """How often to take each document, so that sources share all words by ``weights``.

    ``docs`` is read several times and should be a narrow stored table; ``size`` names its
    column of words. Returns ``key``, ``source``, ``size``, ``source_size``,
    ``target`` (words of the source) and ``copies`` (0 to ``max_copies``).

    A sample stops before the document that would exceed the target, which may
    leave a gap as long as that document. So taking goes on behind it with documents
    that still fit, ``rounds`` times in all. Where more than half of a source is to be
    taken once more, the documents to spare are sampled instead, in the opposite order; else one very
    long document might be passed over that the target can't do without. A null size counts as 0. Rows with equal keys have one rank and are
    taken or left together; so a source whose rows all have one key may miss its target.
    """
    docs = docs.select(quoted(key).alias("key"), quoted(source).alias("source"),
                       F.coalesce(quoted(size), F.lit(0)).cast("long").alias("size"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    share = F.coalesce(F.expr("try_divide(target, source_size)"), F.lit(0.0))
    plan = checkpoint(source_targets(checkpoint(sizes), weights, max_copies)
                      .withColumn("whole", F.floor(share))
                      .withColumn("spare", share - F.col("whole") > 0.5)
                      .withColumn("p", F.abs(F.col("spare").cast("int") - (share - F.col("whole"))))
                      .withColumn("need", F.col("p") * F.col("source_size"))
                      .withColumn("above", F.lit(0.0))
                      .withColumn("steps", F.array().cast("array<struct<above:double,cut:double,most:double>>")))

    # 53 random bits, as many as a double between 0 and 1 can tell apart
    u = (F.shiftrightunsigned(F.xxhash64(F.col("key").cast("string"), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = F.when(F.col("spare"), (1 - u) / u).otherwise(u / (1 - u))
    rank = F.when(F.col("p") > 0, odds / (F.col("p") / (1 - F.col("p"))))
    for _ in range(rounds):
        plan = checkpoint(_take_in_order(_beside(docs, plan).withColumn("rank", rank), plan))
    taken = F.exists("steps", lambda s: (F.col("rank") > s.above) & (F.col("rank") <= s.cut) & (F.col("size") <= s.most))
    return _beside(docs, plan).withColumn("rank", rank).select(
        F.col("key").alias(key), F.col("source").alias(source), F.col("size").alias(size), "source_size", "target",
        (F.col("whole") + (F.coalesce(taken, F.lit(False)) != F.col("spare")).cast("int")).cast("int").alias("copies"))


def _take_in_order(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Take documents behind ``above`` by rank until the next one would exceed what each source needs.

    Documents larger than the need are passed over. Returns ``plan`` with the need that is left,
    and with the step by which to find the documents taken.
    """
    bin_ = F.floor(F.col("rank") / (1 + F.col("rank")) * BINS)
    open_ = ranked.where("rank > above and size between 1 and need").withColumn("bin", bin_)
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    reached = (open_.groupBy("source", "need", "bin").agg(F.sum("size").alias("words"), F.max("rank").alias("top"))
               .select("source", "need", "bin", "words", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"),
                       F.max("top").over(earlier).alias("edge"))
               .where("before + words > need")
               .groupBy("source").agg(F.min(F.struct("bin", "before", "edge")).alias("at")))
    reached = checkpoint(reached)
    so_far = F.col("at.before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    last = (_beside(open_, reached).where("bin = at.bin").withColumn("so_far", so_far)
            .groupBy("source").agg(F.max(F.when(F.col("so_far") <= F.col("need"), F.struct("rank", "so_far"))).alias("last")))
    # a source that isn't reached has room for all of its open documents
    cut = F.when(F.col("at").isNull(), float("inf")).otherwise(F.coalesce("last.rank", "at.edge", "above"))
    words = F.coalesce("last.so_far", "at.before", F.lit(0))
    return (_beside(_beside(plan, reached, "left"), checkpoint(last), "left")
            .select("source", "source_size", "target", "whole", "spare", "p", (F.col("need") - words).alias("need"), cut.alias("above"),
                    F.array_append("steps", F.struct(F.col("above"), cut.alias("cut"), F.col("need").alias("most"))).alias("steps")))


def repeating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the distinct sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # a short row for each source
    return sources.select("source").distinct().select("source", ((place - 1) % cycle + 1).alias("weight"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, where sources weigh 1, 2 and 3 in turn."""
    docs = checkpoint(read_table(spark, folder, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size")))
    mix = mix_sources(docs, checkpoint(repeating_weights(docs)))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
