"""Mixing sources to target weights."""

import random

from sparkferry.llm.source_mix import count_words, mix_sources, repeating_weights, source_targets
from pyspark.sql import functions as F


def shared_out(sizes, weights, most=3):
    """Targets by resharing what is above the limit until nothing is."""
    full, total = {}, sum(sizes.values())
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        level = (total - sum(full.values())) / sum(rest.values()) if rest else 0
        above = [s for s, w in rest.items() if w * level > most * sizes[s]]
        if not above:
            return full | {s: w * level for s, w in rest.items()}
        full |= {s: most * sizes[s] for s in above}


def test_targets_equal_resharing(spark):
    rng = random.Random(5)
    for _ in range(5):
        sizes = {f"s{i}": rng.choice([0, 1, 10, 1000, 50_000]) for i in range(12)} | {None: 700}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        weights = {r["source"]: r["weight"] for r in repeating_weights(table).collect()}
        assert [weights[s] for s in sorted(filter(None, sizes)) + [None]] == [i % 3 + 1 for i in range(13)]
        got = {r["source"]: r["target"] for r in source_targets(table, repeating_weights(table)).collect()}
        want = shared_out(sizes, weights)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in want)


def test_mix_meets_its_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("s"), F.col("id") % 5))
        .alias("source"), F.when(F.col("id") % 500 == 1, 20_000).otherwise(F.col("id") % 97).alias("size"), F.lit(1).alias("rank"))
    mix = mix_sources(docs, repeating_weights(docs)).collect()
    assert len(mix) == 6000 and all(0 <= r["copies"] <= 3 for r in mix)
    by_source = {}
    for r in mix:
        words, target = by_source.get(r["source"], (0, 0))
        by_source[r["source"]] = (words + r["size"] * r["copies"], r["target"])
    assert len(by_source) == 7 and all(abs(words - target) <= max(2, 0.005 * target) for words, target in by_source.values())
    assert sorted(map(tuple, mix_sources(docs.repartition(5), repeating_weights(docs)).collect()), key=str) == sorted(map(tuple, mix), key=str)


def test_inclusion_follows_the_share(spark):
    """Each document has the same chance of one more copy, whatever its size."""
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("string").alias("source"),
                                      (F.col("id") % 10 + 1).alias("size"))
    weights = spark.createDataFrame([("0", 1), ("1", 3)], "source string, weight int")
    rates = {r["size"]: r["rate"] for r in mix_sources(docs, weights).where("source = '0'")
             .groupBy("size").agg(F.avg("copies").alias("rate")).collect()}
    assert all(abs(rate - 0.55) < 0.05 for rate in rates.values())


def test_odd_input(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "a", 0), (1, "a", 5), (1, "a", 5)], "doc_id long, source string, size long")
    assert mix_sources(docs, repeating_weights(docs)).count() == 4
    assert mix_sources(docs.limit(0), repeating_weights(docs)).count() == 0
    texts = spark.createDataFrame([(None,), ("",), (" a b\tc\x0b\n",), ("x",)], "text string")
    assert [r[0] for r in texts.select(count_words(F.col("text"))).collect()] == [0, 0, 2, 1]
