"""Near-duplicate embeddings by sorted projection passes.

A pass hashes every vector by random projections: each hash is the number of the
most similar one among some pivots, which are drawn from the vectors. All
vectors are sorted by their concatenated hashes, so similar ones tend to lie
close together, and each is compared with a bounded window of neighbours. A
crowded topic has as many more pivots as it has more vectors, so it is told
apart as finely as any other. Other passes draw other pivots; the links that
they verify are united, and their connected components are the groups of
near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkferry.llm.links import spanning_labels
from sparkferry.operators.clean import quoted
from sparkferry.operators.graph import connected_components
from sparkferry.session import checkpoint, read_table, release_shuffles

#: Vectors drawn at random: one half to take pivots from, the other to plan the passes with.
SAMPLE = 8192
#: Pivots to a hash at most; larger tables need more hashes.
MOST_PIVOTS = 1024
#: Vectors of the sample that count as a crowd.
CROWDS = (16, 128, 1024)


def unit_vector(values: object) -> bytes | None:
    """The vector scaled to length 1, as bytes; None if it is null, zero or holds nulls or non-finite values."""
    if values is None or any(v is None for v in values):
        return None
    x = np.asarray(values, dtype=float)
    size = np.abs(x).max(initial=0.0)
    if not np.isfinite(size) or size == 0 or np.isnan(x).any():
        return None
    x = x / size
    return (x / np.linalg.norm(x) + 0.0).tobytes()


def _matrix(vectors: pd.Series | list[bytes]) -> np.ndarray:
    """Vectors as rows; shorter ones count as padded with zeros."""
    rows = [np.frombuffer(v) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for row, values in zip(out, rows):
        row[:len(values)] = values
    return out


def hashes(x: np.ndarray, pool: np.ndarray, number: int, pivots: int, count: int) -> np.ndarray:
    """The first ``count`` hashes of each vector in the pass with this number, as digits of one integer."""
    shared, out = min(x.shape[1], pool.shape[1]), np.zeros(len(x), np.int64)
    for place in range(count):
        chosen = pool[np.random.default_rng([number, place]).permutation(len(pool))[:pivots], :shared]
        out = out * pivots + (x[:, :shared] @ chosen.T).argmax(axis=1)
    return out


def trial_pairs(sample: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the sample, and for each some made-up ones just at the threshold that lie as deep in the same crowd.

    A crowd's direction is the mean of the most similar vectors below the threshold; small and large crowds are tried.
    Vectors with links in the sample are left out: they have many links in all, and one is enough.
    """
    def unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    def along(rows: np.ndarray, axis: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", rows, axis)[:, None] * axis

    draw = np.random.default_rng(0)
    near = sample @ sample.T
    alone = (near >= threshold).sum(axis=1) <= 1
    x, near = sample[alone], near[alone]
    order = np.argsort(np.where(near >= threshold, 2, -near), axis=1)
    others = []
    for size in CROWDS:
        crowd = unit(np.stack([sample[row[:size]].mean(axis=0) for row in order]) if len(x) else x)
        shared = along(x, crowd)
        own, depth = x - shared, (shared ** 2).sum(axis=1, keepdims=True)
        aside = draw.standard_normal(x.shape)
        aside -= along(aside, crowd)
        aside = unit(aside - along(aside, unit(own)))
        kept = np.clip((threshold - depth) / np.maximum(1 - depth, 1e-12), 0, 1)
        others.append(shared + kept * own + np.sqrt((1 - kept ** 2) * np.maximum(1 - depth, 0)) * aside)
    return np.concatenate([x] * len(CROWDS)), np.concatenate(others)


def plan_passes(pool: np.ndarray, trial: np.ndarray, n: int, threshold: float, recall: float, window: int) -> tuple[int, int, int]:
    """Pivots to a hash, hashes to tell vectors apart by, and passes after which all trial pairs have shared these hashes.

    Vectors that share them are half a window on average, so they are neighbours in the sorted order. None
    missed of ``3 / (1 - recall)`` pairs means that the recall is reached with 95 % confidence. Pivots come
    from ``pool``; a vector tried must not be in it, since pivots find their neighbours more easily.
    """
    places = max(1.0, 2 * n / window)
    count = max(1, math.ceil(math.log(places, MOST_PIVOTS)))
    pivots = math.ceil(places ** (1 / count))
    left, right = trial_pairs(trial[:math.ceil(3 / (1 - recall))], threshold)
    passes = 1
    while True:
        apart = hashes(left, pool, passes - 1, pivots, count) != hashes(right, pool, passes - 1, pivots, count)
        left, right = left[apart], right[apart]
        if not len(left):
            return pivots, count, passes
        passes += 1


def block_pairs(rows: DataFrame, group: list[str], block: int) -> DataFrame:
    """Deal each group's rows to blocks and repeat them for every pair of blocks ``x`` <= ``y`` that they are part of.

    ``rows`` has ``node`` and ``size``, the number of rows in the group; ``_b`` is the row's own block.
    """
    blocks = F.ceil(F.col("size") / block).cast("int")
    return (rows.withColumn("_b", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("_o", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"x": F.least("_b", "_o"), "y": F.greatest("_b", "_o")})
            .select(*group, "x", "y", "_b", *[c for c in rows.columns if c not in (*group, "size")]))


def neighbour_links(vectors: DataFrame, pool: np.ndarray, passes: range, pivots: int, count: int, threshold: float,
                    window: int) -> DataFrame:
    """Links found in some passes: columns ``node`` and ``key``; nodes with the same key are connected.

    The sorted vectors are numbered across all partitions and cut into blocks of
    ``window``. One task compares a block with itself and with the next one, so no
    neighbour is missed at a border and no task gets more than two blocks.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["vector"])
            for number in passes:  # one more hash than needed puts an order into large groups
                yield pd.DataFrame({"pass": number, "place": hashes(x, pool, number, pivots, count + 1), "node": batch["node"]})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("next", kind="stable")
        x, nodes, number, n = _matrix(group["vector"]), group["node"].to_numpy(), group["pass"].to_numpy(), (~group["next"]).sum()
        close = np.triu(x[:n] @ x.T >= threshold, 1) & (number[:n, None] == number)
        left, right = np.nonzero(close)
        labels, linked = spanning_labels(left, right, len(x)), np.unique(np.concatenate((left, right)))
        return pd.DataFrame({"node": nodes[linked], "key": nodes[labels[linked]]})

    placed = checkpoint(vectors.select("node", "vector").mapInPandas(place, "pass int, place long, node long"))
    in_order = checkpoint(placed.repartitionByRange("pass", "place", "node").sortWithinPartitions("pass", "place", "node")
                          .select("pass", "node")).withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = (in_order.groupBy("part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
             .select("part", (before - F.col("first")).alias("shift")))  # one row for each partition
    block = F.floor((F.col("at") + F.col("shift")) / window)
    return (in_order.join(F.broadcast(parts), "part")
            .select("pass", "node", block.alias("block"), F.explode(F.array(F.lit(False), F.lit(True))).alias("next"))
            .withColumn("block", F.col("block") - F.col("next").cast("int"))
            .join(vectors.select("node", "vector"), "node").groupBy("block").applyInPandas(compare, "node long, key long"))


def count_links(members: DataFrame, threshold: float, block: int = 1024) -> DataFrame:
    """For each node, how many others of its component are at least as similar as the threshold.

    ``members`` has ``node``, ``component``, ``size`` (nodes in the component),
    ``vector`` and ``copies``. Components are cut into blocks, and one task
    compares two blocks at a time and returns a count a node, never the pairs.
    """
    def count(group: pd.DataFrame) -> pd.DataFrame:
        first = (group["_b"] == group["x"]).to_numpy()
        same = group["x"].iloc[0] == group["y"].iloc[0]
        left, right = group[first], group if same else group[~first]
        close = _matrix(left["vector"]) @ _matrix(right["vector"]).T >= threshold if len(right) else np.zeros((len(left), 0), bool)
        if same:
            np.fill_diagonal(close, False)
            return pd.DataFrame({"node": left["node"], "links": close @ right["copies"].to_numpy()})
        return pd.DataFrame({"node": np.concatenate((left["node"], right["node"])),
                             "links": np.concatenate((close @ right["copies"].to_numpy(), left["copies"].to_numpy() @ close))})

    return (block_pairs(members.select("component", "size", "node", "vector", "copies"), ["component"], block)
            .groupBy("component", "x", "y").applyInPandas(count, "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def near_duplicate_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                           window: int = 512, recall: float = 0.999, passes_at_once: int = 4) -> DataFrame:
    """Group vectors whose cosine reaches the threshold; one row per input row.

    Columns: the key under its own name, ``n_links`` (other vectors this
    similar), ``component_id`` (the smallest key that is reachable by links,
    the own one included) and ``kept`` (whether that is the own key).

    Equal vectors are compared once and counted by their copies. Vectors that
    are null or zero, or hold nulls or non-finite values, link with nothing.
    Each is compared with at least ``window`` neighbours to both sides in every pass. The
    number of passes is found by trial on a sample, so that a pair just at the
    threshold is found with probability ``recall`` in crowded topics too;
    links are then counted exactly within the components found.
    """
    @F.pandas_udf("binary")
    def unit(values: pd.Series) -> pd.Series:
        return values.map(unit_vector)

    rows = checkpoint(vectors.select(quoted(key).alias("key"), unit(quoted(vector)).alias("vector"))
                      .withColumn("digest", F.sha2("vector", 256)))
    nodes = checkpoint(rows.where("vector is not null").groupBy("digest")
                       .agg(F.min("key").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                       .withColumn("node", F.monotonically_increasing_id()))
    n = nodes.count()
    sample = _matrix(nodes.sample(min(1.0, SAMPLE / max(n, 1)), seed=0).select("vector").toPandas()["vector"])
    sample = np.random.default_rng(0).permutation(sample)
    pool, trial = np.array_split(sample, 2)
    pivots, count, needed = plan_passes(pool, trial, n, threshold, recall, window)
    found = []
    for p in range(0, needed, passes_at_once):
        passes = range(p, min(p + passes_at_once, needed))
        found.append(checkpoint(neighbour_links(nodes, pool, passes, pivots, count, threshold, window).distinct()))
        release_shuffles(nodes.sparkSession)
    components = checkpoint(connected_components(reduce(DataFrame.unionAll, found)))
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    grouped = nodes.join(components, "node").join(sizes, "component")
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    links = count_links(grouped, threshold)
    known = (nodes.select("digest", "node", "least", "copies").join(components, "node", "left")
             .join(least, "component", "left").join(links, "node", "left")
             .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "least").alias("component_id")))
    return (rows.select("key", "digest").join(known, "digest", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(quoted(key))))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
