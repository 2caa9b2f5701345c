"""Prefix trie of conversations: which beginnings they share, and how much text that saves.

Conversations are sequences of turns. In sorted order, those that share a
beginning lie side by side, and the longest common prefix (LCP) of two
neighbours says how much they share. Each task takes a range of the sorted
conversations and joins neighbours by union-find, longest common prefixes
first. Every merge of two components makes the node at which they branch; the
turns between two such nodes form a chain.

Only nodes on the paths of a range's first and last conversation can go on in
the neighbouring range, and only as deep as these share turns with the
conversation beyond the border. A task contracts its forest to these nodes,
each named by a digest of its turns, and returns all others finished. Equal
names are one node, so grouping by name merges the forests of all ranges. To
make every figure a plain sum, each node is counted in the range where it begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkferry.session import checkpoint

WIDTH = 16  # bytes of a turn's digest
NO_ENDS = sha256().hexdigest()
BATCH_ROWS = 50_000

FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                  *((name, pa.int64()) for name in FIGURES), ("ends_sha256", pa.string()),
                  ("name", pa.binary()), ("parent_name", pa.binary()), ("ends", pa.string())])
NODE_DDL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
            "saved_tokens long, ends_sha256 string, name binary, parent_name binary, ends string")


def shared_turns(left: bytes, right: bytes) -> int:
    """Number of digests that two sequences have in common from their start."""
    n = min(len(left), len(right))
    differs = np.frombuffer(left, np.uint8, n) != np.frombuffer(right, np.uint8, n)
    return (int(differs.argmax()) if differs.any() else n) // WIDTH


def branching_nodes(ids: list[int], lengths: list[int], lcp: list[int]) -> list[list[int]]:
    """Join sorted sequences by what neighbours share, most first.

    ``lcp[i]`` is the number of turns that sequences i-1 and i share. Returns
    ``[depth, first, last, least id, parent]`` of every node, first and last
    being the sequences below it and parent -1 at the top. The first nodes are
    the ends of the sequences; where one ends at a node that exists already
    (it has a copy before it), its parent is that node, of equal depth.
    """
    nodes = [[length, i, i, ids[i], -1] for i, length in enumerate(lengths)]
    leader, top = list(range(len(ids))), list(range(len(ids)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for i in sorted(range(1, len(ids)), key=lambda i: -lcp[i]):
        a, b = find(i - 1), find(i)
        left, right = nodes[top[a]], nodes[top[b]]
        if left[0] != lcp[i]:
            left[4] = len(nodes)
            left = [lcp[i], *left[1:4], -1]
            top[a] = len(nodes)
            nodes.append(left)
        left[2], left[3] = right[2], min(left[3], right[3])
        right[4] = top[a]
        leader[b] = a
    return nodes


def _names(key: bytes, turns: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``turns`` turns."""
    digest = md5()
    names = [digest.digest()]
    for i in range(turns):
        digest.update(key[i * WIDTH:(i + 1) * WIDTH])
        names.append(digest.digest())
    return names


def trie_nodes(ids: list[int], keys: list[bytes], sizes: np.ndarray, before: int, after: int) -> Iterator[tuple]:
    """Rows of ``NODE`` for a range of sorted conversations; ``sizes`` are the bytes of all their turns in a row.

    ``before`` and ``after`` are the turns that the first and the last one share with
    the conversation beyond the border, -1 where there is none.
    """
    n = len(ids)
    lengths = [len(key) // WIDTH for key in keys]
    lcp = [before, *map(shared_turns, keys, keys[1:]), after]
    nodes = branching_nodes(ids, lengths, lcp)
    begins, ends = _names(keys[0], max(before, 0)), _names(keys[-1], max(after, 0))

    start = np.concatenate(([0], np.cumsum(lengths)))
    summed = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    whole = summed[start[1:]]
    # sums over the conversations before i: all bytes, bytes of nodes that begin there, leaves
    every = np.concatenate(([0], np.cumsum(whole - summed[start[:-1]]))).tolist()
    fresh = np.concatenate(([0], np.cumsum(whole - summed[start[:-1] + np.maximum(lcp[:-1], 0)]))).tolist()
    leaves = np.concatenate(([0], np.cumsum(np.array(lcp[1:]) < lengths))).tolist()
    start, summed = start.tolist(), summed.tolist()

    branches = [0] * len(nodes)
    for depth, first, _, _, parent in nodes:
        if parent >= 0 and depth > nodes[parent][0] >= lcp[first]:
            branches[parent] += 1

    def name(first: int, last: int, depth: int) -> bytes | None:
        if first == 0 and depth <= before:
            return begins[depth]
        return ends[depth] if last == n - 1 and depth <= after else None

    for node, (bottom, first, last, least, parent) in enumerate(nodes):
        above, above_first, above_last, above_least = nodes[parent][:4] if parent >= 0 else (-1, 0, 0, None)
        members, origin = last - first + 1, start[first]
        known = summed[origin + max(lcp[first], 0)]  # bytes up to here belong to nodes that begin before this range
        for depth in range(above + 1, bottom + 1):
            skipped = summed[origin + max(depth - 1, 0)]
            text = every[last + 1] - every[first] - members * (skipped - summed[origin])
            once = fresh[last + 1] - fresh[first + 1] + summed[start[first + 1]] - max(skipped, known)
            own = name(first, last, depth)
            if depth == above + 1:
                parent_least, parent_name = above_least, name(above_first, above_last, above) if depth else None
            else:
                parent_least, parent_name = least, name(first, last, depth - 1)
            listed = None
            if depth == bottom and lengths[first] == depth:
                stop = first
                while stop <= last and lengths[stop] == depth:
                    stop += 1
                listed = ",".join(map(str, ids[first:stop]))
            yield (least, depth, None if parent_name else parent_least, members,
                   branches[node] if depth == bottom else int(lcp[first] <= depth),
                   leaves[last + 1] - leaves[first], text - once,
                   sha256(listed.encode()).hexdigest() if listed and not own else NO_ENDS,
                   own, parent_name, listed if own else None)


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(held) if (held := list(batches)) else None
    if not table:
        return
    sizes = np.concatenate([chunk.flatten().to_numpy() for chunk in table["sizes"].chunks])
    rows = trie_nodes(table["conv_id"].to_pylist(), table["key"].to_pylist(), sizes,
                      table["before"][0].as_py(), table["after"][0].as_py())
    block = []
    for row in rows:
        block.append(row)
        if len(block) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), NODE)], schema=NODE)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), NODE)], schema=NODE)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the parts of each name, joined by commas, without ever joining them."""
    current, digest = None, None
    for batch in batches:
        done = []
        for name, part in zip(batch.column("name").to_pylist(), batch.column("ends").to_pylist()):
            if name == current:
                digest.update(b"," + part.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = name, sha256(part.encode())
        yield pa.RecordBatch.from_pydict({"name": pa.array([d[0] for d in done], pa.binary()),
                                          "ends_sha256": pa.array([d[1] for d in done], pa.string())})
    if current is not None:
        yield pa.RecordBatch.from_pydict({"name": [current], "ends_sha256": [digest.hexdigest()]})


def sorted_sequences(turns: DataFrame, conversations: DataFrame | None, partitions: int | None) -> DataFrame:
    """Each conversation's turn digests in a row (``key``) and their text sizes, in ranges sorted by key and id.

    Ids take part in the order, so a sequence that very many conversations share is
    spread over several ranges. ``before`` and ``after`` hold what the first and last
    conversation of a range share with the conversation beyond the border.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").alias("turn"), digest.alias("digest"), F.octet_length(text).alias("size")).alias("t"))
    if conversations is not None:
        others = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(others, allowMissingColumns=True)
    sequences = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
                 .select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("key"), F.col("t.size").alias("sizes")))
    ranged = (sequences.repartitionByRange(partitions, "key", "conv_id") if partitions
              else sequences.repartitionByRange("key", "conv_id"))
    ranged = checkpoint(ranged.sortWithinPartitions("key", "conv_id")).withColumn("part", F.spark_partition_id())

    @F.pandas_udf("int")
    def share(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([-1 if a is None or b is None else shared_turns(a, b) for a, b in zip(left, right)], dtype="int32")

    order = Window.orderBy("part")  # one row for each range
    borders = (ranged.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
               .select("part", "low", "high", F.lag("high").over(order).alias("previous"), F.lead("low").over(order).alias("next"))
               .select("part", share("previous", "low").alias("before"), share("high", "next").alias("after")))
    return ranged.join(F.broadcast(borders), "part")  # three numbers for each range


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """All nodes of the trie: every distinct beginning of a conversation, from the empty one (the root) on.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ids that have no turns. Turns are
    ordered by number, null first, and by a digest where numbers are equal. Null roles and texts
    are empty; rows without an id are left out. Returns for each node:

    * ``conv_id``, the smallest conversation that starts with it, and ``depth``, its turns;
    * ``parent_conv_id``, the parent's ``conv_id`` (root: null);
    * ``n_convs`` that start with it, ``n_children`` and ``n_leaves`` below it (itself, if it has no child);
    * ``saved_tokens``, the UTF-8 bytes of text saved below it, itself included, when shared turns are stored once;
    * ``ends_sha256`` over the ids of conversations that end there, in order and joined by commas.

    A task holds the digests of its range, 16 bytes for each turn, but no texts. Without
    conversations there are no nodes.
    """
    sequences = sorted_sequences(turns, conversations, partitions).select("part", "conv_id", "key", "sizes", "before", "after")
    nodes = checkpoint(sequences.mapInArrow(_forest, NODE_DDL).withColumn("part", F.spark_partition_id()))
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    finished, across = nodes.where("name is null"), nodes.where("name is not null")

    ends = (across.where("ends is not null").select("name", "part", "ends").repartition("name")
            .sortWithinPartitions("name", "part").select("name", "ends")
            .mapInArrow(_joined_digests, "name binary, ends_sha256 string"))
    merged = checkpoint(across.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                                   F.min("parent_name").alias("parent_name"),
                                                   *[F.sum(c).alias(c) for c in FIGURES])
                        .join(ends, "name", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))
    parents = merged.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent_conv_id"))
    below = (finished.where("parent_name is not null").drop("parent_conv_id", "name", "ends", "part")
             .unionByName(merged.drop("name")).join(parents, "parent_name", "left"))
    return finished.where("parent_name is null").select(*columns).unionByName(below.select(*columns))
