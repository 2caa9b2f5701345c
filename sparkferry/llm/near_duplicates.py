"""Near-duplicate documents by a signature-coordinate inverted join with MinHash.

Each text becomes the set of its word shingles and a signature of their
minimal hashes. Signatures are posted under each pair of coordinate and
value; similar sets collide in many coordinates. Only pairs with enough
collisions are candidates, so a document may skip its longest posting lists
and still meet every candidate in the rest, its prefix. Candidates are
confirmed on the full sets.

Within a large group of copies nearly all pairs are candidates. Those are not
written out: first every document is compared with its best partner in
another component only, which joins most of a group, and then just the candidates
that still lie in different components are confirmed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkferry.operators.clean import quoted
from sparkferry.operators.graph import connected_components
from sparkferry.session import checkpoint, read_table

WORDS, COORDINATES = 5, 32
#: Pairs with a similarity of 0.75 reach this many collisions of 32 in all but 3 of 100,000 cases.
COLLISIONS = 14
#: Links need 100 * common shingles >= 75 * all shingles of both.
PERCENT = 75
#: Size of the bit maps that rule out most unlike sets before they are confirmed.
BITS = 4096
#: A task compares the members of at most two blocks of a posting list with each other.
BLOCK = 1024
#: Stands for a missing key.
NO_KEY = "\0"
#: Bytes of a text that are hashed at once, and shingles that a task holds for one batch.
SLICE, HELD = 1 << 22, 1 << 20

_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SCALES = np.random.default_rng(13).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_BASE, _NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``words`` words.

    Letters A to Z are lower-cased; words are what spaces and the control
    characters from tab to carriage return separate. A text with fewer words has its
    whole sequence as the only shingle; null and blank texts have none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    gaps = np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13))) if len(data) > SLICE else np.empty(0, np.int64)
    cuts = np.unique(gaps[np.minimum(np.searchsorted(gaps, np.arange(SLICE, len(data), SLICE)), len(gaps) - 1)]) if len(gaps) else gaps
    word = np.concatenate([_words(part) for part in np.split(data, cuts)])
    if not len(word):
        return word
    run = min(words, len(word))
    total = np.zeros(len(word) - run + 1, np.uint64)
    for i in range(run):
        total = total * _NEXT + word[i:len(word) - run + 1 + i]
    return np.unique(_mix(total + np.uint64(run)))


def _words(data: np.ndarray) -> np.ndarray:
    """Hashes of the words in some bytes; takes about 30 bytes of memory for each."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(starts):
        return np.empty(0, np.uint64)
    at = np.flatnonzero(inside)
    first = np.searchsorted(at, starts)
    sizes = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, sizes)
    powers = np.cumprod(np.append(np.uint64(1), np.full(sizes.max() - 1, _BASE, np.uint64)))
    return _mix(np.add.reduceat(_BYTES[data[at]] * powers[place], first) + sizes.astype(np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each coordinate the minimum of the re-hashed shingles, as 32-bit integers."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[i:i + 4096, None] * _SCALES).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def set_digest(hashes: np.ndarray) -> str:
    """A 128-bit digest of a set, equal for equal sets."""
    return f"{int(_mix(hashes).sum()):016x}{int(_mix(hashes * _BASE + _NEXT).sum()):016x}"


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``key``, ``copy`` and ``text``: ``n_shingles``, ``digest`` of the set, and the signature's bytes."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text)
                rows.append((len(found), set_digest(found), signature(found).tobytes()))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"]).assign(
                key=batch["key"].to_numpy(), copy=batch["copy"].to_numpy())

    return docs.mapInPandas(sketch, "key string, copy long, n_shingles long, digest string, signature binary")


def prefix_postings(nodes: DataFrame) -> DataFrame:
    """Post each set under the coordinate-value pairs that it can't skip.

    Pairs that no other set has are useless. Of the others, a set with n
    leaves out the COLLISIONS - 1 most common ones: two sets with enough
    collisions still share one of the rest, because all rank them alike.
    """
    @F.pandas_udf("array<long>")
    def coordinates(signatures: pd.Series) -> pd.Series:
        return signatures.map(lambda s: np.frombuffer(s, np.uint32) + (np.arange(COORDINATES) << 32))

    posted = nodes.select("node", F.explode(coordinates("signature")).alias("posting"))
    shared = posted.groupBy("posting").agg(F.count("*").alias("members")).where("members > 1")
    ranked = (posted.join(shared, "posting").groupBy("node")
              .agg(F.array_sort(F.collect_list(F.struct("members", "posting"))).alias("postings"))
              .where(F.size("postings") >= COLLISIONS))
    prefix = F.slice("postings", F.lit(1), F.size("postings") - (COLLISIONS - 1))
    posted_in = F.aggregate(prefix, F.lit(0).cast("long"), lambda bits, p: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(p["posting"], 32).cast("int"))))
    return (ranked.select("node", posted_in.alias("posted_in"), F.explode(prefix).alias("p"))
            .select("node", "posted_in", "p.posting"))


def candidates(members: DataFrame, sets: DataFrame, every: bool) -> DataFrame:
    """Pairs of sets that may be similar and have different labels: columns ``a`` and ``b``, distinct.

    They have enough collisions, and as many bits in common as similar sets
    must have: common shingles share their bits, so sets have at most as many of them as
    common bits, plus those that share a bit with another shingle of the set.

    ``members`` has the members of ``group``s; their signatures and bit maps are
    taken from ``sets`` only here, when few members are left. With ``every``, all pairs are
    returned, each from the first list only that both sets are posted in;
    otherwise only the best partner of each set.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            last = rows["group"].to_numpy() != rows["group"].iloc[-1]
            held = rows[~last]  # the last group may go on in the next batch
            yield pairs(rows[last])
        if held is not None:
            yield pairs(held)

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        n = len(rows)
        if n < 2:
            return pd.DataFrame({"a": [], "b": [], "likeness": []})
        group, ends = np.unique(rows["group"].to_numpy(), return_inverse=True)
        ends = np.append(np.flatnonzero(np.diff(ends)) + 1, n)
        left = np.repeat(ends, np.diff(np.append(0, ends))) - np.arange(n) - 1  # members of the group that follow
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(n, -1)
        size, label, node, posted_in = (rows[c].to_numpy() for c in ("n_shingles", "label", "node", "posted_in"))
        coordinate = rows["posting"].to_numpy() >> 32
        bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(n, -1)
        spare = size - np.bitwise_count(bits).sum(axis=1).astype(np.int64)
        found, best, partner = [], np.zeros(n, np.int64), np.zeros(n, np.int64)
        for offset in range(1, int(left.max()) + 1):
            i = np.flatnonzero(left >= offset)
            j = i + offset
            able = (label[i] != label[j]) & (100 * np.minimum(size[i], size[j]) >= PERCENT * np.maximum(size[i], size[j]))
            i, j = i[able], j[able]
            equal = signatures[i] == signatures[j]
            able = equal.sum(axis=1) >= COLLISIONS
            if every:
                both = posted_in[i] & posted_in[j] & equal @ (1 << np.arange(COORDINATES, dtype=np.int64))
                able &= (both & -both) == 1 << coordinate[i]
            i, j = i[able], j[able]
            common = np.bitwise_count(bits[i] & bits[j]).sum(axis=1) + np.minimum(spare[i], spare[j])
            same = 100 * common // (size[i] + size[j] - common)
            i, j, same = (x[same >= PERCENT] for x in (i, j, same))
            if every:
                found.append((i, j, same))
            else:
                for x, y in ((i, j), (j, i)):
                    better = same > best[x]
                    best[x[better]], partner[x[better]] = same[better], y[better]
        i, j, same = map(np.concatenate, zip(*found)) if found else (np.flatnonzero(best), partner[best > 0], best[best > 0])
        return pd.DataFrame({"a": node[i], "b": node[j], "likeness": same})

    found = (members.join(sets.select("node", F.size("shingles").cast("long").alias("n_shingles"), "signature", "bits"), "node")
             .select("group", "node", "label", "n_shingles", "signature", "posting", "posted_in", "bits")
             .repartition("group").sortWithinPartitions("group")
             .mapInPandas(compare, "a long, b long, likeness long"))
    if not every:
        found = found.groupBy("a").agg(F.max(F.struct("likeness", "b")).alias("best")).select("a", "best.b")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def in_blocks(postings: DataFrame, labels: DataFrame, every: bool) -> DataFrame:
    """Members of the posting lists that hold several labels, in groups of bounded size.

    To find best partners, long lists are cut into blocks at random. For
    every pair, each two blocks meet in a group, but for blocks of the list's largest
    component, whose members needn't be compared with each other.
    """
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    labelled = postings.join(labels.join(sizes, "label"), "node")
    lists = (labelled.groupBy("posting").agg(F.min("label").alias("_least"), F.max(F.struct("size", "label")).alias("_major"),
                                             F.max("label").alias("_most"), F.count("*").alias("_n"))
             .where("_least <> _most").select("posting", F.col("_major.label").alias("major"), "_n"))
    members = labelled.join(lists, "posting")
    chance = F.xxhash64("node", "posting")
    if not every:
        return members.withColumn("group", F.xxhash64("posting", F.pmod(chance, F.ceil(F.col("_n") / BLOCK))))
    minor = F.col("label") != F.col("major")
    counts = members.groupBy("posting").agg(F.ceil(F.count_if(minor) / BLOCK).alias("_minor"),
                                            F.ceil(F.count_if(~minor) / BLOCK).alias("_major_blocks"))
    mine = F.when(minor, F.pmod(chance, F.col("_minor"))).otherwise(F.col("_minor") + F.pmod(chance, F.col("_major_blocks")))
    return (members.join(counts, "posting").withColumn("_mine", mine)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_minor") + F.col("_major_blocks") - 1)))
            .where(F.least("_mine", "_other") < F.col("_minor"))
            .withColumn("group", F.xxhash64("posting", F.least("_mine", "_other"), F.greatest("_mine", "_other"))))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    sides = [sets.select(F.col("node").alias(side), F.col("shingles").alias(f"_{side}")) for side in ("a", "b")]
    common = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .where(100 * common >= PERCENT * (F.size("_a") + F.size("_b") - common)).select("a", "b"))


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Full sets of the documents that stand for the wanted nodes.

    Columns: ``node``, ``signature``, ``shingles``, and ``bits`` with a bit set for each shingle.
    """
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held = [], 0
            for node, known, text in zip(batch["node"], batch["signature"], batch["text"]):
                found = shingles(text).view(np.int64)
                bits = np.packbits(np.bincount(found & (BITS - 1), minlength=BITS) > 0).tobytes()
                rows.append((node, known, found, bits))
                held += len(found)
                if held > HELD:
                    yield pd.DataFrame(rows, columns=["node", "signature", "shingles", "bits"])
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=["node", "signature", "shingles", "bits"])

    return (docs.join(wanted, ["key", "copy"]).dropDuplicates(["node"]).select("node", "signature", "text")
            .mapInPandas(expand, "node long, signature binary, shingles array<long>, bits binary"))


def joined_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after joining those that links connect; only the linked labels are searched for components."""
    ends = [labels.select(F.col("node").alias(side), F.col("label").alias(f"_{side}")) for side in ("a", "b")]
    pairs = links.join(ends[0], "a").join(ends[1], "b").select("_a", "_b").distinct()
    edges = pairs.select(F.explode(F.array("_a", "_b")).alias("node"), F.struct("_a", "_b").alias("key"))
    joined = connected_components(edges).withColumnRenamed("node", "label")
    return labels.join(joined, "label", "left").select("node", F.coalesce("component", "label").alias("label"))


def _keyed(key: str, text: str) -> list[Column]:
    """``key`` as text, where a NUL character stands for null, and a hash of the text as ``copy``."""
    return [F.coalesce(quoted(key).cast("string"), F.lit(NO_KEY)).alias("key"), F.xxhash64(quoted(text)).alias("copy")]


def grouped_documents(docs: DataFrame, key: str, text: str, rounds: int = 2) -> DataFrame:
    """For each row its ``row`` and the ``least`` one of its group: ``struct<unnamed, id, key, copy>``; and ``n_shingles``.

    Rows with an id come before those without. Rows equal in id and text are one.
    """
    kind = docs.select(quoted(key)).schema[0].dataType
    texts = docs.select(*_keyed(key, text), quoted(text).alias("text"))
    id_ = F.when(F.col("key") != NO_KEY, F.col("key")).cast(kind)
    rows = checkpoint(sketch_documents(texts)).select(
        F.struct(id_.isNull().alias("unnamed"), id_.alias("id"), "key", "copy").alias("row"), "n_shingles", "digest", "signature")
    nodes = checkpoint(rows.where("n_shingles > 0").groupBy("digest")
                       .agg(F.min("row").alias("least"), F.first("signature").alias("signature"))
                       .withColumn("node", F.monotonically_increasing_id()))
    postings = checkpoint(prefix_postings(nodes))
    alone = postings.select("node").distinct()
    sets = checkpoint(shingle_sets(texts, nodes.join(alone, "node", "left_semi").select("node", "least.key", "least.copy", "signature")))
    labels = checkpoint(alone.withColumn("label", F.col("node")))
    for turn in range(rounds + 1):
        every = turn == rounds
        links = checkpoint(confirmed(candidates(in_blocks(postings, labels, every), sets, every), sets))
        labels = checkpoint(joined_labels(labels, links))
    joined = nodes.join(labels, "node").groupBy("label").agg(F.min("least").alias("_joined"))
    known = (nodes.select("digest", "node", "least").join(labels, "node", "left").join(joined, "label", "left")
             .select("digest", F.coalesce("_joined", "least").alias("least")))
    return (rows.select("row", "n_shingles", "digest").join(known, "digest", "left")
            .select("row", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("row")).alias("least")))


def near_duplicate_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", rounds: int = 2) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more; one row per input row.

    Columns: the key under its own name, ``n_shingles``, ``component_id`` (the
    smallest key that is reachable by links, the own one included) and
    ``kept`` (whether that is the own key).

    Documents with equal sets are compared once. Null and blank texts have no
    shingles and link with nothing. Documents without a key link like others; a group of
    them alone has no ``component_id``. ``rounds`` is how often best partners are
    joined before all remaining candidates are confirmed; it doesn't change the result.
    """
    return (grouped_documents(docs, key, text, rounds)
            .select(F.col("row.id").alias(key), "n_shingles", F.col("least.id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(quoted(key))))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, all columns unchanged, without near-duplicates: the smallest ``doc_id`` of each group stays.

    Documents without an id stay only where their whole group has none, one of each group. Rows
    equal in id and text are one document and stay once.
    """
    found = checkpoint(grouped_documents(docs, "doc_id", "text").groupBy("row.key", "row.copy")
                       .agg(F.bool_and(F.col("row") == F.col("least")).alias("kept"), F.count("*").alias("rows")))
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("doc"), *_keyed("doc_id", "text"))
    stay = rows.join(found.where("not kept or rows > 1").select("key", "copy"), ["key", "copy"], "left_anti")
    repeated = rows.join(found.where("kept and rows > 1").select("key", "copy"), ["key", "copy"], "left_semi")
    return stay.unionByName(repeated.dropDuplicates(["key", "copy"])).select("doc.*")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all documents."""
    return near_duplicate_documents(read_table(spark, folder, "documents"))
