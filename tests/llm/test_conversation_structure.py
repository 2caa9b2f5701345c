"""Prefix trie and repair of conversations, against plain Python."""

import heapq
import random
from hashlib import sha256

import pytest

from sparkferry.llm import conversation_repair as R
from sparkferry.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """{prefix: row} for {id: list of (role, text)}."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = {}
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = sorted(i for i in ids if len(conversations[i]) == len(prefix))
        rows[prefix] = (min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids),
                        sum(len(p) == len(prefix) + 1 for p in below),
                        sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below),
                        sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                        sha256(",".join(map(str, ends)).encode()).hexdigest())
    return sorted(rows.values(), key=str)


@pytest.mark.parametrize("partitions", [1, 4, 9])
@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_plain_python(spark, seed, partitions):
    rng = random.Random(seed)
    # made-up turns from a tiny vocabulary, so that many conversations share beginnings or are copies
    conversations = {i * 7 - 20: [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "abc"]))
                                  for _ in range(rng.choice([0, 1, 2, 3, 6]))] for i in range(60)}
    conversations |= {1000 + i: [("user", "same"), ("assistant", "same")] for i in range(30)}
    turns = spark.createDataFrame([(i, t, role if role != "x" else None, text or None)
                                   for i, c in conversations.items() for t, (role, text) in enumerate(c)], TURNS)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = sorted(map(tuple, prefix_trie(turns, ids, partitions).collect()), key=str)
    assert got == plain_trie(conversations)


def test_trie_of_odd_input(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).count() == 0
    only_root = prefix_trie(none, spark.createDataFrame([(5,), (3,), (3,), (None,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only_root] == [(3, 0, None, 2, 0, 1, 0)]
    long = spark.range(3000).selectExpr("id % 2 as conv_id", "id div 2 as turn", "'user' as role", "'ab' as text", "1 as name")
    nodes = prefix_trie(long, partitions=2)
    assert nodes.count() == 1501 and nodes.where("depth = 0").first()["saved_tokens"] == 3000


def cheapest(symbols):
    """Least cost and then least letters, by searching all edits."""
    heap, seen = [(0, "", 0, R.START)], set()
    while heap:
        cost, letters, i, place = heapq.heappop(heap)
        if (i, place) in seen:
            continue
        seen.add((i, place))
        if i == len(symbols) and place in (R.START, R.ASSISTANT):
            return cost, letters
        following = R.USER if place != R.USER else R.ASSISTANT
        heapq.heappush(heap, (cost + 3, letters + "I", i, following))
        if i < len(symbols):
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, place))
            if symbols[i] != R.MUST_GO:
                price, kept = 3 * (symbols[i] % 2), (R.SYSTEM, R.USER, R.ASSISTANT, None)[symbols[i] // 2]
                if kept == following or (kept == R.SYSTEM and place == R.START):
                    heapq.heappush(heap, (cost + price, letters + "K", i + 1, kept))
                heapq.heappush(heap, (cost + price + 3, letters + "R", i + 1, following))


def test_cheapest_edits_equal_a_search():
    rng = random.Random(3)
    for _ in range(3000):
        symbols = bytes(rng.choices(range(9), k=rng.randint(0, 13)))
        cost, edits, added = R.cheapest_edits(symbols)
        assert (cost, "".join(e.letters for e in edits) + "I" * len(added)) == cheapest(symbols)


def test_repair_of_conversations(spark):
    # made-up chat turns with faults
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, None, "user", " \t"), (2, 3, "user", "How"), (2, 3, "user", "How"), (2, 7, "tool", "Fine."),
            (4, 0, "user", None), (5, 0, None, "What?"), (None, 0, "user", "Who?")]
    turns = spark.createDataFrame(rows, TURNS).withColumn("digest", F_lit())
    ids = spark.createDataFrame([(1,), (3,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in R.repair_report(turns, ids).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi!\nassistant:Hello."))
    assert found[2] == (3, 1, 1, 1, 3, 14, "DKDR", digest("user:How\nassistant:Fine."))
    assert found[3] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert found[4] == (0, 1, 0, 0, 0, 4, "D", digest(""))
    assert found[5] == (0, 0, 0, 0, 0, 4, "D", digest(""))
    assert found[None] == (0, 0, 0, 0, 0, 3, "KI", digest("user:Who?\nassistant:"))
    repaired = [tuple(r) for r in R.repair_conversations(turns).where("conv_id = 2").orderBy("position").collect()]
    assert repaired == [(2, 0, "user", "How"), (2, 1, "assistant", "Fine.")]
    assert R.repair_report(turns.limit(0)).count() == 0


def F_lit():
    from pyspark.sql import functions as F
    return F.lit("a further column of a name used inside")
