"""Near-duplicate documents and embeddings against brute force over all pairs; the texts are made up."""

import random

import numpy as np

from sparkferry.llm import near_duplicates
from sparkferry.llm.embedding_dedup import near_duplicate_vectors, unit_vector
from sparkferry.llm.links import spanning_labels
from sparkferry.llm.near_duplicates import keep_one_of_each_group, near_duplicate_documents


def _components(items, alike):
    pairs = [(i, j) for i in range(len(items)) for j in range(i) if alike(items[i], items[j])]
    left, right = np.array(pairs or np.empty((0, 2)), int).reshape(-1, 2).T
    return spanning_labels(left, right, len(items)).tolist()


def test_documents(spark):
    draw, texts = random.Random(2), [None, "", " \n", "one two", "One two", "one two three"]
    for _ in range(12):
        base = [str(draw.randint(0, 5000)) for _ in range(120)]
        for edits in (0, 0, 1, 2, 3, 4, 6, 9):
            words = base[:]
            for _ in range(edits):
                words[draw.randrange(120)] = "edited"
            texts.append(" ".join(words))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicate_documents(docs).orderBy("doc_id").collect()
    assert [r["n_shingles"] for r in found] == list(map(len, sets))
    assert [r["component_id"] for r in found] == _components(sets, lambda a, b: bool(a and b) and 100 * len(a & b) >= 75 * len(a | b))
    assert keep_one_of_each_group(docs.unionAll(docs)).count() == sum(r["kept"] for r in found)
    assert near_duplicate_documents(docs.limit(0)).count() == 0


def test_vectors(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((40, 16))
    vectors = [(base[i % 40] + draw.standard_normal(16) * 0.12 * (i // 40)).tolist() for i in range(160)]
    vectors += [vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    units = [unit_vector(v) for v in vectors]
    alike = lambda a, b: a is not None and b is not None and np.frombuffer(a) @ np.frombuffer(b) >= 0.95
    found = near_duplicate_vectors(rows, window=24).orderBy("vec_id").collect()
    assert [r["component_id"] for r in found] == _components(units, alike)
    assert [r["n_links"] for r in found] == [sum(alike(a, b) for j, b in enumerate(units) if i != j) for i, a in enumerate(units)]


def test_vectors_of_a_crowded_topic(spark):
    draw = np.random.default_rng(6)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    own = unit(draw.standard_normal((5000, 64)) * (np.arange(64) > 0))
    aside = draw.standard_normal((1000, 64)) * (np.arange(64) > 0)
    aside = unit(aside - np.einsum("ij,ij->i", aside, own[:1000])[:, None] * own[:1000])
    own = np.concatenate((own, 0.7 * own[:1000] + np.sqrt(1 - 0.7 ** 2) * aside))
    vectors = np.sqrt(0.85) * np.eye(64)[0] + np.sqrt(0.15) * own  # cosine 0.85 to each other, 0.955 in 1,000 pairs
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in near_duplicate_vectors(rows).collect()}
    assert sum(found[i]["component_id"] == found[5000 + i]["component_id"] and found[i]["n_links"] > 0 for i in range(1000)) >= 999


def test_documents_without_ids(spark):
    draw = random.Random(3)
    base = [str(draw.randint(0, 5000)) for _ in range(100)]
    near, other, lonely = " ".join(base[:-1]), " ".join(base), " ".join(base[::-1])
    rows = [(7, other, 1), (None, near, 2), (None, near, 3), (None, lonely, 4), (None, lonely, 5), (None, lonely + " more", 6),
            (9, None, 7), (9, None, 8), (None, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int").selectExpr("*", "'a' as copy", "1 as row")
    found = [(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicate_documents(docs).collect()]
    assert found.count((None, 7, False)) == 2 and found.count((7, 7, True)) == 1
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), (r["text"] or "")[:len(lonely)]) for r in kept.collect()) == sorted(
        [("7", other), ("None", lonely), ("9", ""), ("None", "")])


def test_long_texts_are_hashed_in_slices(monkeypatch):
    text = " ".join(str(i * i) for i in range(3000)) + "x" * 500 + " \t end"
    whole = near_duplicates.shingles(text)
    monkeypatch.setattr(near_duplicates, "SLICE", 100)
    assert (near_duplicates.shingles(text) == whole).all() and len(near_duplicates.shingles("y" * 300)) == 1
