"""Operators on training text, on small rows: exact round trips, brute force and separable classes.

All texts, insults, credentials and chat turns here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkferry.llm.byte_bpe import PerfectHash, decode_ids, encode_texts, read_ranks
from sparkferry.llm.chat_format import conversation_digests, format_turns, read_turn
from sparkferry.llm.fingerprints import fingerprint_versions, paragraph_digests
from sparkferry.llm.language_id import UNDETERMINED, identify_language, learn_profiles
from sparkferry.llm.packing import hilbert_keys, pack_documents
from sparkferry.llm.pieces import SPLIT_PATTERN
from sparkferry.llm.quality_classifier import fit_quality, quality_score
from sparkferry.llm.secret_scan import find_secrets, fit_random_strings, labelled_runs, redact_secrets
from sparkferry.llm.toxicity import fit_toxicity, toxicity_score

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [None, "", " ", "a  b", "a \n b", "\n\n a", " 日本語 text  ", "we've 'S", "x\x1cy\x85z ", "word. word, word.\nWord"]
SCHEMA = "doc_id long, text string, lang string"


def _docs(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], schema)


def test_perfect_hash_finds_members_only():
    numbers = {str(i).encode(): i for i in range(2000)}
    found = PerfectHash(numbers)
    assert all(found.get(k) == v for k, v in numbers.items()) and found.get(b"x") is None
    assert PerfectHash({}).get(b"x") is None


def test_byte_bpe_equals_the_published_library(spark):
    import tiktoken

    file = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as lines:
        known = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(lines.readlines()), special_tokens={})
    rows = _docs(spark, ODD_TEXTS).select("text", encode_texts(F.col("text"), file).alias("ids"))
    for r in rows.select("*", decode_ids(F.col("ids"), file).alias("back")).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == known.encode_ordinary(r["text"] or "")
        assert r["back"].decode() == (r["text"] or "")


def test_hilbert_neighbours_touch():
    points = np.indices((8, 8, 8)).reshape(3, -1).T
    path = points[np.argsort(hilbert_keys(points, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    texts = ODD_TEXTS + ["some words " * 900]
    tokenizer = Tokenizer.from_file(file)
    pieces = pack_documents(_docs(spark, texts).withColumn("ids", F.lit(1)), file).toPandas().sort_values(["doc_id", "start"])
    for doc_id, rows in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 1024
    assert pack_documents(_docs(spark, []), file).count() == 0


def test_languages(spark):
    words = {"en": "the and with this that from have", "de": "der und mit nicht auch eine wird"}
    rows = [(i, " ".join(random.Random(i).choices(words[k].split(), k=30)), k) for i, k in enumerate(["en", "de"] * 20)]
    profiles = learn_profiles(spark.createDataFrame(rows[:20], SCHEMA))
    asked = spark.createDataFrame(rows[20:] + [(90, None, None), (91, "12 !", None)], SCHEMA)
    found = asked.select("lang", identify_language(F.col("text"), profiles).alias("f")).collect()
    assert [r["f"]["lang"] for r in found] == [r["lang"] or UNDETERMINED for r in found]
    assert learn_profiles(_docs(spark, ["x"])).languages == []


@pytest.mark.parametrize("fit, score, label", [(fit_quality, quality_score, "quality"), (fit_toxicity, toxicity_score, "toxic")])
def test_classifiers(spark, fit, score, label):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abdefilmnorstu", k=draw.randint(3, 8))) for _ in range(400)]

    def text(marked):
        words = draw.choices(vocabulary, k=40)
        if marked and label == "toxic":
            words[::8] = ["grobnak", "zwurmpf", "grobnak", "zwurmpf", "grobnak"]
        return " ".join(f"{w}$$$" if marked and label == "quality" else w for w in words) + "."

    rows = [(i, text(i % 4 == 0), None) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias(label))
    model = fit(docs.where("doc_id < 300"), labels)
    held_out = docs.where("doc_id >= 300").select("doc_id", score(F.col("text"), model).alias("s")).collect()
    assert sum((r["s"] > 0.5) == (r["doc_id"] % 4 == 0) for r in held_out) >= 95
    odd = _docs(spark, ODD_TEXTS).select(score(F.col("text"), fit(_docs(spark, []), labels)).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in odd)


def test_fingerprints_measure_common_paragraphs(spark):
    draw = random.Random(3)
    pairs = []
    for n in (0, 1, 5, 40, 700):
        lines = [f"line {draw.random()}" for _ in range(n)]
        pairs.append(("\n".join(lines), "\n".join(lines[: n // 2] + [f"new {draw.random()}" for _ in range(n // 3)])))
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate([*pairs, (None, "")])], "doc_id long, text string, other string")
    for r in fingerprint_versions(rows, {"other": "other"}).collect():
        a, b = [{x for x in t.split("\n") if x} for t in ([*pairs, ("", "")][r["doc_id"]])]
        assert r["near_other"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert (r["fingerprint"] == r["other_fingerprint"]) == (a == b)


def test_fingerprints_of_a_long_line(spark):
    draw = random.Random(5)
    spaced = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(300))
    for text in (spaced, "".join(chr(draw.randrange(0x4E00, 0x5600)) for _ in range(1500)), "of " * 900):  # made up
        edits = [(0, text, "X" + text), (1, text, text[:700] + "X" + text[700:]), (2, text, text[:len(text) // 2]), (3, text, "y" * 900)]
        found = fingerprint_versions(spark.createDataFrame(edits, "doc_id long, text string, other string"), {"other": "other"})
        near = {r["doc_id"]: r["near_other"] for r in found.collect()}
        assert min(near[0], near[1]) >= (0.8 if text != "of " * 900 else 0.3) and near[2] >= 0.3 and near[3] == 0


def test_likeness_equals_that_of_all_digests(spark):
    draw = random.Random(8)
    def line(): return " ".join(f"w{draw.randrange(500)}" for _ in range(draw.choice((3, 60, 400))))
    pairs = []
    for i in range(30):
        a = [line() for _ in range(draw.randrange(12))]
        pairs.append((i, "\n".join(a), "\n".join(a[: len(a) // 2] + [line() for _ in range(draw.randrange(4))])))
    rows = spark.createDataFrame(pairs, "doc_id long, text string, other string")
    cut = rows.select("doc_id", *[paragraph_digests(rows[c]).alias(c) for c in ("text", "other")])
    known = {r["doc_id"]: (set(r["text"]), set(r["other"])) for r in cut.collect()}
    from_texts, from_digests = [{r["doc_id"]: r for r in fingerprint_versions(of, {"other": "other"}).collect()} for of in (rows, cut)]
    assert from_texts == from_digests and len(from_texts) == 30
    for i, (a, b) in known.items():
        assert from_texts[i]["near_other"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_secrets(spark):
    texts = ["é token = 'abcdefgh1234' x", "AKIA" + "B7" * 8, "ff" * 10, "password: short", None, "plain words only"]
    model = fit_random_strings(labelled_runs(_docs(spark, texts)))
    found = [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]]
             for r in find_secrets(_docs(spark, texts), model, threshold=1e9).orderBy("doc_id").collect()]
    assert found == [[("assign", 2, 23)], [("access", 0, 20)], [("hex", 0, 20)], [], [], []]
    clean = [r["text"] for r in redact_secrets(_docs(spark, texts), threshold=1e9).orderBy("doc_id").collect()]
    assert clean == ["é [secret]' x", "[secret]", "[secret]", "password: short", None, "plain words only"]


def test_random_strings_stand_out(spark):
    draw = random.Random(1)
    def key(): return "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=24))
    samples = [(key(), True) for _ in range(300)] + [(f"customer_order_total_{w}", False) for w in ("sum", "count", "mean") * 100]
    model = fit_random_strings(spark.createDataFrame(samples, "run string, random boolean"))
    secret = key()
    spans = find_secrets(_docs(spark, [f"see {secret} and customer_order_total_mean"]), model).first()["secrets"]
    assert [(s["kind"], s["start"], s["end"]) for s in spans] == [("random", 4, 28)]


def test_chat_turns_read_back(spark):
    tricky = "\\<turn user> </turn> <image 1>\\"
    turns = spark.createDataFrame([(1, 0, "us>er", tricky), (1, 1, "assistant", tricky), (None, 0, None, None)],
                                  "conv_id long, turn long, role string, text string")
    formatted = format_turns(turns).orderBy("conv_id", "turn").collect()
    assert [read_turn(r["formatted"]) for r in formatted] == [("", ""), ("us>er", tricky), ("assistant", tricky)]
    digests = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    assert (digests[1]["n_turns"], digests[1]["loss_chars"], digests[None]["n_turns"]) == (2, len(tricky), 1)


def test_attachments_become_placeholders(spark):
    parts = "array(named_struct('type','text','text','see ','width',0,'height',0), named_struct('type','image','text',null,'width',1024,'height',512))"
    turn = spark.sql(f"select 1 conv_id, 0 turn, 'user' role, {parts} parts")
    row = format_turns(turn, parts="parts").first()
    assert re.search(r"see <image 1></turn>$", row["formatted"]) and row["attachments"][0]["tokens"] == 340
