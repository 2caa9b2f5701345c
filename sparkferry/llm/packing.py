"""Packing of documents into fixed-length token sequences along a space-filling curve.

Each document gets a hashed vector of its tokens, projected to a few
dimensions. The Hilbert curve through that space gives it a key, and sorting by the key puts
similar documents next to each other. The sorted documents form one stream
of tokens per partition, which is cut every ``length`` tokens: sequences hold
neighbours on the curve, and only the last one of a partition is not full.
"""

from __future__ import annotations

import json
import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkferry.llm.pieces import SPLIT_PATTERN, in_groups
from sparkferry.operators.clean import quoted
from sparkferry.session import read_table, shared_dir

PIECES = ("doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (rows) with ``bits`` bits a dimension."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of each finer cube
        for i in range(dims):
            high = x[i] & q > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[-1] & q > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def curve_points(documents: list[np.ndarray], *, width: int = 256, dims: int = 4, bits: int = 12) -> np.ndarray:
    """Hashed token counts of each document, scaled to length 1 and projected to ``dims`` integers."""
    projection = np.random.default_rng(7).standard_normal((width, dims))
    counts = np.stack([np.bincount((ids.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(24), minlength=256)
                       for ids in documents]).reshape(len(documents), width, -1).sum(axis=2)
    vectors = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)
    return ((np.tanh(vectors @ projection) + 1) / 2 * ((1 << bits) - 1)).astype(np.int64)


def byte_symbols() -> dict[int, str]:
    """The characters that byte-level vocabularies write for bytes: printable ones as they are, others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(0x100 + i) for i, byte in enumerate(others)}


@lru_cache(maxsize=2)
def _encoder(file: str) -> tuple[tiktoken.Encoding, np.dtype]:
    """The encoder of a tokenizer file, and the narrowest integers that hold its ids.

    Where ids follow the order of merges, as in all usual byte-level
    vocabularies, merging by the lowest id gives the ids of the file's own
    tokenizer in half the time. Names of special tokens in a text are ordinary text.
    """
    with open(file, encoding="utf-8") as fh:
        content = json.load(fh)
    ids = content["model"]["vocab"]
    merged = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids of {file} don't follow the order of its merges")
    others = byte_symbols()
    byte_of = {others.get(byte, chr(byte)): byte for byte in range(256)}
    special = {token["content"] for token in content.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in ids.items() if token not in special}
    encoding = tiktoken.Encoding(os.path.basename(file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding, np.dtype("<u2" if max(ids.values()) < 1 << 16 else "<u4")


def pack_documents(docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text",
                   length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the token ids of all documents into sequences of ``length`` tokens.

    A document's ids are those of ``tokenizer_file`` (a byte-level vocabulary
    that every executor can open) followed by ``end_id``; a null text counts as empty. The result has
    a row per piece: the document (``doc_id``), the piece's ``start`` among
    its ids and its ``length``, the CRC-32 of the ids as little-endian
    unsigned 32-bit integers, all ids of the document (``doc_tokens``), the
    sequence, the ``offset`` there and the ``ids``, as bytes of such integers.

    Tokens are written to the shared folder first, so that range
    partitioning samples the stored keys instead of encoding twice. Equal
    keys are dealt out by document and row, so a group of copies doesn't fill one
    partition. Repeated and null keys are packed like any other row.
    """
    kind = docs.select(quoted(key)).schema[0].dataType

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            encoding, narrow = _encoder(tokenizer_file)
            end, at = np.array([end_id], narrow).tobytes(), 0
            for group in in_groups(batch["text"]):
                ids = [array(narrow.char, encoding.encode_ordinary(text)).tobytes() + end for text in group]
                points = curve_points([np.frombuffer(found, narrow) for found in ids])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[at:at + len(ids)].to_numpy(),
                                    "place": hilbert_keys(points, 12), "ids": ids})
                at += len(ids)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        position = 0
        first = TaskContext.get().partitionId() << 40
        narrow = _encoder(tokenizer_file)[1]
        for batch in batches:
            rows = []
            for doc, stored in zip(batch["doc_id"], batch["ids"]):
                ids, start = np.frombuffer(stored, narrow).astype("<u4"), 0
                while start < len(ids):
                    offset = position % length
                    part = ids[start:start + length - offset].tobytes()
                    size = len(part) // 4
                    rows.append((doc, start, size, crc32(part), len(ids), first + position // length, offset, part))
                    start, position = start + size, position + size
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                              "offset", "ids"])

    spark = docs.sparkSession
    stored = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    # keys travel as text: pandas would turn whole numbers into floats where some are null
    (docs.select(quoted(key).cast("string").alias("doc_id"), quoted(text).alias("text"))
     .mapInPandas(tokenize, "doc_id string, place long, ids binary")
     .withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(stored))
    return (spark.read.parquet(stored).repartitionByRange("place", "doc_id", "row").sortWithinPartitions("place", "doc_id")
            .mapInPandas(pack, PIECES).withColumn("doc_id", F.col("doc_id").cast(kind)))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; a row per piece, without the ids themselves.

    The vocabulary is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default
    the folder that the environment variable TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), file).drop("ids")
