"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split by the vocabulary's pattern. A part that is a token itself is
found in one probe of a minimal perfect hash over the vocabulary. Any other
part is merged from its bytes: a doubly linked list holds the current
symbols, and a heap yields the adjacent pair of the lowest rank next.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkferry.llm.pieces import PieceEncoder, in_groups, split_parts
from sparkferry.session import read_table


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Tokens and their ranks from the lines of a rank file (base64 token, space, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


class PerfectHash:
    """A minimal perfect hash of byte strings to their numbers.

    Keys are dealt to buckets by one hash. Each bucket, the largest first,
    takes the first seed that sends all its keys to free slots; a bucket of
    one key notes a free slot instead. So there are as many slots as keys,
    and a lookup compares with a single key.
    """

    def __init__(self, numbers: dict[bytes, int], per_bucket: int = 3):
        size = len(numbers)
        self._seeds = [0] * max(1, size // per_bucket)
        self._slots: list[tuple[bytes, int] | None] = [None] * size
        buckets: list[list[bytes]] = [[] for _ in self._seeds]
        for key in numbers:
            buckets[crc32(key) % len(buckets)].append(key)
        for at in sorted((b for b in range(len(buckets)) if len(buckets[b]) > 1), key=lambda b: -len(buckets[b])):
            keys, seed, slots = buckets[at], 0, set()
            while len(slots) < len(keys) or any(self._slots[s] for s in slots):
                seed += 1
                slots = {self._slot(key, seed) for key in keys}
            self._seeds[at] = seed
            for key in keys:
                self._slots[self._slot(key, seed)] = (key, numbers[key])
        free = iter([slot for slot, held in enumerate(self._slots) if held is None])
        for at, keys in enumerate(buckets):
            if len(keys) == 1:
                slot = next(free)
                self._seeds[at], self._slots[slot] = -slot - 1, (keys[0], numbers[keys[0]])

    def _slot(self, key: bytes, seed: int) -> int:
        if seed < 0:
            return -seed - 1
        # a crc is linear in its seed, so two keys that meet once would always meet: mix before reducing
        mixed = (crc32(key) * 0x9E3779B97F4A7C15 + len(key) + seed * 0xC2B2AE3D27D4EB4F) & 0xFFFFFFFFFFFFFFFF
        mixed = ((mixed ^ (mixed >> 29)) * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF
        return (mixed >> 32) % len(self._slots)

    def get(self, key: bytes) -> int | None:
        if not self._slots:
            return None
        found = self._slots[self._slot(key, self._seeds[crc32(key) % len(self._seeds)])]
        return found[1] if found[0] == key else None


class ByteBpe:
    """Encodes texts by token ranks; every single byte has to be a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._whole = PerfectHash(ranks)
        self._tokens = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in split_parts(text):
            data = part.encode("utf-8", "surrogatepass")
            rank = self._whole.get(data)
            if rank is None:
                ids.extend(self._merge(data))
            else:
                ids.append(rank)
        return ids

    def _merge(self, data: bytes) -> list[int]:
        """Merge adjacent symbols, lowest rank first, the leftmost of equals."""
        n, ranks = len(data), self._ranks
        end = list(range(1, n + 1))  # where the symbol that starts here ends; 0 once it is merged into another
        before = list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(data[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, left, stop = heappop(heap)
            right = end[left]
            if not right or right >= n or end[right] != stop:
                continue  # one of the two has changed since
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                if (rank := ranks.get(data[left:end[stop]])) is not None:
                    heappush(heap, (rank, left, end[stop]))
            if (first := before[left]) >= 0 and (rank := ranks.get(data[first:stop])) is not None:
                heappush(heap, (rank, first, stop))
        out, at = [], 0
        while at < n:
            out.append(ranks[data[at:end[at]]])
            at = end[at]
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(file: str) -> tuple[ByteBpe, PieceEncoder]:
    """The codec of a rank file, kept by the worker for its later tasks."""
    with open(file, "rb") as lines:
        codec = ByteBpe(read_ranks(lines.readlines()))
    return codec, PieceEncoder(lambda texts: [np.array(codec.encode(t), "<u4").tobytes() for t in texts])


def encode_texts(text: Column, file: str) -> Column:
    """Token ids of a text column: their bytes, as little-endian unsigned 32-bit integers.

    ``file`` is a rank file that every executor can open. A null text counts
    as empty and has no ids.
    """
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([ids for group in in_groups(batch) for ids in _encoder(file)[1](group)], dtype=object)

    return encode(text)


def decode_ids(ids: Column, file: str) -> Column:
    """The bytes that a column of ids, as ``encode_texts`` returns them, stands for; null stays null."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            codec = _encoder(file)[0]
            yield pd.Series([None if b is None else codec.decode(np.frombuffer(b, "<u4").tolist()) for b in batch],
                            dtype=object)

    return decode(ids)


def document_token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, the number and SHA-256 of its token ids and of the bytes they decode to.

    The vocabulary is ``byte_bpe_multi_50k.tiktoken`` in ``tokenizer_dir``, by
    default the folder that the environment variable TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codec, encode = _encoder(file)
            rows = [(len(ids) // 4, sha256(ids).hexdigest(),
                     sha256(codec.decode(np.frombuffer(ids, "<u4").tolist())).hexdigest())
                    for group in in_groups(batch) for ids in encode(group)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return (read_table(spark, folder, "documents").select("doc_id", digests(F.col("text")).alias("_d"))
            .select("doc_id", "_d.*"))
