"""Token ids of texts through a cache of their space-separated pieces.

Byte-level vocabularies split a text before tokens are formed, and a space
that follows another character than white space always starts a new part. So
a text can be encoded piece by piece between such spaces, and equal pieces
need encoding once. Natural text repeats most pieces, which makes this many
times faster than encoding whole texts, with the same ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from string import punctuation

import regex

#: How byte-level vocabularies split texts before merging, as published with them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: By \s the pattern means the Unicode property, which is narrower than \s of the regex module.
split_parts = regex.compile(SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                            .replace(r"\S", r"\P{White_Space}")).findall

#: Before every space that follows a character other than white space.
_CUT = re.compile(r"(?<=\S)(?= )")


class PieceEncoder:
    """Encodes texts to the bytes of their ids, caching the pieces it has seen.

    ``encode`` maps a list of texts to the bytes of their ids. The cache is
    emptied when it holds ``limit`` pieces, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 600_000):
        self._encode, self._limit = encode, limit
        self._known: dict[str, bytes | None] = {}
        self._marks = lru_cache(maxsize=10_000)(lambda marks: encode([marks])[0])

    def __call__(self, texts: Iterable[str]) -> list[bytes]:
        split = [text.split(" ") for text in texts]
        heads = [parts.pop(0) for parts in split]
        if len(self._known) > self._limit:
            self._known.clear()
        known = self._known
        new = set().union(*split)
        new.difference_update(known)
        # next to other white space a single space isn't a cut; None sends such texts the long way
        odd = [part for part in new if not part or part[0].isspace() or part[-1].isspace()]
        known.update(dict.fromkeys(odd))
        new.difference_update(odd)
        # marks after a word are a part of their own, so the word's ids can be shared
        marked = [(part, word) for part in new if (word := part.rstrip(punctuation)) is not part and word.isalpha()]
        new.difference_update([part for part, _ in marked])
        new.update([word for _, word in marked if word not in known])
        known.update(zip(new, self._encode([" " + part for part in new])))
        known.update([(part, known[word] + self._marks(part[len(word):])) for part, word in marked])
        out = []
        for head, first, parts in zip(heads, self._encode(heads), split):
            try:
                if head[-1:].isspace() and parts:
                    raise TypeError("the first space isn't a cut")
                out.append(first + b"".join(map(known.__getitem__, parts)))
            except TypeError:
                out.append(b"".join(self._encode(_CUT.split(" ".join([head, *parts])))))
        return out


def in_groups(texts: Iterable[str | None], size: int = 4_000_000) -> Iterable[list[str]]:
    """Consecutive texts (null as empty) in lists of about ``size`` characters, or of one longer text."""
    group, held = [], 0
    for text in texts:
        if group and held + len(text or "") > size:
            yield group
            group, held = [], 0
        group.append(text or "")
        held += len(text or "")
    if group:
        yield group
