"""Texts as arrays of code points, for statistics computed with numpy inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

LETTER, UPPER, DIGIT, SPACE = 1, 2, 4, 8


def code_points(text: str) -> np.ndarray:
    """The code points of ``text``; lone surrogates are kept."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


@lru_cache(maxsize=1)
def _basic_plane() -> np.ndarray:
    return np.array([_kind(chr(c)) for c in range(0x10000)], dtype=np.uint8)


def _kind(c: str) -> int:
    return LETTER * c.isalpha() | UPPER * c.isupper() | DIGIT * c.isdigit() | SPACE * c.isspace()


def kinds(codes: np.ndarray) -> np.ndarray:
    """Per code point, the sum of LETTER, UPPER, DIGIT and SPACE that apply."""
    out = _basic_plane()[np.minimum(codes, 0xFFFF)]
    high = np.flatnonzero(codes > 0xFFFF)
    if len(high):
        distinct, at = np.unique(codes[high], return_inverse=True)
        out[high] = np.array([_kind(chr(c)) for c in distinct], dtype=np.uint8)[at]
    return out
