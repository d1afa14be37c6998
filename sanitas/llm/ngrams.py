"""Hashed character n-grams of one text, computed with whole-array steps."""

from __future__ import annotations

import numpy as np


def ngram_buckets(text: str | None, n: int, bits: int) -> np.ndarray:
    """The bucket, 0 to 2**bits - 1, of every character n-gram of a text, repeats
    included and in order. Letters are lower-cased; the text is padded with one
    space at each end, so word starts look alike everywhere. A null or too short
    text has none."""
    chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    size = len(chars) - n + 1
    if size < 1:
        return np.empty(0, np.uint32)
    code = chars[:size].copy()
    for k in range(1, n):
        code *= np.uint32(0x01000193)
        code ^= chars[k : k + size]
    code *= np.uint32(0x9E3779B1)
    code >>= np.uint32(32 - bits)
    return code
