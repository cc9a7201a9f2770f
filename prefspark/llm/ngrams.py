"""Hashed character n-grams of whole texts, computed with numpy over many texts at once."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

SPACE = 32


@cache
def letter_table() -> np.ndarray:
    """For each code point: itself where it is a letter or combining mark, else a space."""
    table = np.full(0x110000, SPACE, dtype=np.uint32)
    for point in range(0x110000):
        if unicodedata.category(chr(point))[0] in "LM":
            table[point] = point
    return table


def chunks(texts, size: int = 1_000_000) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts in groups of about ``size`` characters: their row numbers and contents.

    A longer text comes in several parts, cut at a blank where there is one, so that
    memory does not follow the longest text. None counts as empty.
    """
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        text = text or ""
        at = 0
        while True:
            end = at + size
            if end < len(text):
                end = text.rfind(" ", at, end) + 1 or end
            part = text[at:end]
            rows.append(row)
            parts.append(part)
            held += len(part)
            if held >= size:
                yield np.array(rows), parts
                rows, parts, held = [], [], 0
            at = end
            if at >= len(text):
                break
    if rows:
        yield np.array(rows), parts


@dataclass
class Grams:
    """n-grams of several texts laid end to end.

    ``letters`` has the lower-cased characters with all but letters blanked, ``starts``
    where each text begins in it. ``buckets(n)`` gives each place the bucket of the
    n-gram that begins there, or ``n_buckets`` where that n-gram spans two words.
    """

    letters: np.ndarray
    starts: np.ndarray
    bits: int

    @classmethod
    def of(cls, texts: list[str], bits: int) -> "Grams":
        lowered = [f" {t.lower()} " for t in texts]
        points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        starts = np.cumsum([0, *map(len, lowered)])[:-1]
        return cls(letter_table()[points], starts, bits)

    def buckets(self, n: int) -> np.ndarray:
        letters, length = self.letters, len(self.letters)
        if length < n:
            return np.full(length, 1 << self.bits, dtype=np.int32)
        hashed = np.full(length, n, dtype=np.uint32)
        inside = np.zeros(length, dtype=bool)  # a blank in the middle: two words
        for k in range(n):
            hashed[: length - k] *= np.uint32(0x01000193)
            hashed[: length - k] ^= letters[k:]
            if 0 < k < n - 1:
                inside[: length - k] |= letters[k:] == SPACE
        hashed *= np.uint32(0x9E3779B1)
        out = (hashed >> np.uint32(32 - self.bits)).astype(np.int32)
        if n == 1:
            inside = letters == SPACE
        elif n == 2:
            inside[:-1] = (letters[:-1] == SPACE) & (letters[1:] == SPACE)
        out[inside] = 1 << self.bits
        out[max(0, length - n + 1):] = 1 << self.bits
        return out
