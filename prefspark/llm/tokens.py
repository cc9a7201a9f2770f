"""Token ids of whole texts from a lower-casing BPE tokenizer with word ends.

Such a tokenizer treats every word by itself, and most words of a corpus repeat. Ids are
therefore remembered by word, as packed little-endian 32-bit integers, and a text's ids
are its words' ids joined. Texts with characters outside Latin-1 or with special tokens
go through the tokenizer as they are, since its Unicode rules may reach across words.
"""

from __future__ import annotations

import re
import struct
from functools import cache

from tokenizers import Tokenizer

from .common import Memo

LETTERS, NUMBERS, BLANKS = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
#: The tokenizer's own word pattern, for lower-cased Latin-1 text.
WORDS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[{NUMBERS}]|[^{BLANKS}{LETTERS}{NUMBERS}]+")


def byte_alphabet() -> dict[int, str]:
    """Byte-level BPE's character for each byte: printable ones stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def packed(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Encodes texts with the tokenizer of a JSON file; ``encode`` equals its own ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.alphabet = self.tokenizer.model, byte_alphabet()
        self.chunks = Memo(self._chunk, size=500_000)

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a text without blanks: of one word, or of its words one after the other."""
        if not chunk.isalpha():
            words = WORDS.findall(chunk)
            if len(words) != 1:
                return b"".join(map(self.chunks.__getitem__, words))
            chunk = words[0]
        if not (chunk.isascii() and chunk.isprintable()):
            chunk = chunk.encode().decode("latin-1").translate(self.alphabet)
        return packed([t.id for t in self.model.tokenize(chunk)])

    def encode(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._whole(text)
        if "<|" in text:
            return self._whole(text)
        return b"".join(map(self.chunks.__getitem__, text.lower().replace("\n", " ").split(" ")))

    def _whole(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker, with the words of its earlier tasks."""
    return WordTokenizer(path)
