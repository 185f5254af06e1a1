"""Token ids of whole texts, with a memory of words for tokenizers that drop white space."""

from __future__ import annotations

import gc
import itertools
import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer

#: Words kept in each of two generations; the older one is dropped when the younger is full.
REMEMBERED = 200_000
#: Separators that Python splits at but the tokenizers do not, and letters whose lower case
#: depends on context: such texts are encoded as a whole.
_UNUSUAL = re.compile("[\x1c-\x1fΣİ]|<[|]")
#: Characters that byte-level vocabularies write for the bytes 0 to 255.
_PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_SIGN = {b: chr(b) for b in _PRINTED} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class TextEncoder:
    """Encodes texts to little-endian ids of ``width`` bytes, without special tokens added.

    Where a tokenizer encodes every word by itself (checked on a probe), each distinct word
    is encoded once while it is remembered; other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        self._whole = Tokenizer.from_file(path)
        self._model = self._whole.model
        self.vocabulary = self._whole.get_vocab_size()
        self.kind = np.dtype("<u2" if self.vocabulary <= 2**16 else "<u4")
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}
        probe = "Réponds, the (thing) and\nother3 words."
        self._by_word = self._ids(probe) == b"".join(self._word(w) for w in probe.split())

    def _ids(self, text: str) -> bytes:
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a lower-case word of letters alone, straight from the merge rules."""
        signs = word if word.isascii() else word.encode().decode("latin-1").translate(_SIGN)
        return np.array([t.id for t in self._model.tokenize(signs)], self.kind).tobytes()

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(".,")
        if not letters.isalpha() or not unicodedata.is_normalized("NFC", letters):
            return self._ids(word)
        small = letters.lower()
        ids = self._recall(small, self._letters) if small != word else self._letters(small)
        return ids if letters == word else ids + self._recall(word[len(letters):], self._ids)

    def _recall(self, word: str, encode) -> bytes:
        ids = self._young.get(word) or self._old.get(word)
        if ids is None:
            ids = encode(word)
        if word not in self._young:
            if len(self._young) >= REMEMBERED:
                self._old, self._young = self._young, {}
            self._young[word] = ids
        return ids

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self._by_word or _UNUSUAL.search(text):
            return self._ids(text)
        words = text.split()
        found = list(map(self._young.get, words))
        if None in found:
            found = [self._recall(w, self._word) if x is None else x for w, x in zip(words, found)]
        return b"".join(found)


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def forget_encoders() -> None:
    """Free this process's encoders and their words, for work that needs the memory and no tokens."""
    if _encoders:
        _encoders.clear()
        gc.collect()


def cut_points(start: int, length: int, size: int) -> list[tuple[int, int]]:
    """Cut tokens from ``start`` at each multiple of ``size``: pairs of first and end."""
    inner = range((start // size + 1) * size, start + length, size)
    return list(itertools.pairwise([start, *inner, start + length]))
