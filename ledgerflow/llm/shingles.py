"""Hashed word shingles of whole texts, and compressed min-wise sketches of their sets."""

from __future__ import annotations

import numpy as np

SHINGLE = 5
REGISTERS, MANTISSA_BITS = 128, 10
#: Bytes hashed at a time, so that memory follows the text and not its temporaries.
PIECE = 1 << 20

_random = np.random.default_rng(11)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Which full register an empty one copies: the first that is full in its own random order.
_BORROW = _random.random((REGISTERS, REGISTERS))
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2 ** 64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            _powers[i] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * size, base, np.uint64)]), dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray, key: int = 0) -> np.ndarray:
    x = x ^ np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_piece(piece: bytes, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(piece, np.uint8)
    gap = np.concatenate([[True], is_gap[raw], [True]])
    turns = np.flatnonzero(gap[1:] != gap[:-1])
    first, end = turns[::2], turns[1::2]
    power, inverse = _power_tables(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * power[:len(raw)])])
    return first, end, mixed((sums[end] - sums[first]) * inverse[first])


def hashed_words(data: bytes, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and hash of every word; ``is_gap`` tells which of the 256 bytes part words."""
    if len(data) <= PIECE:
        return _hash_piece(data, is_gap)
    found, at = [], 0
    while at < len(data):
        end = at + PIECE
        while end < len(data) and not is_gap[data[end]]:
            end += 1
        first, stop, hashes = _hash_piece(data[at:end], is_gap)
        found.append((first + at, stop + at, hashes))
        at = end
    return tuple(np.concatenate(part) for part in zip(*found))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; A-Z count as a-z, and white space is ASCII's."""
    return hashed_words(text.encode("utf-8", "surrogatepass").lower(), _IS_SPACE)[2]


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of SHINGLE words; a shorter text is one shingle."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    runs = max(len(words) - SHINGLE + 1, 1)
    sums = np.zeros(runs, np.uint64)
    for place, factor in enumerate(_PLACE[:len(words)]):
        sums += words[place:place + runs] * factor
    return np.unique(mixed(sums, min(len(words), SHINGLE)))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty set.

    The top bits of a hash choose its register; of the least remaining bits there, the
    register keeps the number of leading zeros and the bits that follow the first one.
    """
    shift = np.uint64(64 - REGISTERS.bit_length() + 1)
    full, first = np.unique(shingles >> shift, return_index=True)
    least = shingles[first] & ((np.uint64(1) << shift) - np.uint64(1))
    mantissa, exponent = np.frexp((least >> np.uint64(4)).astype(np.float64))
    kept = np.where(least >> np.uint64(4), exponent * 2**MANTISSA_BITS + (2 * mantissa - 1) * 2**MANTISSA_BITS, 0)
    full = full.astype(np.int64)
    out = np.zeros(REGISTERS, np.uint16)
    out[full] = kept.astype(np.uint16)
    if len(full) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), full)
        out[empty] = out[full[_BORROW[np.ix_(empty, full)].argmin(1)]]
    return out
