"""Word hashes and word shingles of whole texts, as arrays."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
PIECE_BYTES = (1 << 16) - 1
MULTIPLIER = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    values = np.full(PIECE_BYTES * 2, base, dtype=np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


# A word is a run of ASCII letters and digits and of all characters beyond ASCII.
IN_WORD = np.array([k >= 128 or chr(k).isalnum() for k in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
POWERS, INVERSES = _powers(MULTIPLIER), _powers(pow(MULTIPLIER, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _piece_words(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], IN_WORD[piece], [False]])))
    starts, stops = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[piece] * POWERS[: len(piece)], dtype=np.uint64)])
    return mixed((sums[stops] - sums[starts]) * INVERSES[starts]), starts, stops


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first byte and end of every word; A-Z count as lower case.

    Texts are read in pieces that end between words; a single longer run of word characters is
    cut where the piece ends, alike wherever it occurs after white space.
    """
    content = np.frombuffer(text, dtype=np.uint8)
    found, start = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while start < len(content):
        stop = min(start + PIECE_BYTES, len(content))
        if stop < len(content):
            gaps = np.flatnonzero(~IN_WORD[content[start:stop]])
            stop = start + int(gaps[-1]) + 1 if len(gaps) else stop
        hashes, starts, stops = _piece_words(content[start:stop])
        found.append((hashes, starts + start, stops + start))
        start = stop
    hashes, starts, stops = map(np.concatenate, zip(*found))
    return hashes, starts, stops


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` words; fewer words form one shingle, none give none."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(MULTIPLIER) + words[k : k + len(total)]
    return mixed(total)
