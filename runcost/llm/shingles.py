"""Sets of hashed word shingles of many texts at once, as flat NumPy arrays."""

from __future__ import annotations

import numpy as np

#: Words in a shingle.
WIDTH = 5
_SEPARATORS = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values (the finalizer of SplitMix64)."""
    z = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


_BYTES = mixed(np.arange(256, dtype=np.uint64), 1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in order, and each text's number of words.

    Words are runs of ASCII letters and digits and of bytes beyond ASCII; callers lower the case.
    """
    data = np.frombuffer(b" " + b" ".join(texts).translate(_SEPARATORS) + b" ", dtype=np.uint8)
    inside = data != 0x20
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    begins, ends = edges[::2], edges[1::2]
    sizes = np.array([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(begins, np.r_[0, np.cumsum(sizes)] + 1))
    if not len(begins):
        return np.empty(0, np.uint64), counts
    letters = np.flatnonzero(inside)
    lengths = ends - begins
    offsets = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(lengths.max(), _ODD)], dtype=np.uint64)
    values = _BYTES[data[letters]] * powers[offsets]
    return mixed(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64)), counts


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, one text after the other, and their numbers.

    A text of fewer than WIDTH words has one shingle, all its words; one without a word has none.
    """
    words, counts = word_hashes(texts)
    whole = np.r_[words, np.zeros(WIDTH, np.uint64)]
    rank = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - rank
    total = np.zeros(len(words), np.uint64)
    for i in range(WIDTH):
        total = total * _ODD + np.where(left > i, whole[i : i + len(words)], np.uint64(0))
    valid = (left >= WIDTH) | (rank == 0)
    of = np.repeat(np.arange(len(texts)), counts)[valid]
    hashes = mixed(total[valid], 2)
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.r_[True, (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])][: len(of)]
    return hashes[new], np.bincount(of[new], minlength=len(texts))
