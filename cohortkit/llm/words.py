"""Vectorised hashing of words and word shingles over batches of texts.

Words are separated by ASCII white space and compared with A-Z lower-cased. A text's words
are hashed with numpy over joined byte blocks of bounded size, so a batch costs a few array
passes rather than a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 18
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_PLACE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                   0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)
_powers = np.ones((2, 1), np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> np.ndarray:
    """At least ``n`` powers of the base and of its inverse. Tables for ordinary blocks are kept."""
    global _powers
    if n <= _powers.shape[1]:
        return _powers
    steps = np.empty((2, max(n, 2 * BLOCK_BYTES)), np.uint64)
    steps[0], steps[1] = _BASE, pow(_BASE, -1, 2**64)
    steps[:, 0] = 1
    tables = np.multiply.accumulate(steps, axis=1)
    if n <= 2 * BLOCK_BYTES:
        _powers = tables
    return tables


def blocks(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """Group texts so that each group holds about BLOCK_BYTES, a longer text alone."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        text = text or b""
        if group and size + len(text) > BLOCK_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the first word of each text (with the
    total number of words at the end)."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[joined]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    power, inverse = _power_tables(len(joined))
    total = np.cumsum(_BYTE_VALUE[joined] * power[:len(joined)], dtype=np.uint64)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    hashes = mix((total[ends - 1] - before) * inverse[starts])
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    text_starts = np.concatenate([[0], np.cumsum(lengths)])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_sets(texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: every run of five words, or all
    words as one shingle where there are fewer; empty without words."""
    for group in blocks(texts):
        words, first = word_hashes(group)
        runs = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
        for i, place in enumerate(_PLACE):
            runs += words[i:i + len(runs)] * place
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(runs[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                short = (words[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64)
                yield mix(np.array([short ^ np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
