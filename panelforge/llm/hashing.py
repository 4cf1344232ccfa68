"""Word and shingle hashes of whole documents, computed with numpy over raw UTF-8 bytes.

A word is a maximal run of bytes other than space and the control characters tab to carriage return,
or, on request, of ASCII letters and digits and non-ASCII characters only.  A-Z count as a-z, every
other character as it is.  Hashes are 64 bits wide and the same
in every process, so tasks on different machines agree on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Documents are hashed in pieces of about this many bytes, which bounds a task's memory.
PIECE_BYTES = 1 << 18

_SPACES = b" \t\n\v\f\r"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(_SPACES)] = True
_IS_SIGN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_SHINGLE_FACTORS = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, 4 * PIECE_BYTES)
_INVERSES = _powers(_INVERSE, 4 * PIECE_BYTES)


def _hash_words(data: bytes, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word of ``data``; ``between`` marks bytes outside words.

    One running sum of byte value times base**position gives every word as a difference of two
    sums; multiplying by the inverse power removes the word's position.
    """
    codes = np.frombuffer(data, np.uint8)
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    powers, inverses = _POWERS, _INVERSES
    if n > len(powers):
        powers, inverses = _powers(_BASE, n), _powers(_INVERSE, n)
    filled = np.ones(n + 2, bool)
    filled[0] = filled[-1] = False
    np.logical_not(between[codes], out=filled[1:-1])
    edges = np.flatnonzero(filled[1:] != filled[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * powers[:n], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverses[starts])


def _cut(text: bytes) -> Iterator[bytes]:
    """``text`` in pieces that end at white space."""
    at = 0
    while len(text) - at > PIECE_BYTES:
        end = max(text.rfind(bytes([c]), at, at + PIECE_BYTES) for c in _SPACES)
        if end <= at:
            later = [i for i in (text.find(bytes([c]), at + PIECE_BYTES) for c in _SPACES) if i >= 0]
            end = min(later, default=len(text))
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(texts: Iterable[bytes], letters_only: bool = False) -> Iterator[np.ndarray]:
    """One array of word hashes, in text order, for each text."""
    between = _IS_SIGN if letters_only else _IS_SPACE
    group: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        starts, hashes = _hash_words(b"\n".join(group), between)
        bounds = np.cumsum([0, *[len(t) + 1 for t in group]])
        cuts = np.searchsorted(starts, bounds)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield hashes[a:b]

    for text in texts:
        if size + len(text) > PIECE_BYTES and group:
            yield from flush()
            group, size = [], 0
        if len(text) > PIECE_BYTES:
            yield np.concatenate([_hash_words(piece, between)[1] for piece in _cut(text)])
        else:
            group.append(text)
            size += len(text) + 1
    if group:
        yield from flush()


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of a shorter text, its whole sequence as one."""
    n = len(words)
    if n == 0:
        return words
    if n < width:
        return mix(np.array([(words * _SHINGLE_FACTORS[:n]).sum() + np.uint64(n)], np.uint64))
    out = words[: n - width + 1] * _SHINGLE_FACTORS[0]
    for i in range(1, width):
        out += words[i : n - width + 1 + i] * _SHINGLE_FACTORS[i]
    return mix(out)


def as_bytes(column) -> list[bytes]:
    """An Arrow text column as UTF-8 bytes; a missing text is empty."""
    return [b"" if v is None else v for v in column.cast("binary").to_pylist()]
