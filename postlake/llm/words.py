"""Words and word shingles of many texts at once, as numpy arrays of hashes.

A word is a maximal run of characters other than space and U+0009..U+000D;
A-Z count as a-z. All functions work on the raw UTF-8 bytes of an Arrow
string column, a slice of about half a megabyte at a time, so memory stays small
whatever the batch size and no Python object is made per word.

A word's hash is a polynomial over its bytes modulo 2**64, mixed once more.
Shingles are 48-bit: two texts of 20,000 words each have a chance of about one
in a million to share a value without sharing the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SHINGLE_BITS = 48
MAX_TEXTS = 1 << (64 - SHINGLE_BITS)
WHITE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes(fold: bool) -> np.ndarray:
    folded = np.arange(256)
    if fold:
        folded[65:91] += 32
    codes = mix((folded + 1).astype(np.uint64))
    codes[WHITE] = 0
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (True, False)}
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Words:
    """The words of a run of texts: text i has words ``bounds[i]:bounds[i + 1]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def ends(self) -> np.ndarray:
        """The byte behind the last one of each word that white space separates."""
        stops = np.flatnonzero(WHITE[self.data])
        at = np.searchsorted(stops, self.starts)
        stops = np.append(stops, len(self.data))
        text_end = self.text_bounds[1:][self.owner] if len(self.starts) else self.starts
        return np.minimum(stops[at], text_end)

    @property
    def owner(self) -> np.ndarray:
        """The text, from 0, that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def _string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets into them; a null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    width = np.int64 if wide else np.int32
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, width, len(texts) + 1, texts.offset * width().itemsize).astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about SLICE_BYTES: first row, bytes, offsets from 0."""
    data, bounds = _string_buffers(texts)
    at, n = 0, len(bounds) - 1
    while at < n:
        to = int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1
        to = min(max(to, at + 1), n, at + MAX_TEXTS - 1)
        yield at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def words_of(texts: pa.Array, breaks: np.ndarray = WHITE, fold: bool = True) -> Iterator[Words]:
    """The words of every text, in slices of whole texts.

    ``breaks`` marks the bytes between words; without ``fold``, A-Z differ from a-z.
    """
    codes = np.where(breaks, np.uint64(0), _CODES[fold])
    for first, data, bounds in slices(texts):
        inside = ~breaks[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = bounds[:-1][np.diff(bounds) > 0]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        if len(starts):
            sums = np.add.reduceat(codes[data] * _powers_of(_BASE, len(data)), starts)
            hashes = mix(sums * _powers_of(_BASE_INVERSE, len(data))[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(first, hashes, np.searchsorted(starts, bounds), starts, data, bounds)


def rolling(hashes: np.ndarray, n: int, bits: int = SHINGLE_BITS) -> np.ndarray:
    """One hash, of 48 bits if not told otherwise, for each run of n consecutive words."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(m, n, np.uint64)
    for j in range(n):
        total = total * np.uint64(_BASE) + hashes[j : j + m]
    return mix(total) >> np.uint64(64 - bits)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every n-word shingle: its hash, its text and its first word.

    A text with fewer than n words but at least one has a single shingle, its
    whole word sequence.
    """
    counts, owner = words.counts, words.owner
    at = np.arange(len(words.hashes))
    full = at + n <= words.bounds[1:][owner] if len(owner) else np.zeros(0, bool)
    rolled = rolling(words.hashes, n)
    parts = [(rolled[at[full]], owner[full], at[full])]
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        if len(short):
            heads = words.bounds[short]
            parts.append((rolling(words.hashes, size)[heads], short, heads))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, ascending: text i has ``values[bounds[i]:bounds[i + 1]]``."""
    values, owner, _ = shingles(words, n)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | values)
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    texts = np.arange(len(words.bounds), dtype=np.uint64) << np.uint64(SHINGLE_BITS)
    bounds = np.searchsorted(keys, texts)
    return keys & np.uint64((1 << SHINGLE_BITS) - 1), bounds
