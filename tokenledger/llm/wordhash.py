"""Split whole Arrow columns of text into words and hash them with numpy, no Python object per word.

Words are maximal runs of "word bytes" of the UTF-8 text; every byte of a non-ASCII character
counts as one. A word's hash is a polynomial over one random 64-bit value per byte, so upper- and
lower-case ASCII letters can share a value. Two words that differ collide with probability near 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that the arrays stay in the processor's cache.
CHUNK = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _byte_values() -> np.ndarray:
    return np.random.default_rng(20260302).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ByteClass:
    """Which bytes belong to words, and the value that each contributes to a hash."""

    def __init__(self, member: np.ndarray, fold: bool = True):
        self.member = member
        value = _byte_values()
        if fold:
            value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
        self.value = np.where(member, value, np.uint64(0))


def _bytes_where(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)])


#: Runs without ASCII white space (space, tab to carriage return), ASCII letters folded.
SPACED = ByteClass(_bytes_where(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D))
#: The same runs, upper and lower case apart.
SPACED_EXACT = ByteClass(SPACED.member, fold=False)
#: Runs of ASCII letters, ASCII digits and non-ASCII characters, ASCII letters folded.
ALNUM = ByteClass(_bytes_where(lambda b: b >= 0x80 or chr(b).isalnum()))
#: Runs of ASCII letters and non-ASCII characters, ASCII letters folded.
LETTERS = ByteClass(_bytes_where(lambda b: b >= 0x80 or chr(b).isalpha()))


class Words(NamedTuple):
    """Words of a column: hashes and byte ranges in order, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than texts: text i owns words first[i] to first[i + 1]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column back to back and each text's offset; null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def in_slices(texts: pa.Array, size: int, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``work`` on slices of about ``size`` bytes of text, joined: bounds memory whatever the batch holds."""
    edges = flat(texts)[1]
    out, lo = [], 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(edges, edges[lo] + size, side="right")) - 1)
        out.append(work(texts[lo:hi]))
        lo = hi
    return pa.concat_arrays(out) if out else work(texts)


_powers: dict[str, np.ndarray] = {}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits; a bijection."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def chunks(data: np.ndarray, offsets: np.ndarray, member: np.ndarray):
    """Cut the bytes into ranges of about CHUNK that split no word."""
    lo, n = 0, len(data)
    while lo < n:
        hi = min(lo + CHUNK, n)
        back = 256
        while hi < n:
            tail = max(lo, hi - back)
            gaps = np.flatnonzero(~member[data[tail:hi]])
            text = int(offsets[np.searchsorted(offsets, hi, side="right") - 1])
            cut = max(text, tail + int(gaps[-1]) + 1 if len(gaps) else 0)
            if cut > lo:
                hi = cut
                break
            if tail == lo:
                hi = min(hi + CHUNK, n)
            back *= 16
        yield lo, hi
        lo = hi


def split_words(data: np.ndarray, offsets: np.ndarray, kind: ByteClass) -> Words:
    """All words of the texts, in order."""
    hashes, starts, ends = [], [], []
    for lo, hi in chunks(data, offsets, kind.member):
        value = np.take(kind.value, data[lo:hi], mode="clip")
        inside = value != 0
        begins = inside.copy()
        np.greater(inside[1:], inside[:-1], out=begins[1:])
        inner = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        begins[inner] = inside[inner]
        at = np.flatnonzero(begins)
        if not len(at):
            continue
        closes = inside.copy()
        np.greater(inside[:-1], inside[1:], out=closes[:-1])
        inner = inner[inner > 0]
        closes[inner - 1] = inside[inner - 1]
        last = np.flatnonzero(closes)
        up, down = _powers_to(hi - lo)
        value *= up[:hi - lo]
        before = value[at]
        total = np.cumsum(value, out=value)
        hashes.append(mix((total[last] - total[at] + before) * down[at]))
        starts.append(at + lo)
        ends.append(last + (lo + 1))
    joined = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((hashes, np.uint64), (starts, np.int64), (ends, np.int64))]
    return Words(*joined, np.searchsorted(joined[1], offsets))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and where each text's runs begin.

    A text with fewer words, but some, has one run of all its words.
    """
    h, first = words.hashes, words.first
    count = np.diff(first)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    whole = np.ones(len(h), bool)
    for k in range(1, width):
        whole[(first[1:] - k)[count >= k]] = False
    rolled = h.copy()
    for k in range(1, width):
        rolled *= np.uint64(_BASE)
        rolled[:len(h) - k] += h[k:]
    short = np.flatnonzero((count > 0) & (count < width))
    whole[first[short]] = True
    for i in short:
        value = 0
        for x in h[first[i]:first[i + 1]].tolist():
            value = (value * _BASE + x + 1) & _MASK
        rolled[first[i]] = value
    return mix(rolled[whole]), begin
