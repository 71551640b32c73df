"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers without a Python loop per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Two equal words always have equal hashes; two different ones collide with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same six characters as a pattern for Spark's and Java's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes hashed at once: small enough for the processor's cache, whatever a text's length.
STEP = 1 << 18

#: Characters of text that one call of a batch function sees at most, unless one text is longer.
CHUNK_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """Words of several texts in order: text i has the words bounds[i]:bounds[i + 1]."""

    raw: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, modulo 2**64."""
    if cache.get("n", -1) < n:
        size = max(n, STEP) + 1
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            cache[name] = np.cumprod(steps, dtype=np.uint64)
        cache["n"] = size - 1
    return cache["up"][: n + 1], cache["down"][: n + 1]


def _span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each values[begin:end], from differences of one running sum."""
    up, down = _powers(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return (total[end] - total[begin]) * down[begin]


def slice_hashes(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each raw[begin:end]; the slices come in order and don't overlap."""
    hashes = np.empty(begin.size, np.uint64)
    steps = np.unique(np.append(np.searchsorted(begin, np.arange(0, raw.size, STEP)), begin.size))
    for a, b in zip(steps[:-1], steps[1:]):
        low = begin[a]
        hashes[a:b] = _span_hashes(_BYTES[raw[low : end[b - 1]]], begin[a:b] - low, end[a:b] - low)
    return mix(hashes)


def split_words(texts: pa.Array, lower: bool = False, white: np.ndarray = WHITE) -> Words:
    """Words of each text; null counts as empty. lower: A-Z count as a-z. white: bytes between words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.empty(0, np.uint8)
    at = at - at[0]
    if lower:
        raw = LOWER[raw]
    inside = ~white[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = at[(at > 0) & (at < raw.size)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(raw, begin, end, np.searchsorted(begin, at), slice_hashes(raw, begin, end))


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every n consecutive words of one text, and the word that each run starts at."""
    total = words.hashes.size
    starts = np.arange(max(total - n + 1, 0))
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    starts = starts[text[: len(starts)] == text[n - 1 :]] if len(starts) else starts
    out = np.empty(starts.size, np.uint64)
    for a in range(0, starts.size, STEP):
        part = starts[a : a + STEP]
        low = part[0]
        out[a : a + STEP] = _span_hashes(words.hashes[low : part[-1] + n], part - low, part - low + n)
    return mix(out + np.uint64(n)), starts


def chunks(batches: Iterator[pa.RecordBatch], column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold at most `most` bytes, and one text at least."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(sizes, done + most, "right")))
            yield batch.slice(at, upto - at)
            at = upto
