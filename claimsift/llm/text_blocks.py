"""Words of whole batches of texts as numpy arrays, for use inside Spark tasks.

Splitting and hashing run over the bytes of many texts at once, so a task needs
no Python object per word.  Every hash is 64 bits wide and the same on every
machine and in every run.  A null text has no words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # text handled at once inside a task, which takes some 60 times as much memory; a longer single text is handled whole

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Every byte but space and the five control characters from tab to carriage return.
NON_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: ASCII digits and letters, and every byte of a character beyond ASCII.
ALPHANUMERIC = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122))
#: Thai to Burmese, Khmer, kana and ideographs.
UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF))

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so equal outputs mean equal inputs."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and of its inverse."""
    if len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


class Words(NamedTuple):
    """All words of a batch in order: their texts' row numbers, byte ranges and hashes."""

    text: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    bounds: np.ndarray  # words of row r are bounds[r]:bounds[r + 1]


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task function ``run``, handing its memory back to the system at the end.

    Spark keeps a task's Python process for later tasks, beside which free but unreturned
    memory would go on counting against the executor.
    """
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        _POWERS.update(up=np.ones(1, np.uint64), down=np.ones(1, np.uint64))
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return tidied


def sliced(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``limit`` bytes of text, or one row where a text is longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < batch.num_rows:
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(first, last - first)
        first = last


def unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts written without spaces begin and end, in UTF-8 bytes."""
    at = np.flatnonzero(data >= 0xE0)
    at = at[at + 2 < len(data)] if len(at) and at[-1] + 2 >= len(data) else at
    lead, second, third = (data[at + k].astype(np.int32) for k in range(3))
    code = (lead & 15) << 12 | (second & 63) << 6 | third & 63
    single = np.zeros(len(at), bool)
    for low, high in UNSPACED:
        single |= (code >= low) & (code <= high)
    wide = lead >= 0xF0
    single = np.where(wide, (lead == 0xF0) & (second >= 0xA0), single)  # the planes of rare ideographs
    return np.concatenate([at[single], (at + 3 + wide)[single]])


def words_of(texts: pa.Array, is_word: np.ndarray, *, split_unspaced: bool = False) -> Words:
    """Lower-case ASCII letters and take the longest runs of bytes for which ``is_word`` holds.

    With ``split_unspaced``, each character of a script written without spaces is a word.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else _BYTES[:0].astype(np.uint8)
    offsets = offsets - offsets[0]
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = np.concatenate([offsets, unspaced(data)]) if split_unspaced else offsets
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = LOWER[data]
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[text] * up[:-1], dtype=np.uint64, out=sums[1:])
    key = mix((sums[end] - sums[start]) * down[start])
    bounds = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return Words(text, row, start, end, key, bounds)


def shingle_sets(texts: pa.Array, is_word: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text its distinct shingles of ``size`` words as sorted hashes.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words = words_of(texts, is_word)
    up, _ = powers(size)
    n = len(words.key)
    shingles = np.zeros(max(0, n - size + 1), np.uint64)
    for i in range(size if n >= size else 0):
        shingles += words.key[i:i + len(shingles)] * up[i]
    shingles = mix(shingles)
    sets = []
    for lo, hi in zip(words.bounds[:-1], words.bounds[1:]):
        if hi - lo >= size:
            sets.append(np.unique(shingles[lo:hi - size + 1]))
        elif hi > lo:
            short = (words.key[lo:hi] * up[:hi - lo]).sum(dtype=np.uint64)
            sets.append(mix(np.array([short + np.uint64(hi - lo)], np.uint64)))
        else:
            sets.append(shingles[:0])
    return sets
