"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

Texts stay in the column's own UTF-8 buffer. A *byte class* (256 flags) says
which bytes belong to words; a word is a longest run of such bytes inside one
text. Words and windows of consecutive words get 64-bit hashes; a caller that
must rule out chance matches takes two of them with different seeds.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_HASH_SLICE = 1 << 19


def byte_class(excluded: bytes) -> np.ndarray:
    """Flags of all bytes that are not in ``excluded``."""
    flags = np.ones(256, dtype=bool)
    flags[list(excluded)] = False
    return flags


# Everything but ASCII white space: [^\x20\x09-\x0D]
VISIBLE = byte_class(bytes([0x20, *range(0x09, 0x0E)]))
# Letters, digits and every non-ASCII byte: [^\x00-\x2F\x3A-\x60\x7B-\x7F] once A-Z are lower case
ALPHANUMERIC = byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _powers_for(base: int, size: int) -> np.ndarray:
    """Powers of an odd base modulo 2^64; sizes are rounded up so that few tables exist."""
    return _powers(base, 1 << max(10, int(size).bit_length()))[:size]


_BYTE_BASE = 0x9E3779B97F4A7C15
_BYTE_INVERSE = pow(_BYTE_BASE, -1, 1 << 64)
_WORD_BASE = 0xD6E8FEB86659FD93
_WORD_INVERSE = pow(_WORD_BASE, -1, 1 << 64)
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the bounds of its texts in them; null texts are empty."""
    column = column.cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    size = int(bounds[-1] - bounds[0])
    if not size:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    return np.frombuffer(data, np.uint8, size, int(bounds[0])), bounds - bounds[0]


@dataclass
class Words:
    """Words of a batch: byte bounds of each, and the first word of each text (one more at the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """One 64-bit hash per word, of its bytes alone."""
        out = np.empty(len(self.starts), np.uint64)
        lo = 0
        while lo < len(out):
            origin = int(self.starts[lo])
            hi = max(lo + 1, int(np.searchsorted(self.ends, origin + _HASH_SLICE, "right")))
            stop = int(self.ends[hi - 1])
            codes = _BYTE_CODES[self.data[origin:stop]]
            codes *= _powers_for(_BYTE_BASE, len(codes))
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes, out=sums[1:])
            at = self.starts[lo:hi] - origin
            out[lo:hi] = (sums[self.ends[lo:hi] - origin] - sums[at]) * _powers_for(_BYTE_INVERSE, len(sums))[at]
            lo = hi
        return mix(out + np.uint64(mixed_seed(seed)))


def mixed_seed(seed: int) -> int:
    return (seed + 1) * 0xA0761D6478BD642F % (1 << 64)


def find_words(data: np.ndarray, bounds: np.ndarray, flags: np.ndarray) -> Words:
    """All words of the texts that ``bounds`` delimits in ``data``."""
    inside = flags[data]
    if not len(data):
        return Words(data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64))
    edges = bounds[:-1][bounds[:-1] < len(data)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = bounds[1:][np.diff(bounds) > 0] - 1
    closes[lasts] = inside[lasts]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def window_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash for each run of ``size`` consecutive entries of ``words`` (word hashes).

    Entry i covers words i to i + size - 1; runs that cross into another text
    must be masked by the caller (see :func:`window_starts`).
    """
    if len(words) < size:
        return np.zeros(0, np.uint64)
    terms = mix(words + np.uint64(mixed_seed(seed))) * _powers_for(_WORD_BASE, len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    n = len(words) - size + 1
    return mix((sums[size:] - sums[:n]) * _powers_for(_WORD_INVERSE, len(sums))[:n])


def window_starts(firsts: np.ndarray, size: int) -> np.ndarray:
    """Flags, one per word, of the words at which a window of ``size`` words fits into its text."""
    n = int(firsts[-1])
    change = np.zeros(n + 1, np.int64)
    counts = np.diff(firsts)
    long = counts >= size
    np.add.at(change, firsts[:-1][long], 1)
    np.add.at(change, firsts[1:][long] - size + 1, -1)
    return np.cumsum(change[:-1]) > 0


def covered(starts: np.ndarray, sizes: np.ndarray | int, n: int) -> np.ndarray:
    """Flags of the ``n`` words that lie in a window starting at one of ``starts``."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1].astype(np.int64)
    change -= np.bincount(np.asarray(starts) + sizes, minlength=n + 1)[: n + 1]
    return np.cumsum(change[:-1]) > 0


def release_memory() -> None:
    """Give memory that Arrow and the C library keep for later back to the system.

    A worker process outlives its task and shares the executor's memory with the tasks after it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, with unused memory given back after each."""
    for batch in batches:
        yield batch
        del batch
        release_memory()


def text_slices(bounds: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges of texts of at most ``most`` bytes each; a longer text stands alone."""
    out, lo, n = [], 0, len(bounds) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + most, "right")) - 1)
        out.append((lo, min(hi, n)))
        lo = hi
    return out
