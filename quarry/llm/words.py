"""Words and word windows of Arrow text columns, as numpy arrays of hashes.

A word is a maximal run of bytes other than the six ASCII white-space characters.
UTF-8 never uses those bytes inside a longer character, so the texts are cut
without decoding them.  Every function works on whole columns of an Arrow batch;
``text_slices`` keeps the arrays small however long the texts are.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 | 5
_POSITION_KEYS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def return_memory() -> None:
    """Give freed memory back to the system: Python workers outlive their stage, and others need the room."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # other C libraries do it by themselves
        trim(0)


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, one row at least."""
    _, ends = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
    return_memory()


def runs(inside: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every run of bytes that are ``inside``, and the number of runs before each text (n + 1 values).

    Runs never go on from one text into the next.
    """
    padded = np.concatenate(([False], inside, [False]))
    borders = np.zeros(len(inside) + 1, bool)
    borders[ends] = True
    starts = np.flatnonzero(padded[1:] & (~padded[:-1] | borders))
    stops = np.flatnonzero(padded[:-1] & (~padded[1:] | borders))
    return starts, stops, np.searchsorted(starts, ends)


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words before each text (n + 1 values)."""
    return runs(~_SPACES[data], ends)


def lower_runs(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.LargeStringArray:
    """The runs that ``runs`` found as strings, with A-Z in small letters."""
    borders = np.concatenate(([0], np.cumsum(stops - starts)))
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(borders), pa.py_buffer(LOWER[data[inside]]))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``lower`` folds A-Z first.

    Each is a polynomial over random byte codes, taken as a reduction over the
    span, so that one pass over the bytes serves all spans.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = stops - starts
    codes = _BYTE_CODES[LOWER] if lower else _BYTE_CODES
    place = np.arange(int(stops[-1] - starts[0]), dtype=np.int64)
    first = starts - starts[0]
    place -= np.repeat(first, np.diff(np.append(first, len(place))))
    values = codes[data[starts[0]:stops[-1]]] * _powers(int(place.max()) + 1)[place]
    edges = np.column_stack((first, np.minimum(first + lengths, len(values) - 1))).ravel()
    sums = np.add.reduceat(values, edges)[::2]
    if first[-1] + lengths[-1] == len(values) and edges[-1] != edges[-2]:
        sums[-1:] += values[-1:]
    return mix(sums ^ (lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` neighbouring word hashes: entry i covers words i to i + size - 1."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += mix(words[i:i + n] ^ _POSITION_KEYS[i % 64]) * _POSITION_KEYS[(i + 7) % 64]
    return mix(total)


def shingles(column: pa.Array, size: int = 5, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of each text and the number before each text (n + 1 values).

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.  Repeats within a text are kept.
    """
    data, ends = text_buffer(column)
    starts, stops, first = word_spans(data, ends)
    words = span_hashes(data, starts, stops, lower)
    counts = np.diff(first)
    full = window_hashes(words, size)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    before = np.concatenate(([0], np.cumsum(n)))
    out = np.zeros(before[-1], np.uint64)
    inside = np.arange(before[-1]) - np.repeat(before[:-1], n) + np.repeat(first[:-1], n)
    whole = np.repeat(counts >= size, n)
    out[whole] = full[inside[whole]]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            group = words[first[short][:, None] + np.arange(length)]
            total = np.full(len(short), length, np.uint64)
            for i in range(length):
                total = mix(total ^ group[:, i]) * _POSITION_KEYS[i]
            out[before[short]] = mix(total)
    return out, before
