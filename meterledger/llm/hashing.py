"""Word hashes of whole texts, computed a block of bytes at a time with numpy.

Operators that look at every word of a corpus read the text column as Arrow
batches and hash all words of a batch with a handful of vector operations, so
no Python object is made per word.  The hash of a word depends on its bytes
alone: it is the same in every task, process and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multiplier of the polynomial hash (2^64 / golden ratio) and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes of text hashed at a time; bounds the memory of the 8-byte work arrays.
BLOCK = 1 << 20
# Bytes of text handed out together by text_blocks.
ROWS_BLOCK = 4 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Bytes of a word: anything but ASCII white space.
NOT_SPACE = ~SPACE

_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(lower: bool) -> np.ndarray:
    """A 64-bit value for each byte; with ``lower``, A-Z take the values of a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(BASE))


EXACT, LOWERED = byte_values(False), byte_values(True)


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, for at least ``size`` bytes."""
    if not _powers or len(_powers[0]) <= size:
        length = max(size, BLOCK) + 1
        tables = []
        for factor in (BASE, INVERSE):
            steps = np.full(length, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers


def _hash_runs(take, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the runs ``starts[i]:ends[i]``; ``take(a, b)`` gives the values of items a to b."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + BLOCK, side="right")))
        high = ends[last - 1]
        powers, inverses = _power_tables(int(high - low))
        sums = np.zeros(int(high - low) + 1, dtype=np.uint64)
        np.cumsum(take(low, high) * powers[:high - low], out=sums[1:])
        at = starts[first:last] - low
        out[first:last] = (sums[ends[first:last] - low] - sums[at]) * inverses[at]
        first = last
    return mix(out + (ends - starts).astype(np.uint64))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """64-bit hashes of the byte ranges ``starts[i]:ends[i]``, both in ascending order."""
    return _hash_runs(lambda a, b: values[data[a:b]], starts, ends)


def hash_sequences(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of 64-bit items, with ``starts`` and ``ends`` both in ascending order."""
    return _hash_runs(lambda a, b: items[a:b], starts, ends)


def token_ranges(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``member`` bytes; no run crosses a text boundary in ``offsets``."""
    inside = member[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[offsets] = True
    at = np.flatnonzero(edge)
    keep = inside[at[:-1]]
    return at[:-1][keep], at[1:][keep]


def text_blocks(texts: pa.Array, limit: int = ROWS_BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields the first row, the text boundaries (one more than there are rows)
    and the UTF-8 bytes.  A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        stop = min(stop, len(texts))
        yield row, bounds[row:stop + 1] - bounds[row], data[bounds[row]:bounds[stop]]
        row = stop


def words_of(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = NOT_SPACE,
             values: np.ndarray = LOWERED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block and, per text, where its words start in them."""
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    starts, ends = token_ranges(data, offsets, member)
    return hash_ranges(data, starts, ends, values), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; of all words together where there are fewer."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(BASE) + words[k:len(words) - size + 1 + k])
    return out


def without_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """``text`` without the byte ranges ``starts[i]:ends[i]``, which may overlap."""
    marks = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(marks, starts, 1)
    np.add.at(marks, ends, -1)
    return np.frombuffer(text, dtype=np.uint8)[np.cumsum(marks[:-1]) == 0].tobytes()
