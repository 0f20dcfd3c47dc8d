"""Words and shingles of text columns as hashed numpy arrays.

Texts reach Python as Arrow string arrays. These helpers read the UTF-8 bytes in
place, so a column is tokenised and hashed by a few vectorised passes, with no
Python object per text or word. Columns are worked off in slices of a few
megabytes, which bounds the memory of a task whatever the length of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _letters(separators: bytes | None, keep: str | None = None) -> np.ndarray:
    """One random odd value per byte; 0 for bytes that end a word. A-Z count as a-z."""
    values = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    if separators is not None:
        values[list(separators)] = 0
    if keep is not None:
        values[[b for b in range(128) if chr(b) not in keep]] = 0
    return values


# Words are runs of anything but white space (0x20 and 0x09 to 0x0D).
SPACED = _letters(b" \t\n\x0b\x0c\r")
# Words are runs of letters; every character beyond ASCII counts as one.
ALPHABETIC = _letters(None, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
# The same with ASCII digits.
ALPHANUMERIC = _letters(None, "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


class Words(NamedTuple):
    """Hashes of all words in order; text i has those from offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose output bits depend on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; null reads as empty."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a column with at most `limit` bytes of text, or one longer text."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield column.slice(start, end - start)
        start = end


def sliced(function: Callable[[pa.Array], pa.Array], column: pa.Array, kind: pa.DataType, limit: int = SLICE_BYTES) -> pa.Array:
    """Apply a function of a text column to slices of it and join the results."""
    parts = [function(part) for part in slices(column, limit)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least `size` of each."""
    if not _powers or len(_powers[0]) < size:
        size = max(size, _CHUNK + 1)
        _powers[:] = [np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(size - 1, base, np.uint64))))
                      for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = SPACED) -> Words:
    """Hash every word of the texts that `text_bytes` returned."""
    found, places, start = [], [], 0
    while start < len(data):
        size = _CHUNK
        while True:  # end behind a separator, unless a single word is longer than the chunk
            values = letters[data[start : start + size]]
            if start + size >= len(data):
                break
            gaps = np.flatnonzero(values[-65536:] == 0)
            if len(gaps):
                values = values[: len(values) - min(65536, len(values)) + gaps[-1] + 1]
                break
            size *= 2
        inside = values != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        low, high = np.searchsorted(offsets, (start + 1, start + len(values)))
        border = offsets[low:high] - start  # texts meet here without a separator
        first[border] |= inside[border]
        last[border - 1] |= inside[border - 1]
        begin, end = np.flatnonzero(first), np.flatnonzero(last)
        power, inverse = _power_tables(len(values))
        values *= power[: len(values)]
        np.cumsum(values, out=values)
        before = np.where(begin > 0, values[begin - 1], np.uint64(0)) if len(begin) else values[:0]
        found.append(mix((values[end] - before) * inverse[begin]))
        places.append(begin + start)
        start += len(values)
    if not found:
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    return Words(np.concatenate(found), np.searchsorted(np.concatenate(places), offsets))


def column_words(column: pa.Array, letters: np.ndarray = SPACED) -> Words:
    """The hashed words of a (sliced) text column."""
    return split_words(*text_bytes(column), letters)


def shingles(words: Words, width: int) -> Words:
    """Hashes of all runs of `width` words; a text with fewer words is one shingle, one without words has none."""
    hashes, offsets = words
    total = len(hashes)
    if not total:
        return words
    counts = np.diff(offsets)
    factor = [np.uint64(pow(_BASE, i + 1, 1 << 64)) for i in range(width)]
    out = np.zeros(total, np.uint64)
    valid = np.zeros(total, bool)
    if total >= width:
        for i in range(width):
            out[: total - width + 1] += hashes[i : total - width + 1 + i] * factor[i]
        ends = np.repeat(offsets[1:], counts)
        valid = np.arange(total) + width <= ends
    for size in range(1, width):
        begin = offsets[:-1][counts == size]
        if len(begin):
            out[begin] = sum((hashes[begin + i] * factor[i] for i in range(size)), np.uint64(size))
            valid[begin] = True
    kept = np.concatenate(([0], np.cumsum(valid)))
    return Words(mix(out[valid]), kept[offsets])


def distinct(words: Words) -> Words:
    """Each text's distinct hashes in ascending order."""
    hashes, offsets = words
    sets = [np.unique(hashes[a:b]) if b - a > 1 else hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return Words(np.concatenate([*sets, hashes[:0]]), np.concatenate(([0], np.cumsum(sizes))))


def text_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's values; 0 for a text without any."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)))
    return total[offsets[1:]] - total[offsets[:-1]]
