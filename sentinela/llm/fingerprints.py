"""Document fingerprints: one-permutation MinHash with optimal densification.

Each five-word shingle is hashed once. The hash's top bits choose a bin and each
bin keeps its smallest hash. An empty bin borrows from a bin with shingles, found
by a fixed random probing order of its own, which keeps the chance that two texts
agree in a bin equal to the Jaccard similarity of their shingle sets. Only the low
bits of each bin are stored; `likeness` corrects for their chance agreement.

Letter case (A-Z) and the kind of white space do not matter. Null and empty texts,
and texts of white space alone, have the empty fingerprint: it is like itself (1.0)
and unlike every other (0.0). A text of fewer than five words is one shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.llm.textarrays import column_words, mix, shingles, sliced, text_bytes

WORDS = 5
BINS = 256
BITS = 4


def _probing_order(bins: int) -> np.ndarray:
    """For each bin, all bins in an order of its own."""
    rng = np.random.default_rng(bins)
    return np.argsort(rng.random((bins, bins)), axis=1)


def _densify(smallest: np.ndarray, empty: np.ndarray) -> None:
    """Fill the empty bins of texts that have shingles, by the first filled bin of each bin's probing order."""
    bins = smallest.shape[1]
    order = _probing_order(bins)
    rows, columns = np.nonzero(empty & ~empty.all(axis=1, keepdims=True))
    for step in range(bins):
        if not len(rows):
            return
        donors = order[columns, step]
        found = ~empty[rows, donors]
        smallest[rows[found], columns[found]] = smallest[rows[found], donors[found]]
        rows, columns = rows[~found], columns[~found]


def _fingerprints(column: pa.Array, bins: int, bits: int) -> pa.Array:
    hashes, offsets = shingles(column_words(column), WORDS)
    texts = np.repeat(np.arange(len(column)), np.diff(offsets))
    slots = texts * bins + (hashes >> np.uint64(64 - bins.bit_length() + 1)).astype(np.int64)
    smallest = np.full(len(column) * bins, np.iinfo(np.uint64).max)
    np.minimum.at(smallest, slots, hashes)
    smallest = smallest.reshape(-1, bins)
    _densify(smallest, smallest == np.iinfo(np.uint64).max)
    # Bits of their own for each bin keep chance agreements independent where bins share a shingle.
    low = mix(smallest + np.arange(bins, dtype=np.uint64)) & np.uint64((1 << bits) - 1)
    low = low.astype(np.uint8)
    if bits == 4:
        low = low[:, ::2] << 4 | low[:, 1::2]
    return pa.array([row.tobytes().hex() if n else "" for row, n in zip(low, np.diff(offsets))], pa.string())


def fingerprint(text: Column | str, bins: int = BINS, bits: int = BITS) -> Column:
    """The fingerprint of a text column as lowercase hex, `bits` (4 or 8) for each of `bins` (a power of two) bins."""
    if bits not in (4, 8) or bins < 2 or bins & (bins - 1):
        raise ValueError("bits is 4 or 8 and bins a power of two")

    @F.arrow_udf("string")
    def hashed(column: pa.Array) -> pa.Array:
        return sliced(lambda part: _fingerprints(part, bins, bits), column, pa.string(), limit=1 << 20)

    return hashed(text)


def likeness(left: Column | str, right: Column | str, bits: int = BITS) -> Column:
    """The estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints of equal shape."""
    digits, chance = bits // 4, 0.5**bits

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a))
        (x, x_at), (y, y_at) = text_bytes(a), text_bytes(b)
        sizes = np.diff(x_at)
        out[(sizes == 0) & (np.diff(y_at) == 0)] = 1.0
        both = np.flatnonzero((sizes > 0) & (np.diff(y_at) == sizes))
        if len(both):
            span = np.arange(sizes[both[0]])
            equal = x[x_at[both, None] + span] == y[y_at[both, None] + span]
            agree = equal.reshape(len(both), -1, digits).all(axis=2).mean(axis=1)
            out[both] = np.clip((agree - chance) / (1 - chance), 0.0, 1.0)
        return pa.array(out)

    return compared(left, right)
