"""A byte-level language model by logistic context mixing.

Each byte is predicted bit by bit. For every context length a hashed table, at least
twice as large as the number of its contexts in the corpus, counts the bits that
followed the context; the counts' log-odds are combined by weights that
a gate selects by the bit's place and by how many contexts are known well. The weights
are learned online, pass by pass over the text, and a last table refines the mixed
prediction by what was observed at that level of confidence.

A prediction depends only on the preceding bytes, so each distinct run of bytes in a
slice of text is evaluated once for all its repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sentinela.llm.textarrays import text_bytes, text_sums

ORDERS = 4
# Never part of UTF-8: stands before a text's first byte and after its last.
EDGE = 255
LEVELS = 24
_KNOWN = 3
_DIRECT = 1 << 23


@dataclass
class Runs:
    """The distinct runs of ORDERS + 1 bytes that end at a byte or the end of a text."""

    bytes: np.ndarray  # one row per run, oldest byte first
    which: np.ndarray  # the run at each place
    offsets: np.ndarray  # each text's places

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Each run packed into an integer, and how often it occurs."""
        return self.bytes.astype(np.int64) @ (np.int64(1) << np.arange(0, 8 * (ORDERS + 1), 8)), np.bincount(self.which, minlength=len(self.bytes))


def unpack(runs: np.ndarray) -> np.ndarray:
    """The bytes of packed runs."""
    return (runs[:, None] >> np.arange(0, 8 * (ORDERS + 1), 8) & 255).astype(np.uint8)


def _numbered(codes: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """Number the distinct codes (below `size`) from 0."""
    if size > _DIRECT:
        distinct, numbers = np.unique(codes, return_inverse=True)
        return numbers, len(distinct)
    seen = np.zeros(size, bool)
    seen[codes] = True
    numbers = np.cumsum(seen, dtype=np.int32)
    numbers -= 1
    return numbers[codes], int(numbers[-1]) + 1


def find_runs(column: pa.Array) -> Runs:
    """Cut a slice of a text column into runs."""
    data, offsets = text_bytes(column)
    texts = np.arange(len(column))
    padded = np.full(len(data) + len(column) * (ORDERS + 1), EDGE, np.uint8)
    for start, end, shift in zip(offsets[:-1], offsets[1:], ORDERS + texts * (ORDERS + 1)):
        padded[start + shift : end + shift] = data[start:end]
    alphabet = np.zeros(256, bool)
    alphabet[padded] = True
    width = int(alphabet.sum())
    letters = (np.cumsum(alphabet, dtype=np.int32) - np.int32(1))[padded]
    numbers, size = letters, width
    for _ in range(ORDERS):
        kind = np.int32 if size * width < 1 << 31 else np.int64
        codes = numbers[:-1] * kind(width)
        codes += letters[len(letters) - len(codes) :]
        numbers, size = _numbered(codes, size * width)
    wanted = np.ones(len(numbers), bool)  # a run ends at each byte and end, not at the padding before a text
    starts = offsets[:-1] + texts * (ORDERS + 1)
    for step in range(ORDERS):
        wanted[(starts + step - ORDERS)[starts + step >= ORDERS]] = False
    which, count = _numbered(numbers[wanted], size)
    last = np.empty(count, np.int64)
    last[which] = np.flatnonzero(wanted)
    return Runs(padded[last[:, None] + np.arange(ORDERS + 1)], which, offsets + np.arange(len(offsets)))


def _cells(runs: np.ndarray) -> np.ndarray:
    """The hash of each run's contexts, shortest first, to which a bit's place is added."""
    context, out = np.zeros(len(runs), np.uint64), np.empty((ORDERS, len(runs)), np.uint64)
    for order in range(ORDERS):
        context = (context + runs[:, ORDERS - 1 - order] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        context ^= context >> np.uint64(29)
        out[order] = context
    return out


def table_bits(contexts: np.ndarray) -> np.ndarray:
    """The size of each context length's table, as a power of two, for so many contexts with a bit's place."""
    return np.ceil(np.log2(2 * np.maximum(contexts, 1))).astype(np.int64)


def _places(contexts: np.ndarray, node: np.ndarray, bits: np.ndarray) -> np.ndarray:
    hashed = (contexts + node) * np.uint64(0xD6E8FEB86659FD93) >> (64 - bits).astype(np.uint64)[:, None]
    return hashed.astype(np.int64) + (np.cumsum(1 << bits) - (1 << bits))[:, None]


def count_bits(runs: np.ndarray, repeats: np.ndarray, ones: np.ndarray, both: np.ndarray, bits: np.ndarray) -> None:
    """Add the bits that follow the contexts of runs (rows of bytes) to the tables, which lie one behind the other."""
    symbol = runs[:, ORDERS]
    contexts, node = _cells(runs), np.ones(len(symbol), np.uint64)
    for shift in range(7, -1, -1):
        bit = symbol >> shift & 1
        places = _places(contexts, node, bits)
        for row in places:
            np.add.at(both, row, repeats)
            np.add.at(ones, row[bit == 1], repeats[bit == 1])
        node = node * np.uint64(2) + bit


@dataclass
class MixingModel:
    """Bit counts of all contexts, the gated weights, and the counts that refine mixed predictions."""

    bits: np.ndarray  # the tables' sizes
    ones: np.ndarray
    both: np.ndarray
    weights: np.ndarray
    refined_ones: np.ndarray
    refined_both: np.ndarray

    @classmethod
    def start(cls, bits: np.ndarray, ones: np.ndarray, both: np.ndarray) -> MixingModel:
        gates = 8 * (ORDERS + 1)
        return cls(bits, ones, both, np.full((gates, ORDERS), 1.2 / ORDERS), np.zeros((gates, LEVELS)), np.zeros((gates, LEVELS)))

    def _inputs(self, contexts: np.ndarray, node: np.ndarray, shift: int, own: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Each context's log-odds and the gate; `own` bits are taken out of the counts once."""
        places = _places(contexts, node, self.bits)
        ones, both = self.ones[places].astype(np.float64), self.both[places].astype(np.float64)
        if own is not None:
            ones, both = np.maximum(ones - own, 0), np.maximum(both - 1, 0)
        odds = np.log((ones + 0.05) / (np.maximum(both - ones, 0) + 0.05))
        return odds, (both >= _KNOWN).sum(axis=0) * 8 + shift

    def learn(self, runs: np.ndarray, repeats: np.ndarray, rate: float = 0.02, batch: int = 4096) -> None:
        """Online steps of the weights on runs that the counts include, and of the refining table."""
        for start in range(0, len(runs), batch):
            part, times = runs[start : start + batch], repeats[start : start + batch]
            symbol, contexts, node = part[:, ORDERS], _cells(part), np.ones(len(part), np.uint64)
            for shift in range(7, -1, -1):
                bit = symbol >> shift & 1
                odds, gate = self._inputs(contexts, node, shift, bit)
                mixed = np.clip((self.weights[gate].T * odds).sum(axis=0), -12, 12)
                chance = 1 / (1 + np.exp(-mixed))
                total = np.bincount(gate, times, len(self.weights)) + 1e-9
                for order in range(ORDERS):
                    self.weights[:, order] += rate * np.bincount(gate, times * (bit - chance) * odds[order], len(self.weights)) / total
                level = gate * LEVELS + _level(mixed)
                self.refined_ones += np.bincount(level, times * bit, self.refined_ones.size).reshape(self.refined_ones.shape)
                self.refined_both += np.bincount(level, times, self.refined_both.size).reshape(self.refined_both.shape)
                node = node * np.uint64(2) + bit

    def log10_chances(self, runs: Runs) -> np.ndarray:
        """Each text's log10 probability, its end included."""
        symbol, contexts = runs.bytes[:, ORDERS], _cells(runs.bytes)
        node, total = np.ones(len(symbol), np.uint64), np.zeros(len(symbol))
        for shift in range(7, -1, -1):
            bit = symbol >> shift & 1
            odds, gate = self._inputs(contexts, node, shift, None)
            mixed = np.clip((self.weights[gate].T * odds).sum(axis=0), -12, 12)
            chance, level = 1 / (1 + np.exp(-mixed)), _level(mixed)
            refined = (self.refined_ones[gate, level] + 20 * chance) / (self.refined_both[gate, level] + 20)
            chance = np.clip((chance + refined) / 2, 1e-6, 1 - 1e-6)
            total += np.log10(np.where(bit == 1, chance, 1 - chance))
            node = node * np.uint64(2) + bit
        return text_sums(total[runs.which], runs.offsets)


def _level(mixed: np.ndarray) -> np.ndarray:
    return np.minimum((mixed + 12) * (LEVELS / 24), LEVELS - 1).astype(np.int64)
