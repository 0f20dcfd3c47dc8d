"""Benchmark decontamination by latent semantic retrieval.

Documents are cut into overlapping passages, weighted by TF-IDF over the benchmark's
words. A randomised singular value decomposition of all passages, started from the
benchmark's own vectors, gives a latent space in which words that keep the same company
lie close. Passages near a benchmark item by cosine are candidates, which paraphrases
also are. The space keeps all directions of the items themselves, so no item is further
from a passage than by its plain TF-IDF cosine, and word-for-word copies are looked up
by their first words besides. A candidate is a leak if its words share a long enough common subsequence
with the item, or a shorter one that includes the item's answer.

Texts and items are compared in lower case, in every alphabet that has one.
Tasks add up word counts and sketches of fixed size; no passage leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.textarrays import Words, column_words, shingles, sliced, slices

COSINE = 0.3
# Shares of an item's words in the common subsequence that make a leak: alone, or with the answer.
OVERLAP, OVERLAP_WITH_ANSWER = 0.75, 0.5
# Words in more than this share of the half passages don't take part in the search, but for each item's rarest.
COMMON, RAREST = 0.05, 8
LEAST_WORDS = 8
# Shorter items are looked for word for word only, from so many words on; still shorter ones occur by chance.
LEAST_SHORT = 4
# A block holds so many items at most, the longest with no more than twice the words of the shortest.
ITEMS = 200
# Latent directions beyond those of the items, as a share of the number of items.
BEYOND = 0.28
# So many items are searched for in one pass over the documents.
PASS_ITEMS = 1000
_SLICE = 1 << 20
# So many rows of a group are added up before the next run of it begins.
_RUN = 32


@dataclass
class Benchmark:
    """A block of benchmark items as hashed words, and what the search learns about their vocabulary."""

    ids: list[int]
    items: list[np.ndarray]
    answers: list[np.ndarray]
    words: np.ndarray  # the distinct words, ascending
    half: int  # a passage is two halves of so many words
    idf: np.ndarray
    space: np.ndarray  # latent vector of each word, idf included
    vectors: np.ndarray  # unit latent vector of each item

    @cached_property
    def shelves(self) -> tuple[np.ndarray, np.uint64, int]:
        """Where the words with the same leading bits begin in `words`, by how many bits to shift for those, and how many words share them at most."""
        bits = min(len(self.words).bit_length() + 4, 20)
        shift = np.uint64(64 - bits)
        begins = np.searchsorted(self.words, np.arange(1 << bits, dtype=np.uint64) << shift)
        return np.minimum(begins, len(self.words) - 1), shift, int(np.diff(begins, append=len(self.words)).max())

    def places(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The benchmark words in texts: their place in `words`, the half passage they are in, and each text's first half."""
        counts = np.diff(words.offsets)
        halves = np.concatenate(([0], np.cumsum(-(-counts // self.half))))
        begins, shift, most = self.shelves
        known = begins[(words.hashes >> shift).view(np.int64)]
        for _ in range(most - 1):
            known += (self.words[known] < words.hashes) & (known < len(self.words) - 1)
        hits = np.flatnonzero(self.words[known] == words.hashes)
        text = np.repeat(np.arange(len(counts)), counts)[hits]
        return known[hits], halves[text] + (hits - words.offsets[text]) // self.half, halves


def read_benchmark(rows: list, columns: tuple[str, str, str | None]) -> list[Benchmark]:
    """Blocks of items of at least LEAST_WORDS words; the answer is a column or else the item's last sentence."""
    key, text, answer = columns
    rows = [row for row in rows if row[text]]
    items = column_words(pa.array([row[text] for row in rows], pa.string()))
    given = [row[answer] if answer else row[text].rstrip(" \n.!?").replace("\n", " ").rpartition(". ")[2] for row in rows]
    answers = column_words(pa.array(given, pa.string()))

    def cut(words: Words, i: int) -> np.ndarray:
        return words.hashes[words.offsets[i] : words.offsets[i + 1]]

    sizes = np.diff(items.offsets)
    blocks: list[list[int]] = []
    for i in np.argsort(sizes, kind="stable").tolist():
        if sizes[i] < LEAST_WORDS:
            continue
        if not blocks or len(blocks[-1]) == ITEMS or sizes[i] > 2 * sizes[blocks[-1][0]]:
            blocks.append([])
        blocks[-1].append(i)
    empty, found = np.empty((0, 0), np.float32), []
    for kept in blocks:
        words = [cut(items, i) for i in kept]
        found.append(Benchmark([rows[i][key] for i in kept], words, [cut(answers, i) for i in kept], np.unique(np.concatenate(words)), len(words[-1]), np.empty(0), empty, empty))
    return found


def _sums(rows: np.ndarray, picked: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    """Sum the picked rows by group; groups are ascending.

    Groups are cut into runs, and the first rows of all runs are added at once, then the second
    ones and so on, the longest runs first, so that those with a next row stay together.
    """
    out = np.zeros((size, rows.shape[1]), np.float32)
    if not len(picked):
        return out
    begins = np.flatnonzero(np.diff(groups, prepend=-1))
    nth = np.arange(len(groups)) - np.repeat(begins, np.diff(begins, append=len(groups)))
    starts = np.flatnonzero(nth % _RUN == 0)
    lengths = np.diff(starts, append=len(groups))
    order = np.argsort(-lengths, kind="stable")
    runs, having = starts[order], len(starts) - np.cumsum(np.bincount(lengths))
    total = rows[picked[runs]]
    for i in range(1, len(having) - 1):
        total[: having[i]] += rows[picked[runs[: having[i]] + i]]
    if len(runs) > len(begins):
        return _sums(total, np.argsort(order), groups[starts], size)
    out[groups[runs]] = total
    return out


def _learn_weights(docs: DataFrame, benches: list[Benchmark]) -> None:
    """Inverse frequencies of each block's words over all half passages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(bench.words) + 1, np.int64) for bench in benches]
        for batch in batches:
            for part in slices(batch.column(0), _SLICE):
                words = column_words(part)
                for bench, total in zip(benches, totals):
                    terms, halves, firsts = bench.places(words)
                    held = np.sort(halves * len(bench.words) + terms)
                    total[:-1] += np.bincount(held[np.diff(held, prepend=-1) > 0] % len(bench.words), minlength=len(bench.words))
                    total[-1] += firsts[-1]
        total = np.concatenate(totals)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    rows = docs.select(F.lower("text")).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    ends = np.cumsum([len(bench.words) + 1 for bench in benches])
    seen = np.zeros(ends[-1])
    seen[rows["word"].to_numpy()] = rows["n"].to_numpy()
    for bench, counts in zip(benches, np.split(seen, ends[:-1])):
        share = counts[:-1] / max(counts[-1], 1)
        searched = share <= COMMON
        for item in bench.items:
            terms = np.unique(np.searchsorted(bench.words, item))
            searched[terms[np.argsort(share[terms], kind="stable")[:RAREST]]] = True
        bench.idf = np.where(searched, np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 1, 0).astype(np.float32)


def _item_vectors(bench: Benchmark) -> np.ndarray:
    """The TF-IDF vectors of the items, one column each."""
    items = np.zeros((len(bench.words), len(bench.items)), np.float32)
    for i, words in enumerate(bench.items):
        np.add.at(items[:, i], np.searchsorted(bench.words, words), 1)
    return items * bench.idf[:, None]


def _unit(columns: np.ndarray) -> np.ndarray:
    return columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-9)


def _directions(columns: np.ndarray) -> np.ndarray:
    """The left singular vectors that matter, strongest first."""
    directions, strength, _ = np.linalg.svd(columns, full_matrices=False)
    return directions[:, : max(1, int((strength > 1e-3 * strength[0]).sum()))]


def _learn_space(docs: DataFrame, benches: list[Benchmark]) -> None:
    """The items' own directions and the strongest right singular vectors of the passages beyond them, from one pass."""
    starts = [_unit(_item_vectors(bench)) for bench in benches]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted = [start * bench.idf[:, None] for start, bench in zip(starts, benches)]
        totals = [np.zeros(start.shape, np.float32) for start in starts]
        for batch in batches:
            for part in slices(batch.column(0), _SLICE // 4):
                words = column_words(part)
                for bench, weights, total in zip(benches, weighted, totals):
                    terms, halves, firsts = bench.places(words)
                    useful = bench.idf[terms] > 0
                    terms, halves = terms[useful], halves[useful]
                    passages = _passages(_sums(weights, terms, halves, firsts[-1]), firsts)
                    around = passages.copy()
                    around[1:] += passages[:-1]
                    around[firsts[1:-1][firsts[1:-1] < firsts[-1]]] = passages[firsts[1:-1][firsts[1:-1] < firsts[-1]]]
                    order = np.argsort(terms, kind="stable")
                    total += _sums(around, halves[order], terms[order], len(bench.words))
        total = np.concatenate([(total * bench.idf[:, None]).ravel() for total, bench in zip(totals, benches)])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.float64))], ["place", "value"])

    rows = docs.select(F.lower("text")).mapInArrow(sketch, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    ends = np.cumsum([start.size for start in starts])
    sums = np.zeros(ends[-1], np.float32)
    sums[rows["place"].to_numpy()] = rows["value"].to_numpy()
    for bench, start, seen in zip(benches, starts, np.split(sums, ends[:-1])):
        own = _directions(start)
        seen = _unit(seen.reshape(start.shape))
        beyond = _directions(seen - own @ (own.T @ seen))[:, : int(np.ceil(BEYOND * len(bench.items)))]
        directions = np.linalg.qr(np.hstack([own, beyond]))[0]
        bench.space = (directions * bench.idf[:, None]).astype(np.float32)
        bench.vectors = _unit(directions.T @ _item_vectors(bench)).T


def _passages(halves: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Add to each half passage the one that follows in its text."""
    out = halves.copy()
    out[:-1] += halves[1:]
    ends = firsts[1:][np.diff(firsts) > 0] - 1
    out[ends] = halves[ends]
    return out


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """The length of the longest common subsequence, with the item's words as the bits of an integer."""
    at: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        at[word] = at.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in words.tolist():
        if match := at.get(word):
            same = row & match
            row = (row + same | row - same) & full
    return len(item) - row.bit_count()


def _leak(bench: Benchmark, item: int, words: np.ndarray) -> float:
    """The largest share of an item's words in order within a stretch little longer than the item, or 0 if that is no leak."""
    wanted, answer = bench.items[item], bench.answers[item]
    width, best = len(wanted) * 5 // 4 + 2, 0.0
    if common_subsequence(wanted, words) < OVERLAP_WITH_ANSWER * len(wanted):
        return 0.0
    for start in range(0, max(1, len(words) - width + len(wanted) // 4 + 1), max(1, len(wanted) // 4)):
        stretch = words[start : start + width]
        share = common_subsequence(wanted, stretch) / len(wanted)
        if share >= OVERLAP or share >= OVERLAP_WITH_ANSWER and len(answer) > 1 and common_subsequence(answer, stretch) == len(answer):
            best = max(best, share)
    return best


def _first_words(benches: list[Benchmark]) -> dict[int, list[tuple[int, int]]]:
    """The items, as block and place in it, by the hash of their first LEAST_WORDS words."""
    found: dict[int, list[tuple[int, int]]] = {}
    for block, bench in enumerate(benches):
        for i, item in enumerate(bench.items):
            start = shingles(Words(item[:LEAST_WORDS], np.array([0, LEAST_WORDS])), LEAST_WORDS).hashes[0]
            found.setdefault(int(start), []).append((block, i))
    return found


def _add_copies(words: Words, benches: list[Benchmark], starts: dict[int, list[tuple[int, int]]], found: list[dict]) -> None:
    """Add the items that texts hold word for word."""
    runs = shingles(words, LEAST_WORDS)
    wanted = np.sort(np.fromiter(starts, np.uint64, len(starts)))
    hits = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, runs.hashes), len(wanted) - 1)] == runs.hashes)
    for hit, text in zip(hits.tolist(), (np.searchsorted(runs.offsets, hits, "right") - 1).tolist()):
        begin = words.offsets[text] + hit - runs.offsets[text]
        for block, i in starts[int(runs.hashes[hit])]:
            item = benches[block].items[i]
            if np.array_equal(item, words.hashes[begin : min(begin + len(item), words.offsets[text + 1])]):
                found[text][block, i] = 1.0


def _add_altered(words: Words, bench: Benchmark, block: int, found: list[dict]) -> None:
    """Add the items of a block that are near a passage in the latent space and share enough words with it in order."""
    terms, halves, firsts = bench.places(words)
    useful = bench.idf[terms] > 0
    latent = _passages(_sums(bench.space, terms[useful], halves[useful], firsts[-1]), firsts)
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    passages, items = np.divmod(np.flatnonzero(latent @ bench.vectors.T >= COSINE), len(bench.items))
    # No common subsequence is longer than the number of words of the items that the passage holds at all.
    least = OVERLAP_WITH_ANSWER * np.array([len(item) for item in bench.items])
    enough = _passages(np.bincount(halves, minlength=firsts[-1]), firsts)[passages] >= least[items]
    passages, items = passages[enough], items[enough]
    texts = np.searchsorted(firsts, passages, "right") - 1
    begins, ends = np.searchsorted(halves, passages), np.searchsorted(halves, np.minimum(passages + 2, firsts[texts + 1]))
    wanted, known, last = [np.searchsorted(bench.words, item).tolist() for item in bench.items], terms.tolist(), -1
    for passage, item, text, begin, end in zip(*(column.tolist() for column in (passages, items, texts, begins, ends))):
        if passage != last:
            last, held = passage, set(known[begin:end])
        # Nor is it longer than the number of the item's own words among them.
        if sum(map(held.__contains__, wanted[item])) < least[item] or found[text].get((block, item)) == 1:
            continue
        start = words.offsets[text] + (passage - firsts[text]) * bench.half
        share = _leak(bench, item, words.hashes[start : min(start + 2 * bench.half, words.offsets[text + 1])])
        if share > found[text].get((block, item), 0):
            found[text][block, item] = share


def leaks_in(text: Column | str, benches: list[Benchmark]) -> Column:
    """The benchmark items that a text gives away, as an array of item_id and overlap; empty for null and empty texts."""
    kind = T.ArrayType(T.StructType().add("item_id", "long").add("overlap", "double"))
    arrow_kind = pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64())]))
    starts = _first_words(benches)

    def search(part: pa.Array) -> pa.Array:
        words = column_words(part)
        found: list[dict[tuple[int, int], float]] = [{} for _ in range(len(part))]
        _add_copies(words, benches, starts, found)
        for block, bench in enumerate(benches):
            _add_altered(words, bench, block, found)
        return pa.array([[{"item_id": benches[block].ids[i], "overlap": share} for (block, i), share in sorted(leaks.items())] for leaks in found], arrow_kind)

    @F.arrow_udf(kind)
    def searched(column: pa.Array) -> pa.Array:
        return sliced(search, column, arrow_kind, limit=_SLICE // 4)

    return searched(F.lower(text))


def _short_items(benchmark: DataFrame) -> dict[int, dict[int, int]]:
    """Items of LEAST_SHORT to LEAST_WORDS - 1 words: by their number of words, the item of each hashed sequence."""
    rows = _distinct_items(benchmark).where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).between(LEAST_SHORT, LEAST_WORDS - 1))
    found: dict[int, dict[int, int]] = {}
    for row in rows.collect():
        words = column_words(pa.array([row.text]))
        found.setdefault(len(words.hashes), {})[int(shingles(words, len(words.hashes)).hashes[0])] = row.item_id
    return found


def short_copies_in(text: Column | str, items: dict[int, dict[int, int]]) -> Column:
    """The short items that a text holds word for word, as an array of item_id."""

    def search(part: pa.Array) -> pa.Array:
        words = column_words(part)
        found: list[set[int]] = [set() for _ in range(len(part))]
        for size, wanted in items.items():
            runs = shingles(words, size)
            for hit in np.flatnonzero(np.isin(runs.hashes, np.fromiter(wanted, np.uint64, len(wanted)))):
                found[int(np.searchsorted(runs.offsets, hit, "right")) - 1].add(wanted[int(runs.hashes[hit])])
        return pa.array([sorted(ids) for ids in found], pa.list_(pa.int64()))

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def searched(column: pa.Array) -> pa.Array:
        return sliced(search, column, pa.list_(pa.int64()))

    return searched(F.lower(text))


def _distinct_items(benchmark: DataFrame, answer: str | None = None) -> DataFrame:
    """One row per text in lower case: the least item_id, all item_ids, and the answer of the least one."""
    answers = [F.lower(F.min_by(answer, "item_id")).alias(answer)] if answer else []
    items = benchmark.where("text IS NOT NULL").groupBy(F.lower("text").alias("text"))
    return items.agg(F.min("item_id").alias("item_id"), F.collect_set("item_id").alias("same"), *answers)


def learned_benchmarks(docs: DataFrame, benchmark: DataFrame, answer: str | None = None) -> Iterator[list[Benchmark]]:
    """The benchmark (item_id, text and perhaps a column of answers) in blocks, several for each pass, with weights and latent spaces learned from docs."""
    rows = _distinct_items(benchmark, answer).drop("same").orderBy(F.length("text"), "item_id", "text").toLocalIterator()
    while part := list(islice(rows, PASS_ITEMS)):
        if benches := read_benchmark(part, ("item_id", "text", answer)):
            _learn_weights(docs, benches)
            _learn_space(docs, benches)
            yield benches


def find_leaks(docs: DataFrame, benchmark: DataFrame, answer: str | None = None) -> DataFrame:
    """Rows doc_id, item_id and overlap for every document (doc_id, text) that holds a benchmark item.

    Null and empty texts hold none. Items of fewer than LEAST_WORDS words are only found
    word for word, and those of fewer than LEAST_SHORT not at all. Items with equal texts
    are all reported. Repeated documents give repeated rows. `answer` names a column of the
    benchmark with the answers; by default an item's last sentence is its answer.
    """
    kind = T.StructType().add("doc_id", docs.schema["doc_id"].dataType).add("item_id", "long").add("overlap", "double")
    found = docs.sparkSession.createDataFrame([], kind)
    for benches in learned_benchmarks(docs, benchmark, answer):
        leaks = docs.select("doc_id", F.explode(leaks_in("text", benches)).alias("leak"))
        found = found.unionByName(leaks.select("doc_id", "leak.*"))
    if short := _short_items(benchmark):
        copies = docs.select("doc_id", F.explode(short_copies_in("text", short)).alias("item_id"))
        found = found.unionByName(copies.withColumn("overlap", F.lit(1.0)))
    repeated = _distinct_items(benchmark).where(F.size("same") > 1).select("item_id", "same")
    every = F.explode(F.coalesce("same", F.array("item_id")))
    return found.join(repeated, "item_id", "left").select("doc_id", every.alias("item_id"), "overlap")


def without_leaks(docs: DataFrame, benchmark: DataFrame, answer: str | None = None) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    kept = docs
    for benches in learned_benchmarks(docs, benchmark, answer):
        kept = kept.where(F.size(leaks_in("text", benches)) == 0)
    if short := _short_items(benchmark):
        kept = kept.where(F.size(short_copies_in("text", short)) == 0)
    return kept


def leak_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that give benchmark items away."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
