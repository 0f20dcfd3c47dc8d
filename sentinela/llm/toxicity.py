"""Toxicity by the nearest labelled examples.

A bounded sample of labelled texts is indexed by the words that tell the labels
apart. Postings are kept in blocks of examples with the largest weight of each word
in each block; a text's search begins with the blocks of the highest bound on their
cosine and then visits only those that can hold a nearer example, so the neighbours
are exact. The
neighbours vote with weights that fall with distance, and votes are calibrated on
the examples themselves, each left out of its own search.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.samples import class_sample, fold
from sentinela.llm.textarrays import ALPHABETIC, column_words, distinct, sliced

# At most about this many examples of each label, and this many words, are indexed.
PER_LABEL = 4000
MAX_WORDS = 4096
MIN_EXAMPLES = 4
# Words are kept if their chi-squared statistic for the label is at least this. It grows with the
# number of examples, so samples of fewer than FULL_SAMPLE ask for proportionally less.
MIN_EVIDENCE, FULL_SAMPLE = 20.0, 1000
NEIGHBOURS = 15
BLOCK = 64
# Searched before the others, to learn how near the neighbours are at least.
FIRST_BLOCKS = 4
TOXIC = 0.7


@F.arrow_udf(T.ArrayType(T.LongType()))
def word_set(column: pa.Array) -> pa.Array:
    """The distinct words (runs of letters) of each text as hashes."""

    def sets(part: pa.Array) -> pa.Array:
        hashes, offsets = distinct(column_words(part, ALPHABETIC))
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))

    return sliced(sets, column, pa.list_(pa.int64()))


@dataclass
class ExampleIndex:
    """Block-max inverted index of labelled examples, over a fixed list of words."""

    words: np.ndarray  # hashes, ascending
    idf: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    starts: np.ndarray  # of each word's postings in each block
    examples: np.ndarray
    weights: np.ndarray
    block_max: np.ndarray
    base_rate: float
    bounds: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    chances: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    unmatched: float = 0.0

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words with counts above 0 and their unit-length TF-IDF weights."""
        terms = np.flatnonzero(counts)
        weights = (1 + np.log(counts[terms])) * self.idf[terms]
        return terms, weights / np.sqrt((weights**2).sum())

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine, and the cosines; ties go to the earlier example."""
        bounds = weights @ self.block_max[terms]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        found, scores, least = np.empty(0, np.int64), np.empty(0), 0.0
        for blocks in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            cosines = self._cosines(terms, weights, blocks[bounds[blocks] >= least - 1e-6])
            if skip >= 0 and skip < len(cosines):
                cosines[skip] = 0
            hits = np.flatnonzero(cosines > 0)
            found, scores = np.concatenate((found, hits)), np.concatenate((scores, cosines[hits]))
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            least = scores[-1] if len(scores) == k else 0.0
        return found, scores

    def _cosines(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The cosines of all examples in the blocks, by example; 0 elsewhere."""
        low, high = self.starts[terms[:, None], blocks].ravel(), self.starts[terms[:, None], blocks + 1].ravel()
        sizes = high - low
        postings = np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        return np.bincount(self.examples[postings], np.repeat(np.repeat(weights, len(blocks)), sizes) * self.weights[postings])

    def vote(self, found: np.ndarray, scores: np.ndarray) -> float:
        """The toxic share of the neighbours, each weighted by the inverse of its distance."""
        weights = 1 / (1.05 - np.minimum(scores, 1.0))
        return float((weights * self.labels[found]).sum() / weights.sum())

    def score(self, found: np.ndarray, scores: np.ndarray) -> float:
        return float(np.interp(self.vote(found, scores), self.bounds, self.chances)) if len(found) else self.unmatched


def _monotone(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m, i), (b, n, j) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.concatenate([np.full(int(count), value) for value, _, count in pools])


def _calibrate(index: ExampleIndex, vectors: list[tuple[np.ndarray, np.ndarray]], importance: np.ndarray) -> None:
    """Map votes to the observed toxic share, by searches that leave each example out."""
    votes = np.full(len(vectors), -1.0)
    for i, (terms, weights) in enumerate(vectors):
        if len(terms):
            found, scores = index.nearest(terms, weights, skip=i)
            votes[i] = index.vote(found, scores) if len(found) else -1.0
    alone = votes < 0
    prior = index.base_rate
    index.unmatched = float(((importance * index.labels)[alone].sum() + prior) / (importance[alone].sum() + 1))
    if not alone.all():
        groups = np.minimum((votes[~alone] * 20).astype(int), 19)
        weight = np.bincount(groups, importance[~alone], 20)
        toxic = np.bincount(groups, (importance * index.labels)[~alone], 20)
        chances = (toxic + 0.5 * prior) / (weight + 0.5)
        used = np.flatnonzero(weight)
        index.bounds, index.chances = (used + 0.5) / 20, _monotone(chances[used], weight[used])


def fit_examples(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = PER_LABEL) -> ExampleIndex | None:
    """Index about `per_label` labelled texts of each class; None if there are no labelled texts of both classes.

    docs has doc_id and text, labels has doc_id and `label` (0 or 1; null: not used).
    """
    chosen = class_sample(labels.select("doc_id", label).where(F.col(label).isin(0, 1)).distinct(), label, "doc_id", per_label)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    words = examples.select(label, F.explode(word_set("text")).alias("word"))
    sizes = {row[label]: (row["n"], row["class_rows"]) for row in examples.groupBy(label).agg(F.count("*").alias("n"), F.max("class_rows").alias("class_rows")).collect()}
    if set(sizes) != {0, 1}:
        return None
    ones, zeros = sizes[1][0], sizes[0][0]
    one, zero = F.col("one"), F.col("both") - F.col("one")
    total, difference = ones + zeros, one * zeros - zero * ones
    evidence = total * difference * difference / (F.lit(float(ones)) * zeros * F.col("both") * (total - F.col("both") + 1))
    counted = words.groupBy("word").agg(F.sum(label).alias("one"), F.count("*").alias("both")).where(F.col("both") >= MIN_EXAMPLES)
    telling = (
        counted.withColumn("evidence", evidence)
        .where(F.col("evidence") >= MIN_EVIDENCE * min(1.0, total / FULL_SAMPLE))
        .orderBy(F.desc("evidence"), "word")
        .limit(MAX_WORDS)
        .toPandas()
    )
    known = np.sort(telling["word"].to_numpy(np.int64).view(np.uint64))
    frequency = telling.set_index(telling["word"].to_numpy(np.int64).view(np.uint64))["both"].reindex(known).to_numpy(float)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def known_words(column: pa.Array) -> pa.Array:
        def places(part: pa.Array) -> pa.Array:
            terms, offsets = _known(part, known)
            return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(terms.astype(np.int32)))

        return sliced(places, column, pa.list_(pa.int32()))

    rows = examples.select("doc_id", F.col(label).cast("int").alias("label"), known_words("text").alias("terms")).toPandas()
    # Alike examples share blocks: ordered by label and first word, then by id.
    rows["first"] = [terms[0] if len(terms) else -1 for terms in rows["terms"]]
    rows = rows.sort_values(["label", "first", "doc_id"], kind="stable").reset_index(drop=True)
    idf = np.log((1 + total) / (1 + frequency)) + 1
    blocks = -(-len(rows) // BLOCK)
    rate = sizes[1][1] / (sizes[1][1] + sizes[0][1])
    index = ExampleIndex(known, idf, rows["label"].to_numpy(), rows["doc_id"].to_numpy(), np.zeros((len(known), blocks + 1), np.int32),
                         np.empty(0, np.int32), np.empty(0), np.zeros((len(known), blocks)), rate)
    vectors = [index.vector(np.bincount(np.asarray(terms, np.int64), minlength=len(known))) for terms in rows["terms"]]
    example = np.repeat(np.arange(len(rows)), [len(terms) for terms, _ in vectors])
    terms = np.concatenate([np.empty(0, np.int64), *(terms for terms, _ in vectors)])
    weights = np.concatenate([np.empty(0), *(weights for _, weights in vectors)])
    order = np.lexsort((example, terms))
    index.examples, index.weights = example[order], weights[order]
    edges = terms[order] * (blocks + 1) + index.examples // BLOCK
    index.starts = np.searchsorted(edges, np.arange(len(known) * (blocks + 1))).reshape(len(known), blocks + 1)
    np.maximum.at(index.block_max, (terms, example // BLOCK), weights)
    importance = np.where(index.labels == 1, sizes[1][1] / ones, sizes[0][1] / zeros)
    _calibrate(index, vectors, importance)
    return index


def _known(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in `known` of each text's words that are there, with repeats."""
    hashes, offsets = column_words(column, ALPHABETIC)
    if not len(known):
        return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[places] == hashes
    return places[hit], np.concatenate(([0], np.cumsum(hit)))[offsets]


def _scored(column: pa.Array, index: ExampleIndex) -> pa.Array:
    terms, offsets = _known(column, index.words)
    scores, evidence = np.full(len(column), index.unmatched), [[] for _ in range(len(column))]
    for i in np.flatnonzero(np.diff(offsets)):
        found, cosines = index.nearest(*index.vector(np.bincount(terms[offsets[i] : offsets[i + 1]], minlength=len(index.words))))
        scores[i] = index.score(found, cosines)
        evidence[i] = index.ids[found[:3]].tolist()
    return pa.StructArray.from_arrays([pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])


def toxicity(text: Column | str, index: ExampleIndex | None) -> Column:
    """A struct of score (0 to 1) and evidence, the ids of the nearest labelled examples.

    Null and empty texts, and texts without any telling word, get the toxic share of
    such examples; without an index every score is 0.
    """
    kind = T.StructType().add("score", "double").add("evidence", T.ArrayType(T.LongType()))
    if index is None:
        return F.struct(F.lit(0.0).alias("score"), F.array().cast(T.ArrayType(T.LongType())).alias("evidence"))

    @F.arrow_udf(kind)
    def scored(column: pa.Array) -> pa.Array:
        return sliced(lambda part: _scored(part, index), column, pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))]))

    return scored(text)


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from two of three folds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = fold("doc_id", 3) == 1
    index = fit_examples(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity("text", index).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC).cast("int").alias("predicted"), "found.evidence")
