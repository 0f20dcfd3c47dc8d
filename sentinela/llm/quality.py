"""Quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a few measures of its characters, words and repetition.
Boosting cycles over the measures: in each round every measure gets a shallow tree
on its bins, which adds small steps to its own lookup table. The pairs of measures
that explain most of what is left then get two-way tables in the same manner. A
text's score is the logistic of the sum of its tables' entries, so every score can
be read as a list of contributions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.samples import class_sample, fold
from sentinela.llm.textarrays import column_words, distinct, shingles, sliced, text_bytes

# About this many labelled texts of each class are used for fitting.
PER_LABEL = 8000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 300, 100, 0.1

_KINDS = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "blank": b" \t\r",
    "line_end": b"\n",
    "stop": b".,;:'\"-?()",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
}
MEASURES = [*_KINDS, "beyond_ascii", "length", "word_length", "byte_entropy", "new_words", "new_shingles", "commonest_byte", "words_per_line"]


def measures(column: pa.Array) -> np.ndarray:
    """One row of MEASURES for each text; all 0 for a null or empty one."""
    data, offsets = text_bytes(column)
    bytes_seen = np.zeros((len(column), 256), np.float32)
    for i in np.flatnonzero(np.diff(offsets)):
        bytes_seen[i] = np.bincount(data[offsets[i] : offsets[i + 1]], minlength=256)
    size = np.diff(offsets).astype(float)
    some = np.maximum(size, 1)
    words = column_words(column)
    count = np.diff(words.offsets).astype(float)
    share = bytes_seen / some[:, None]
    different = np.diff(distinct(words).offsets)
    runs = shingles(words, 3)
    lines = bytes_seen[:, 10] + 1
    columns = [share[:, list(kind)].sum(axis=1) for kind in _KINDS.values()]
    columns += [
        share[:, 128:].sum(axis=1),
        np.log1p(size),
        size / np.maximum(count, 1),
        -(share * np.log2(np.maximum(share, 1e-9))).sum(axis=1),
        different / np.maximum(count, 1),
        np.diff(distinct(runs).offsets) / np.maximum(np.diff(runs.offsets), 1),
        share.max(axis=1),
        np.log1p(count / lines),
    ]
    return np.where(size[:, None] > 0, np.column_stack(columns), 0.0).astype(np.float32)


@dataclass
class AdditiveModel:
    """A base log-odds, one lookup table per measure and one two-way table per chosen pair."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        for values, edges, table in zip(rows.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, values, "right")]
        bins = [np.searchsorted(edges, values, "right") for values, edges in zip(rows.T, self.coarse)]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[i] * PAIR_BINS + bins[j]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """A tree of up to three leaves on ordered bins: the step of each bin."""
    step = np.zeros(len(gradient))
    parts = [(0, len(gradient))]
    for _ in range(2):
        best = None
        for low, high in parts:
            g, h = np.cumsum(gradient[low:high]), np.cumsum(curvature[low:high]) + 1.0
            if high - low > 1:
                gain = g[:-1] ** 2 / h[:-1] + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1.0) - g[-1] ** 2 / h[-1]
                at = int(gain.argmax())
                best = max(best or (0.0,), (float(gain[at]), low, high, low + at + 1))
        if best is None or len(best) == 1:
            break
        _, low, high, cut = best
        parts.remove((low, high))
        parts += [(low, cut), (cut, high)]
    for low, high in parts:
        step[low:high] = gradient[low:high].sum() / (curvature[low:high].sum() + 1.0)
    return step


def boost(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> AdditiveModel:
    """Fit the tables by cyclic boosting; `weights` undo the sampling of the classes."""
    edges = [_edges(values, BINS) for values in rows.T]
    coarse = [_edges(values, PAIR_BINS) for values in rows.T]
    bins = [np.searchsorted(e, values, "right") for e, values in zip(edges, rows.T)]
    small = [np.searchsorted(e, values, "right") for e, values in zip(coarse, rows.T)]
    rate = np.clip(np.average(labels, weights=weights), 1e-3, 1 - 1e-3)
    base = float(np.log(rate / (1 - rate)))
    total, tables = np.full(len(rows), base), np.zeros((len(edges), BINS))

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return weights * (labels - chance), weights * chance * (1 - chance)

    for _ in range(ROUNDS):
        for table, at in zip(tables, bins):
            gradient, curvature = slopes()
            step = RATE * _step(np.bincount(at, gradient, BINS), np.bincount(at, curvature, BINS))
            table += step
            total += step[at]
    gradient, curvature = slopes()
    cells = PAIR_BINS * PAIR_BINS

    def explained(pair: tuple[int, int]) -> float:
        at = small[pair[0]] * PAIR_BINS + small[pair[1]]
        return float((np.bincount(at, gradient, cells) ** 2 / (np.bincount(at, curvature, cells) + 1.0)).sum())

    pairs = sorted(combinations(range(len(edges)), 2), key=explained, reverse=True)[:PAIRS]
    pair_tables = np.zeros((len(pairs), cells))
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in zip(pairs, pair_tables):
            at = small[i] * PAIR_BINS + small[j]
            gradient, curvature = slopes()
            step = RATE * np.bincount(at, gradient, cells) / (np.bincount(at, curvature, cells) + 5.0)
            table += step
            total += step[at]
    return AdditiveModel(edges, coarse, base, tables, pairs, pair_tables)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = PER_LABEL) -> AdditiveModel | None:
    """Fit on about `per_label` labelled texts of each class; None if no text is labelled.

    docs has doc_id and text, labels has doc_id and `label` (0 or 1; null: not used).
    """
    chosen = class_sample(labels.select("doc_id", label).where(F.col(label).isin(0, 1)).distinct(), label, "doc_id", per_label)

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def described(column: pa.Array) -> pa.Array:
        return sliced(_as_lists, column, pa.list_(pa.float32()))

    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = examples.select("doc_id", label, "class_rows", described("text").alias("row")).toPandas().sort_values(["doc_id", label])
    if rows.empty:
        return None
    marks = rows[label].to_numpy(float)
    weights = rows["class_rows"].to_numpy(float) / np.where(marks == 1, max(marks.sum(), 1), max((1 - marks).sum(), 1))
    return boost(np.stack(rows["row"]), marks, weights / weights.mean())


def _as_lists(column: pa.Array) -> pa.Array:
    rows = measures(column)
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))


def quality(text: Column | str, model: AdditiveModel | None) -> Column:
    """The chance (0 to 1) that a text is of good quality; null and empty texts are described by zeros.

    Without a model every score is 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf(T.DoubleType())
    def scored(column: pa.Array) -> pa.Array:
        return sliced(lambda part: pa.array(model.scores(measures(part))), column, pa.float64())

    return scored(text)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from two of three folds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = fold("doc_id", 3) == 1
    model = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
