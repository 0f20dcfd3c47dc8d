"""Scores of whole texts under a context-mixing model and a word model of the corpus.

All counts come from every training document and are gathered with Spark: the word
counts, and the counts of short runs of bytes from which the mixing model's bit tables
are filled and its weights learned. Tasks that score texts get the bit tables (sized by
the number of different contexts) and the counts of the FREQUENT commonest words; all other words of a text are
looked up in the full table by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.context_mixing import ORDERS, MixingModel, count_bits, find_runs, table_bits, unpack
from sentinela.llm.samples import fold
from sentinela.llm.textarrays import column_words, sliced, slices, text_sums
from sentinela.workspace import new_location

FREQUENT = 1 << 18
# The word model's stand-in for the end of a text.
END = 0
_WORD, _RUN = 0, 1
_SLICE = 4 << 20
# Distinct keys that a task gathers before it passes their counts on.
_HELD = 1 << 20


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, places = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(places, np.concatenate([n for _, n in parts])).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of the words and runs of a column of texts."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {_WORD: [], _RUN: []}

    def passed_on(least: int) -> Iterator[pa.RecordBatch]:
        for kind, parts in held.items():
            if sum(len(k) for k, _ in parts) > least:
                parts[:] = [_merged(parts)]
                if len(parts[0][0]) > least // 2:
                    keys, counts = parts.pop()
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)], ["kind", "key", "n"])

    for batch in batches:
        for part in slices(batch.column(0), _SLICE):
            words = column_words(part).hashes.view(np.int64)
            held[_WORD] += [np.unique(words, return_counts=True), (np.array([END]), np.array([len(part)]))]
            held[_RUN].append(find_runs(part).counts())
            yield from passed_on(_HELD)
    yield from passed_on(0)


def _count_contexts(runs: DataFrame) -> np.ndarray:
    """About how many different contexts of each length, with the bits of the next byte that are known, the runs hold."""
    # A packed run has the next byte on top and the bytes before it below, the nearest one highest.
    kept = [((1 << known) - 1 << 8 - known << 8 * ORDERS) + ((1 << 8 * order) - 1 << 8 * (ORDERS - order)) for order in range(1, ORDERS + 1) for known in range(8)]
    counts = runs.agg(*(F.approx_count_distinct(F.col("key").bitwiseAND(F.lit(mask).cast("long"))).alias(f"n_{i}") for i, mask in enumerate(kept))).first()
    return np.array(counts).reshape(ORDERS, 8).sum(axis=1)


class CorpusModel:
    """What was learned from a corpus: `counts` (word, n) as a table, the commonest words, the totals and the mixing model."""

    def __init__(self, docs: DataFrame, frequent: int = FREQUENT) -> None:
        """Learn from all texts of docs (column text; null counts as empty)."""
        spark = docs.sparkSession
        path = new_location(spark, "corpus-counts")
        counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_count, "kind int, key bigint, n bigint")
        counted.groupBy("kind", "key").agg(F.sum("n").alias("n")).write.partitionBy("kind").parquet(path)
        stored = spark.read.schema("key bigint, n bigint, kind int").parquet(path)
        self.counts = stored.where(F.col("kind") == _WORD).select(F.col("key").alias("word"), "n")
        self.tokens, self.distinct = self.counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        common = self.counts.orderBy(F.desc("n"), "word").limit(frequent).toArrow().sort_by("word")
        self.words, self.word_counts = common["word"].to_numpy(), common["n"].to_numpy()
        self.mixing = _learn_mixing(stored.where(F.col("kind") == _RUN).select("key", "n"))

    def log10_share(self, n: Column | np.ndarray, log10=F.log10) -> Column | np.ndarray:
        """A word's smoothed log10 share of the training tokens, from its count."""
        return log10((n + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))


def _learn_mixing(runs: DataFrame) -> MixingModel:
    bits = table_bits(_count_contexts(runs))
    size = int((1 << bits).sum())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones, both = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            count_bits(unpack(batch.column(0).to_numpy()), batch.column(1).to_numpy(), ones, both, bits)
        cells = np.flatnonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(ones[cells]), pa.array(both[cells])], ["cell", "ones", "both"])

    cells = runs.mapInArrow(fill, "cell bigint, ones bigint, both bigint").groupBy("cell")
    cells = cells.agg(F.sum("ones").cast("float").alias("ones"), F.sum("both").cast("float").alias("both")).toArrow()
    ones, both = np.zeros(size, np.float32), np.zeros(size, np.float32)
    used = cells["cell"].to_numpy()
    ones[used], both[used] = cells["ones"].to_numpy(), cells["both"].to_numpy()
    model = MixingModel.start(bits, ones, both)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = MixingModel.start(bits, ones, both), 0
        for batch in batches:
            repeats = batch.column(1).to_numpy()
            own.learn(unpack(batch.column(0).to_numpy()), repeats)
            seen += int(repeats.sum())
        learned = np.concatenate([own.weights.ravel() * seen, own.refined_ones.ravel(), own.refined_both.ravel(), [seen]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(learned))), pa.array(learned)], ["place", "value"])

    # Each task learns online from its share of the text; the weights are averaged by the amount seen.
    shares = runs.mapInArrow(learn, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
    learned = shares.toArrow().sort_by("place")["value"].to_numpy()
    if len(learned) and learned[-1]:
        weights, refined_ones, refined_both = np.split(learned[:-1], [model.weights.size, model.weights.size + model.refined_ones.size])
        model.weights = weights.reshape(model.weights.shape) / learned[-1]
        model.refined_ones, model.refined_both = (r.reshape(model.refined_ones.shape) for r in (refined_ones, refined_both))
    return model


def _scores(column: pa.Array, model: CorpusModel, words: np.ndarray, shares: np.ndarray) -> pa.Array:
    found = column_words(column)
    hashes = found.hashes.view(np.int64)
    places = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
    common = words[places] == hashes if len(words) else np.zeros(len(hashes), bool)
    base = np.where(common, shares[places], 0.0) if len(words) else np.zeros(len(hashes))
    rare = np.concatenate(([0], np.cumsum(~common)))[found.offsets]
    columns = {
        "n_words": pa.array(np.diff(found.offsets)),
        "n_common": pa.array(text_sums(common.astype(np.int64), found.offsets)),
        "base": pa.array(text_sums(base, found.offsets)),
        "score": pa.array(model.log10_chances(find_runs(column))),
        "rare": pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(hashes[~common])),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def score_texts(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Per row of docs (columns of any name besides text are kept): n_tokens, n_known, base_score and score.

    score is the mixing model's log10 probability of the text and its end; base_score
    sums the words' log10 shares, the end's included. Null counts as an empty text,
    which has one token, its end.
    """
    kind = T.StructType().add("n_words", "long").add("n_common", "long").add("base", "double").add("score", "double").add("rare", T.ArrayType(T.LongType()))
    empty = pa.struct([("n_words", pa.int64()), ("n_common", pa.int64()), ("base", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))])
    mixing, words, shares = model.mixing, model.words, model.log10_share(model.word_counts, np.log10)

    @F.arrow_udf(kind)
    def scored(column: pa.Array) -> pa.Array:
        return sliced(lambda part: _scores(part, mixing, words, shares), column, empty, limit=_SLICE)

    spark, path = docs.sparkSession, new_location(docs.sparkSession, "scored-texts")
    kept = F.struct(*(c for c in docs.columns if c != "text")).alias("kept")
    docs.select(kept, F.monotonically_increasing_id().alias("row"), scored("text").alias("found")).write.parquet(path)
    rows = spark.read.parquet(path)
    rare = rows.select("row", F.explode("found.rare").alias("word")).join(model.counts, "word", "left")
    count = F.coalesce("n", F.lit(0))
    rare = rare.groupBy("row").agg(F.sum(model.log10_share(count)).alias("more_base"), F.count("n").alias("more_known"))
    end = model.counts.where(F.col("word") == END).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    ends = float(model.log10_share(np.float64(end), np.log10)) if model.tokens else 0.0
    return rows.join(rare, "row", "left").select(
        "kept.*",
        (F.col("found.n_words") + 1).alias("n_tokens"),
        (F.col("found.n_common") + F.coalesce("more_known", F.lit(0)) + int(end > 0)).alias("n_known"),
        (F.col("found.base") + F.coalesce("more_base", F.lit(0.0)) + ends).alias("base_score"),
        "found.score",
    )


def language_model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The scores of every document, learned from nine of ten folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = fold("doc_id", 10) == 0
    model = CorpusModel(docs.where(~held_out))
    scored = score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))
