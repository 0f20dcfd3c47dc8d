"""Language identification with error-correcting output codes.

Each language has a codeword. One binary classifier per codeword bit separates the
languages whose bit is set from the others by weights of hashed letter trigrams.
A text gets the language whose codeword has the least loss under all classifiers'
margins, each weighted by how well it separates that language; a small distance to
the second best codeword flags the text as ambiguous. A text whose trigrams are much
rarer in that language than those of its labelled texts is flagged as foreign.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.samples import class_sample, fold
from sentinela.llm.textarrays import ALPHABETIC, sliced, slices, text_bytes

BIN_BITS = 15
PER_LANGUAGE = 2000
UNDETERMINED = "und"
AMBIGUOUS_GAP = 0.1
# A text is foreign below this point between trigrams at random (0) and a language's labelled texts (1), by mean log share.
FAMILIAR = 0.5
_SLICE = 1 << 20

# Letters as lower-case bytes, everything else as a blank.
_FOLDED = np.where(ALPHABETIC > 0, np.arange(256), 32).astype(np.uint32)
_FOLDED[65:91] += 32


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each letter trigram and each text's range; trigrams across texts or of blanks only have bin 0."""
    data, offsets = text_bytes(column)
    if len(data) < 3:
        return np.zeros(len(data), np.uint32), offsets
    letters = _FOLDED[data]
    packed = np.zeros(len(data), np.uint32)
    packed[1:-1] = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    bins = (packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BIN_BITS)
    bins[(packed & np.uint32(0xFFFF00)) == 0x202000] = 0
    bins[(packed & np.uint32(0xFFFF)) == 0x2020] = 0
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    bins[edges] = 0
    bins[edges - 1] = 0
    bins[[0, -1]] = 0
    return bins, offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch.column("lang").unique().to_pylist():
            texts = batch.filter(pc.equal(batch.column("lang"), language)).column("text")
            total = counts.setdefault(language, np.zeros(1 << BIN_BITS, np.int64))
            for part in slices(texts):
                total += np.bincount(trigrams(part)[0], minlength=1 << BIN_BITS)
    for language, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "bin", "n"])


def codewords(classes: int) -> np.ndarray:
    """Rows of +1 and -1: all different splits of a few classes, or well separated random ones of many."""
    if classes <= 5:
        splits = np.arange(1, max(2, 1 << (classes - 1)))
        return np.where(splits[None, :] >> np.arange(classes)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(classes)
    length = int(np.ceil(10 * np.log2(classes)))

    def spread(code: np.ndarray) -> int:
        return int(((length - code @ code.T) // 2 + length * np.eye(classes, dtype=int)).min())

    return max((rng.choice([-1, 1], (classes, length)) for _ in range(50)), key=spread)


@dataclass
class LanguageModel:
    """Trigram weights of each bit's classifier, the codewords, and each bit's weight and scale for each language.

    `shares` are the log shares of the trigrams in each language, and `least` is the
    lowest mean that a text in the language has.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    scale: np.ndarray
    shares: np.ndarray
    least: np.ndarray


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from documents (doc_id, text, lang): about `per_language` of each language, in whole texts."""
    sample = class_sample(docs.where("text is not null").select("doc_id", "text", "lang"), "lang", "doc_id", per_language)
    counted = sample.select("lang", "text").mapInArrow(_count_trigrams, "lang string, bin bigint, n bigint")
    rows = counted.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(rows["lang"].unique().to_pylist())
    if not languages:
        return LanguageModel([], *[np.empty((0, 0))] * 3, np.empty(0), np.empty((0, 0)), np.empty(0))
    counts = np.zeros((len(languages), 1 << BIN_BITS))
    row = pc.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[row, rows["bin"].to_numpy()] = rows["n"].to_numpy()
    counts[:, 0] = 0
    share = (counts + 0.05) / (counts + 0.05).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((codes.shape[1], 1 << BIN_BITS), np.float32)
    for bit, code in enumerate(codes.T):
        if len(set(code)) > 1:
            weights[bit] = np.log(share[code > 0].mean(axis=0)) - np.log(share[code < 0].mean(axis=0))
    weights[:, 0] = 0
    expected = np.maximum(share @ weights.T * codes, 0)
    trust = expected / np.maximum(expected.sum(axis=1, keepdims=True), 1e-9)
    shares = np.log(share)
    least = FAMILIAR * (share * shares).sum(axis=1) - (1 - FAMILIAR) * np.log(1 << BIN_BITS)
    shares[:, 0] = 0
    return LanguageModel(languages, codes, weights, trust, np.maximum(np.abs(expected).mean(axis=0), 1e-9), shares.astype(np.float32), least)


def _decoded(column: pa.Array, model: LanguageModel) -> pa.Array:
    bins, offsets = trigrams(column)
    filled = np.flatnonzero(np.diff(offsets))
    margins = np.zeros((len(column), len(model.weights)))
    familiar = np.zeros(len(column))
    if len(filled):
        begins = offsets[filled]
        known = np.maximum(np.add.reduceat((bins > 0).astype(np.int32), begins), 1)
        for bit, weights in enumerate(model.weights):
            margins[filled, bit] = np.add.reduceat(weights[bins], begins) / known / model.scale[bit]
    loss = np.logaddexp(0, -4 * margins[:, None, :] * model.codes) * model.trust
    loss = loss.sum(axis=2)
    chance = np.exp(-6 * (loss - loss.min(axis=1, keepdims=True)))
    chance /= chance.sum(axis=1, keepdims=True)
    order = np.argsort(-chance, axis=1, kind="stable")
    best = chance[np.arange(len(column)), order[:, 0]]
    second = chance[np.arange(len(column)), order[:, 1]] if len(model.languages) > 1 else np.zeros(len(column))
    if len(filled):
        familiar[filled] = np.add.reduceat(model.shares[np.repeat(order[:, 0], np.diff(offsets)), bins], begins) / known
    return pa.StructArray.from_arrays(
        [pa.array(np.array(model.languages, object)[order[:, 0]], pa.string()), pa.array(best), pa.array(best - second < AMBIGUOUS_GAP), pa.array(familiar < model.least[order[:, 0]])],
        ["lang", "score", "ambiguous", "foreign"],
    )


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of lang, score (0 to 1), ambiguous and foreign (the text is in none of the learned languages).

    A null text, one without any letter, and every text if nothing could be learned,
    is `und` with score 0, ambiguous and foreign.
    """
    kind = T.StructType().add("lang", "string").add("score", "double").add("ambiguous", "boolean").add("foreign", "boolean")
    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"), F.lit(True).alias("foreign"))
    if not model.languages:
        return unknown

    @F.arrow_udf(kind)
    def decoded(column: pa.Array) -> pa.Array:
        empty = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_()), ("foreign", pa.bool_())])
        return sliced(lambda part: _decoded(part, model), column, empty, limit=_SLICE)

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), decoded(text)).otherwise(unknown)


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four of five folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = fold("doc_id", 5) == 0
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
