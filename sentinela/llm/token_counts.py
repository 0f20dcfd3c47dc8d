"""Token counts under a unigram tokenizer, by dynamic programming over shared prefixes.

A text's count is the sum over its pre-tokens, and each distinct pre-token is scored
once. Distinct pre-tokens are taken in order, which walks their trie depth first: the
best score and token count of every prefix on the current path are kept, so a prefix
that many words share is computed once and memory is bounded by the longest word.
The count at a word's end is stored for all its repeats.

Models of other kinds than unigram hold no probabilities. Theirs are estimated from how
often each piece occurs when the model itself cuts up the distinct words of a corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from sentinela.llm.pieces import SPACE, parse_model, read_model
from sentinela.llm.textarrays import sliced

# Distinct pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 400_000
_UNIGRAM, _NORMAL = 1, 1
# What a character without a piece costs beyond the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
# How many pieces' worth of weight the expected frequencies have beside the counted ones.
PRIOR = 1000


def count_pieces(docs: DataFrame, model: bytes) -> tuple[int, ...]:
    """How often the model uses each of its pieces in the distinct words of all texts of docs; empty for a unigram model."""
    parsed = parse_model(model)
    if parsed.trainer_spec.model_type == _UNIGRAM:
        return ()
    size = len(parsed.pieces)

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        original, counts = SentencePieceProcessor(model_proto=model), np.zeros(size, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                ids = original.encode(batch.column(0).slice(start, 1000).to_pylist(), num_threads=1)
                counts += np.bincount(np.fromiter(chain.from_iterable(ids), np.int64), minlength=size)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["piece", "n"])

    words = docs.select(F.explode(F.split("text", " ")).alias("word")).distinct()
    counts = dict.fromkeys(range(size), 0)
    counts.update(words.mapInArrow(used, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n")).collect())
    return tuple(counts.values())


def piece_scores(model: bytes, counts: tuple[int, ...] = ()) -> tuple[dict[str, float], bool]:
    """The log-probability of each piece, and whether unknown characters become bytes.

    A unigram model has them in its file. For other models they come from `counts`. Their
    pieces are ordered by frequency, so Zipf's law, by which a piece of rank r has a
    probability in proportion to 1/r, stands in for counts that are small or not given.
    """
    parsed = parse_model(model)
    pieces = [p for p in parsed.pieces if p.type == _NORMAL]
    if parsed.trainer_spec.model_type == _UNIGRAM:
        scores = {p.piece: p.score for p in pieces}
    else:
        seen = dict(zip((p.piece for p in parsed.pieces), counts))
        whole, total = PRIOR + sum(counts), sum(1 / rank for rank in range(1, len(pieces) + 1))
        ranked = sorted(pieces, key=lambda p: -p.score)
        scores = {p.piece: math.log((seen.get(p.piece, 0) + PRIOR / rank / total) / whole) for rank, p in enumerate(ranked, 1)}
    return scores, parsed.trainer_spec.byte_fallback


class TokenCounter:
    """Counts the tokens of the best segmentation of each pre-token."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool) -> None:
        self.scores, self.byte_fallback = scores, byte_fallback
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self.pretokens = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.known: dict[str, int] = {}

    def _learn(self, words: list[str]) -> None:
        """Store the counts of words in ascending order, sharing the work of common prefixes."""
        score, longest = self.scores.get, self.longest
        path, best, tokens, unknown = "", [0.0], [0], [False]
        for word in words:
            shared, limit = 0, min(len(path), len(word))
            while shared < limit and path[shared] == word[shared]:
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :], unknown[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, count, strange = -math.inf, 0, False
                for start in range(max(0, end - longest), end):
                    gain = score(word[start:end])
                    if gain is not None and best[start] + gain > top:
                        top, count = best[start] + gain, tokens[start] + 1
                if word[end - 1] not in self.scores and best[end - 1] + self.unknown > top:
                    top, strange = best[end - 1] + self.unknown, True
                    more = len(word[end - 1].encode("utf-8", "replace")) if self.byte_fallback else not unknown[end - 1]
                    count = tokens[end - 1] + more
                best.append(top)
                tokens.append(count)
                unknown.append(strange)
            path = word
            self.known[word] = tokens[-1]

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = [self.pretokens(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        self._learn(sorted(set(chain.from_iterable(words)) - self.known.keys()))
        return [sum(map(self.known.__getitem__, found)) for found in words]


@lru_cache(maxsize=2)
def _counter(model: bytes, counts: tuple[int, ...]) -> TokenCounter:
    return TokenCounter(*piece_scores(model, counts))


def token_count(text: Column | str, model: bytes, counts: tuple[int, ...] = ()) -> Column:
    """How many tokens a text has, given what `count_pieces` found; 0 for a null or empty text."""

    @F.arrow_udf(T.LongType())
    def counted(column: pa.Array) -> pa.Array:
        return sliced(lambda part: pa.array(_counter(model, counts).count(part.to_pylist()), pa.int64()), column, pa.int64(), limit=1 << 20)

    return counted(text)


def token_count_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token count of every document under the model of TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = read_model(spark)
    return docs.select("doc_id", token_count("text", model, count_pieces(docs, model)).alias("n_tokens"))
