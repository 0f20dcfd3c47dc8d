"""Encoding and decoding with SentencePiece models on the tokenizers library.

The model file's pieces, scores, normaliser settings and byte fallback are rebuilt as
a tokenizers pipeline, for unigram and BPE models. Pieces hold the space marker only
at their start, so a text's ids are those of its pre-tokens in order: each distinct
pre-token is encoded once, in batches that the library spreads over threads, and
compared with what the SentencePiece library itself gives. Decoding joins the pieces'
bytes.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.compute import equal, list_value_length
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from sentinela.llm.textarrays import sliced

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Distinct pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 100_000
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_JOINED = 500
_SLICE = 1 << 19


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """The model file's bytes, by any path that Spark reads; by default MODEL_FILE in the folder TOKENIZER_DIR names."""
    path = path or f"file://{os.path.join(os.environ['TOKENIZER_DIR'], MODEL_FILE)}"
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


@lru_cache(maxsize=4)
def parse_model(model: bytes) -> ModelProto:
    parsed = ModelProto()
    parsed.ParseFromString(model)
    return parsed


def _merges(parsed: ModelProto) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best result first."""
    known = {p.piece: i for i, p in enumerate(parsed.pieces) if p.type == _NORMAL}
    ways = []
    for joined, number in known.items():
        for cut in range(1, len(joined)):
            left, right = joined[:cut], joined[cut:]
            if left in known and right in known:
                ways.append((-parsed.pieces[number].score, known[left], known[right], left, right))
    return [(left, right) for *_, left, right in sorted(ways)]


def build_tokenizer(parsed: ModelProto) -> Tokenizer:
    """The tokenizers pipeline that gives the model's ids."""
    fallback, kind = parsed.trainer_spec.byte_fallback, parsed.trainer_spec.model_type
    unknown = next(i for i, p in enumerate(parsed.pieces) if p.type == _UNKNOWN)
    if kind == _UNIGRAM:
        # Control pieces never come from text.
        scored = [(p.piece, p.score if p.type not in (_CONTROL, _BYTE) else -1e6) for p in parsed.pieces]
        built = Tokenizer(models.Unigram(scored, unknown, fallback))
    elif kind == _BPE:
        ids = {p.piece: i for i, p in enumerate(parsed.pieces)}
        built = Tokenizer(models.BPE(ids, _merges(parsed), byte_fallback=fallback, unk_token=parsed.pieces[unknown].piece, fuse_unk=True))
    else:
        raise ValueError("only unigram and BPE models are supported")
    rules, steps = parsed.normalizer_spec, []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    built.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    return built


class PieceEncoder:
    """Encodes texts by their distinct pre-tokens and remembers those; `differing` has any on which the two libraries differ."""

    def __init__(self, model: bytes) -> None:
        parsed = parse_model(model)
        if any(SPACE in p.piece.lstrip(SPACE) for p in parsed.pieces) or not parsed.normalizer_spec.add_dummy_prefix:
            raise ValueError("the model's pieces don't keep to words that begin with the space marker")
        self.backend = build_tokenizer(parsed)
        self.normalise = self.backend.normalizer.normalize_str
        self.plain = not parsed.normalizer_spec.precompiled_charsmap and not parsed.normalizer_spec.remove_extra_whitespaces
        self.backend.normalizer = None
        self.original = SentencePieceProcessor(model_proto=model)
        self.begins = np.array([p.piece.startswith(SPACE) for p in parsed.pieces])
        self.pretokens = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.known: dict[str, list[int]] = {}
        self.differing: set[str] = set()

    def _learn(self, words: list[str]) -> None:
        """Encode new pre-tokens, those with a single space marker many at a time."""
        simple = [w for w in words if w[0] == SPACE and w[1:2] not in ("", SPACE)]
        others = [w for w in words if w[0] != SPACE or w[1:2] in ("", SPACE)]
        groups = [simple[i : i + _JOINED] for i in range(0, len(simple), _JOINED)] + [[w] for w in others]
        joined = ["".join(group) for group in groups]
        expected = self.original.encode([text[1:].replace(SPACE, " ") if text[0] == SPACE else text for text in joined])
        for group, text, found, ids in zip(groups, joined, self.backend.encode_batch_fast(joined, add_special_tokens=False), expected):
            got = found.ids
            if got != ids and text[0] == SPACE and text != SPACE:  # a lone marker has no text of its own to compare
                if len(group) > 1:  # find the words, which may also differ by rounding in a long text alone
                    for word in group:
                        self._learn_alone(word)
                    continue
                self.differing.add(text)
            cuts = np.flatnonzero(self.begins[got]).tolist() if len(group) > 1 else [0]
            self.known.update((word, got[a:b]) for word, a, b in zip(group, cuts, [*cuts[1:], len(got)]))

    def _learn_alone(self, word: str) -> None:
        self.known[word] = self.backend.encode(word, add_special_tokens=False).ids
        if word != SPACE and self.known[word] != self.original.encode(word[1:].replace(SPACE, " ")):
            self.differing.add(word)

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[bool]]:
        """Each text's ids, and whether both libraries agree on all of its pre-tokens."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        marked = [(SPACE + t.replace(" ", SPACE) if self.plain else self.normalise(t)) if t else "" for t in texts]
        words = [self.pretokens(text) for text in marked]
        self._learn(sorted(set(chain.from_iterable(words)) - self.known.keys()))
        ids = [list(chain.from_iterable(map(self.known.__getitem__, found))) for found in words]
        return ids, [self.differing.isdisjoint(found) for found in words] if self.differing else [True] * len(texts)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(text: Column | str, model: bytes) -> Column:
    """A struct of ids and parity (the SentencePiece library gives the same). Null and empty texts have no ids."""

    @F.arrow_udf(T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("parity", "boolean"))
    def encoded(column: pa.Array) -> pa.Array:
        kind = pa.struct([("ids", pa.list_(pa.int32())), ("parity", pa.bool_())])

        def part(texts: pa.Array) -> pa.Array:
            ids, parity = _encoder(model).encode(texts.to_pylist())
            return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(parity)], ["ids", "parity"])

        return sliced(part, column, kind, limit=_SLICE)

    return encoded(text)


@lru_cache(maxsize=2)
def _piece_bytes(model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All pieces' bytes in a row, and where each begins."""
    held = []
    for p in parse_model(model).pieces:
        control = p.type in (_CONTROL, _UNKNOWN)
        held.append(b"" if control else bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.replace(SPACE, " ").encode())
    return np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])


def _decoded(lists: pa.ListArray, model: bytes) -> pa.Array:
    data, places = _piece_bytes(model)
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = places[ids + 1] - places[ids]
    ends = np.cumsum(sizes)
    source = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(places[ids] - (ends - sizes), sizes)
    joined = data[source]
    counts = list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    edges = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts)))]
    texts = (joined[a + (b > a and joined[a] == 32) : b].tobytes().decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:]))
    return pa.array(texts, pa.string())


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """The text of a list of ids; control pieces have none, broken UTF-8 becomes U+FFFD, null ids an empty text."""

    @F.arrow_udf(T.StringType())
    def decoded(column: pa.Array) -> pa.Array:
        parts = [_decoded(column.slice(i, 256), model) for i in range(0, len(column), 256)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decoded(ids)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: doc_id, ids, n_tokens, parity, and whether decoding the ids gives the text back."""
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("parity", pa.bool_()), ("round_trip", pa.bool_())])

    # Both ways in one function, so that a task needs one Python worker and decoded texts stay in it.
    @F.arrow_udf(T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("parity", "boolean").add("round_trip", "boolean"))
    def checked(column: pa.Array) -> pa.Array:
        def part(texts: pa.Array) -> pa.Array:
            found, parity = _encoder(model).encode(texts.to_pylist())
            ids = pa.array(found, pa.list_(pa.int32()))
            back = equal(_decoded(ids, model), texts.cast(pa.string()).fill_null(""))
            return pa.StructArray.from_arrays([ids, pa.array(parity, pa.bool_()), back], [f.name for f in kind])

        return sliced(part, column, kind, limit=_SLICE)

    rows = docs.select("doc_id", checked("text").alias("found"))
    return rows.select("doc_id", "found.ids", F.size("found.ids").cast("long").alias("n_tokens"), "found.parity", "found.round_trip")


def piece_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ids of every document under the model of TOKENIZER_DIR, checked both ways."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_model(spark))
