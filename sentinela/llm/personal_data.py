"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Rules find what is well formed. A character tagger then adds what people write in other
ways, such as a phone number without its plus sign or a card number with dots. It learns
from a bounded sample of the corpus itself: excerpts with the spans that the rules find in
them, part of which are rewritten in ways that the rules miss.

The tagger reads overlapping windows. Every span holds a digit or an @, so only windows
around these are read. A character's tag comes from the window in which it lies nearest to the middle,
and runs of tags form spans over the whole text, so a window's edge never cuts one.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.span_tagger import WINDOW, SpanTagger, classes

EMAIL, IP, CARD, PHONE = KINDS = ("email", "ip", "card", "phone")
# The most excerpts that the tagger learns from.
EXCERPTS = 4000
# Windows read at once.
BATCH = 2048
_STRIDE = WINDOW // 2
# Of a tagger span: the fewest and most digits, or None where any number will do.
_DIGITS = {EMAIL: None, IP: (4, 12), CARD: (13, 19), PHONE: (9, 15)}

_HINT = re.compile("[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The look-behind only skips starts within a run of digits, where the whole run has failed.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())]))


class Span(NamedTuple):
    """Characters `start` up to but not including `end`."""

    kind: str
    start: int
    end: int


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ with a domain back over the local part, which takes linear time on any text."""
    free = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            free = match.end()
            yield start, free


def rule_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and then by place."""
    found = [Span(EMAIL, *place) for place in _emails(text)]
    found += [Span(IP, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0]) if len(match[0]) < 40 else ""
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(Span(CARD, *match.span()))
    found += [Span(PHONE, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def _rewritten(kind: str, text: str, rng: random.Random) -> str:
    """Personal data as people also write it, in a form that the rules miss."""
    if kind == PHONE:
        return text.lstrip("+")
    if kind == CARD:
        digits, mark = re.sub("[^0-9]", "", text), rng.choice("./_")
        return mark.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return text.replace("@", " @ ") if kind == EMAIL else text.replace(".", " . ")


def _training_windows(excerpts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character classes and of tags: 2k + 1 begins and 2k + 2 continues a span of kind k."""
    codes, tags, rng = [], [], random.Random(5)
    for excerpt in excerpts:
        text, marks, at = "", [], 0
        taken = sorted(rule_spans(excerpt), key=lambda span: span.start)
        for span in taken:
            if span.start < at:
                continue
            shown = excerpt[span.start : span.end]
            if rng.random() < 0.4:
                shown = _rewritten(span.kind, shown, rng)
            number = 2 * KINDS.index(span.kind) + 1
            marks += [0] * (span.start - at) + [number] + [number + 1] * (len(shown) - 1)
            text += excerpt[at : span.start] + shown
            at = span.end
        text, marks = text + excerpt[at:], marks + [0] * (len(excerpt) - at)
        spare = len(text) - WINDOW
        start = rng.randint(0, spare) if spare > 0 else 0
        row, tag = np.zeros(WINDOW, np.uint8), np.zeros(WINDOW, np.uint8)
        part = classes(text[start : start + WINDOW])
        row[: len(part)], tag[: len(part)] = part, marks[start : start + WINDOW]
        codes.append(row)
        tags.append(tag)
    return np.array(codes), np.array(tags)


def fit_tagger(documents: DataFrame, limit: int = EXCERPTS) -> SpanTagger | None:
    """A tagger that learned from at most `limit` excerpts of `text`, chosen by their hash; None without any.

    Null and empty texts give no excerpt. Equal excerpts count once.
    """

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch["text"].filter(pc.match_substring_regex(batch["text"], "[0-9@]")).to_pylist():
                end = 0
                for hint in _HINT.finditer(text):
                    if hint.start() >= end:
                        end = hint.start() + WINDOW
                        found.add(text[max(0, hint.start() - WINDOW // 2) : end])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["excerpt"])

    rows = documents.select("text").where("text IS NOT NULL").mapInArrow(excerpts, "excerpt string")
    # The hash decides first, so tasks keep only what may be chosen.
    chosen = rows.select(F.xxhash64("excerpt").alias("hash"), "excerpt").orderBy("hash", "excerpt").limit(2 * limit).distinct()
    texts = [r.excerpt for r in sorted(chosen.collect())][:limit]
    return SpanTagger(2 * len(KINDS) + 1).fit(*_training_windows(texts)) if texts else None


def _windows(hints: np.ndarray) -> np.ndarray:
    """The numbers of the half-overlapping windows that hold a character near a hint."""
    blocks = np.unique(hints // _STRIDE)
    return np.unique((blocks[:, None] + np.arange(-2, 2)).ravel())


def _tagged(texts: list[str], tagger: SpanTagger) -> Iterator[list[Span]]:
    """The spans that the tagger finds in each text."""
    codes = [classes(text) for text in texts]
    # Window w covers the characters from w * _STRIDE on and decides on its middle half.
    numbers = [_windows(np.fromiter((m.start() for m in _HINT.finditer(text)), np.int64)) for text in texts]
    for text, code, windows in zip(texts, codes, numbers):
        padded = np.concatenate([np.zeros(_STRIDE, np.uint8), code, np.zeros(2 * WINDOW, np.uint8)])
        places, tags = [], []
        for start in range(0, len(windows), BATCH):
            part = windows[start : start + BATCH]
            part = part[(part >= -1) & (part * _STRIDE < len(code))]
            at = (part * _STRIDE)[:, None] + np.arange(WINDOW)
            middle = slice(WINDOW // 4, WINDOW // 4 + _STRIDE)
            places.append(at[:, middle].ravel())
            tags.append(tagger.decode(padded[at + _STRIDE])[:, middle].ravel())
        yield _spans(text, np.concatenate(places), np.concatenate(tags).astype(np.int64))


def _spans(text: str, places: np.ndarray, tags: np.ndarray) -> list[Span]:
    kinds = (tags + 1) // 2
    begins = (tags % 2 == 1) | (np.diff(kinds, prepend=0) != 0) | (np.diff(places, prepend=-2) != 1)
    starts = np.flatnonzero(begins & (kinds > 0))
    stops = np.flatnonzero(np.append(begins | (kinds == 0), True))
    found = []
    for start, stop in zip(starts, stops[np.searchsorted(stops, starts, "right")]):
        kind, low, high = KINDS[kinds[start] - 1], int(places[start]), int(places[stop - 1]) + 1
        shown = text[low:high]
        limits, digits = _DIGITS[kind], sum(c in "0123456789" for c in shown)
        if ("@" in shown and "." in shown) if limits is None else limits[0] <= digits <= limits[1]:
            found.append(Span(kind, low, high))
    return found


def personal_data(text: Column | str, tagger: SpanTagger | None) -> Column:
    """All personal data of a text: an array of kind, start, end (in characters, end excluded) and by_rule.

    Spans are ordered by kind (email, ip, card, phone) and start. What rules find always
    stays; the tagger adds spans that overlap none of them. Null and empty texts hold none.
    """

    @F.arrow_udf(_SPANS)
    def found(column: pa.Array) -> pa.Array:
        hinted = pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False)
        texts = column.filter(hinted).to_pylist()
        results = []
        more = _tagged(texts, tagger) if tagger is not None else ([] for _ in texts)
        for text, extra in zip(texts, more):
            ruled = rule_spans(text)
            taken = np.array(sorted((s.start, s.end) for s in ruled), np.int64).reshape(-1, 2)
            reach = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]
            free = [s for s in extra if (n := np.searchsorted(taken[:, 0], s.end)) == 0 or reach[n - 1] <= s.start]
            spans = sorted([(KINDS.index(s.kind), s.start, s.end, True) for s in ruled] + [(KINDS.index(s.kind), s.start, s.end, False) for s in free])
            results.append([{"kind": KINDS[k], "start": a, "end": b, "by_rule": r} for k, a, b, r in spans])
        every: list[list[dict]] = [[] for _ in range(len(column))]
        for at, spans in zip(np.flatnonzero(hinted.to_numpy(zero_copy_only=False)), results):
            every[at] = spans
        return pa.array(every, _SPAN_TYPE)

    return found(text)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per document: how many spans of each kind the rules find, their digest, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rows = docs.select("doc_id", personal_data("text", fit_tagger(docs)).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    ruled = F.filter("found", lambda s: s.by_rule)
    counts = [count(ruled, kind) for kind in KINDS]
    return rows.select("doc_id", *counts, F.sha2(joined(ruled), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
