"""Ranked lexical search: the best documents for each item by weighted term frequency, found with threshold reads.

The documents are read once and indexed by the terms that the items hold. Each task then
turns its documents' entries into one list per term, ordered by impact (what the term adds
to a document's score), and reads the lists of an item step by step from the top. What was
read is a document's lower bound; the next impacts of the lists in which it wasn't seen yet
are the most that it can gain, which gives its upper bound. Reading goes on until no other
document can reach the k-th best and the scores of all that can are known in full, ties
included. Documents are never looked up on their own. The best documents of all tasks are
merged by Spark.

Terms are runs of letters and digits; all characters beyond ASCII count as letters, and
A-Z as a-z. All scores are 64-bit integers, so a document's rank doesn't depend on how tables are split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm.textarrays import ALPHANUMERIC, column_words, slices
from sentinela.workspace import new_location

# Items whose terms are held by each task at once; more items are searched in turn over the same index.
ITEM_BLOCK = 20_000
# Index entries that a task orders and searches at once.
SHARD_ENTRIES = 4_000_000
# Entries that the first step reads from each list; every step reads twice as many.
FIRST_READ = 64

_TERMS = "item_id long, terms array<long>"
_INDEX = "doc_id long, n_terms long, terms array<long>, counts array<int>"
_FOUND = "item_id long, doc_id long, score long"


def _lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _item_terms(items: DataFrame) -> DataFrame:
    """Each item's distinct terms, hashed."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = column_words(batch["text"], ALPHANUMERIC)
            found = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(found, pa.list_(pa.int64()))], ["item_id", "terms"])

    return items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(terms, _TERMS)


def _index(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Per document with terms: how many it has, and which of the (sorted) `wanted` ones how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch["text"]):
                hashes, offsets = column_words(part, ALPHANUMERIC)
                sizes = np.diff(offsets)
                owner = np.repeat(np.arange(len(part)), sizes)
                term = np.searchsorted(wanted, hashes)
                known = np.flatnonzero(wanted[np.minimum(term, len(wanted) - 1)] == hashes) if len(wanted) else owner[:0]
                pairs, counts = np.unique(owner[known] * max(1, len(wanted)) + term[known], return_counts=True)
                owner, term = np.divmod(pairs, max(1, len(wanted)))
                edges = np.searchsorted(owner, np.arange(len(part) + 1))
                columns = [batch["doc_id"].slice(start, len(part)), pa.array(sizes, pa.int64()),
                           _lists(term, edges, pa.int64()), _lists(counts, edges, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"]).filter(pa.array(sizes > 0))
                start += len(part)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, _INDEX)


class Shard:
    """Impact-ordered lists over some documents; list t holds the entries from starts[t] to starts[t + 1]."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        order = np.lexsort((-impacts, terms))
        self.ids, self.docs, self.impacts = ids, docs[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for some terms (positions in `ids`) and their scores, which are above 0."""
        at, ends = self.starts[terms], self.starts[terms + 1]
        at, ends = at[at < ends], ends[at < ends]
        lower = np.zeros(len(self.ids), np.int64)
        seen = np.zeros((len(at), len(self.ids)), bool)
        step = FIRST_READ
        while True:
            for row, (start, end) in enumerate(zip(at, np.minimum(at + step, ends))):
                docs = self.docs[start:end]  # a document occurs once in a list
                lower[docs] += self.impacts[start:end]
                seen[row, docs] = True
            at = np.minimum(at + step, ends)
            step *= 2
            following = np.where(at < ends, self.impacts[np.minimum(at, len(self.impacts) - 1)], 0) if len(at) else at
            least = max(1, np.partition(lower, -k)[-k]) if len(lower) > k else 1
            if following.sum() >= least:  # even a document that wasn't seen at all may belong to the best
                continue
            reach = np.flatnonzero(lower + following.sum() >= least)
            gain = following @ ~seen[:, reach]
            reach, gain = reach[lower[reach] + gain >= least], gain[lower[reach] + gain >= least]
            if not gain.any():
                order = np.lexsort((self.ids[reach], -lower[reach]))[:k]
                return reach[order], lower[reach[order]]


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best documents for each item: item_id, rank (from 1), doc_id, score.

    `documents` has doc_id and text, `items` has item_id and text; other columns are ignored.
    A term that few documents hold weighs more, and one counts less in a longer document.
    Only documents with a score above 0 are returned; equal scores come by ascending doc_id.

    Null, empty and term-less texts match nothing and don't count as documents. Documents with
    equal texts have equal scores and all take part. Rows without an id are left out. Items that
    share an id are one item with the terms of all. Terms are compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    searched = _item_terms(items.where(F.col("item_id").isNotNull())).select("item_id", F.explode("terms").alias("term")).distinct()
    # The words of the items, which are what a vocabulary holds however many items there are.
    wanted = np.sort(np.array([r.term for r in searched.select("term").distinct().collect()], np.int64).view(np.uint64))
    location = new_location(spark, "term-index")
    _index(documents.where(F.col("doc_id").isNotNull()), wanted).write.parquet(location)
    index = spark.read.schema(_INDEX).parquet(location)
    total = index.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(wanted), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def blocks() -> Iterator[dict[int, np.ndarray]]:
        """Bounded numbers of items with the places of their terms in `wanted`."""
        count = -(-searched.select("item_id").distinct().count() // ITEM_BLOCK)
        for block in range(count):
            rows = searched.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == block).groupBy("item_id").agg(F.collect_list("term").alias("terms"))
            items = {r.item_id: np.sort(np.searchsorted(wanted, np.array(r.terms, np.int64).view(np.uint64))) for r in rows.collect()}
            if items:
                yield items

    found = spark.createDataFrame([], _FOUND)
    for block in blocks():
        found = found.unionByName(_search_block(index, block, weights, total.docs, total.terms, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def _search_block(index: DataFrame, items: dict[int, np.ndarray], weights: np.ndarray, docs: int, terms: int, k: int) -> DataFrame:
    def search(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        length = 10 + 90 * table["n_terms"].to_numpy() * docs // terms
        lists = table["terms"].combine_chunks()
        owner = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
        term, count = lists.flatten().to_numpy(), table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        impacts = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[owner]))
        shard = Shard(table["doc_id"].to_numpy(), owner, term, impacts, len(weights))
        found = [(item, *shard.best(held, k)) for item, held in items.items()]
        columns = [np.repeat([item for item, _, _ in found], [len(at) for _, at, _ in found]),
                   shard.ids[np.concatenate([at for _, at, _ in found])], np.concatenate([score for _, _, score in found])]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch["terms"].flatten())
            if size >= SHARD_ENTRIES:
                yield search(waiting)
                waiting, size = [], 0
        if waiting:
            yield search(waiting)

    return index.mapInArrow(shards, _FOUND)


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


# The same ranking by scoring every document that shares a term.
BENCHMARK_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM tf, totals GROUP BY term, docs
),
queries AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
),
scores AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
  FROM queries JOIN tf USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""
