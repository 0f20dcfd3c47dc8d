"""Near-duplicate documents by circulant MinHash and exact Jaccard checks.

1. Texts become sets of hashed shingles of a few words; equal sets form one class.
2. Two permutations make a signature: the first scatters a set's shingles, the
   second, shifted circularly by k, gives coordinate k as its smallest value.
3. Bands of coordinates put classes into buckets. Each class is compared with its
   bucket's hub (the best connected member) and with its neighbours in two orders
   that keep alike signatures together. A pair is a link if the full sets reach the
   similarity, and linked classes form components.
4. In buckets whose members are still in several components, every pair from different
   components is checked: small buckets pair by pair, large ones in blocks of bounded
   size that are compared within a task, which passes on one link per member at most.

Everything is dealt out by bucket, class or component; the driver sees no links.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.textarrays import Words, column_words, distinct, mix, shingles, sliced, text_sums
from sentinela.workspace import new_location

WORDS = 3
PERCENT = 85
# Of pairs exactly at the percentage asked for, at most this share may have no band in common.
MISSED = 1e-6
COORDINATES = 130
# Larger buckets are compared in blocks of at most so many sets, and about so many shingles.
SMALL_BUCKET = 8
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 19
_BLOCK = 1 << 15


def banding(percent: int) -> tuple[int, int]:
    """How many bands of how many coordinates find pairs of this similarity, with the most coordinates a band that are affordable."""
    for rows in range(8, 1, -1):
        alike = (percent / 100) ** rows
        bands = math.ceil(math.log(MISSED) / math.log1p(-alike)) if alike < 1 else 1
        if bands * rows <= COORDINATES:
            return bands, rows
    return COORDINATES, 1


def _scatter(values: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """A permutation of the 32-bit integers, applied in place."""
    shift = np.uint32(16)
    for factor in factors:
        values ^= values >> shift
        values *= np.uint32(factor)
    values ^= values >> shift
    return values


def signatures(sets: Words, size: int) -> np.ndarray:
    """Circulant MinHash: one row of `size` coordinates for each set; sets without shingles get zeros."""
    out = np.zeros((len(sets.offsets) - 1, size), np.uint32)
    filled = np.flatnonzero(np.diff(sets.offsets))
    start = 0
    while start < len(filled):
        low = sets.offsets[filled[start]]
        end = max(start + 1, int(np.searchsorted(sets.offsets[filled + 1], low + _BLOCK, "right")))
        rows = filled[start:end]
        first = _scatter((sets.hashes[low : sets.offsets[rows[-1] + 1]] >> np.uint64(32)).astype(np.uint32), (0x7FEB352D, 0x846CA68B))
        begins = sets.offsets[rows] - low
        for k in range(size):
            second = _scatter(first + np.uint32(k), (0x21F0AAAD, 0x735A2D97))
            out[rows, k] = np.minimum.reduceat(second, begins)
        start = end
    return out


def _classes(sets: Words) -> np.ndarray:
    """A hash of each whole set."""
    return mix(text_sums(mix(sets.hashes), sets.offsets) + np.diff(sets.offsets).astype(np.uint64)).view(np.int64)


def _shingle_sets(column: pa.Array, words: int, bands: int, rows: int) -> pa.Array:
    """Each text's set size, class (a hash of the whole set) and band keys."""
    sets = distinct(shingles(column_words(column), words))
    sizes = np.diff(sets.offsets)
    coordinates = signatures(sets, bands * rows).astype(np.uint64).reshape(-1, bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) << np.uint64(40), coordinates.shape[:2]).copy()
    for row in range(rows):
        keys = mix(keys + coordinates[:, :, row])
    lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64()))
    return pa.StructArray.from_arrays(
        [pa.array(sizes.astype(np.int64)), pa.array(_classes(sets), mask=sizes == 0), lists], ["n_shingles", "class", "bands"]
    )


def shingle_summary(text: str, words: int, percent: int) -> Column:
    bands, rows = banding(percent)

    @F.arrow_udf(T.StructType().add("n_shingles", "long").add("class", "long").add("bands", T.ArrayType(T.LongType())))
    def summary(column: pa.Array) -> pa.Array:
        kind = pa.struct([("n_shingles", pa.int64()), ("class", pa.int64()), ("bands", pa.list_(pa.int64()))])
        return sliced(lambda part: _shingle_sets(part, words, bands, rows), column, kind)

    return summary(text)


def shingle_set(text: str, words: int) -> Column:
    """A struct of a text's class and its hashed shingles."""

    def sets(part: pa.Array) -> pa.Array:
        found = distinct(shingles(column_words(part), words))
        items = pa.ListArray.from_arrays(pa.array(found.offsets.astype(np.int32)), pa.array(found.hashes.view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(_classes(found)), items], ["class", "items"])

    @F.arrow_udf(T.StructType().add("class", "long").add("items", T.ArrayType(T.LongType())))
    def hashed(column: pa.Array) -> pa.Array:
        return sliced(sets, column, pa.struct([("class", pa.int64()), ("items", pa.list_(pa.int64()))]))

    return hashed(text)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it back, which cuts its lineage."""
    path = new_location(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_buckets(classes: DataFrame) -> DataFrame:
    """The buckets with several classes: one row per class and bucket, with the keys of the next two bands.

    `ties` tells how well connected a class is.
    """
    rows = (
        classes.select("class", F.posexplode("bands").alias("band", "bucket"), "bands")
        .select("class", "bucket", *(F.element_at("bands", (F.col("band") + step) % F.size("bands") + 1).alias(f"band_{step}") for step in (1, 2)))
        .withColumn("members", F.count("*").over(Window.partitionBy("bucket")))
        .where("members > 1")
    )
    rows = stored(rows, "near-duplicate-buckets")
    ties = rows.groupBy("class").agg(F.sum("members").alias("ties"))
    return stored(rows.drop("members").join(ties, "class"), "near-duplicate-buckets")


def first_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs (a < b): each class with the hub of its bucket and the class before it in two orders."""
    hub = F.max_by("class", F.struct("ties", "class")).over(Window.partitionBy("bucket"))
    before = [F.lag("class").over(Window.partitionBy("bucket").orderBy(band, "class")) for band in ("band_1", "band_2")]
    return _pairs(buckets.select("class", F.array(hub, *before).alias("partners")))


def open_buckets(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their component's root and the bucket's size."""
    rows = buckets.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    mixed = rows.groupBy("bucket").agg(F.count("*").alias("members"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return rows.select("class", "bucket", "root", "ties").join(mixed.select("bucket", "members"), "bucket")


def small_bucket_pairs(members: DataFrame) -> DataFrame:
    """All pairs of different components within each small bucket."""
    order = Window.partitionBy("bucket").orderBy("class")
    before = F.array(*(F.lag(F.struct("class", "root"), step).over(order) for step in range(1, SMALL_BUCKET)))
    rows = members.where(F.col("members") <= SMALL_BUCKET).select("class", "root", before.alias("before"))
    return _pairs(rows.select("class", F.expr("transform(filter(before, x -> x.root != root), x -> x.class)").alias("partners")))


def _blocks(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Each class in one block of sets of like size from its home, those linked with the home's hub apart from the others.

    A class's home is its largest bucket, or the largest one that the members of that
    bucket are in: smaller buckets join it, so that few blocks hold many sets each.
    """
    largest = members.groupBy("class", "root", "ties").agg(F.max(F.struct("members", "bucket")).alias("largest"))
    above = members.select("class", "bucket").join(largest.select("class", "largest"), "class").groupBy("bucket").agg(F.max("largest")["bucket"].alias("home"))
    home = largest.join(above, F.col("largest.bucket") == F.col("bucket")).select("class", "root", "ties", "home")
    hub = F.max_by("root", F.struct("ties", "class")).over(Window.partitionBy("home"))
    home = home.join(classes.select("class", "n_shingles"), "class").withColumn("linked", F.col("root") == hub)
    order = Window.partitionBy("home", "linked").orderBy("n_shingles", "class").rowsBetween(Window.unboundedPreceding, 0)
    parts = (F.floor((F.count("*").over(order) - 1) / BLOCK_SETS), F.floor(F.sum("n_shingles").over(order) / BLOCK_SHINGLES))
    return home.select("class", "root", "n_shingles", F.xxhash64("home", "linked", *parts).alias("block"))


def large_bucket_links(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows (a, b) that connect all classes of different components which large buckets bring together and links join."""
    members = members.where(F.col("members") > SMALL_BUCKET)
    blocks = stored(_blocks(members, classes).join(sets, "class"), "near-duplicate-blocks")
    spans = blocks.groupBy("block").agg(*(f("n_shingles").alias(f"{n}_size") for f, n in ((F.min, "min"), (F.max, "max"))), F.min("root").alias("low_root"), F.max("root").alias("high_root"))
    places = members.select("class", "bucket").join(blocks.select("class", "block"), "class").select("bucket", "block").distinct()
    left, right = (places.withColumnRenamed("block", side) for side in ("low", "high"))
    pairs = left.join(right, "bucket").where("low <= high").select("low", "high").distinct()
    for side in ("low", "high"):
        pairs = pairs.join(spans.select(F.col("block").alias(side), F.struct(*spans.columns[1:]).alias(f"{side}_span")), side)
    low, high = F.col("low_span"), F.col("high_span")
    alike = (low["max_size"] * 100 >= high["min_size"] * percent) & (high["max_size"] * 100 >= low["min_size"] * percent)
    apart = F.least(low["low_root"], high["low_root"]) < F.greatest(low["high_root"], high["high_root"])
    pairs = pairs.where(alike & apart).select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))

    def compare(group: pa.Table) -> pa.Table:
        return _linked_in_blocks(group, percent)

    rows = pairs.join(blocks.select("block", "class", "root", "items"), "block")
    return rows.groupBy("low", "high").applyInArrow(compare, "a bigint, b bigint")


def _common_sizes(sets: Words, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sizes of the intersections of all left sets with all right ones."""
    owner = np.repeat(np.arange(len(sets.offsets) - 1), np.diff(sets.offsets))
    order = np.argsort(sets.hashes, kind="stable")
    owner, values = owner[order], sets.hashes[order]
    term = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    sides = [np.full(len(sets.offsets) - 1, -1) for _ in range(2)]
    for side, chosen in zip(sides, (left, right)):
        side[chosen] = np.arange(len(chosen))
    seen = [np.bincount(term[side[owner] >= 0], minlength=term[-1] + 1) > 0 for side in sides]
    shared = seen[0] & seen[1]
    owner, term = owner[shared[term]], (np.cumsum(shared) - 1)[term[shared[term]]]
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(term, (start, start + 4096)))
        marks = [np.zeros((len(chosen), 4096), np.float32) for chosen in (left, right)]
        for side, mark in zip(sides, marks):
            own = side[owner[part]] >= 0
            mark[side[owner[part]][own], term[part][own] - start] = 1
        both += marks[0] @ marks[1].T
    return both.astype(np.int64)


def _linked_in_blocks(group: pa.Table, percent: int) -> pa.Table:
    """Connect each class of a pair of blocks with the smallest class that links between different components reach."""
    items = pa.concat_arrays(group["items"].chunks)
    sets = Words(items.flatten().to_numpy(), np.concatenate(([0], np.cumsum(items.value_lengths().to_numpy()))))
    classes, roots, blocks = (group[name].to_numpy() for name in ("class", "root", "block"))
    left, right = (np.flatnonzero(blocks == group[side][0].as_py()) for side in ("low", "high"))
    both, sizes = _common_sizes(sets, left, right), np.diff(sets.offsets)
    links = (both * 100 >= (sizes[left][:, None] + sizes[right] - both) * percent) & (roots[left][:, None] != roots[right])
    a, b = (side[places] for side, places in zip((left, right), np.nonzero(links)))
    reached, before = np.arange(len(classes)), None
    while before is None or (reached != before).any():
        before = reached.copy()
        least = np.minimum(reached[a], reached[b])
        np.minimum.at(reached, a, least)
        np.minimum.at(reached, b, least)
        reached = reached[reached]
    joined = reached != np.arange(len(classes))
    return pa.table({"a": classes[joined], "b": classes[reached[joined]]})


def _pairs(rows: DataFrame) -> DataFrame:
    pairs = rows.select("class", F.explode(F.array_distinct("partners")).alias("partner")).where("partner != class")
    return pairs.select(F.least("class", "partner").alias("a"), F.greatest("class", "partner").alias("b")).distinct()


def links(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs whose full shingle sets have a Jaccard similarity of at least `percent` in a hundred."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("class").alias(side), F.col("n_shingles").alias(f"n_{side}")), side)
    # Sets of very different size can't be that similar.
    likely = pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent).select("a", "b")
    for side in ("a", "b"):
        likely = likely.join(sets.select(F.col("class").alias(side), F.col("items").alias(f"items_{side}")), side)
    both = F.size(F.array_intersect("items_a", "items_b"))
    union = F.size("items_a") + F.size("items_b") - both
    return likely.where(both * 100 >= union * percent).select("a", "b")


def connected(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for the nodes of a graph with edges (a, b): the smallest node that each other one can reach.

    Alternately hangs each node's larger neighbours, then its smaller ones, on its
    smallest neighbour, until every component is a star. Each step is stored in the
    shared folder, so a lost executor never costs more than one step.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        edges = stored(small.where("node != root").distinct(), "components")


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document (doc_id, text): doc_id, text_key, n_shingles, component_id and group_key.

    component_id is the smallest doc_id that links reach, itself included; group_key
    is the same for all documents of a component. Null texts and texts without words
    have no shingles and are linked with nothing: component_id is their own doc_id
    and group_key is null. Repeated rows are in one component. Ids that are null
    count only where a component has no other. text_key is xxhash64 of the text.
    """
    docs = docs.select("doc_id", "text")
    summary = docs.select("doc_id", F.xxhash64("text").alias("text_key"), shingle_summary("text", words, percent).alias("summary"))
    summary = stored(summary.select("doc_id", "text_key", "summary.*"), "near-duplicate-summaries")
    classes = summary.where("class is not null").groupBy("class")
    classes = classes.agg(*(F.any_value(c).alias(c) for c in ("n_shingles", "bands")), F.min("doc_id").alias("first_id"))
    classes = stored(classes, "near-duplicate-classes")
    buckets = shared_buckets(classes)
    wanted = classes.join(buckets, "class", "left_semi").select("first_id")
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["first_id"]), "left_semi")
    sets = stored(texts.select(shingle_set("text", words).alias("set")).select("set.*"), "near-duplicate-sets").dropDuplicates(["class"])
    found = stored(links(first_pairs(buckets), classes, sets, percent), "near-duplicate-links")
    members = stored(open_buckets(buckets, connected(found)), "near-duplicate-members")
    more = links(small_bucket_pairs(members), classes, sets, percent)
    roots = connected(found.unionByName(more).unionByName(large_bucket_links(members, classes, sets, percent)))
    rooted = classes.select("class", "first_id").join(roots.withColumnRenamed("node", "class"), "class", "left")
    rooted = rooted.select("class", "first_id", F.coalesce("root", "class").alias("group_key"))
    smallest = rooted.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    grouped = rooted.join(smallest, "group_key").select("class", "group_key", "component_id")
    return summary.join(grouped, "class", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "group_key",
    )


def one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies: of each component the row with the smallest doc_id stays, once."""
    groups = near_duplicate_groups(docs, words, percent)
    alone = groups.where("group_key is null").select("doc_id", "text_key", F.lit(False).alias("once"))
    first = groups.where("group_key is not null").groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row"))
    stay = alone.distinct().unionByName(first.select("row.doc_id", "row.text_key", F.lit(True).alias("once")))
    # Documents travel in one column, so that none of theirs can clash with those needed here.
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    kept = rows.join(stay, rows["id"].eqNullSafe(stay["doc_id"]) & (rows["key"] == stay["text_key"]))
    kept = kept.withColumn("repeat", F.row_number().over(Window.partitionBy("id", "key").orderBy("once")))
    return kept.where("not once or repeat = 1").select("document.*")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its set size, its component and whether it is the one of the component to keep."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
