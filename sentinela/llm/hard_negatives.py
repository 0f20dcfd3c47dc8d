"""Hard negatives for contrastive training: rows of other classes that lie nearly as close to an anchor as its positives.

Scores are inner products of vectors whose components are scaled and rounded down to
integers, so equal inputs give equal scores on every machine. Anchors are searched
against all rows in cells: a cell holds a bounded group of anchors and a stripe of the
rows, and streams the rows past the anchors. Each anchor keeps its best rows so far.

Most pairs never get an exact score. Each vector segment is summarised by its mean and
its deviation (the length of what remains after taking the mean away). For two segments
of n components with means p and q and deviations u and v, the inner product lies between
n*p*q - u*v and n*p*q + u*v. The sums over a few long segments rule pairs out first, the
sums over shorter segments next, and only the pairs that are left are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Components per segment, from the coarsest summaries to the finest.
SEGMENTS = (16, 4)
# Anchors held by one task; more anchors are dealt to more groups.
ANCHOR_GROUP = 32_768
# Anchor and row pairs compared at once, which bounds the memory of a task.
PAIRS = 1 << 21

_FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def _segments(matrix: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled means and deviations of each row's segments of `size` components; zeros fill the last one."""
    rows, width = matrix.shape
    count = -(-width // size)
    parts = np.zeros((rows, count * size))
    parts[:, :width] = matrix
    parts = parts.reshape(rows, count, size)
    means = parts.mean(axis=2)
    return means * np.sqrt(size), np.linalg.norm(parts - means[:, :, None], axis=2)


class _Search:
    """The best rows so far of each anchor's targets: score ranges of one positive each, or a single open range."""

    def __init__(self, anchors: pa.Table, keep: int, same_label: bool, scale: int) -> None:
        self.ids = anchors["id"].to_numpy()
        self.labels = anchors["label"].to_numpy()
        self.vectors = _matrix(anchors["vector"], scale)
        self.summaries = [_segments(self.vectors, size) for size in SEGMENTS]
        self.keep, self.same_label, self.scale = keep, same_label, scale
        targets = anchors["targets"].to_pylist()
        self.width = max(map(len, targets), default=0)
        self.low = np.full((len(targets), self.width), np.inf)
        self.high = np.full((len(targets), self.width), -np.inf)
        for row, ranges in enumerate(targets):
            for at, target in enumerate(ranges):
                self.low[row, at], self.high[row, at] = target["low"], target["high"]
        self.targets = targets
        self.enough = self.low.copy()  # what a row must reach to enter the best of a target
        self.best = np.empty((0, 4), np.int64)  # anchor, target, score, row id
        self.waiting: list[np.ndarray] = []

    def _possible(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Pairs that no summary rules out."""
        possible = (self.labels[:, None] == labels) == self.same_label
        possible &= self.ids[:, None] != ids
        for size, (means, deviations) in zip(SEGMENTS, self.summaries):
            some = np.flatnonzero(possible.any(axis=0))
            other_means, other_deviations = _segments(rows[some], size)
            middle, reach = means @ other_means.T, deviations @ other_deviations.T
            reach += 1e-6 + 1e-9 * np.abs(middle)  # rounding must not rule a pair out
            fits = np.zeros(middle.shape, bool)
            for target in range(self.width):
                fits |= (middle + reach >= self.enough[:, target, None]) & (middle - reach <= self.high[:, target, None])
            possible[:, some] &= fits
        return possible

    def add(self, batch: pa.Table) -> None:
        """Compare the anchors with rows, which must come in ascending order of their ids."""
        step = max(64, PAIRS // max(1, len(self.ids)))
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            ids, labels, rows = part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], self.scale)
            possible = self._possible(rows, ids, labels)
            near = np.flatnonzero(possible.any(axis=0))
            scores = np.where(possible[:, near], self.vectors @ rows[near].T, -np.inf)
            for target in range(self.width):
                inside = np.where(scores <= self.high[:, target, None], scores, -np.inf)
                least = self.enough[:, target]
                if len(near) > self.keep:
                    least = np.maximum(least, np.partition(inside, -self.keep, axis=1)[:, -self.keep])
                anchor, at = np.nonzero((inside >= least[:, None]) & (inside > -np.inf))
                found = (anchor, np.full(len(at), target), inside[anchor, at].astype(np.int64), ids[near[at]])
                self.waiting.append(np.stack(found, axis=1))
            self._settle()

    def _settle(self) -> None:
        """Merge new rows into the best ones; among equal scores the smaller id comes first."""
        rows = np.concatenate([self.best, *self.waiting])
        self.waiting = []
        rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
        group = rows[:, 0] * self.width + rows[:, 1]
        first = np.searchsorted(group, group)
        place = np.arange(len(rows)) - first
        self.best = rows[place < self.keep]
        last = rows[place == self.keep - 1]
        # Later rows have greater ids, so they must beat the last of the best, not equal it.
        self.enough[last[:, 0], last[:, 1]] = np.maximum(self.low[last[:, 0], last[:, 1]], last[:, 2] + 1)

    def results(self) -> pa.RecordBatch:
        anchor, target, score, found = self.best.T
        chosen = [self.targets[a][t] for a, t in zip(anchor, target)]
        columns = [self.ids[anchor], [t["positive_id"] for t in chosen], [t["positive_score"] for t in chosen], found, score]
        names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    flat = column.combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values.reshape(len(flat), -1) * scale) if len(values) else np.zeros((len(flat), 1))


def _runs(table: pa.Table) -> Iterator[pa.Table]:
    """Consecutive rows with the same cell and kind."""
    changes = np.zeros(len(table), bool)
    for name in ("cell", "is_row"):
        values = table[name].to_numpy()
        changes[1:] |= values[1:] != values[:-1]
    edges = [0, *np.flatnonzero(changes), len(table)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield table.slice(start, end - start)


def _search(anchors: DataFrame, groups: int, rows: DataFrame, keep: int, same_label: bool, scale: int) -> DataFrame:
    """The best `keep` rows for each anchor and target (found_id, score), among all rows."""
    stripes = -(-int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // groups)

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Vectors of different lengths have no inner product, so the length is part of the cell.
    def cell(group: Column, stripe: Column) -> Column:
        return ((F.size("vector").cast("long") * groups + group) * stripes + stripe).alias("cell")

    held = anchors.select("*", numbers(stripes).alias("stripe")).select(
        cell(F.pmod(F.xxhash64("id"), F.lit(groups)), F.col("stripe")), F.lit(False).alias("is_row"), "id", "label", "vector", "targets")
    passed = rows.select("*", numbers(groups).alias("group")).select(
        cell(F.col("group"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(stripes))), F.lit(True).alias("is_row"), "id", "label", "vector")
    cells = held.unionByName(passed, allowMissingColumns=True).repartition("cell").sortWithinPartitions("cell", "is_row", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, search = None, [], None
        for batch in batches:
            for run in _runs(pa.Table.from_batches([batch])):
                if run["cell"][0].as_py() != current:
                    if search is not None:
                        yield search.results()
                    current, waiting, search = run["cell"][0].as_py(), [], None
                if not run["is_row"][0].as_py():
                    waiting.append(run)
                    continue
                if search is None and waiting:
                    search, waiting = _Search(pa.concat_tables(waiting), keep, same_label, scale), []
                if search is not None:
                    search.add(run)
        if search is not None:
            yield search.results()

    found = cells.mapInArrow(compare, _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `vectors` has vec_id, embedding and label; other columns are ignored. An anchor's
    positives are the best other rows of its label. The negatives of a positive are the
    best rows of other labels whose score is `least_percent` to `most_percent` of the
    positive's. Higher scores come first, equal ones by smaller vec_id.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    An anchor without positives, or a positive whose range holds no row, gives no row.
    Vectors are compared with those of the same length. Repeated vectors are rows of their
    own; ids must be unique. Scores must stay below 2^53.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    # The condition is read before the columns get their names here.
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                       F.col("embedding").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def target(positive_id: Column, score: Column, low: Column, high: Column) -> Column:
        return F.struct(positive_id.cast("long").alias("positive_id"), score.cast("long").alias("positive_score"),
                        low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = target(F.lit(None), F.lit(None), F.lit(-1e300), F.lit(1e300))
    groups = -(-anchors.count() // ANCHOR_GROUP) or 1
    near = _search(anchors.withColumn("targets", F.array(everything)), groups, rows, positives, True, scale)
    # The least and greatest whole scores within the percentages.
    low, high = F.ceil(F.col("score") * least_percent / 100), F.floor(F.col("score") * most_percent / 100)
    targets = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(target(F.col("found_id"), F.col("score"), low, high)).alias("targets"))
    found = _search(anchors.join(targets, "id"), groups, rows, negatives, False, scale)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
