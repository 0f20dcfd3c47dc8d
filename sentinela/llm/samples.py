"""Folds and bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MAX_LABELS = 10_000


def fold(key: Column | str, folds: int) -> Column:
    """The fold (0 to folds - 1) of a row by the CRC-32 of its key as text; a null key counts as empty text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def class_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About `per_class` rows of each label, or all where there are fewer, chosen by a hash of `key`.

    Rows without a label are left out. `class_rows` holds how many rows the label has.
    A label column with more than MAX_LABELS values is an error: their counts are
    sent to every task.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = rows.groupBy(label).agg(F.count("*").alias("class_rows")).limit(MAX_LABELS + 1).collect()
    if len(sizes) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} values")
    counts = rows.sparkSession.createDataFrame(sizes, rows.select(label).schema.add("class_rows", "long"))
    chosen = F.pmod(F.xxhash64(key, F.lit(per_class)), "class_rows") < per_class
    return rows.join(F.broadcast(counts), label).where(chosen)
