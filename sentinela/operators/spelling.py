"""Place queries that the gazetteer misses, matched to the nearest spelling that it knows.

Comparing every query with every key would multiply their numbers. Instead both are indexed by
what remains of their first letters when up to two are left out. Two spellings at most two
edits apart always share such a form, so only pairs that meet on one are compared in full.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
# Letters that are indexed; more of them make fewer chance meetings and more forms.
INDEXED = 16


def folded(text: Column | str) -> Column:
    """Text in lower case, without accents, trimmed and with single spaces."""

    @F.arrow_udf("string")
    def fold(column: pa.Array) -> pa.Array:
        def one(value: str | None) -> str | None:
            if value is None:
                return None
            plain = "".join(c for c in unicodedata.normalize("NFD", value.lower()) if not unicodedata.combining(c))
            return " ".join(plain.split())

        return pa.array([one(value) for value in column.to_pylist()], pa.string())

    return fold(text)


def _without_one(word: Column) -> Column:
    """The word, and the word without each of its letters in turn."""
    cut = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.when(F.length(word) > 0, F.array_append(cut, word)).otherwise(F.array(word))


def _forms(word: str) -> Column:
    forms = F.array(F.substring(word, 1, INDEXED))
    for _ in range(MOST_EDITS):
        forms = F.array_distinct(F.flatten(F.transform(forms, _without_one)))
    return F.explode(forms)


def nearest_spellings(queries: DataFrame, keys: DataFrame) -> DataFrame:
    """The nearest known key of each query: place_query, query_key, distance.

    `queries` holds place_query, `keys` query_key. The distance counts the letters inserted,
    deleted and replaced between the folded texts; it may be at most two and at most a
    quarter of the query's length. Equal distances go to the first key in code-point order.
    Repeated and null rows count once or not at all; queries without a near key are absent.
    """
    wanted = queries.select("place_query").where("place_query IS NOT NULL").distinct().withColumn("asked", folded("place_query"))
    known = keys.select("query_key").where("query_key IS NOT NULL").distinct().withColumn("stored", folded("query_key"))
    met = wanted.withColumn("form", _forms("asked")).join(known.withColumn("form", _forms("stored")), "form")
    distance = F.levenshtein("asked", "stored", MOST_EDITS)
    near = met.withColumn("distance", distance).where((F.col("distance") >= 0) & (4 * F.col("distance") <= F.length("asked")))
    best = near.groupBy("place_query").agg(F.min(F.struct("distance", "query_key")).alias("best"))
    return best.select("place_query", "best.query_key", "best.distance")
