"""From raw documents to token ids: five stages, each stored before the next one reads it.

Documents whose language can't be told go first, then toxic ones, near copies and those
that hold benchmark items; what remains is encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.decontamination import without_leaks
from sentinela.llm.language import UNDETERMINED, fit_languages, identify_language
from sentinela.llm.near_duplicates import one_of_each_group
from sentinela.llm.pieces import encode_documents, read_model
from sentinela.llm.toxicity import TOXIC, fit_examples, toxicity
from sentinela.workspace import new_location

# A text of this length is enough to tell its language; if it is ambiguous or foreign still, it has none that is known.
TELLING_CHARS = 200


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and longer texts of no known language."""
    found = F.col("found")
    rows = docs.select(F.struct("*").alias("document"), identify_language("text", fit_languages(docs)).alias("found"))
    unclear = (found["ambiguous"] | found["foreign"]) & (F.char_length("document.text") >= TELLING_CHARS)
    return rows.where((found["lang"] != UNDETERMINED) & ~unclear).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose nearest labelled examples are toxic."""
    index = fit_examples(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity("text", index)["score"] < TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return one_of_each_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document that is left."""
    return encode_documents(docs, read_model(spark))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_location(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
