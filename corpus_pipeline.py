"""From raw documents to sharded training data.

Each stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of
the ``documents`` table and ``folder`` holds the other tables, and returns
documents again; the last one adds the column ``shard``. ``run`` writes every
stage's result to the shared checkpoint folder and reads it back for the next,
so a lost executor costs part of one stage.

Decisions are made per ``doc_id``: rows that share an id stay or go together,
and rows with a NULL id always stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.llm import decontamination, language_id, mixing, near_dedup, sharding
from adwarehouse.llm.tasks import SHARDS, table
from adwarehouse.sources.checkpoints import shared_folder


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder."""
    path = shared_folder(df.sparkSession, "pipeline") + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _without(docs: DataFrame, found: DataFrame, condition: str) -> DataFrame:
    """``docs`` without the ids for which ``condition`` holds. As such lists grow with the corpus, they are joined by a shuffle."""
    gone = found.where(condition).select("doc_id").distinct()
    return docs.join(gone.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those unlike every language that the labels teach.

    Without labels, only documents without letters are dropped.
    """
    found = language_id.identify_languages(docs, language_id.train(docs))
    return _without(docs, found, "rejected")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (8 in 10 five-word shingles in common)."""
    found = near_dedup.near_duplicates(docs, percent=80, bands=32, rows=5)
    return _without(docs, found, "not kept")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item. Shorter items drop none, as clean texts hold them too."""
    long = F.regexp_count("text", F.lit(decontamination.WORD)) >= decontamination.WINDOW_WORDS
    found = decontamination.contamination(docs, table(spark, folder, "benchmark").where(long))
    return _without(docs, found, "n_hit > 0")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources does; the last document of a source's budget comes whole.

    Rows with a NULL id come once, whatever the mix takes of them.
    """
    copies = mixing.mix_sources(docs).select(F.col("doc_id").alias("id"), mixing.copies_taken().alias("copies")).where("copies > 0")
    copies = copies.groupBy("id").agg(F.max("copies").alias("copies"))
    # The document travels as one column, so that none of its own can clash.
    whole = docs.select(F.struct("*").alias("document"))
    mixed = whole.join(copies.hint("merge"), F.col("document.doc_id") == F.col("id"))
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*").union(docs.where("doc_id is null"))


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the shard that each document belongs to."""
    return sharding.assign_shards(docs, SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = _written(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
