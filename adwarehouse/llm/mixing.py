"""Mixing sources to target weights by words.

Every document gets a hash-random key. Within its source, documents are put in
key order and taken until the source's budget is spent; a budget beyond the
source's size takes every document once, twice or more before the last, partial
round. A document's place in that order is a running sum of words, computed in
two steps so that a source with most of the data is never sorted in one task:
sums over ranges of keys first, then inside each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adwarehouse.sources.checkpoints import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents per range of keys, on average.
RANGE_DOCUMENTS = 10_000


def source_targets(sources: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """Words to take from each source, given ``source``, ``source_size`` and ``documents``.

    Weights go round the sources in code point order, NULL last. Together the
    targets are all words there are. None exceeds ``max_epochs`` times its
    source; what that cuts off goes to the others by weight. With sources
    ordered by limit over weight, those at their limit come first, and the
    share per weight of the rest is the largest that any start of the rest gives.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    level = ((F.sum("source_size").over(everywhere) - F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("limit"))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (weighed.withColumn("limit", limit).withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(everywhere) * F.col("weight")))
            .select("source", "source_size", "documents", "target"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3, seed: int = 0,
                range_documents: int = RANGE_DOCUMENTS) -> DataFrame:
    """Per row of ``docs``: ``id_column``, ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``taken`` counts repeats: 2.5 times ``size`` means two whole copies and
    half of a third, which only the last document of a source's budget gets.
    The same ids, texts and ``seed`` give the same mix.

    A NULL or blank text has no words and is never taken. Rows with a NULL
    source form a source of their own. Repeated rows are each taken or left.
    Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("bigint")
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit(seed)), 1)
    sized = materialize(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"), key.alias("key")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = materialize(source_targets(totals, weights, max_epochs)).withColumnRenamed("source", "of")
    ranges = F.ceil(F.col("documents") / range_documents)
    ranged = (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("range", F.floor(F.col("key") / F.lit(2.0 ** 63) * ranges)))
    before = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("of", "range").agg(F.sum("size").alias("words"))
              .select(F.col("of").alias("in"), F.col("range").alias("at"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("of", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (ranged.withColumn("until", F.sum("size").over(inside))
              .join(starts, F.col("of").eqNullSafe(F.col("in")) & (F.col("range") == F.col("at"))))
    budget = F.round("target").cast("bigint")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - rounds * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start") - F.col("until") + F.col("size")))
    return placed.select(F.col("id").alias(id_column), "size", "source_size", "target",
                         (rounds * F.col("size") + last).cast("bigint").alias("taken"))


def copies_taken() -> Column:
    """Whole copies that the mix holds of a document; one taken in part counts whole."""
    return F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
