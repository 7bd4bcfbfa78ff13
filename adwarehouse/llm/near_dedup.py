"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two permutations of the 32-bit universe make every signature coordinate: the
first scatters the shingles, the second is applied once per coordinate, each
time shifted by one more place around the universe. Bands of coordinates put
similar documents into common buckets, and buckets that share documents form
families. Both only bound where links can be: the documents that meet in one
are compared pair by pair on their full shingle sets.

A family is compared as a whole where that is the least work. A large one whose
documents are chained by chance, each bucket joining a few, is compared bucket
by bucket instead, so that work grows with the documents and not their square.

Rows that carry most of the data meet in no single task. Documents with equal
shingle sets count as one from the start, and a meeting with many shingles is
cut into blocks of bounded size whose pairs are compared in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.llm.components import components
from adwarehouse.llm.grouping import Groups
from adwarehouse.llm.textarrays import LOWER, SPACED, mix, shingle_hashes, text_slices, word_hashes, word_spans
from adwarehouse.sources.checkpoints import materialize

SHINGLE_WORDS = 5
#: At a similarity of 0.85, 24 bands of 6 coordinates miss a pair once in 80,000 times; at 0.9, once in 10^8.
BANDS, ROWS = 24, 6
#: Shingles of the documents compared in one task (8 bytes each).
BLOCK_SHINGLES = 1_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, with the range of each."""
    data = LOWER[data]
    starts, ends, ranges = word_spans(data, offsets, SPACED)
    hashes, ranges = shingle_hashes(word_hashes(data, starts, ends), ranges, size)
    for at, to in zip(ranges[:-1], ranges[1:]):
        hashes[at:to].sort()
    new = np.ones(hashes.size, dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[ranges[:-1][ranges[:-1] < hashes.size]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[ranges]


def circulant_minima(shingles: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash coordinates for each of the sets that begin at ``starts``."""
    scattered = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((count, len(starts)), dtype=np.uint32)
    x, shifted = np.empty_like(scattered), np.empty_like(scattered)
    for k in range(count):
        np.add(scattered, np.uint32(k), out=x)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            np.right_shift(x, np.uint32(shift), out=shifted)
            np.bitwise_xor(x, shifted, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        np.right_shift(x, np.uint32(16), out=shifted)
        np.bitwise_xor(x, shifted, out=x)
        out[k] = np.minimum.reduceat(x, starts)
    return out


def _sketches(size: int, bands: int, rows: int):
    """Per document: set size, a 128-bit fingerprint of the set, and its bucket in each band."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, 1):
            sets, ranges = shingle_sets(data, offsets, size)
            sizes, full = np.diff(ranges), np.flatnonzero(np.diff(ranges))
            prints, keys = np.zeros((2, len(sizes)), np.uint64), np.zeros((len(full), bands), np.uint64)
            if full.size:
                starts = ranges[full]
                prints[0, full] = np.add.reduceat(mix(sets), starts)
                prints[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), starts)
                minima = circulant_minima(sets, starts, bands * rows).astype(np.uint64)
                for band in range(bands):
                    key = np.full(len(full), band + 1, dtype=np.uint64)
                    for row in minima[band * rows:(band + 1) * rows]:
                        key = mix(key ^ row)
                    keys[:, band] = key
            ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, bands, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))],
                ["id", "n_shingles", "print1", "print2", "buckets"])
    return run


def _set_rows(size: int):
    """Per document: its blocks and its shingle set."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, 1):
            sets, ranges = shingle_sets(data, offsets, size)
            shingles = pa.ListArray.from_arrays(pa.array(ranges.astype(np.int32)), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), shingles], ["id", "blocks", "shingles"])
    return run


def similar_groups(sets: np.ndarray, ranges: np.ndarray, percent: int) -> Groups:
    """Sets joined by pairs with a Jaccard similarity of ``percent`` or more.

    Counts each set's common shingles with all others through an inverted index.
    """
    n, sizes = len(ranges) - 1, np.diff(ranges)
    order = np.argsort(sets, kind="stable")
    ordered, owner = sets[order], np.repeat(np.arange(n), sizes)[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if sets.size else np.zeros(0, np.int64)
    lengths = np.diff(np.concatenate((starts, [sets.size])))
    postings = np.empty(sets.size, dtype=np.int64)
    postings[order] = np.repeat(np.arange(len(starts)), lengths)
    groups = Groups(n)
    for x in range(n):
        lists = postings[ranges[x]:ranges[x + 1]]
        lists = lists[lengths[lists] > 1]
        if not lists.size:
            continue
        long = lengths[lists]
        ends = np.cumsum(long)
        others = owner[np.repeat(starts[lists] - ends + long, long) + np.arange(ends[-1])]
        if others.size * 8 > n:
            common = np.bincount(others, minlength=n)
            near = np.flatnonzero(common)
            common = common[near]
        else:
            near, common = np.unique(others, return_counts=True)
        near = near[100 * common >= percent * (sizes[x] + sizes[near] - common)]
        groups.join(near)
    return groups


def _links(percent: int):
    """Per block pair: a link from each document to the smallest id in its group."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        lists = table.column("shingles").combine_chunks()
        ranges = lists.offsets.to_numpy()
        root = similar_groups(lists.flatten().to_numpy(), ranges - ranges[0], percent).least(ids)
        linked = root != ids
        return pa.table({"a": ids[linked], "b": root[linked]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    return run


def meetings(members: DataFrame, block_shingles: int) -> DataFrame:
    """Where documents are compared: ``id``, ``place`` and ``total``, the shingles of all documents there.

    ``members`` has ``id``, ``component`` (its family), ``n_shingles`` and
    ``buckets``. Every two documents that share a bucket meet in some place.
    """
    effort = lambda total: F.ceil(F.col(total) / block_shingles) * F.col(total)
    families = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    large = members.join(families.where(F.col("total") > block_shingles).select("component"), "component")
    filed = large.select("component", "id", "n_shingles", F.explode("buckets").alias("place"))
    # Of the buckets that hold the same documents, one will do.
    buckets = (filed.groupBy("component", "place")
               .agg(F.sum("n_shingles").alias("total"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("content"))
               .where("n > 1").groupBy("component", "n", "total", "content").agg(F.min("place").alias("place")))
    apart = buckets.groupBy("component").agg(F.sum(effort("total")).alias("effort"))
    chained = materialize(families.join(apart, "component").where(F.col("effort") < effort("total")).select("component"))
    whole = (members.join(families, "component").join(chained, "component", "left_anti")
             .select("id", F.col("component").alias("place"), "total"))
    return whole.union(filed.join(buckets.join(chained, "component", "left_semi").select("component", "place", "total"), ["component", "place"])
                       .select("id", "place", "total"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80,
                    shingle_words: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = ROWS,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per row of ``docs``: ``id_column``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when ``percent`` or more of the distinct word
    shingles found in either are in both. ``component_id`` is the smallest id
    reachable by links, ``kept`` marks the document that has it. ASCII
    capitals equal small letters; a text shorter than a shingle is one shingle.

    NULL, empty and blank texts have no shingles and link with nothing. A row
    with a NULL id links with nothing and keeps a NULL component. Rows that
    repeat an id count as one document that is linked by each of its texts.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sketches = materialize(texts.mapInArrow(
        _sketches(shingle_words, bands, rows), "id bigint, n_shingles bigint, print1 bigint, print2 bigint, buckets array<bigint>"))
    sets = sketches.where("n_shingles > 0 and id is not null")
    firsts = sets.groupBy("print1", "print2").agg(F.min("id").alias("first"))
    copies = sets.join(firsts, ["print1", "print2"])
    distinct = copies.where("id = first").dropDuplicates(["print1", "print2"])

    places = distinct.select("id", F.explode("buckets").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    families = components(places.join(shared, "bucket").select("id", "least"))

    members = materialize(families.join(distinct, families["node"] == distinct["id"]).select("id", "component", "n_shingles", "buckets"))
    bins = int(members.agg(F.sum("n_shingles")).first()[0] or 0) // block_shingles + 1
    cuts = F.ceil(F.col("total") / block_shingles).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int")
    pair = lambda other: F.struct("place", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"))
    # Small places share a task.
    alone = F.array(F.struct(F.pmod(F.xxhash64("place"), F.lit(bins)).alias("place"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    placed = (meetings(members, block_shingles).withColumn("cuts", cuts).withColumn("own", own)
              .select("id", F.when(F.col("cuts") == 1, alone)
                      .otherwise(F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), pair)).alias("blocks"))
              .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks")))
    # The list of members grows with the corpus, so it is never broadcast.
    compared = (texts.join(placed.hint("merge"), "id").select("id", "text", "blocks")
                .mapInArrow(_set_rows(shingle_words), "id bigint, blocks array<struct<place:bigint,i:int,j:int>>, shingles array<bigint>")
                .select("id", "shingles", F.explode("blocks").alias("block")).select("id", "shingles", "block.*"))
    links = compared.groupBy("place", "i", "j").applyInArrow(_links(percent), "a bigint, b bigint")
    same_id = copies.where("id <> first").select("id", "first")
    found = components(links.union(same_id))
    return (sketches.select("id", "n_shingles").join(found, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
