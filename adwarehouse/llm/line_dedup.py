"""Reversible removal of lines that several documents repeat.

The exact record is a reference table with one row per document and distinct
line key, so documents can be added and deleted at any time and the count and
first holder of each line follow from it. Beside it stand sharded cuckoo
filters of the keys that two or more documents hold. A line whose key its
shard's filter does not know is kept at once; only the others are looked up
in the exact counts, which also settles the filters' few false hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.llm.textarrays import mix
from adwarehouse.sources.checkpoints import materialize

WHITE_SPACE = " \t\n\v\f\r"
MIN_CHARACTERS = 10
#: References per filter shard, on average when keys are dealt to shards; up to twice as many later.
SHARD_REFERENCES = 50_000
#: Copies of each filter shard among which the lookups of its lines are spread, so that a line found everywhere is not looked up in one task.
SPREAD = 8
BUCKETS, SLOTS = 4096, 4
REFERENCE = "key binary, id bigint"


def line_keys(text: str | None, min_characters: int) -> list[bytes | None]:
    """A 128-bit key for each line, ignoring outer white space and ASCII case; None for short lines."""
    lines = (line.strip(WHITE_SPACE) for line in (text or "").split("\n"))
    return [blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= min_characters else None for line in lines]


class CuckooFilter:
    """A set of 64-bit hashes with deletion: 16-bit fingerprints, each in one of two buckets.

    When the last layer has no room left, another is added. False hits are
    possible; misses are not, as long as only members are removed.
    """

    MOVES = 200

    def __init__(self, stored: bytes = b""):
        self.layers = np.frombuffer(stored, np.uint16).reshape(-1, BUCKETS, SLOTS).copy()

    def stored(self) -> bytes:
        return self.layers.tobytes()

    @staticmethod
    def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and first bucket of each hash."""
        return np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16), (hashes % np.uint64(BUCKETS)).astype(np.int64)

    @staticmethod
    def _step(prints: np.ndarray) -> np.ndarray:
        """What a fingerprint's two buckets differ by (exclusive or)."""
        return (mix(prints.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)

    def add(self, hashes: np.ndarray) -> None:
        tables = [layer.reshape(-1).tolist() for layer in self.layers] or [[0] * (BUCKETS * SLOTS)]
        step = self._step(np.arange(1 << 16)).tolist()
        for mark, bucket in zip(*(x.tolist() for x in self._places(hashes))):
            table = tables[-1]
            for move in range(self.MOVES):
                slots = [b * SLOTS + k for b in (bucket, bucket ^ step[mark]) for k in range(SLOTS)]
                free = next((slot for slot in slots if not table[slot]), None)
                if free is not None:
                    table[free] = mark
                    break
                slot = bucket * SLOTS + move % SLOTS
                mark, table[slot] = table[slot], mark
                bucket ^= step[mark]
            else:
                tables.append([0] * (BUCKETS * SLOTS))
                tables[-1][bucket * SLOTS] = mark
        self.layers = np.array(tables, np.uint16).reshape(-1, BUCKETS, SLOTS)

    def remove(self, hashes: np.ndarray) -> None:
        prints, first = self._places(hashes)
        for mark, a, b in zip(prints, first, first ^ self._step(prints)):
            found = np.argwhere(self.layers[:, [a, b]] == mark)
            if len(found):
                layer, side, slot = found[0]
                self.layers[layer, (a, b)[side], slot] = 0

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, first = self._places(hashes)
        second, known = first ^ self._step(prints), np.zeros(len(hashes), dtype=bool)
        for layer in self.layers:
            for bucket in (first, second):
                known |= (layer[bucket] == prints[:, None]).any(axis=1)
        return known


def _key_hashes(keys: pa.Array) -> np.ndarray:
    """The first half of each 128-bit key."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


@dataclass(frozen=True)
class LineIndex:
    """``references`` (``key``, ``id``) and ``filters`` (``shard``, ``stored``), whose number of shards grows with the references.

    Both are checkpointed; write them to tables to keep them.
    """

    references: DataFrame
    filters: DataFrame
    shards: int
    min_characters: int

    def shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")


def _references(min_characters: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for at in range(0, batch.num_rows):
                own = {*line_keys(batch.column(1)[at].as_py(), min_characters)} - {None}
                keys += own
                ids += [batch.column(0)[at].as_py()] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["key", "id"])
    return run


def _update(_: tuple, filters: pa.Table, changes: pa.Table) -> pa.Table:
    stored = filters.column("stored").to_pylist()
    members = CuckooFilter(stored[0] if stored else b"")
    shard = (filters if stored else changes).column("shard")[0].as_py()
    joins = changes.column("joins").to_numpy(zero_copy_only=False).astype(bool)
    hashes = _key_hashes(changes.column("key"))
    members.remove(hashes[~joins])
    members.add(hashes[joins])
    return pa.table({"shard": pa.array([shard], pa.int32()), "stored": pa.array([members.stored()], pa.binary())})


def _change(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """The index with other references, of which only the ``touched`` keys have new counts.

    Once the shards would hold twice their share, all keys are dealt to more of them.
    """
    shards = references.count() // SHARD_REFERENCES + 1
    if shards > 2 * index.shards:
        nothing = F.lit(False)
        index = replace(index, references=references.where(nothing), filters=index.filters.where(nothing), shards=shards)
        touched = references
    count = lambda refs, name: refs.join(touched, "key", "left_semi").groupBy("key").agg((F.count(F.lit(1)) > 1).alias(name))
    changes = (count(references, "now").join(count(index.references, "was"), "key", "full")
               .select("key", F.coalesce("now", F.lit(False)).alias("joins"), F.coalesce("was", F.lit(False)).alias("was"))
               .where("joins <> was").withColumn("shard", index.shard()).select("shard", "key", "joins"))
    filters = index.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_update, "shard int, stored binary")
    return LineIndex(references, materialize(filters), index.shards, index.min_characters)


def _line_references(docs: DataFrame, id_column: str, text_column: str, min_characters: int) -> DataFrame:
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint"), text_column)
    return texts.mapInArrow(_references(min_characters), REFERENCE)


def insert_documents(docs: DataFrame, index: LineIndex | None = None, id_column: str = "doc_id", text_column: str = "text",
                     min_characters: int = MIN_CHARACTERS) -> LineIndex:
    """Add documents to ``index``, or start one with them. Adding a document again changes nothing."""
    added = materialize(_line_references(docs, id_column, text_column, index.min_characters if index else min_characters))
    if index is None:
        none = added.where(F.lit(False))
        filters = added.sparkSession.createDataFrame([], "shard int, stored binary")
        return _change(LineIndex(none, filters, 0, min_characters), added, added)
    return _change(index, materialize(index.references.union(added).distinct()), added.select("key").distinct())


def delete_documents(index: LineIndex, ids: DataFrame, id_column: str = "doc_id") -> LineIndex:
    """Take documents out of ``index``. Lines they shared with one other document stop being repeated."""
    gone = ids.select(F.col(id_column).cast("bigint").alias("id")).distinct()
    removed = index.references.join(gone, "id", "left_semi").select("key").distinct()
    return _change(index, materialize(index.references.join(gone, "id", "left_anti").select("key", "id")), removed)


def _probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on lines that their shard's filter knows. Rows come by shard, its filter first."""
    shard, members = None, CuckooFilter()
    for batch in batches:
        shards, stored = batch.column(0).to_numpy(), batch.column(3)
        cuts = np.concatenate(([0], np.flatnonzero(shards[1:] != shards[:-1]) + 1, [len(shards)]))
        for at, to in zip(cuts[:-1], cuts[1:]):
            if at == to:
                continue
            if shards[at] != shard:
                shard, members = shards[at], CuckooFilter(stored[at].as_py() or b"")
            lines = batch.slice(at, to - at)
            lines = lines.filter(lines.column(3).is_null())
            lines = lines.filter(pa.array(members.contains(_key_hashes(lines.column(1)))))
            yield pa.RecordBatch.from_arrays([lines.column(1), lines.column(2)], ["key", "id"])


def repeated_lines(index: LineIndex, references: DataFrame) -> DataFrame:
    """The references whose line has an earlier holder in ``index``: columns ``key`` and ``id``."""
    lines = references.select(index.shard().alias("shard"), "key", "id", F.lit(None).cast("binary").alias("stored"),
                              F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int").alias("part"))
    copies = index.filters.select("shard", F.lit(None).cast("binary").alias("key"), F.lit(None).cast("bigint").alias("id"), "stored",
                                  F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    together = (lines.union(copies).repartition("shard", "part")
                .sortWithinPartitions("shard", "part", F.col("stored").isNull())
                .select((F.col("shard") * SPREAD + F.col("part")).alias("place"), "key", "id", "stored"))
    maybe = together.mapInArrow(_probe, REFERENCE)
    counts = index.references.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1")
    return maybe.join(counts, "key").where("id <> first").select("key", "id")


def _rewrite(min_characters: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, gone in zip(batch.column(1), batch.column(2)):
                text, gone = text.as_py() or "", gone.as_py()
                own = text.split("\n")
                lines.append(len(own))
                if gone:
                    gone = set(gone)
                    own = [line for line, key in zip(own, line_keys(text, min_characters)) if key not in gone]
                texts.append("\n".join(own) if gone else text)
                dropped.append(lines[-1] - len(own))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                                             ["id", "text", "n_lines", "n_dropped"])
    return run


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_column``, ``text_column`` without repeated lines, ``n_lines`` before, ``n_dropped``.

    A line is dropped when a document in ``index`` with a smaller id has it
    too. Lines of fewer than ``min_characters`` characters always stay.

    A NULL text is one empty line. A row with a NULL id keeps all its lines
    and takes none from others. Rows that repeat an id count as one document.
    Other columns are ignored.
    """
    gone = repeated_lines(index, _line_references(docs, id_column, text_column, index.min_characters))
    gone = gone.groupBy("id").agg(F.collect_set("key").alias("gone"))
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return (texts.join(gone.hint("merge"), "id", "left").select("id", "text", "gone")
            .mapInArrow(_rewrite(index.min_characters), "id bigint, text string, n_lines bigint, n_dropped bigint")
            .select(F.col("id").alias(id_column), F.col("text").alias(text_column), "n_lines", "n_dropped"))
