"""Removal of long passages that an earlier document already has, down to the byte.

Passages are found by sorting suffixes, which needs equal passages in one task
and no task with all text. So every string of ``SPAN`` bytes is filed under its
anchor, the run of ``GRAM`` bytes in it with the lowest hash: equal strings
have equal anchors. Neighbouring strings mostly share one, and together they
are a fragment of at most ``2 * SPAN - GRAM`` bytes. Only fragments whose anchor
occurs in several documents travel, to the shard of that anchor, and each slice
of the text sends equal ones once, however many of its documents hold them.

A shard sorts the suffixes of its fragments column by column: each round puts
one more symbol in front of every suffix and updates the collection's
Burrows-Wheeler transform from that of the round before, by a pass in order of
the symbols. Shards are small enough for their arrays to stay in memory.
Suffixes that have ``SPAN`` bytes in common with their neighbour begin with
equal strings. The shard answers with the smallest id that has each string, and
every slice removes the string from its documents with larger ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.llm.textarrays import byte_values, mix, text_slices
from adwarehouse.sources.checkpoints import shared_folder

SPAN, GRAM = 50, 20
WIDTH = 2 * SPAN - GRAM
SLICE = 4_000_000
#: Bytes of text for each shard of anchors; about one byte in 16 starts an anchor.
SHARD_BYTES = 2_000_000
SEGMENT = "slice bigint, ids array<bigint>, ends binary, data binary, size bigint"
NOWHERE = np.iinfo(np.int64).max


def pack(values: np.ndarray, level: int = 3) -> bytes:
    """Compressed bytes of an array, behind their number."""
    raw = np.ascontiguousarray(values).tobytes()
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=level).compress(raw, asbytes=True)


def unpack(data: bytes, kind) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b"", kind)


def anchored_runs(data: np.ndarray, offsets: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``SPAN`` bytes with one anchor: first start, last start, and the anchor's hash.

    Strings that cross texts, or lie in texts that are not ``usable``, are left out.
    """
    starts = data.size - SPAN + 1
    if starts < 1:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64)
    factors = mix(np.arange(11, 16, dtype=np.uint64)) | np.uint64(1)
    runs = {1: byte_values()[data]}
    for factor, (a, b) in zip(factors, ((1, 1), (2, 2), (4, 4), (8, 8), (16, 4))):  # 20 bytes from runs of 16 and 4
        size = data.size - a - b + 1
        runs[a + b] = runs[a][:size] * factor + runs[b][a:a + size]
    grams = mix(runs[GRAM])
    del runs
    place = np.uint64((1 << int(data.size).bit_length()) - 1)
    low = (grams & ~place) | np.arange(grams.size, dtype=np.uint64)
    for step in (1, 2, 4, 8, SPAN - GRAM + 1 - 16):
        low = np.minimum(low[:-step], low[step:])
    crossing = np.zeros(data.size + 1, np.int32)
    np.add.at(crossing, np.where(usable, np.maximum(offsets[:-1], offsets[1:] - SPAN + 1), offsets[:-1]), 1)
    np.add.at(crossing, offsets[1:], -1)
    at = np.flatnonzero(np.cumsum(crossing)[:starts] == 0)
    if not at.size:
        return at, at, at.astype(np.uint64)
    anchor = (low[at] & place).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1))))
    return at[new], at[np.concatenate((new[1:], [at.size])) - 1], grams[anchor[new]]


def _placed(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard (high bits) and 31 further bits of each anchor. Chance collisions only add fragments to compare."""
    n = np.uint64(shards)
    return ((hashes % n) << np.uint64(31)) | ((hashes // n) & np.uint64(0x7FFFFFFF))


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for batch, data, offsets in text_slices(batches, 1, SLICE):
        ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), ids, pa.array([pack(offsets)]), pa.array([pack(data, level=5)]), pa.array([data.size])], ["slice", "ids", "ends", "data", "size"])
        number += 1


def _open(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, offsets, ids and which texts have an id."""
    ids = batch.column(1)[i].values
    return (unpack(batch.column(3)[i].as_py(), np.uint8), unpack(batch.column(2)[i].as_py(), np.int64),
            ids.fill_null(0).to_numpy(), np.asarray(ids.is_valid()))


def _by_shard(shards: np.ndarray) -> Iterator[tuple[int, int, int]]:
    cuts = np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1], [True]))) if shards.size else np.zeros(0, np.int64)
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield int(shards[a]), a, b


def _anchors(shards: int):
    """Per slice and shard, the distinct anchors; the lowest bit tells whether two documents of the slice have it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, offsets, ids, usable = _open(batch, i)
                first, _, hashes = anchored_runs(data, offsets, usable)
                placed = _placed(hashes, shards)
                order = np.argsort(placed, kind="stable")
                placed, owner = placed[order], ids[np.searchsorted(offsets, first[order], side="right") - 1]
                new = np.flatnonzero(np.concatenate(([True], placed[1:] != placed[:-1]))) if placed.size else np.zeros(0, np.int64)
                several = np.minimum.reduceat(owner, new) != np.maximum.reduceat(owner, new) if new.size else np.zeros(0, bool)
                marks = ((placed[new] & np.uint64(0x7FFFFFFF)) << np.uint64(1) | several.astype(np.uint64)).astype(np.uint32)
                rows = [(s, marks[a:b].tobytes()) for s, a, b in _by_shard(placed[new] >> np.uint64(31))]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([batch.column(0)[i].as_py()] * len(rows), pa.int64()),
                                                  pa.array([r[1] for r in rows], pa.binary())], ["shard", "slice", "marks"])
    return run


def _shared(table: pa.Table) -> pa.Table:
    """Of one shard's anchors, those that several documents have, for each slice."""
    marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint32)
    ends = np.cumsum(pc.binary_length(table.column("marks")).to_numpy() // 4)
    order = np.argsort(marks, kind="stable")
    values = marks[order] >> 1
    new = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    counts = np.diff(np.concatenate((new, [len(values)])))
    keep = np.empty(len(marks), bool)
    keep[order] = np.repeat((counts > 1) | np.logical_or.reduceat(marks[order] & 1 == 1, new), counts)
    kept = np.concatenate(([0], np.cumsum(keep)[ends - 1]))
    out = (marks[keep] >> 1).tobytes()
    return pa.table({"slice": table.column("slice"), "shard": table.column("shard"),
                     "marks": pa.array([out[4 * a:4 * b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())], pa.binary())}).filter(
        pa.array(kept[1:] > kept[:-1]))


def row_hashes(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    words = np.ascontiguousarray(rows).view(np.uint64)
    return mix((mix(words + np.arange(1, words.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))).sum(axis=1, dtype=np.uint64) + lengths.astype(np.uint64))


FRAGMENTS = "shard bigint, slice bigint, text binary, lengths binary, ids binary, several binary, marks binary"
REPEATS = "slice bigint, shard bigint, marks binary, hashes binary, begins binary, ends binary, ids binary"


def _fragment_rows(padded: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of each fragment, with zeros behind them."""
    text = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[first]
    text[np.arange(WIDTH) >= lengths[:, None]] = 0
    return text


def _fragments(shards: int):
    """Per slice and shard, the distinct fragments around shared anchors, the smallest id that has each, and whether others have it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, offsets, ids, usable = _open(batch, i)
                shared = np.sort(np.concatenate([np.frombuffer(x["marks"], np.uint32).astype(np.uint64) | np.uint64(x["shard"] << 31)
                                                 for x in batch.column(5)[i].as_py()]))
                first, last, hashes = anchored_runs(data, offsets, usable)
                placed = _placed(hashes, shards)
                keep = shared[np.minimum(np.searchsorted(shared, placed), len(shared) - 1)] == placed
                first, lengths, placed = first[keep], (last - first)[keep] + SPAN, placed[keep]
                owner = ids[np.searchsorted(offsets, first, side="right") - 1]
                text = _fragment_rows(np.concatenate((data, np.zeros(WIDTH, np.uint8))), first, lengths)
                key, home = row_hashes(text, lengths), placed >> np.uint64(31)
                order = np.lexsort((key, home))
                new = np.flatnonzero(np.concatenate(([True], (key[order][1:] != key[order][:-1]) | (home[order][1:] != home[order][:-1]))))
                least, most = np.minimum.reduceat(owner[order], new), np.maximum.reduceat(owner[order], new)
                kept, several = order[new], least < most
                text, lengths, marks = text[kept], lengths[kept].astype(np.uint8), (placed[kept] & np.uint64(0x7FFFFFFF)).astype(np.uint32)
                rows = []
                for shard, a, b in _by_shard(home[kept]):
                    rows.append((shard, batch.column(0)[i].as_py(), pack(text[a:b]), lengths[a:b].tobytes(),
                                 pack(least[a:b]), pack(several[a:b]), marks[a:b].tobytes()))
                    if len(rows) == 500:
                        yield _batch(rows, FRAGMENTS)
                        rows = []
                if rows:
                    yield _batch(rows, FRAGMENTS)
    return run


def _schema(schema: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))])


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = _schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(x), f.type) for x, f in zip(zip(*rows), fields)], schema=fields)


def equal_spans(texts: np.ndarray, lengths: np.ndarray, span: int) -> np.ndarray:
    """A number for each string of ``span`` bytes in the rows of ``texts``, by row and start; equal for equal strings.

    Builds the collection's suffix order one symbol per text and round.
    ``transform`` holds the symbol before each suffix. Suffixes with one more
    symbol in front are ordered by that symbol, and then as they were.
    Prefixes that neighbours have in common follow from the final order, again
    one column at a time and only for those that still agree.
    """
    m, width = len(texts), texts.shape[1] + 2
    symbols = np.zeros((m, width), np.uint16)  # 0 stands before a whole text
    symbols[:, 1:-1] = texts.astype(np.uint16) + 1
    symbols = symbols.reshape(-1)
    ends = (np.arange(m) * width + 1 + lengths).astype(np.int32)
    suffixes = ends
    for _ in range(int(lengths.max())):
        transform = symbols[suffixes - 1]
        order = np.argsort(transform, kind="stable")[np.count_nonzero(transform == 0):]
        suffixes = np.concatenate((ends, suffixes[order] - np.int32(1)))
    text = suffixes // width
    whole = np.flatnonzero(ends[text] - suffixes >= span)
    suffixes, text = suffixes[whole].astype(np.int64), text[whole]
    agree = np.arange(1, len(suffixes))
    for k in range(span):
        agree = agree[symbols[suffixes[agree] + k] == symbols[suffixes[agree - 1] + k]]
    new = np.ones(len(suffixes), dtype=bool)
    new[agree] = False
    out = np.empty(len(suffixes), np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths - span + 1)))
    out[starts[text] + suffixes - text * width - 1] = np.cumsum(new) - 1
    return out


def _match(table: pa.Table) -> pa.Table:
    """For one shard: per slice, the strings of its fragments that a document with a smaller id also has, with the smallest such id."""
    parts = table.to_pylist()
    part = np.repeat(np.arange(len(parts)), [len(p["lengths"]) for p in parts])
    text = np.concatenate([unpack(p["text"], np.uint8).reshape(-1, WIDTH) for p in parts])
    lengths = np.frombuffer(b"".join(p["lengths"] for p in parts), np.uint8).astype(np.int64)
    every_mark = np.frombuffer(b"".join(p["marks"] for p in parts), np.uint32)
    ids, several_ids = (np.concatenate([unpack(p[name], kind) for p in parts]) for name, kind in (("ids", np.int64), ("several", bool)))

    hashes = row_hashes(text, lengths)
    _, kept, same = np.unique(hashes, return_index=True, return_inverse=True)
    text, lengths, marks = text[kept], lengths[kept], every_mark[kept]
    owner = np.full(len(kept), NOWHERE)
    np.minimum.at(owner, same, ids)
    starts = np.concatenate(([0], np.cumsum(lengths - SPAN + 1)))
    least = np.repeat(owner, lengths - SPAN + 1)
    _, form, forms = np.unique(marks, return_inverse=True, return_counts=True)
    several = np.flatnonzero(forms[form] > 1)  # an anchor with one fragment has no other strings to compare
    if several.size:
        groups = equal_spans(text[several], lengths[several], SPAN)
        own = lengths[several] - SPAN + 1
        spots = np.repeat(starts[several] - np.cumsum(own) + own, own) + np.arange(own.sum())
        lowest = np.full(groups.max() + 1, NOWHERE)
        np.minimum.at(lowest, groups, least[spots])
        least[spots] = lowest[groups]

    # Neighbouring strings of a fragment with the same smallest id are one run.
    new = np.concatenate(([True], least[1:] != least[:-1]))
    new[starts[:-1]] = True
    first = np.flatnonzero(new)
    of = np.searchsorted(starts, first, side="right") - 1
    begins, ends = first - starts[of], np.concatenate((first[1:], [least.size])) - starts[of]
    runs = np.searchsorted(of, np.arange(len(kept) + 1))
    count = np.diff(runs)[same]
    each = np.repeat(np.arange(len(same)), count)
    run = np.arange(count.sum()) + np.repeat(runs[same] - np.cumsum(count) + count, count)
    repeated = (least[first[run]] < ids[each]) | several_ids[each]
    each, run = each[repeated], run[repeated]
    rows = [(parts[p]["slice"], parts[p]["shard"], pack(every_mark[each[a:b]]), pack(hashes[each[a:b]]), pack(begins[run[a:b]].astype(np.uint8)),
             pack(ends[run[a:b]].astype(np.uint8)), pack(least[first[run[a:b]]])) for p, a, b in _by_shard(part[each])]
    return pa.Table.from_batches([_batch(rows, REPEATS)] if rows else [], _schema(REPEATS))


def _repeated_spans(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, usable: np.ndarray, repeats: list[dict], shards: int) -> np.ndarray:
    """Starts and ends of what a slice's documents repeat from documents with smaller ids."""
    if not repeats:
        return np.zeros((2, 0), np.int64)
    shared = np.unique(np.concatenate([unpack(x["marks"], np.uint32).astype(np.uint64) | np.uint64(x["shard"] << 31) for x in repeats]))
    hashes, begins, ends, least = (np.concatenate([unpack(x[name], kind) for x in repeats]) for name, kind in (
        ("hashes", np.uint64), ("begins", np.uint8), ("ends", np.uint8), ("ids", np.int64)))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first, last, anchors = anchored_runs(data, offsets, usable)
    placed = _placed(anchors, shards)
    keep = shared[np.minimum(np.searchsorted(shared, placed), len(shared) - 1)] == placed
    first, lengths = first[keep], (last - first)[keep] + SPAN
    own = row_hashes(_fragment_rows(np.concatenate((data, np.zeros(WIDTH, np.uint8))), first, lengths), lengths)
    low = np.searchsorted(hashes, own)
    count = np.searchsorted(hashes, own, side="right") - low
    each = np.repeat(np.arange(len(own)), count)
    run = order[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]
    gone = least[run] < ids[np.searchsorted(offsets, first, side="right") - 1][each]
    start, run = first[each[gone]], run[gone]
    return np.stack((start + begins[run], start + ends[run] + SPAN - 1))


def _cut(shards: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, offsets, ids, usable = _open(batch, i)
                spans = _repeated_spans(data, offsets, ids, usable, batch.column(5)[i].as_py() or [], shards)
                covered = np.bincount(spans[0], minlength=data.size + 1) - np.bincount(spans[1], minlength=data.size + 1)
                gone = np.cumsum(covered[:-1]) > 0
                before = np.concatenate(([False], gone[:-1]))[:data.size]
                before[offsets[:-1][offsets[:-1] < data.size]] = False
                total = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
                removed = total(gone)
                ends = np.concatenate(([0], np.cumsum(np.diff(offsets) - removed)))
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(1)[i].values, pa.array(np.diff(offsets)), pa.array(removed), pa.array(total(gone & ~before)), kept],
                                                 ["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per row of ``docs``: ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` and the UTF-8 bytes ``kept``.

    A byte is removed when some string of 50 bytes over it also stands in a
    document with a smaller id. ``n_spans`` counts the runs removed. What is
    left may begin or end inside a character.

    A NULL text is empty. Rows with a NULL id lose nothing and take nothing
    from others; rows with the same id take nothing from each other. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    store = shared_folder(docs.sparkSession, "passages") + "/slices"
    texts.mapInArrow(_segments, SEGMENT).write.option("compression", "uncompressed").parquet(store)
    slices = docs.sparkSession.read.parquet(store)
    shards = int(slices.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    anchors = slices.mapInArrow(_anchors(shards), "shard bigint, slice bigint, marks binary")
    shared = (anchors.groupBy("shard").applyInArrow(_shared, "slice bigint, shard bigint, marks binary")
              .groupBy("slice").agg(F.collect_list(F.struct("shard", "marks")).alias("shared")))
    fragments = slices.join(shared.hint("merge"), "slice").select(*slices.columns, "shared").mapInArrow(_fragments(shards), FRAGMENTS)
    repeats = (fragments.groupBy("shard").applyInArrow(_match, REPEATS)
               .groupBy("slice").agg(F.collect_list(F.struct("shard", "marks", "hashes", "begins", "ends", "ids")).alias("repeats")))
    return (slices.join(repeats.hint("merge"), "slice", "left").select(*slices.columns, "repeats")
            .mapInArrow(_cut(shards), "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
            .withColumnRenamed("id", id_column))
