"""Benchmark passages in training documents, found through a positional inverted index.

The index is a table of segments. Each covers the whole texts of some
documents and lists, for every word in them, the positions where it stands.
Segments are independent, so the index is built and searched wherever its rows
lie, without a shuffle, and a passage found in many documents is no hot key.
Write the index to a table to search it again for other benchmarks.

A search takes each window of consecutive test words, starts from the posting
list of its rarest word in the segment, and intersects it with the lists of
the others, each moved by the word's place in the window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.llm.textarrays import ALPHANUMERIC, LOWER, text_slices, word_hashes, word_spans

WINDOW_WORDS = 10
#: What counts as a word, as a regular expression for Spark.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Test words searched in one pass over a segment; bounds what one task function carries to about 100 MB.
BLOCK_WORDS = 1_000_000
INDEX = "ids array<bigint>, ranges binary, terms binary, ends binary, positions binary, found binary"
FOUND = "id bigint, n_words bigint, passages array<struct<item:string,first:bigint,until:bigint>>"
Step = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, ASCII capitals made small, and the range of each text."""
    data = LOWER[data]
    starts, ends, ranges = word_spans(data, offsets, ALPHANUMERIC)
    return word_hashes(data, starts, ends), ranges


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches, 1):
        words, ranges = _words(data, offsets)
        order = np.argsort(words, kind="stable")
        ordered = words[order]
        ends = np.flatnonzero(np.concatenate((ordered[1:] != ordered[:-1], [True]))) + 1 if words.size else np.zeros(0, np.int64)
        ids = pa.ListArray.from_arrays(pa.array([0, len(ranges) - 1], pa.int32()), batch.column(0))
        lists = [pa.array([x.tobytes()], pa.binary()) for x in (ranges, ordered[ends - 1], ends, order)]
        yield pa.RecordBatch.from_arrays([ids, *lists, pa.array([b""], pa.binary())],
                                         ["ids", "ranges", "terms", "ends", "positions", "found"])


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The positional index of ``docs``, one row per segment."""
    return _texts(docs, id_column, text_column).mapInArrow(_segments, INDEX)


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))


def find_windows(windows: np.ndarray, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray,
                 slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Where rows of ``windows`` (word hashes) stand in a segment: row numbers and first positions.

    With ``slop``, every word may stand up to so many words from its place.
    """
    none = np.zeros(0, np.int64)
    if not terms.size or not windows.size:
        return none, none
    term = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    row = np.flatnonzero((terms[term] == windows).all(axis=1))
    if not row.size:
        return none, none
    term = term[row]
    starts = np.concatenate(([0], ends[:-1]))
    lengths = (ends - starts)[term]
    by_rarity = np.argsort(lengths, axis=1, kind="stable")
    rarest = by_rarity[:, 0]
    each = np.arange(len(row))
    long, head = lengths[each, rarest], starts[term[each, rarest]]
    pick = np.repeat(each, long)
    at = positions[np.repeat(head - np.cumsum(long) + long, long) + np.arange(long.sum())] - rarest[pick]
    # A posting list is sorted, and so is the pair (term, position) over all lists.
    span = np.int64(positions.size + windows.shape[1] + 2 * slop + 1)
    keys = np.repeat(np.arange(len(terms)), ends - starts) * span + positions
    for k in range(1, windows.shape[1]):
        place = by_rarity[pick, k]
        low = np.maximum(at + place - slop, 0)
        wanted = term[pick, place] * span
        found = np.searchsorted(keys, wanted + low)
        ok = (found < len(keys)) & (at + place + slop >= 0)
        ok &= keys[np.minimum(found, len(keys) - 1)] <= wanted + at + place + slop
        pick, at = pick[ok], at[ok]
    return row[pick], at


def _search(groups: list[tuple[np.ndarray, np.ndarray]], slop: int):
    """Adds to each segment what it holds of the items; ``groups``: windows of one length, item of each."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ranges, terms, ends, positions = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in ((1, np.int64), (2, np.uint64), (3, np.int64), (4, np.int64)))
                found = [batch.column(5)[i].as_py()]
                for windows, items in groups:
                    length = windows.shape[1]
                    hit, at = find_windows(windows, terms, ends, positions, slop)
                    until = at + length + slop
                    at = at - slop
                    doc = np.searchsorted(ranges, at + slop, side="right") - 1
                    if slop:
                        at, until = np.maximum(at, ranges[np.maximum(doc, 0)]), np.minimum(until, ranges[np.minimum(doc + 1, len(ranges) - 1)])
                    inside = (doc >= 0) & (until <= ranges[np.minimum(doc + 1, len(ranges) - 1)]) & (until > at)
                    hit, at, until, doc = (x[inside] for x in (items[hit], at, until, doc))
                    order = np.lexsort((at, hit, doc))
                    hit, at, until, doc = (x[order] for x in (hit, at, until, doc))
                    if hit.size:  # windows that follow each other are one passage
                        new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (hit[1:] != hit[:-1]) | (at[1:] > until[:-1])))
                        first = np.flatnonzero(new)
                        last = np.concatenate((first[1:], [len(hit)])) - 1
                        start = ranges[doc[first]]
                        found.append(np.stack([doc[first], hit[first], at[first] - start, until[last] - start], axis=1).astype(np.int64).tobytes())
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([*row.columns[:5], pa.array([b"".join(found)], pa.binary())], names=row.schema.names)
    return run


def _documents(names: list[str | None]):
    """Turns segments back into one row per document with the passages found in it."""
    passage = pa.struct([("item", pa.string()), ("first", pa.int64()), ("until", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                counts = np.diff(np.frombuffer(batch.column(1)[i].as_buffer(), np.int64))
                found = np.frombuffer(batch.column(5)[i].as_buffer(), np.int64).reshape(-1, 4)
                found = found[np.argsort(found[:, 0], kind="stable")]
                structs = pa.StructArray.from_arrays(
                    [pa.array([names[k] for k in found[:, 1]], pa.string()), pa.array(found[:, 2]), pa.array(found[:, 3])], fields=list(passage))
                ends = pa.array(np.searchsorted(found[:, 0], np.arange(len(counts) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0)[i].values, pa.array(counts), pa.ListArray.from_arrays(ends, structs)],
                                                 ["id", "n_words", "passages"])
    return run


def item_windows(items: DataFrame, id_column: str, text_column: str, window: int,
                 block_words: int) -> tuple[list[str | None], list[list[tuple[np.ndarray, np.ndarray]]]]:
    """Names of the test items, and their windows in blocks of bounded size, grouped by length."""
    names, blocks, groups, size = [], [], {}, 0
    rows = items.select(F.col(id_column).cast("string"), F.col(text_column)).toLocalIterator()
    for name, text in rows:
        raw = np.frombuffer((text or "").encode(), np.uint8)
        words, _ = _words(raw, np.array([0, raw.size]))
        if words.size:
            length = min(window, words.size)
            groups.setdefault(length, []).append((np.lib.stride_tricks.sliding_window_view(words, length), len(names)))
            names.append(name)
            size += words.size
        if size >= block_words:
            blocks.append(groups)
            groups, size = {}, 0
    blocks.append(groups)
    pack = lambda found: (np.concatenate([w for w, _ in found]), np.concatenate([np.full(len(w), k) for w, k in found]))
    return names, [[pack(found) for found in groups.values()] for groups in blocks if groups]


def search_index(index: DataFrame, items: DataFrame, id_column: str = "item_id", text_column: str = "text",
                 window: int = WINDOW_WORDS, slop: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per indexed document: ``id``, ``n_words`` and ``passages`` (``item``, ``first`` word, ``until`` word).

    A passage is a run of windows of ``window`` consecutive item words, all in
    the document; an item with fewer words is one window. With ``slop`` 0
    matches are exact phrases. Above 0 they are proximity matches, in which
    each word stands at most so far from its place; they reach ``slop`` words
    further on both sides.

    The items are the stated query set: they pass through the Spark driver and go to the
    tasks in blocks of about ``block_words`` words, however many there are.
    NULL and wordless items are never found; a NULL item id stays NULL.
    Repeated items are found each.
    """
    return index.mapInArrow(_chained(_search_steps(items, id_column, text_column, window, slop, block_words)), FOUND)


def _search_steps(items: DataFrame, id_column: str, text_column: str, window: int, slop: int, block_words: int) -> list[Step]:
    names, blocks = item_windows(items, id_column, text_column, window, block_words)
    return [*(_search(groups, slop) for groups in blocks), _documents(names)]


def _chained(steps: list[Step]) -> Step:
    """All steps in one Python worker, so that a task needs the memory of one and segments aren't passed between them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(batches)
        return iter(batches)
    return run


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_id_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW_WORDS,
                  slop: int = 0) -> DataFrame:
    """Per row of ``docs``: ``id_column``, ``n_words``, ``passages``, ``n_hit`` words inside any passage, ``items`` found.

    NULL and wordless texts have no passages; ``items`` leaves out NULL ids.
    Other columns are ignored.
    """
    steps = [_segments, *_search_steps(items, item_id_column, item_text_column, window, slop, BLOCK_WORDS)]
    found = _texts(docs, id_column, text_column).mapInArrow(_chained(steps), FOUND)
    inside = F.flatten(F.transform("passages", lambda p: F.sequence(p["first"], p["until"] - 1)))
    ids = F.array_sort(F.array_distinct(F.filter(F.col("passages.item"), lambda x: x.isNotNull())))
    return found.select(F.col("id").alias(id_column), "n_words", "passages",
                        F.size(F.array_distinct(inside)).cast("bigint").alias("n_hit"), ids.alias("items"))
