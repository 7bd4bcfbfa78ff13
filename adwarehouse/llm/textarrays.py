"""Words and shingles of many texts at once, on the raw bytes of an Arrow column.

Texts are handled as one UTF-8 byte array with offsets, so splitting and
hashing cost a few numpy passes per batch and no Python step per word. Every
byte of a non-ASCII character is at least 0x80, hence byte classes describe
the same words as character classes do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once; a task needs about 100 bytes of working memory for each.
SLICE_BYTES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHINGLE = np.uint64(0xD1342543DE82EF95)


def byte_class(separators: Iterable[int]) -> np.ndarray:
    """Table telling for each byte value whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_class([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_class([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: ASCII capitals to small letters; every other byte stays.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_values() -> np.ndarray:
    """A random 64-bit value for each byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def text_slices(batches: Iterable[pa.RecordBatch], column: int,
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows holding at most ``limit`` bytes of text
    (one row at least), each with its text bytes and row offsets. NULL is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        _, ends, chars = texts.buffers()
        offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(chars, dtype=np.uint8) if chars is not None and chars.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            own = offsets[at:to + 1]
            yield batch.slice(at, to - at), data[own[0]:own[-1]], own - own[0]
            at = to


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the range of its words."""
    if not data.size:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    inside = word_bytes[data]
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words at any place.

    Running sums weigh each byte by its place; dividing by the weight of a
    word's start undoes that. They are formed slice by slice and kept only at
    the ends of words, so that one very long text needs little memory.
    """
    values, total = byte_values(), np.uint64(0)
    before, until, weight = (np.zeros(len(starts), dtype=np.uint64) for _ in range(3))
    for at in range(0, data.size, SLICE_BYTES):
        part = data[at:at + SLICE_BYTES]
        sums = np.full(part.size + 1, total)
        sums[1:] += np.cumsum(values[part] * _powers(_BASE, part.size, at))
        for places, out in ((starts, before), (ends, until)):
            own = slice(*np.searchsorted(places, [at, at + part.size], side="right"))
            out[own] = sums[places[own] - at]
        own = slice(*np.searchsorted(starts, [at, at + part.size]))
        weight[own] = _powers(_INVERSE, part.size, at)[starts[own] - at]
        total = sums[-1]
    return mix((until - before) * weight)


def _powers(base: np.uint64, count: int, first: int = 0) -> np.ndarray:
    """``base`` to the powers ``first``, ``first`` + 1, ... modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = pow(int(base), first, 1 << 64)
    return np.cumprod(out, out=out)


def shingle_hashes(words: np.ndarray, ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, with the range of each text.

    A text with fewer words has one shingle of all its words, one without
    words has none.
    """
    counts = np.diff(ranges)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate(([0], np.cumsum(made)))
    first = np.repeat(ranges[:-1] - out[:-1], made) + np.arange(out[-1])
    length = np.repeat(np.minimum(counts, size), made)
    hashes = length.astype(np.uint64)
    last = max(len(words) - 1, 0)
    for k in range(size):
        longer = hashes * _SHINGLE + words[np.minimum(first + k, last)]
        hashes = np.where(k < length, longer, hashes)
    return mix(hashes), out
