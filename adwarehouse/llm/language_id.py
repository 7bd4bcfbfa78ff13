"""Language of documents by character models with interpolated Kneser-Ney smoothing.

For each language, five-character runs are counted over labelled documents.
From the counts come probabilities of a character given the four before it,
mixed with those given three, two, one and none. They are kept as sorted arrays
of n-gram hashes beside a table with one column per language, so one binary
search gives a character's cost in every language. A document gets the language
with the lowest mean cost per character, its cross-entropy.

A document is rejected when its best cross-entropy lies far above the
language's usual value: by ``ALLOWANCE`` and, as short texts vary more, by a
deviation that few labelled documents of about its length exceed. Both are
learned from documents kept out of the counts, as a model knows the texts it
was fitted on too well.

Only letters count, in small form; anything between them is one blank.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.llm.textarrays import mix, text_slices
from adwarehouse.sources.checkpoints import materialize

ORDER = 5
BLANK, EDGE = 32, 0
#: Labelled documents per language, on average, that a model is fitted on. Bounds the model that goes to all tasks.
TRAINING_DOCUMENTS = 2000
#: One in so many labelled texts is kept out of the fit, to learn what new texts cost.
KEPT_OUT = 5
#: Fewer kept-out texts than this do not tell what a language usually costs.
LEAST_KEPT_OUT = 20
#: Share of the kept-out texts near a length that the limit for that length covers, and how many of them are compared.
COVERED, NEAR = 0.98, 200
#: Lengths in characters for which limits are learned; others take that of the nearest.
LENGTHS = 2 ** np.arange(24)
#: Bits per character that a text may cost more than usual whatever its length. Unknown languages cost several more.
ALLOWANCE = 1.5
#: Text handled at once in a task; each byte takes about 130 bytes of working memory.
SLICE_BYTES = 500_000
#: Characters whose joint likelihood the score compares between languages.
SCORE_CHARACTERS = 20


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """The small letter of each code point that is a letter, else a blank."""
    table = np.full(0x110000, BLANK, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            small = char.lower()
            table[code] = ord(small) if len(small) == 1 else code
    return table


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and single blanks of each text behind ``ORDER - 1`` edge marks, and where each text ends."""
    heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))  # code points before each byte
    codes = letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    ends = heads[offsets]
    blank = codes == BLANK
    first = np.zeros(len(codes), dtype=bool)
    first[ends[:-1][ends[:-1] < len(codes)]] = True
    keep = ~blank
    keep[1:] |= blank[1:] & ~blank[:-1] & ~first[1:]
    kept = np.concatenate(([0], np.cumsum(keep)))[ends]
    edges = (ORDER - 1) * np.arange(1, len(offsets))
    out = np.full(kept[-1] + (ORDER - 1) * (len(offsets) - 1), EDGE, dtype=np.uint32)
    out[np.arange(kept[-1]) + np.repeat(edges, np.diff(kept))] = codes[keep]
    return out, kept + (ORDER - 1) * np.arange(len(offsets))


def contexts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Each character with those before it (one array per place, the character's own first), and each text's number of characters.

    A text longer than a slice comes in parts. Each part starts with the last
    characters of the one before, which are not given again.
    """
    cuts = [0, data.size]
    if len(offsets) == 2 and data.size > SLICE_BYTES:
        cuts[1:1] = [at - int(np.argmax((data[at - 3:at + 1][::-1] & 0xC0) != 0x80)) for at in range(SLICE_BYTES, data.size, SLICE_BYTES)]
    seen = ""
    for at, to in zip(cuts[:-1], cuts[1:]):
        part = np.concatenate((np.frombuffer(seen.encode(), np.uint8), data[at:to])) if seen else data[at:to]
        codes, ends = characters(part, offsets if len(cuts) == 2 else np.array([0, part.size]))
        known = len(seen.lstrip())
        places = np.flatnonzero(codes != EDGE)[known:]
        wide = codes.astype(np.uint64)
        yield [wide[places - k] for k in range(ORDER)], np.diff(ends) - (ORDER - 1) - known
        seen = "".join(map(chr, codes[codes != EDGE][-ORDER:])) if to < data.size else ""


def gram_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Hash of n-grams given one array per place, the last character first."""
    out = np.full(len(columns[0]), len(columns), dtype=np.uint64)
    for k, column in enumerate(columns):
        out += (column + np.uint64(1)) * WEIGHTS[k]
    return out


#: A random odd factor for each place in an n-gram.
WEIGHTS = mix(np.arange(1, ORDER + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@dataclass
class Model:
    """Per order, sorted n-gram hashes with the cost of the last character in each language (bits),
    and sorted context hashes with the cost of falling back to the next shorter context."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    unknown: float
    limit: np.ndarray
    """Highest cross-entropy of a text that is not rejected, per language and length in ``LENGTHS``."""

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table[0], hashes), len(table[0]) - 1)
        return at, table[0][at] == hashes

    def costs(self, places: list[np.ndarray]) -> np.ndarray:
        """Cost of each character in each language; ``places`` holds the character, the one before it, and so on."""
        out = np.zeros((len(places[0]), len(self.languages)), np.float32)
        left = np.arange(len(places[0]))
        for n in range(ORDER, 0, -1):
            own = [p[left] for p in places[:n]] if n < ORDER else places
            at, known = self._find(self.grams[n - 1], gram_hashes(own))
            out[left[known]] += self.grams[n - 1][1][at[known]]
            left = left[~known]
            if not left.size:
                return out
            at, known = self._find(self.contexts[n - 1], gram_hashes([p[~known] for p in own[1:]] or [np.zeros(left.size, np.uint64)]))
            out[left[known]] += self.contexts[n - 1][1][at[known]]
        out[left] += self.unknown
        return out

    def entropies(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean cost of each text in each language, and the number of its characters (0: no letter)."""
        counts = np.zeros(len(offsets) - 1, dtype=np.int64)
        out = np.zeros((len(counts), len(self.languages)))
        for columns, own in contexts(data, offsets):
            full = np.flatnonzero(own)
            if full.size and self.languages:
                starts = np.concatenate(([0], np.cumsum(own)))[:-1][full]
                out[full] += np.add.reduceat(self.costs(columns), starts, axis=0, dtype=np.float64)
            counts += own
        return out / np.maximum(counts, 1)[:, None], counts


def _columns(grams: np.ndarray) -> list[np.ndarray]:
    return [grams[:, -1 - k] for k in range(grams.shape[1])] or [np.zeros(len(grams), np.uint64)]


def fit(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """A model from each language's distinct ``ORDER``-grams (one row each) and their counts."""
    languages = sorted(counts)
    size = len(languages)
    tables: list[list[tuple]] = [[None] * size for _ in range(ORDER)]
    for column, language in enumerate(languages):
        grams, seen = counts[language]
        for n in range(ORDER, 0, -1):
            tables[n - 1][column] = (grams, seen)
            # Shorter n-grams count by how many different characters stand before them.
            _, first, seen = np.unique(gram_hashes(_columns(grams[:, 1:])), return_index=True, return_counts=True)
            grams = grams[first, 1:]
    alphabet = len(np.unique(np.concatenate([t[0][:, 0] for t in tables[0]]))) if languages else 0
    grams, contexts, unknown = [], [], float(np.log2(alphabet + 1))
    for n in range(1, ORDER + 1):
        every = np.concatenate([t[0] for t in tables[n - 1]]) if languages else np.zeros((0, n), np.uint64)
        keys, first = np.unique(gram_hashes(_columns(every)), return_index=True)
        every = every[first]
        before = gram_hashes(_columns(every[:, :-1]))
        heads = np.unique(before)
        back, own = np.ones((len(heads), size)), np.zeros((len(keys), size))
        for column, (seen_grams, seen) in enumerate(tables[n - 1]):
            ones, twos = (seen == 1).sum(), (seen == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            head = np.searchsorted(heads, gram_hashes(_columns(seen_grams[:, :-1])))
            total, kinds = np.bincount(head, seen, len(heads)), np.bincount(head, minlength=len(heads))
            used = kinds > 0
            back[used, column] = discount * kinds[used] / total[used]
            own[np.searchsorted(keys, gram_hashes(_columns(seen_grams))), column] = (seen - discount) / total[head]
        if n == 1:
            shorter = np.full((len(keys), size), 2.0 ** -unknown)
        else:
            shorter = 2.0 ** -grams[-1][1][np.searchsorted(grams[-1][0], gram_hashes(_columns(every[:, 1:])))].astype(np.float64)
        grams.append((keys, -np.log2(own + back[np.searchsorted(heads, before)] * shorter).astype(np.float32)))
        contexts.append((heads, -np.log2(back).astype(np.float32)))
    guessed = np.log2([len(t[0]) + 1 for t in tables[0]]) if languages else np.zeros(0)
    return Model(languages, grams, contexts, unknown, np.repeat(guessed[:, None], len(LENGTHS), axis=1))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``ORDER``-grams of labelled texts, counted per slice."""
    for batch, data, offsets in text_slices(batches, 1, SLICE_BYTES):
        names, labels = np.unique(np.array(batch.column(0).to_pylist(), dtype=object).astype(str), return_inverse=True)
        for columns, own in contexts(data, offsets):
            label = np.repeat(labels, own)
            _, first, counts = np.unique(mix(gram_hashes(columns)) + label.astype(np.uint64), return_index=True, return_counts=True)
            grams = np.stack([c[first] for c in columns[::-1]], axis=1).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, grams.size + 1, ORDER, dtype=np.int32)), pa.array(grams.reshape(-1)))
            yield pa.RecordBatch.from_arrays([pa.array(names[label[first]], pa.string()), lists, pa.array(counts, pa.int64())], ["language", "gram", "n"])


def length_limits(costs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each length in ``LENGTHS``, the cross-entropy that few texts of about that length exceed.

    Deviations from the median fall with the square root of the length, so
    texts of other lengths can stand in where a length has few. The largest of
    several deviations is never the limit, hence no single wrong label sets it.
    """
    usual = np.median(costs)
    deviation = (costs - usual) * np.sqrt(counts)
    out = []
    for length in LENGTHS:
        near = np.argsort(np.abs(np.log2(counts / length)), kind="stable")[:NEAR]
        out.append(usual + max(np.quantile(deviation[near], COVERED, method="lower"), 0.0) / np.sqrt(length))
    return np.array(out)


def _own_costs(model: Model):
    """The cross-entropy of labelled texts in their own language, with their length."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: k for k, name in enumerate(model.languages)}
        for batch, data, offsets in text_slices(batches, 1, SLICE_BYTES):
            costs, counts = model.entropies(data, offsets)
            own = costs[np.arange(len(counts)), [place[name] for name in batch.column(0).to_pylist()]]
            full = counts > 0
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(full)), pa.array(own[full]), pa.array(counts[full].astype(np.int64))],
                                             ["language", "cost", "n"])
    return run


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id",
          documents: int = TRAINING_DOCUMENTS, allowance: float = ALLOWANCE) -> Model:
    """Fit models on about ``documents`` whole texts per language, picked by a hash of their id.

    A fifth of the labelled texts, by a hash of the text, is kept out of the fit
    and teaches which costs are usual. A language with few of them allows what
    guessing among its characters would cost. Rows without a text or language
    teach nothing.
    """
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(language_column).count().collect()}
    if not sizes:
        return fit({})
    wanted = documents * KEPT_OUT / (KEPT_OUT - 1)
    share = F.coalesce(*[F.when(F.col(language_column) == name, F.lit(min(1.0, wanted / n))) for name, n in sorted(sizes.items())])
    picked = materialize(rows.where(F.pmod(F.xxhash64(F.col(id_column), F.lit(7)), F.lit(1_000_000)) < share * 1_000_000)
                         .select(F.col(language_column).alias("language"), F.col(text_column).alias("text"),
                                 (F.pmod(F.xxhash64(text_column), F.lit(KEPT_OUT)) == 0).alias("apart")))
    sides = picked.groupBy("language").agg(F.count_if("apart"), F.every("apart")).collect()
    judged = [name for name, apart, every in sides if apart >= LEAST_KEPT_OUT and not every]
    apart = F.col("apart") & F.col("language").isin(judged)
    counted = picked.where(~apart).mapInArrow(_count, "language string, gram array<int>, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = np.array(counted.column("language").to_pylist(), dtype=object)
    grams = counted.column("gram").combine_chunks().flatten().to_numpy().reshape(-1, ORDER).astype(np.uint64)
    seen = counted.column("n").to_numpy()
    model = fit({name: (grams[languages == name], seen[languages == name]) for name in {*languages.tolist()}})
    known = apart & F.col("language").isin(model.languages)
    costs = picked.where(known).mapInArrow(_own_costs(model), "language string, cost double, n bigint").toArrow()
    names = np.array(costs.column("language").to_pylist(), dtype=object)
    for k, name in enumerate(model.languages):
        own = names == name
        if own.sum() >= LEAST_KEPT_OUT:
            model.limit[k] = length_limits(costs.column("cost").to_numpy()[own], costs.column("n").to_numpy()[own])
    model.limit += allowance
    return model


def _predict(model: Model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, None], dtype=object)
        for batch, data, offsets in text_slices(batches, 1, SLICE_BYTES):
            costs, counts = model.entropies(data, offsets)
            known = (counts > 0) & bool(model.languages)
            best, score, cost, odd = np.full(len(counts), -1), np.zeros(len(counts)), np.full(len(counts), np.nan), counts == 0
            if known.any():
                own = costs[known]
                best[known] = own.argmin(axis=1)
                least = own.min(axis=1)
                cost[known] = least
                score[known] = 1 / np.exp2(-SCORE_CHARACTERS * (own - least[:, None])).sum(axis=1)
                length = np.minimum(np.rint(np.log2(counts[known])).astype(np.int64), len(LENGTHS) - 1)
                odd[known] = least > model.limit[best[known], length]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array(cost, from_pandas=True), pa.array(odd)],
                ["id", "language", "score", "cross_entropy", "rejected"])
    return run


def identify_languages(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_column``, ``language``, ``score``, ``cross_entropy`` and ``rejected``.

    ``score`` lies between 0 and 1 and compares the best language with the
    others. Texts that are NULL or hold no letter have a NULL language and are
    rejected. Equal costs go to the first language by name. Other columns are ignored.

    A model without languages, as unlabelled documents give, names none and
    rejects only texts that are NULL or hold no letter.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(_predict(model), "id bigint, language string, score double, cross_entropy double, rejected boolean")
    return found.withColumnRenamed("id", id_column)
