"""Each corpus operator against a plain version of itself, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adwarehouse.llm import (
    decontamination, embedding_dedup, language_id, licenses, line_dedup, mixing, near_dedup, sharding, suffix_dedup, textarrays, warc,
)
from adwarehouse.llm.components import components
from adwarehouse.llm.textarrays import text_slices
from adwarehouse.sources.checkpoints import shared_folder
from tests.llm.corpus import SCHEMA, Links, documents, small

SPACE = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def kept_lines(texts: dict) -> dict:
    key = lambda line: small(line.strip(SPACE))
    first = {}
    for i in sorted(texts):
        for line in (texts[i] or "").split("\n"):
            first.setdefault(key(line), i)
    return {i: "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or first[key(x)] == i) for i, t in texts.items()}


def test_lines_are_kept_in_their_first_document_until_it_is_deleted(docs, none):
    index = line_dedup.insert_documents(docs)
    texts = {r[0]: r[1] for r in documents()}
    read = lambda index: {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, index).collect()}
    assert read(index) == kept_lines(texts) != texts
    gone = [1, 43]
    without = line_dedup.delete_documents(index, docs.where(docs.doc_id.isin(gone)))
    left = kept_lines({i: t for i, t in texts.items() if i not in gone})
    assert {i: t for i, t in read(without).items() if i not in gone} == left
    assert read(line_dedup.insert_documents(docs.where(docs.doc_id.isin(gone)), without)) == kept_lines(texts)
    assert line_dedup.drop_repeated_lines(none, line_dedup.insert_documents(none)).count() == 0


def test_a_line_index_gets_more_shards_as_it_grows(docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_REFERENCES", 5)
    small_part = docs.where("doc_id < 5")
    index = line_dedup.insert_documents(small_part)
    grown = line_dedup.insert_documents(docs, index)
    assert grown.shards > 2 * index.shards
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, grown).collect()} == kept_lines({r[0]: r[1] for r in documents()})


def test_cuckoo_filter_knows_its_members_and_forgets_removed_ones():
    hashes = np.random.default_rng(1).integers(0, 2**63, 40_000).astype(np.uint64)
    members = line_dedup.CuckooFilter()
    members.add(hashes[:20_000])  # more than one layer holds
    assert len(members.layers) > 1 and members.contains(hashes[:20_000]).all()
    assert members.contains(hashes[20_000:]).mean() < 0.01
    members.remove(hashes[:100])
    again = line_dedup.CuckooFilter(members.stored())
    assert again.contains(hashes[100:20_000]).all() and again.contains(hashes[:100]).mean() < 0.1


def test_passages_are_removed_from_all_but_the_first_document(docs, none):
    texts = {r[0]: (r[1] or "").encode() for r in documents()}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(texts[i][at:at + 50], i)
    for i, text in texts.items():
        gone = set()
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone.update(range(at, at + 50))
        texts[i] = (bytes(b for at, b in enumerate(text) if at not in gone), sum(at - 1 not in gone for at in gone))
    found = suffix_dedup.drop_repeated_passages(docs, shard_bytes=5000).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in found} == texts
    assert suffix_dedup.drop_repeated_passages(none).count() == 0


def test_anchors_of_many_slices_are_compared_in_one_pass():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**31, 60_000)
    slices = [np.unique(rng.choice(pool, 80)) << 1 | (rng.random() < 0.1) for _ in range(1500)]
    table = pa.table({"shard": [7] * len(slices), "slice": range(len(slices)), "marks": [x.astype(np.uint32).tobytes() for x in slices]})
    began = time.process_time()
    found = suffix_dedup._shared(table)
    assert time.process_time() - began < 1  # several seconds when each slice is compared with all shared anchors
    holders = Counter(v for x in slices for v in (x >> 1).tolist())
    several = {v for x in slices for v in (x[x & 1 == 1] >> 1).tolist()}
    expected = {i: own for i, x in enumerate(slices) if (own := [v for v in (x >> 1).tolist() if holders[v] > 1 or v in several])}
    assert {r["slice"]: np.frombuffer(r["marks"], np.uint32).tolist() for r in found.to_pylist()} == expected


def test_copies_of_a_passage_travel_once_per_slice():
    text, shards = documents()[0][1], 3

    def sent(n):
        """Bytes that a slice with ``n`` copies sends to the shards."""
        slices = pa.concat_batches([pa.RecordBatch.from_arrays(
            [pa.array([0]), pa.ListArray.from_arrays(pa.array([0, b.num_rows], pa.int32()), b.column(0)), pa.array([suffix_dedup.pack(offsets)]),
             pa.array([suffix_dedup.pack(data)]), pa.array([data.size])], ["slice", "ids", "ends", "data", "size"])
            for b, data, offsets in text_slices([pa.record_batch({"id": range(n), "text": [text] * n})], 1)])
        anchors = pa.Table.from_batches(suffix_dedup._anchors(shards)([slices])).to_pylist()
        shared = [{"shard": a["shard"], "marks": (np.frombuffer(a["marks"], np.uint32) >> 1).tobytes()} for a in anchors]
        kind = pa.list_(pa.struct([("shard", pa.int64()), ("marks", pa.binary())]))
        rows = slices.append_column("shared", pa.array([shared], kind))
        return sum(len(x) for b in suffix_dedup._fragments(shards)([rows]) for r in b.to_pylist() for x in r.values() if isinstance(x, bytes))

    assert sent(300) < 1.1 * sent(3)


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 200])
def test_near_duplicates_match_all_pairs(docs, none, block):
    sets = {}
    for i, text, *_ in documents():
        words = [w for w in re.split("[ \t-\r]+", small(text)) if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = Links(sets)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                links.join(a, b)
    found = near_dedup.near_duplicates(docs, percent=85, block_shingles=block).collect()
    assert {tuple(r) for r in found} == {(i, len(s), links.root(i), links.root(i) == i) for i, s in sets.items()}
    if block != 200:
        assert near_dedup.near_duplicates(none).count() == 0


def test_documents_chained_by_chance_are_compared_by_bucket(spark):
    def sent(n, buckets):
        members = spark.createDataFrame([(i, 0, 100, buckets(i)) for i in range(n)], "id bigint, component bigint, n_shingles bigint, buckets array<bigint>")
        met = near_dedup.meetings(members, 1000).collect()
        places = {}
        for id_, place, total in met:
            places.setdefault(place, []).append((id_, total))
        assert all(total == 100 * len(ids) for ids in places.values() for _, total in ids)
        return {frozenset(i for i, _ in ids) for ids in places.values()}

    chain = sent(90, lambda i: [1000 + i, 1001 + i])
    assert chain == {frozenset({i, i + 1}) for i in range(89)}
    assert sent(90, lambda i: [1000, 1001, 1002]) == {frozenset(range(90))}  # equal buckets count once
    assert sent(9, lambda i: [1000 + i, 1001 + i]) == {frozenset(range(9))}  # small enough for one task


def test_near_duplicates_linked_through_chance_buckets(spark):
    """One coordinate per band puts many unlike documents together."""
    rnd = random.Random(5)
    texts = [" ".join(rnd.choice("abcdefgh") for _ in range(60)) for _ in range(120)]
    texts += [t[:60] + "z" + t[61:] for t in texts[:40]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    whole, cut = (sorted(map(tuple, near_dedup.near_duplicates(table, percent=60, bands=24, rows=1, block_shingles=b).collect())) for b in (10 ** 6, 700))
    assert whole == cut
    assert sum(not r[3] for r in whole) >= 40


def test_components_of_a_long_chain(spark):
    ids = random.Random(1).sample(range(1000), 60)
    links = [(a, b) for a, b in zip(ids, ids[1:])] + [(2000, 2001), (5, 5), (None, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: min(ids) for i in ids}, 2000: 2000, 2001: 2000}


@pytest.mark.parametrize("block", [4000, 25])
def test_near_duplicate_vectors_match_all_pairs(spark, block):
    rnd = np.random.default_rng(2)
    base = rnd.normal(size=(40, 8))
    vectors = np.concatenate((base, base[:30] + rnd.normal(scale=0.15, size=(30, 8)), base[:3]))
    rows = [(k, v.tolist(), k % 40 % 2, "x") for k, v in enumerate(vectors)]
    rows += [(900, None, 1, "x"), (901, [0.0] * 8, 1, "x"), (902, [None] + [1.0] * 7, 1, "x"), (903, [float("nan")] * 8, 1, "x"),
             (904, vectors[0].tolist(), None, "x"), (905, [], 1, "x"), (906, [1.0], 1, "x")]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links, counts = Links([r[0] for r in rows]), Counter()
    for a, b in zip(*np.nonzero(unit @ unit.T >= 0.93)):
        if a != b and rows[a][2] == rows[b][2]:
            counts[a] += 1
            links.join(int(a), int(b))
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, id string")
    found = {tuple(r) for r in embedding_dedup.near_duplicate_vectors(table, block_vectors=block).collect()}
    assert found == {(i, counts[i], links.root(i), links.root(i) == i) for i, *_ in rows} and len(counts) > 20


def test_block_pairs_of_one_label_go_to_several_tasks(spark):
    vectors = spark.range(400).selectExpr("id", "array(1D, cast(id as double)) as vector", "1 as label", "2 as length")
    pairs = embedding_dedup.block_pairs(vectors, spark.createDataFrame([(1, 2, 8)], "label int, length int, cuts int").repartition("label", "length"))
    spread = pairs.select("i", "j", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(spread) == len({(r.i, r.j) for r in spread}) == 36 and len({r.task for r in spread}) > 3


def test_mix_meets_its_targets(docs, none):
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in documents()}
    source = {r[0]: r[3] for r in documents()}
    total = Counter()
    for i, n in sizes.items():
        total[source[i]] += n
    weight = {"a": 1, "b": 2, "c": 3, None: 1}
    target, free, rest = {}, set(total), sum(sizes.values())
    while True:  # hand out by weight; whoever exceeds three times its size leaves with that
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * total[s]}
        if not full:
            break
        target |= {s: 3 * total[s] for s in full}
        free -= full
        rest -= sum(3 * total[s] for s in full)
    target |= share
    rows = mixing.mix_sources(docs, range_documents=4).collect()
    taken = Counter()
    for r in rows:
        assert r["size"] == sizes[r.doc_id] and r.taken <= 3 * r["size"] and r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in total)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.mix_sources(none).count() == 0


def test_archives_give_back_every_page(spark):
    long = "<p>é</p>" * 300
    pages = [(1, "http://a/ b\n", long, "x"), (2, None, long, "x"), (3, "u", "short", "x"), (4, "u", "short", "x"), (5, "u", None, "x"), (6, "u", long + "!", "x"),
             (7, "u", long + "?", "x"), (7, "u", long + "!!", "x"), (9, "u", long + "?", "x")]  # two pages share an id, and one of them equals the last
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, id string").repartition(2)
    folder = shared_folder(spark, "archives")
    index = warc.normalise_archives(warc.write_archives(table, folder, archive_bytes=3000), folder)
    records = warc.read_records(index, folder).collect()
    assert len(records) == len(pages)
    assert {(r.record_type, r.refers_to, bytes(r.payload or b"")) for r in records if r.id == 7} == {("revisit", 9, b""), ("response", None, f"{long}!!".encode())}
    found = {r.id: r for r in records}
    for page, _, html, _ in pages[:6]:
        raw = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert found[page].payload == (None if page == 1 else raw)
    assert (found[1].record_type, found[1].refers_to, found[1].url) == ("revisit", 2, "http://a/%20b%0A")
    empty = warc.write_archives(table.limit(0), folder)
    assert warc.read_records(warc.normalise_archives(empty, folder), folder).count() == 0


def test_languages_are_told_apart_and_odd_texts_rejected(spark):
    rnd = random.Random(4)
    # Made-up languages with their own syllables.
    kinds = {"xx": ["the", "ing", "sh", "ou", "a"], "yy": ["eau", "que", "lé", "oi", "a"]}
    write = lambda name, n: " ".join("".join(rnd.choices(kinds[name], k=rnd.randint(1, 3))) for _ in range(n))
    rows = [(k, write(name, rnd.randint(5, 60)), name) for k, name in enumerate(["xx", "yy"] * 60)]
    labelled = spark.createDataFrame(rows[:80] + [(500, None, "xx"), (501, "zzz", None)], "doc_id bigint, text string, lang string")
    model = language_id.train(labelled)
    odd = [(900, None, ""), (901, "12 !?", ""), (902, "zkq wvx jjp " * 50, "")]
    found = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows[80:] + odd, labelled.schema), model).collect()}
    assert all(found[i].language == name and not found[i].rejected and 0 <= found[i].score <= 1 for i, _, name in rows[80:])
    assert [(found[i].language is None, found[i].rejected) for i, *_ in odd] == [(True, True), (True, True), (False, True)]
    assert language_id.identify_languages(labelled, language_id.train(labelled.limit(0))).where("language is not null").count() == 0


def test_one_wrong_label_does_not_let_foreign_texts_pass(spark):
    rnd = random.Random(5)
    # Made-up texts of one language, and letters at random that one of them is made of in spite of its label.
    write = lambda n: " ".join("".join(rnd.choices(["the", "ing", "sh", "ou", "a"], k=rnd.randint(1, 3))) for _ in range(n))
    noise = lambda n: " ".join("".join(rnd.choices("bcdfjklmpqrvwxyz", k=5)) for _ in range(n))
    schema = "doc_id bigint, text string, lang string"
    rows = [(k, write(rnd.randint(5, 60)), "xx") for k in range(300)] + [(300, noise(3000), "xx")]
    model = language_id.train(spark.createDataFrame(rows, schema))
    new = [(k, noise(20) if k % 2 else write(20), None) for k in range(1000, 1040)]
    found = language_id.identify_languages(spark.createDataFrame(new, schema), model).collect()
    assert {r.doc_id for r in found if r.rejected} == {k for k, *_ in new if k % 2}


def test_a_very_long_text_costs_what_its_parts_do(monkeypatch):
    text = "  Ein langer Text über Äpfel,  日本語 und 12 Birnen. " * 40
    data = np.frombuffer(text.encode(), np.uint8)
    whole = [np.concatenate(c) for c in zip(*[columns for columns, _ in language_id.contexts(data, np.array([0, data.size]))])]
    words = lambda: textarrays.word_hashes(data, *textarrays.word_spans(data, np.array([0, data.size]), textarrays.SPACED)[:2]).tolist()
    hashes = words()
    for size in (5, 7, 64, 1000, data.size - 1):
        monkeypatch.setattr(language_id, "SLICE_BYTES", size)
        monkeypatch.setattr(textarrays, "SLICE_BYTES", size)
        parts = list(language_id.contexts(data, np.array([0, data.size])))
        assert len(parts) > 1
        assert all((np.concatenate(c) == w).all() for c, w in zip(zip(*[columns for columns, _ in parts]), whole))
        assert sum(int(n[0]) for _, n in parts) == len(whole[0])
        assert words() == hashes


def test_character_probabilities_sum_to_one():
    grams = np.array([[0, 0, 0, 0, 97], [0, 0, 0, 97, 98], [0, 0, 97, 98, 97], [0, 97, 98, 97, 97], [0, 0, 0, 0, 98]], np.uint64)
    model = language_id.fit({"xx": (grams, np.array([4, 2, 1, 1, 1]))})
    for context in ([0, 0, 0, 0], [97, 0, 0, 0], [98, 97, 0, 0], [97, 97, 97, 97]):
        places = [np.array([97, 98, 99], np.uint64), *(np.full(3, c, np.uint64) for c in context)]
        assert np.exp2(-model.costs(places)).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("block", [decontamination.BLOCK_WORDS, 10])
def test_benchmark_passages_are_found(spark, docs, none, block):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(t))
    base = documents()[1][1]
    items = [("i1", base[50:300]), ("i2", "One two"), ("i3", None), ("i4", "..."), ("i5", "not in any of the documents at all, so never found"), ("i1b", base[50:300].upper())]
    found = decontamination.search_index(decontamination.build_index(docs), spark.createDataFrame(items, "item_id string, text string"), block_words=block)
    got = {r.id: (r.n_words, {(p.item, k) for p in r.passages for k in range(p.first, p.until)}) for r in found.collect()}
    for i, text, *_ in documents():
        own, hit = words(text), set()
        for name, item in items:
            item = words(item)
            n = min(10, len(item))
            wanted = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
            hit |= {(name, k + j) for k in range(len(own) - n + 1) if tuple(own[k:k + n]) in wanted for j in range(n)}
        assert got[i] == (len(own), hit)
    assert decontamination.contamination(none, spark.createDataFrame(items, "item_id string, text string")).count() == 0


def test_proximity_matches_allow_words_between(spark):
    docs = spark.createDataFrame([(1, "a b c x d e f"), (2, "a b c x y z d e f")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id bigint, text string")
    hits = lambda slop: [r.doc_id for r in decontamination.contamination(docs, items, slop=slop).where("n_hit > 0").collect()]
    assert (hits(0), hits(1)) == ([], [1])


def test_license_notices_are_found(spark, none):
    notice = licenses.TEMPLATES["BSD"]
    rows = [(1, "text before\nReleased under the MIT License.\nand after"), (2, notice.replace(" or ", " and/or ") + " more"), (3, None), (4, ""),
            (5, "released under the terms of that license"), (6, "Licensed under CC BY-NC 4.0."), (7, "words " * 50)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), containment=0.7).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "BSD"), (6, "CC-BY-NC-4.0")}
    assert licenses.find_licenses(none).count() == 0


def test_usual_wordings_name_the_right_license_and_version(spark):
    stated = {
        "Licensed under the MIT License": "MIT", "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "LGPL-2.1",
        "It is released under the GNU Affero General Public License v3.0.": "AGPL-3.0", "This tool is distributed under the ISC license": "ISC",
        "Data released under CC0 1.0": "CC0-1.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License": "CC-BY-3.0", "Licensed under the Apache License, Version 1.1": None,
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA-4.0",
        "This tool is not licensed under the MIT License": None, "It was never released under the MIT License, but is licensed under the ISC License": "ISC",
    }
    rows = spark.createDataFrame(list(enumerate(stated)), "doc_id bigint, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(rows).collect()}
    assert found == {(k, name) for k, name in enumerate(stated.values()) if name}


def test_shards_are_even_and_stay_when_one_leaves(docs, none):
    names = [f"s{k}" for k in range(7)]
    full, less = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    assert sum(a != b for a, b in zip(full, less)) < 1009 * 0.35
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)
    clashing = docs.withColumns({"slot": docs.doc_id, "document": docs.doc_id, "_shard": docs.doc_id})
    placed = sharding.assign_shards(clashing, names)
    assert sorted(map(repr, placed.drop("shard").collect())) == sorted(map(repr, clashing.collect()))
    placed = sharding.assign_shards(docs.union(docs), names)
    assert placed.columns == [*docs.columns, "shard"] and placed.count() == 2 * docs.count()
    shards = defaultdict(set)
    for r in placed.collect():
        shards[r.doc_id].add(r.shard)
    assert all(len(s) == 1 for s in shards.values()) and len({*map(tuple, shards.values())}) > 3
    assert sharding.assign_shards(none, names).count() == 0
