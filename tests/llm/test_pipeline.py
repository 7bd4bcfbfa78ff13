"""The corpus pipeline over a made-up folder of tables."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import SCHEMA, documents


def test_stages_drop_copies_and_benchmarks_and_place_the_rest(spark, scratch_dir):
    rows = [r for r in documents()]
    leaked = rows[2][1]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, leaked[:200])], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == [f.split()[0].strip("`") for f in SCHEMA.split(", ")]
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    texts = {r[0]: r[1] for r in rows}
    assert {i for i in texts if not (texts[i] or "").strip()} <= texts.keys() - left["language"]
    copies = [i for i, t in texts.items() if t == rows[0][1]]
    assert left["near_duplicates"] & {*copies} == {min(copies)}
    assert rows[2][0] in left["near_duplicates"] - left["benchmarks"]
    out = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in out.where("shard is not null").collect()} <= left["benchmarks"]
    assert out.count() > 0


def test_rows_without_an_id_stay_in_the_mix(spark, scratch_dir):
    rows = [(None, text, *rest) for _, text, *rest in documents()[:2]] + [(None, None, *documents()[0][2:])]
    docs = spark.createDataFrame(documents() + rows, SCHEMA)
    mixed = corpus_pipeline.mixed_sources(spark, docs, scratch_dir)
    assert sorted(r.text or "" for r in mixed.where("doc_id is null").collect()) == sorted(r[1] or "" for r in rows)


def test_columns_of_documents_keep_their_values_in_the_mix(spark, scratch_dir):
    docs = spark.createDataFrame(documents(), SCHEMA)
    docs = docs.withColumns({name: docs.doc_id for name in ("copies", "copy", "document", "col")})
    mixed = corpus_pipeline.mixed_sources(spark, docs, scratch_dir)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert {repr(r) for r in mixed.collect()} <= {repr(r) for r in docs.collect()}


def test_unlabelled_documents_with_letters_stay(spark, scratch_dir):
    rows = [(1, "some words", None), (2, None, None), (3, "12 !?", None), (4, None, "en"), (5, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, scratch_dir).collect()} == {1, 5}


def test_short_benchmark_items_drop_no_document(spark, scratch_dir):
    ten = "Zero one, two three-four five six séven eight nine"
    items = [(1, "yes"), (2, "one two"), (3, ten)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, "yes " * 12), (2, "one two"), (3, f"yes {ten} yes"), (4, ten[:-5])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.without_benchmarks(spark, docs, scratch_dir).collect()} == {1, 2, 4}
