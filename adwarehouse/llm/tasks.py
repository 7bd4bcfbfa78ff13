"""Each corpus operator applied to a folder of Parquet tables.

Functions take ``(spark, folder)``; the folder holds ``documents``,
``embeddings``, ``pages`` and ``benchmark``. They reduce what an operator
returns to one short row per input row, with checksums in place of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwarehouse.llm import decontamination, embedding_dedup, language_id, licenses, line_dedup, main_text, mixing, near_dedup, sharding, suffix_dedup, warc
from adwarehouse.sources.checkpoints import shared_folder

#: Names of the shards that training readers open.
SHARDS = [f"shard-{i:03d}" for i in range(64)]
SIMILARITY_PERCENT = 85


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when lines are kept only in the first document that has them."""
    docs = table(spark, folder, "documents")
    kept = line_dedup.drop_repeated_lines(docs, line_dedup.insert_documents(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes or more that an earlier one has."""
    kept = suffix_dedup.drop_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped with their near copies; the smallest id of a group is kept."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), percent=SIMILARITY_PERCENT)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors grouped with their near copies of the same label; the smallest id of a group is kept."""
    return embedding_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources weighing 1, 2, 3 in turn takes."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives, made readable record by record, and read back."""
    place = shared_folder(spark, "archives")
    written = warc.write_archives(table(spark, folder, "pages"), place)
    records = warc.read_records(warc.normalise_archives(written, place), place)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce("language", F.lit("und")).alias("lang_pred"), "score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the benchmark items they repeat."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in documents."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, with a checksum of the text that goes there."""
    placed = sharding.assign_shards(table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "source", "n_chars", "shard", F.sha2("text", 256).alias("text_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
