"""The corpus operators applied to a folder of tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscreen.llm import (
    mixing,
    near_duplicates,
    packing,
    phrases,
    quality_ranking,
    quality_rules,
    repeated_passages,
    sharding,
    url_filter,
    vector_search,
    warc,
)
from cohortscreen.session import new_work_path

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def quality_rules_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality_rules.judge(spark.read.parquet(f"{folder}/documents.parquet"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words a balanced mix of all sources takes from every document."""
    return mixing.mix(spark.read.parquet(f"{folder}/documents.parquet"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of equal size.

    ``law`` says what is equal; growing by a shard moves rows freely, so ``grown_shard`` is null.
    """
    placed = sharding.shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most similar vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.most_similar(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, each with a checksum of its ids.

    The tokenizer file lies in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    encode = packing.word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    pieces = packing.pack(spark.read.parquet(f"{folder}/documents.parquet"), encode)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality of every document; a third of the labels is held out for testing."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = quality_ranking.score_documents(documents, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: four-word shingles, Jaccard similarity of 0.85 or more."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates.near_duplicate_groups(documents, words=4, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier too."""
    cut = repeated_passages.remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most above chance."""
    return phrases.collocations(spark.read.parquet(f"{folder}/documents.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new web archive, and what its records say of each page when read back."""
    path = new_work_path(spark, "web-archive")
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("bigint")
    records = warc.read_archives(spark, path, with_payload=False)
    damaged = F.raise_error(F.concat_ws(" ", F.lit("damaged archive:"), "file", "offset", "problem"))
    return records.filter(F.when(F.col("problem").isNull(), True).otherwise(damaged)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
