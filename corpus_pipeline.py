"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and all but the last return documents again:

1. quality rules drop poor documents and those of poor hosts;
2. of each group of near duplicates, one document stays;
3. passages that stand earlier in the corpus too are cut out;
4. sources are mixed to their target weights, by leaving out or repeating documents;
5. the mix is tokenized and packed into sequences of 4096 tokens.

Write what a stage returns before calling the next one: each stage first removes the intermediate tables
of the one before.
"""

from __future__ import annotations

import os
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscreen.llm import mixing, near_duplicates, packing, quality_rules, repeated_passages
from cohortscreen.llm.staging import noting, remove_noted, staged

ROWS_PER_BATCH = 1000  # documents that Spark hands to Python at a time; its default of 10,000 takes far more memory
_intermediate: list[str] = []  # tables of the stage called last


def _stage(function):
    @wraps(function)
    def clean_then_run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_noted(spark, _intermediate)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
        with noting(_intermediate):
            return function(spark, docs, sf_dir)

    return clean_then_run


@_stage
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    good = quality_rules.judge(docs).filter("kept").select("doc_id")
    return docs.join(good, "doc_id", "left_semi").select(docs.columns)


@_stage
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates; of repeated rows, one."""
    groups = near_duplicates.near_duplicate_groups(docs)
    first = groups.filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


@_stage
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their texts without passages that stand earlier too."""
    cut = repeated_passages.remove_repeats(docs, as_text=True).select("doc_id", F.col("kept").alias("text"))
    left = docs.drop("text", "n_chars").join(cut, "doc_id")
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", n_chars).select(docs.columns)


@_stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it."""
    copies = mixing.mix(docs).filter("copies > 0").select("doc_id", F.col("copies").cast("int").alias("_copies"))
    taken = docs.join(copies, "doc_id")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of packed sequences with their token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, packing.word_tokenizer(path, end_id=2))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    done: list[str] = []
    for name, stage in STAGES:
        written: list[str] = []
        with noting(written):
            docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
        remove_noted(spark, done)
        done = written
    remove_noted(spark, _intermediate)
    return docs
