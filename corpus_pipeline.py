"""From raw documents to training sequences: a fixed chain of corpus stages.

Each stage reads what the one before kept. ``run`` writes every stage's result as Parquet in the
cluster's shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.benchmark_leaks import find_benchmark_leaks
from adpulse.llm.language_id import UNDETERMINED, identify_languages
from adpulse.llm.near_duplicates import near_duplicates
from adpulse.llm.repeated_passages import remove_repeated_passages
from adpulse.llm.sequence_packing import pack_sequences
from adpulse.llm.storage import stored
from adpulse.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter: no language can be told for them."""
    rejected = identify_languages(docs, docs).where(F.col("lang_pred") == UNDETERMINED)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    dropped = near_duplicates(docs).where("not kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents left without words."""
    cut = remove_repeated_passages(docs).where("n_removed > 0").select("doc_id", "kept_text").dropDuplicates(["doc_id"])
    text = F.coalesce("kept_text", "text")
    changed = F.col("kept_text").isNotNull()
    return (
        docs.join(cut, "doc_id", "left")
        .withColumn("n_chars", F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("n_chars")))
        .withColumn("text", text)
        .where(~changed | (F.length("kept_text") > 0))
        .select(docs.columns)
    )


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaked = find_benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences, token ids included."""
    return pack_sequences(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", keep_ids=True)


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmark_leaks", without_benchmark_items),
    ("sequence_packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
