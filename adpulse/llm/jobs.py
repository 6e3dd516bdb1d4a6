"""Jobs that apply the corpus operators to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.benchmark_leaks import find_benchmark_leaks
from adpulse.llm.domain_scores import score_by_domain
from adpulse.llm.language_id import identify_languages
from adpulse.llm.near_duplicates import near_duplicates
from adpulse.llm.page_text import extract_page_text
from adpulse.llm.repeated_passages import remove_repeated_passages
from adpulse.llm.sequence_packing import pack_sequences
from adpulse.llm.similar_vectors import similar_vectors
from adpulse.llm.source_divergence import source_divergence
from adpulse.llm.storage import work_folder
from adpulse.llm.token_archive import archived_documents, write_token_archive
from adpulse.llm.vector_codes import compress_vectors
from adpulse.sources.tables import read_table


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document as copies of earlier ones, and a digest of what is left."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def token_archive_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to a compressed archive and list what is read back from it."""
    path = work_folder(spark, "token-archive")
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    write_token_archive(read_table(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return archived_documents(spark, path)


def sequence_packing_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document in a training sequence of at most 2048 tokens."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return pack_sequences(read_table(spark, tables_dir, "documents"), tokenizer)


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of near-equal embeddings with the same label."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_page_text(read_table(spark, tables_dir, "pages"))


def domain_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close every document is to those labelled as good, against the whole corpus."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return score_by_domain(read_table(spark, tables_dir, "documents"), good)


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of eight codebook entries, with its error."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
