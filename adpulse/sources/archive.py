"""Archived event files: folders of text files with one wire line each, numbered across all files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.settings import fresh_folder

BYTE_ORDER_MARK = "﻿"


def _qualified(spark: SparkSession, folder: str) -> str:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri().getPath()


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of all files under ``folder``: ``seq, source_file, line_no, line``.

    ``source_file`` is the path within the folder. ``line_no`` counts a file's lines from 0, and ``seq`` all lines,
    files taken in byte order of their paths. Only a line feed ends a line; carriage returns, empty lines and a
    byte-order mark stay in the text. Files whose name begins with ``_`` or ``.`` are left out, as in any Spark read.

    Large files are read in splits. The lines of each split are counted, and those of earlier splits added, so the
    numbers depend neither on where files are cut nor on who reads them.
    """
    root = _qualified(spark, folder).rstrip("/")
    # Paths come as URLs, in which only some characters are encoded; a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    staged = fresh_folder(spark, "archive_lines")
    (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
        .select(
            F.substring_index(path, f"{root}/", -1).alias("source_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.col("_metadata.file_size").alias("_file_size"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
        .write.parquet(staged)
    )
    lines = spark.read.parquet(staged)
    splits = lines.groupBy("source_file", "_split").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min("_id").alias("_first_id"),
        F.sum(F.octet_length("line") + 1).alias("_bytes"),
    )
    # One row per split, so one task can add them up.
    every = Window.orderBy("source_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    file = Window.partitionBy("source_file")
    earlier = lambda window: F.coalesce(F.sum("_lines").over(window), F.lit(0).cast("bigint"))
    splits = splits.select(
        F.col("source_file").alias("_file"),
        F.col("_split").alias("_start"),
        (earlier(every) - F.col("_first_id")).alias("_to_seq"),
        (earlier(file.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)) - F.col("_first_id")).alias("_to_line"),
        F.sum("_bytes").over(file).alias("_text_size"),
    )
    line_no = F.col("_id") + F.col("_to_line")
    # Spark drops a byte-order mark at a file's start. The file is then longer than its lines; the last line may
    # lack its line feed.
    marked = (line_no == 0) & (F.col("_file_size") - F.col("_text_size") >= len(BYTE_ORDER_MARK.encode()) - 1)
    return lines.join(splits, (F.col("source_file") == F.col("_file")) & (F.col("_split") == F.col("_start"))).select(
        (F.col("_id") + F.col("_to_seq")).alias("seq"),
        "source_file",
        line_no.alias("line_no"),
        F.when(marked, F.concat(F.lit(BYTE_ORDER_MARK), F.col("line"))).otherwise(F.col("line")).alias("line"),
    )
