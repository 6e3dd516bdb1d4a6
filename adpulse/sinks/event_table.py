"""A durable table of the log's messages, loaded bit by bit.

``<table>/events`` holds one typed event per message, partitioned by log day; ``<table>/quarantine`` the malformed
records. A load appends what is not there yet. It goes by content: a message that any earlier load has written is
skipped, however late its copy was appended. So a load can be repeated, also after it stopped part-way, and the
table ends up the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.quality import quarantine_records
from adpulse.sources.event_log import MESSAGE_COLUMNS, log_messages
from adpulse.sources.tables import path_exists


def _append_new(rows: DataFrame, path: str, identity: list[str], day: str | None = None) -> None:
    """Append the rows whose ``identity`` the table lacks."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        # A load is small next to the table. Looking up its rows first leaves only copies to be held against it,
        # and reads nothing of the table but the identity columns.
        known = spark.read.parquet(path).select(*identity)
        repeated = known.join(rows.select(*identity), identity, "left_semi")
        rows = rows.join(repeated, identity, "left_anti")
    if day:
        # Files of even size within each day, however uneven the days are.
        rows.hint("rebalance", day).write.mode("append").partitionBy(day).parquet(path)
    else:
        rows.write.mode("append").parquet(path)


def load_messages(log: DataFrame, table_dir: str) -> None:
    """Add the log's new messages and malformed records to the table.

    ``log`` has a log record's columns. It may be the whole log or an instalment of it; instalments come in offset
    order within each partition, so that of a message sent again the first record is the one kept. One load may
    run at a time.
    """
    _append_new(quarantine_records(log), f"{table_dir}/quarantine", ["partition", "offset"])
    _append_new(log_messages(log), f"{table_dir}/events", ["message"], day="log_day")


def stored_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's events."""
    return spark.read.parquet(f"{table_dir}/events").select(*MESSAGE_COLUMNS)
