"""The event topic: reading it (Kafka, or a Parquet export of its records) and decoding records.

A log record has Kafka's columns ``key, value, topic, partition, offset, timestamp``. Its
arrival number is ``seq = offset * 65536 + partition``, which keeps each partition's order and
is unique per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.wire import decode_utf8, parsed_rows, with_parsed_line
from adpulse.settings import PARTITION_SLOTS

MESSAGE_COLUMNS = ["seq", "log_day", "ts_ms", "ad_id", "category", "attr", "watched_pct"]
EVENT_COLUMNS = ["seq", "partition", "offset", "ts_ms", "ad_id", "category", "attr", "watched_pct"]


def log_seq(partition: str = "partition", offset: str = "offset"):
    return F.col(offset) * F.lit(PARTITION_SLOTS) + F.col(partition).cast("bigint")


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic from its earliest offset, as Kafka-shaped rows (needs the Kafka connector)."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def event_log_lines(log: DataFrame) -> DataFrame:
    """Every record as ``seq, partition, offset, log_ts, value`` with the value decoded as UTF-8."""
    return log.select(
        log_seq().alias("seq"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("log_ts"),
        decode_utf8(F.col("value")).alias("value"),
    )


def parsed_log(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every record decoded and parsed; ``parse_error`` names why a record is malformed."""
    cols = [
        log_seq().alias("seq"),
        F.col("partition"),
        F.col("offset"),
        decode_utf8(F.col("value")).alias("value"),
    ] + [F.col(c) for c in (extra or [])]
    return with_parsed_line(log.select(*cols), "value")


def decode_log_events(log: DataFrame) -> DataFrame:
    """Typed events of every well-formed record; malformed records are dropped."""
    return parsed_rows(parsed_log(log), EVENT_COLUMNS)


def log_messages(log: DataFrame) -> DataFrame:
    """One typed event per message: ``seq, log_day, ts_ms, ad_id, category, attr, watched_pct, message``.

    Producers send a message again when they miss the broker's answer. Such records are equal in partition, key
    and value, byte for byte; the one with the lowest offset counts. ``message`` is a 128-bit digest of all three,
    to recognize a message that was loaded earlier. ``log_day`` is the UTC date of the record's append time, which
    never decreases within a partition. Malformed records are dropped.
    """
    kept = log.groupBy("partition", "key", "value").agg(F.min("offset").alias("offset"), F.min("timestamp").alias("_at"))
    identity = F.concat_ws(",", F.col("partition").cast("string"), F.coalesce(F.hex("key"), F.lit("-")), F.hex("value"))
    days = F.floor(F.unix_micros("_at") / F.lit(86_400_000_000)).cast("int")
    parsed = with_parsed_line(
        kept.select(
            log_seq().alias("seq"),
            F.date_from_unix_date(days).alias("log_day"),
            decode_utf8(F.col("value")).alias("value"),
            F.substring(F.unhex(F.sha2(identity, 256)), 1, 16).alias("message"),
        ),
        "value",
    )
    return parsed_rows(parsed, [*MESSAGE_COLUMNS, "message"])


def log_offset_range(
    log: DataFrame, start: dict[int, int] | None = None, end: dict[int, int] | None = None
) -> DataFrame:
    """Records with ``start[p] <= offset < end[p]`` per partition ``p``; a missing bound is open."""
    cond = F.lit(True)
    for p, lo in (start or {}).items():
        cond = cond & ((F.col("partition") != F.lit(p)) | (F.col("offset") >= F.lit(lo)))
    for p, hi in (end or {}).items():
        cond = cond & ((F.col("partition") != F.lit(p)) | (F.col("offset") < F.lit(hi)))
    return log.where(cond)
