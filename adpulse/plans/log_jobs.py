"""Jobs over the event log (``ad_log``): decoding, quality, count windows, the engagement report
and the summary table backfill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.wire import parsed_rows
from adpulse.operators import count_windows as cw
from adpulse.operators import float_model as fm
from adpulse.operators import quality as qa
from adpulse.operators import reports as rp
from adpulse.operators import rollups as ru
from adpulse.operators import trends as tr
from adpulse.operators.attribution import attribute_clicks
from adpulse.operators.lateness import DELAYS_MS, late_events
from adpulse.settings import (
    AS_OF_MS,
    DEFAULT_SPLIT_ROWS,
    DEFAULT_THRESHOLD,
    DEFAULT_WINDOW_SIZE,
    fresh_folder,
)
from adpulse.sinks.event_table import load_messages, stored_messages
from adpulse.sinks.files import write_parquet, write_text_lines
from adpulse.sinks.versions import last_version, rows_at, write_version
from adpulse.sources import event_log as el
from adpulse.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_log")


def read_event_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log record as a text line with its arrival number (invalid UTF-8 repaired)."""
    return el.event_log_lines(_log(spark, tables_dir))


def decode_log_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of every well-formed log record, with arrival number, partition and offset."""
    return el.decode_log_events(_log(spark, tables_dir))


def replay_log_range_job(
    spark: SparkSession,
    tables_dir: str,
    start: dict[int, int] | None = None,
    end: dict[int, int] | None = None,
) -> DataFrame:
    """Typed events of the records in ``[start[p], end[p])`` per partition (open bounds: all)."""
    return el.decode_log_events(el.log_offset_range(_log(spark, tables_dir), start, end))


def quarantine_bad_records_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Every log record that does not parse, with the reason, written to a Parquet folder."""
    out = out_dir or fresh_folder(spark, "quarantine_bad_records")
    write_parquet(qa.quarantine_records(_log(spark, tables_dir)), out)
    return spark.read.parquet(out)


def log_quality_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: records that parse, that are malformed, and that carry bad bytes."""
    return qa.log_quality_counts(_log(spark, tables_dir))


def log_throughput_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes appended per log partition and minute."""
    return qa.log_throughput(_log(spark, tables_dir))


def _log_summaries(spark, tables_dir, size) -> DataFrame:
    events = el.decode_log_events(_log(spark, tables_dir))
    # Log records are unique per (partition, offset): retries are separate events, kept.
    return cw.summarize_windows(events, size, drop_repeats=False)


def log_window_summaries_job(
    spark: SparkSession,
    tables_dir: str,
    size: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Every full count window of every ad, straight from the log."""
    return _log_summaries(spark, tables_dir, size)


def engaged_windows_job(
    spark: SparkSession,
    tables_dir: str,
    size: int = DEFAULT_WINDOW_SIZE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Full log windows whose mean score is strictly above the threshold."""
    summaries = _log_summaries(spark, tables_dir, size)
    return rp.filter_engaged(summaries, threshold)


def keyed_latency_report_job(
    spark: SparkSession,
    tables_dir: str,
    size: int = DEFAULT_WINDOW_SIZE,
    threshold: float = DEFAULT_THRESHOLD,
    now_ms: int = AS_OF_MS,
) -> DataFrame:
    """The latency report of engaged log windows, keeping ad ID and window number."""
    engaged = engaged_windows_job(spark, tables_dir, size, threshold)
    return rp.latency_report(engaged, now_ms, keep=["ad_id", "window_no"])


def ad_engagement_job(
    spark: SparkSession,
    tables_dir: str,
    size: int = DEFAULT_WINDOW_SIZE,
    threshold: float = DEFAULT_THRESHOLD,
    now_ms: int = AS_OF_MS,
    out_dir: str | None = None,
) -> DataFrame:
    """The whole engagement job in batch.

    Reads every log record, sets malformed ones aside in ``<out>/quarantine``, scores and
    windows the rest per ad, keeps engaged windows and writes their report lines to
    ``<out>/report`` (replacing earlier output). Returns the report rows (no ad ID).
    """
    out = out_dir or fresh_folder(spark, "ad_engagement")
    log = _log(spark, tables_dir)
    write_parquet(qa.quarantine_records(log), f"{out}/quarantine")
    summaries = _log_summaries(spark, tables_dir, size)
    report = rp.latency_report(rp.filter_engaged(summaries, threshold), now_ms)
    write_parquet(report, f"{out}/report_rows")
    rows = spark.read.parquet(f"{out}/report_rows")
    write_text_lines(rp.report_lines(rows), f"{out}/report")
    return rows


def category_rollup_job(
    spark: SparkSession,
    tables_dir: str,
    size: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Every full log window, folded per category (no threshold)."""
    summaries = _log_summaries(spark, tables_dir, size)
    return ru.rollup_summaries(summaries, ["category"], "ad_id", exact_sum=True).select(
        "category",
        "max_ts_ms",
        "ad_id",
        F.col("score_sum").cast("decimal(38,9)").alias("score_sum"),
        "n",
        "windows",
    )


def backfill_summary_table_job(
    spark: SparkSession,
    tables_dir: str,
    size: int = DEFAULT_WINDOW_SIZE,
    table_dir: str | None = None,
) -> DataFrame:
    """Upsert every full log window into a durable summary table keyed by (ad_id, window_no).

    A row whose key exists replaces the old one. Rows that are stored already are not written again,
    so reruns leave the table as it is.
    """
    summaries = _log_summaries(spark, tables_dir, size)
    table, keys = table_dir or fresh_folder(spark, "summary_table"), ["ad_id", "window_no"]
    version = last_version(spark, table)
    changed = summaries.subtract(rows_at(spark, table, keys, summaries.schema, version))
    write_version(changed, table, keys, summaries.schema, version + 1)
    return rows_at(spark, table, keys, summaries.schema, version + 1)


def float_window_summaries_job(
    spark: SparkSession,
    tables_dir: str,
    size: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Log windows recomputed with 32-bit float sums and means, as earlier runs computed them."""
    events = el.decode_log_events(_log(spark, tables_dir))
    return fm.float_window_summaries(events, size)


def threshold_flips_job(
    spark: SparkSession,
    tables_dir: str,
    size: int = DEFAULT_WINDOW_SIZE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Log windows where float arithmetic and the exact sum disagree on passing the threshold."""
    events = el.decode_log_events(_log(spark, tables_dir))
    return fm.threshold_flips(events, size, threshold=threshold)


def engagement_trend_job(
    spark: SparkSession,
    tables_dir: str,
    size: int = DEFAULT_WINDOW_SIZE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Engaged-window share per category and UTC day of the window's newest event, from the log.

    Follows how engagement moves over the week without fixing one ad or one window.
    """
    summaries = _log_summaries(spark, tables_dir, size)
    return tr.engagement_trend(summaries, threshold)


def hot_ad_report_job(
    spark: SparkSession,
    tables_dir: str,
    min_share: float = 0.01,
    size: int = DEFAULT_WINDOW_SIZE,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    out_dir: str | None = None,
) -> DataFrame:
    """Ads holding at least ``min_share`` of the log's well-formed events, with their closed and
    open windows and how many tasks of ``split_rows`` events they fill.

    Use it to choose the shuffle partition count for a run. The per-ad load
    table (one row per ad) is written once under ``out_dir``, so the log is scanned once; the
    grand total is summed from that small table.
    """
    out = out_dir or fresh_folder(spark, "hot_ad_report")
    events = el.decode_log_events(_log(spark, tables_dir))
    write_parquet(tr.ad_load(events, size, split_rows), f"{out}/ad_load")
    load = spark.read.parquet(f"{out}/ad_load")
    total = load.agg(F.sum("events").alias("t")).first()["t"] or 0
    return tr.hot_ads(load, total, min_share)


def load_event_table_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the log's new messages into a durable event table, partitioned by log day, and read it.

    Messages that a producer sent again are kept once. Run it again with the same ``table_dir`` to add what the
    log has gained since.
    """
    table = table_dir or fresh_folder(spark, "event_table")
    load_messages(_log(spark, tables_dir), table)
    return stored_messages(spark, table)


def attribute_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click of the log with the same viewer's last earlier watch of that ad; messages sent again count once."""
    return attribute_clicks(el.log_messages(_log(spark, tables_dir)))


def watermark_study_job(spark: SparkSession, tables_dir: str, delays_ms: Sequence[int] = DELAYS_MS) -> DataFrame:
    """Events and scores that event-time windows over the log would lose at each watermark delay."""
    parsed = el.parsed_log(_log(spark, tables_dir), extra=["timestamp"])
    events = parsed_rows(parsed, [F.col("timestamp").alias("log_ts"), "ts_ms", "watched_pct"])
    return late_events(events, delays_ms)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

LOG_THROUGHPUT_SQL = """
SELECT "partition", make_timestamp(epoch_us("timestamp") // 60000000 * 60000000) AS minute,
       count(*) AS records, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
       count(*) / 60.0 AS events_per_second
FROM ad_log GROUP BY ALL
"""
