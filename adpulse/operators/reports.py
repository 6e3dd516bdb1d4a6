"""Engagement filter and the latency report built from window summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import clock_text, report_line
from adpulse.settings import DEFAULT_THRESHOLD

REPORT_COLUMNS = ["latency_ms", "category", "avg_score", "emitted_at"]


def with_avg_score(summaries: DataFrame) -> DataFrame:
    """``avg_score = score_sum / n`` in double precision."""
    return summaries.withColumn("avg_score", F.col("score_sum").cast("double") / F.col("n"))


def filter_engaged(summaries: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Windows whose mean score is strictly above ``threshold``; a mean equal to it is dropped."""
    if "avg_score" not in summaries.columns:
        summaries = with_avg_score(summaries)
    return summaries.where(F.col("avg_score") > F.lit(float(threshold)))


def latency_report(
    summaries: DataFrame, now_ms: int | Column, keep: list[str] | None = None
) -> DataFrame:
    """``latency_ms = now - max_ts_ms``, category, mean score and ``now`` as UTC ``HH:mm:ss``.

    ``now_ms`` is a fixed report time, or a column such as the micro-batch clock. The ad ID is
    left out unless listed in ``keep``.
    """
    if "avg_score" not in summaries.columns:
        summaries = with_avg_score(summaries)
    now = now_ms if isinstance(now_ms, Column) else F.lit(int(now_ms)).cast("bigint")
    return summaries.select(
        *(keep or []),
        (now - F.col("max_ts_ms")).cast("bigint").alias("latency_ms"),
        F.col("category"),
        F.col("avg_score"),
        clock_text(now).alias("emitted_at"),
    )


def batch_clock_ms() -> Column:
    """The clock of the running query (fixed per micro-batch on a stream), in epoch ms."""
    return F.unix_millis(F.current_timestamp())


def report_lines(report: DataFrame) -> DataFrame:
    """Report rows as text lines ``(latency,category,avg,HH:mm:ss)``."""
    return report.select(
        report_line(
            F.col("latency_ms"), F.col("category"), F.col("avg_score"), F.col("emitted_at")
        ).alias("line")
    )
