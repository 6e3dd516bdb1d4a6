"""Jobs over stored window summaries (``window_summaries``): filter, report, rollups, latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import quality as qa
from adpulse.operators import reports as rp
from adpulse.operators import rollups as ru
from adpulse.operators.engagement_changes import engagement_changes
from adpulse.settings import AS_OF_MS, DEFAULT_THRESHOLD, fresh_folder
from adpulse.sinks.files import write_text_lines
from adpulse.sources.tables import read_table


def _summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summaries, each once (re-emitted copies share ``last_seq``)."""
    return read_table(spark, tables_dir, "window_summaries").distinct()


def filter_engaged_job(
    spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Stored window summaries whose mean score is strictly above the threshold."""
    s = _summaries(spark, tables_dir)
    return rp.filter_engaged(s, threshold).select(
        "last_seq", "ad_id", "window_no", "category", "max_ts_ms", "score_sum", "n", "avg_score"
    )


def latency_report_job(spark: SparkSession, tables_dir: str, now_ms: int = AS_OF_MS) -> DataFrame:
    """Engaged summaries as report rows: latency, category, mean score, clock time."""
    return rp.latency_report(_summaries(spark, tables_dir), now_ms)


def write_report_job(
    spark: SparkSession,
    tables_dir: str,
    now_ms: int = AS_OF_MS,
    threshold: float = DEFAULT_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Report lines of the engaged summaries, written as one text folder (replacing it)."""
    out = out_dir or fresh_folder(spark, "write_report")
    engaged = rp.filter_engaged(_summaries(spark, tables_dir), threshold)
    write_text_lines(rp.report_lines(rp.latency_report(engaged, now_ms)), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def rollup_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summaries folded per category: newest time, first ad, summed scores and counts."""
    return ru.rollup_summaries(_summaries(spark, tables_dir), ["category"], "ad_id")


def running_rollup_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored summary with its category's totals so far, in last_seq order."""
    return ru.running_rollup_summaries(_summaries(spark, tables_dir))


def rollup_summaries_by_ad_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summaries folded per ad: newest time, first category, summed scores and counts."""
    return ru.rollup_summaries_by_ad(_summaries(spark, tables_dir))


def latency_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th-percentile emission delay per category, and overall p99."""
    return qa.latency_percentiles(_summaries(spark, tables_dir))


def engagement_changes_job(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each moment an ad starts or stops being engaging, and for how many windows the earlier state lasted."""
    return engagement_changes(read_table(spark, tables_dir, "window_summaries"), threshold)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_SUMMARIES = "SELECT DISTINCT * FROM window_summaries"

FILTER_ENGAGED_SQL = f"""
SELECT last_seq, ad_id, window_no, category, max_ts_ms, score_sum, n, score_sum / n AS avg_score
FROM ({_SUMMARIES}) WHERE score_sum / n > 0.05
"""

LATENCY_REPORT_SQL = f"""
SELECT {AS_OF_MS} - max_ts_ms AS latency_ms, category, score_sum / n AS avg_score,
       strftime(make_timestamp({AS_OF_MS} * 1000), '%H:%M:%S') AS emitted_at
FROM ({_SUMMARIES})
"""

WRITE_REPORT_SQL = f"""
SELECT '(' || CAST({AS_OF_MS} - max_ts_ms AS VARCHAR) || ',' || category || ','
       || CAST(score_sum / n AS VARCHAR) || ','
       || strftime(make_timestamp({AS_OF_MS} * 1000), '%H:%M:%S') || ')' AS line
FROM ({_SUMMARIES}) WHERE score_sum / n > 0.05
"""

ROLLUP_SUMMARIES_SQL = f"""
SELECT category, max(max_ts_ms) AS max_ts_ms, arg_min_null(ad_id, last_seq) AS ad_id,
       sum(score_sum) AS score_sum, CAST(sum(n) AS BIGINT) AS n, count(*) AS windows
FROM ({_SUMMARIES}) GROUP BY category
"""

ROLLUP_SUMMARIES_BY_AD_SQL = f"""
SELECT ad_id, max(max_ts_ms) AS max_ts_ms, arg_min_null(category, last_seq) AS category,
       sum(score_sum) AS score_sum, CAST(sum(n) AS BIGINT) AS n, count(*) AS windows,
       sum(score_sum) / sum(n) AS avg_score
FROM ({_SUMMARIES}) GROUP BY ad_id
"""

RUNNING_ROLLUP_SUMMARIES_SQL = f"""
SELECT last_seq, category,
       max(max_ts_ms) OVER w AS max_ts_ms,
       first_value(ad_id) OVER w AS ad_id,
       sum(score_sum) OVER w AS score_sum,
       CAST(sum(n) OVER w AS BIGINT) AS n,
       count(*) OVER w AS windows
FROM ({_SUMMARIES})
WINDOW w AS (PARTITION BY category ORDER BY last_seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ENGAGEMENT_CHANGES_SQL = f"""
WITH s AS (
  SELECT last_seq, ad_id, window_no, category, max_ts_ms, score_sum / n AS avg_score, score_sum / n > 0.05 AS engaged,
         row_number() OVER (PARTITION BY ad_id ORDER BY last_seq) AS place
  FROM ({_SUMMARIES}) WHERE n <> 0
), p AS (
  SELECT *, lag(engaged) OVER (PARTITION BY ad_id ORDER BY last_seq) AS earlier,
         lag(avg_score) OVER (PARTITION BY ad_id ORDER BY last_seq) AS previous_avg
  FROM s
), c AS (
  SELECT *, place - lag(place) OVER (PARTITION BY ad_id ORDER BY last_seq) AS lasted
  FROM p WHERE earlier IS NULL OR earlier <> engaged
)
SELECT last_seq, ad_id, window_no, category, max_ts_ms, engaged, avg_score, previous_avg, lasted
FROM c WHERE earlier IS NOT NULL
"""
