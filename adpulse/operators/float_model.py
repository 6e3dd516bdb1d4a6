"""Window totals in 32-bit float arithmetic, as earlier runs computed them, to compare with
their stored output.

Each watched value is rounded to a float, a click scores 10, and the window's scores are added
one by one in ascending ``seq`` with rounding to float after every addition; the mean is the
float quotient. Spark adds two FLOAT values in float, so folding the window's sorted scores
with ``aggregate`` reproduces that sequence exactly, on the JVM. A window holds at most N
scores, which bounds the per-window array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.scores import SCORE_SUM_TYPE, is_click, live_score
from adpulse.operators.numbering import KEY_ROWS, POSITION, number_within_key
from adpulse.settings import (
    DEFAULT_THRESHOLD,
    DEFAULT_WINDOW_SIZE,
)


def _float_score(watched):
    return F.when(is_click(watched), F.lit(10.0).cast("float")).otherwise(watched.cast("float"))


def exact_and_float_windows(
    events: DataFrame,
    size: int = DEFAULT_WINDOW_SIZE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Full windows with both the exact and the float arithmetic, from one numbering pass."""
    scored = events.select(
        "seq",
        "ad_id",
        "ts_ms",
        "category",
        live_score(F.col("watched_pct")).alias("score"),
        _float_score(F.col("watched_pct")).alias("fscore"),
    )
    numbered = number_within_key(scored, "ad_id", "seq", drop_repeats=True, min_rows=size)
    # Only rows of full windows travel to the per-window fold; an ad's open tail never does.
    closed_rows = F.floor(F.col(KEY_ROWS) / F.lit(size)) * F.lit(size)
    with_no = numbered.where(F.col(POSITION) < closed_rows).withColumn(
        "window_no", F.floor(F.col(POSITION) / F.lit(size)).cast("bigint")
    )
    windows = with_no.groupBy("ad_id", "window_no").agg(
        F.sum("score").cast(SCORE_SUM_TYPE).alias("score_sum"),
        F.count(F.lit(1)).alias("n"),
        F.max("ts_ms").alias("max_ts_ms"),
        F.max("seq").alias("last_seq"),
        F.max_by("category", "seq").alias("category"),
        F.collect_list(F.struct("seq", "fscore")).alias("_scores"),
    ).where(F.col("n") == F.lit(size))
    ordered = F.sort_array("_scores")
    fsum = F.aggregate(ordered, F.lit(0.0).cast("float"), lambda acc, x: acc + x["fscore"])
    favg = (F.col("_fsum") / F.col("n").cast("float")).cast("float")
    return (
        windows.withColumn("_fsum", fsum)
        .select(
            "ad_id",
            "window_no",
            "last_seq",
            F.greatest(F.coalesce("max_ts_ms", F.lit(0)), F.lit(0)).cast("bigint").alias("max_ts_ms"),
            "category",
            "score_sum",
            F.col("n").cast("bigint").alias("n"),
            (F.col("score_sum").cast("double") / F.col("n")).alias("avg_score"),
            F.col("_fsum").cast("double").alias("float_score_sum"),
            favg.cast("double").alias("float_avg"),
        )
        .withColumns(
            {
                "exact_engaged": F.col("avg_score") > F.lit(float(threshold)),
                "float_engaged": F.col("float_avg") > F.lit(float(threshold)),
            }
        )
    )


def float_window_summaries(events: DataFrame, size: int = DEFAULT_WINDOW_SIZE, **kw) -> DataFrame:
    w = exact_and_float_windows(events, size, **kw)
    return w.select(
        "ad_id",
        "window_no",
        "last_seq",
        "max_ts_ms",
        "category",
        F.col("float_score_sum").alias("score_sum"),
        "n",
        F.col("float_avg").alias("avg_score"),
        F.col("float_engaged").alias("engaged"),
    )


def threshold_flips(events: DataFrame, size: int = DEFAULT_WINDOW_SIZE, **kw) -> DataFrame:
    """Windows where the exact and the float arithmetic disagree on passing the threshold."""
    w = exact_and_float_windows(events, size, **kw)
    return w.where(F.col("exact_engaged") != F.col("float_engaged")).select(
        "ad_id",
        "window_no",
        F.col("avg_score").alias("exact_avg"),
        "float_avg",
        (F.col("float_avg") - F.col("avg_score")).alias("drift"),
        "exact_engaged",
        "float_engaged",
    )
