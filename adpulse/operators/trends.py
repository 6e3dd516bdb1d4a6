"""Operational views over the engagement pipeline: how engagement moves from day to day, how it
splits by the events' ``attr`` field, and which ads carry so much of the log that they decide
how work spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.scores import is_click, live_score
from adpulse.settings import DEFAULT_SPLIT_ROWS, DEFAULT_THRESHOLD, DEFAULT_WINDOW_SIZE

TREND_COLUMNS = [
    "category",
    "day",
    "windows",
    "engaged_windows",
    "engaged_share",
    "events",
    "score_sum",
    "avg_score",
]

HOT_AD_COLUMNS = [
    "ad_id",
    "events",
    "share",
    "full_windows",
    "open_n",
    "split_parts",
    "first_seq",
    "last_seq",
    "max_ts_ms",
]


def engagement_trend(summaries: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per category and UTC day of a window's newest event: full windows, how many of them are
    engaged (mean score strictly above ``threshold``) and their share, events and exact score
    total. ``avg_score`` is the event-weighted mean, ``score_sum / events``.

    One partial aggregate over the summaries; nothing is ordered or collected.
    """
    avg = F.col("score_sum").cast("double") / F.col("n")
    day = F.to_date(F.timestamp_millis(F.col("max_ts_ms")))
    out = summaries.groupBy("category", day.alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(avg > F.lit(float(threshold)), True)).alias("engaged_windows"),
        F.sum("n").alias("events"),
        F.sum("score_sum").cast("decimal(38,9)").alias("score_sum"),
    )
    return out.select(
        "category",
        "day",
        "windows",
        "engaged_windows",
        (F.col("engaged_windows") / F.col("windows")).alias("engaged_share"),
        "events",
        "score_sum",
        (F.col("score_sum").cast("double") / F.col("events")).alias("avg_score"),
    )


def ad_load(
    events: DataFrame,
    size: int = DEFAULT_WINDOW_SIZE,
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Per ad: events, closed and open window counts, how many tasks of ``split_rows`` events it
    fills, its ``seq`` span and newest event time.

    A plain ``groupBy``: partial aggregation runs before the shuffle, so a hot ad costs one
    row per task, not one task.
    """
    per_ad = events.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max("ts_ms").alias("max_ts_ms"),
    )
    n = F.col("events")
    return per_ad.select(
        "ad_id",
        "events",
        F.floor(n / F.lit(size)).cast("bigint").alias("full_windows"),
        F.pmod(n, F.lit(size)).cast("bigint").alias("open_n"),
        F.when(n > F.lit(split_rows), F.ceil(n / F.lit(split_rows)))
        .otherwise(F.lit(1))
        .cast("bigint")
        .alias("split_parts"),
        "first_seq",
        "last_seq",
        "max_ts_ms",
    )


def hot_ads(load: DataFrame, total_events: int, min_share: float) -> DataFrame:
    """Ads of ``ad_load`` holding at least ``min_share`` of ``total_events``, with that share."""
    share = F.col("events") / F.lit(max(int(total_events), 1))
    return load.withColumn("share", share).where(share >= F.lit(float(min_share))).select(
        *HOT_AD_COLUMNS
    )


def attr_engagement(events: DataFrame) -> DataFrame:
    """Per ``attr`` value and category, over distinct events: events, clicks, watches, the exact
    live score total and its mean per event.

    ``attr`` is the wire line's fourth field. The format leaves its meaning open; in the event
    tables it carries viewer-like ids, so this is engagement per viewer and category. The result
    grows with the number of distinct values and stays distributed. Copies of an event count
    once. Two partial aggregates, no ordering.
    """
    e = events.select("seq", "attr", "category", "watched_pct").distinct()
    click = is_click(F.col("watched_pct"))
    out = e.groupBy("attr", "category").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(click, True)).alias("clicks"),
        F.count(F.when(~click, True)).alias("watches"),
        F.sum(live_score(F.col("watched_pct"))).cast("decimal(38,9)").alias("score_sum"),
    )
    return out.withColumn("avg_score", F.col("score_sum").cast("double") / F.col("events"))
