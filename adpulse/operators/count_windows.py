"""Tumbling count windows per ad: each ad's events, in ascending ``seq``, cut into runs of N.

Event time plays no part; a late event counts in the window open when it arrives. Events are
numbered over sorted ranges (see :mod:`adpulse.operators.numbering`), so a hot ad takes many
tasks. Each task adds up its share of a window before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.scores import SCORE_SUM_TYPE, live_score
from adpulse.operators.numbering import KEY_ROWS, POSITION, number_within_key
from adpulse.settings import DEFAULT_WINDOW_SIZE

SUMMARY_COLUMNS = [
    "ad_id",
    "window_no",
    "last_seq",
    "max_ts_ms",
    "category",
    "score_sum",
    "n",
    "avg_score",
]


def _floored_ts(max_ts):
    """Newest time of a window, never below 0 (an all-NULL or negative window reads 0)."""
    return F.greatest(F.coalesce(max_ts, F.lit(0).cast("bigint")), F.lit(0).cast("bigint"))


def count_windows(
    events: DataFrame,
    size: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """``seq, ad_id, window_no, pos, full`` for every distinct event."""
    numbered = number_within_key(events.select("seq", "ad_id"), "ad_id", "seq", drop_repeats=True)
    k = F.col(POSITION)
    window_no = F.floor(k / F.lit(size)).cast("bigint")
    full_windows = F.floor(F.col(KEY_ROWS) / F.lit(size)).cast("bigint")
    return numbered.select(
        "seq",
        "ad_id",
        window_no.alias("window_no"),
        F.pmod(k, F.lit(size)).cast("bigint").alias("pos"),
        (window_no < full_windows).alias("full"),
    )


def add_up_windows(placed: DataFrame, ends_window: Column, *same_for_ad: str) -> DataFrame:
    """``score_sum, n, max_ts_ms, last_seq`` and the last event's ``category`` per ``ad_id`` and ``window_no``.

    ``ends_window`` tells which row is the last one of its window. Columns in ``same_for_ad`` are kept.
    Spark can only look for a text among a group's rows if it sorts them all. So the last category is a key at
    first: that leaves at most two rows a window, and only these are sorted.
    """
    kept = lambda: [F.first(c).alias(c) for c in same_for_ad]
    halves = placed.groupBy("ad_id", "window_no", F.when(ends_window, F.col("category")).alias("category")).agg(
        F.sum("score").alias("score_sum"),
        F.count(F.lit(1)).alias("n"),
        F.max("ts_ms").alias("max_ts_ms"),
        F.max("seq").alias("last_seq"),
        *kept(),
    )
    return halves.groupBy("ad_id", "window_no").agg(
        F.sum("score_sum").alias("score_sum"),
        F.sum("n").alias("n"),
        F.max("max_ts_ms").alias("max_ts_ms"),
        F.max_by("category", "last_seq").alias("category"),
        F.max("last_seq").alias("last_seq"),
        *kept(),
    )


def summarize_scored(
    scored: DataFrame,
    size: int = DEFAULT_WINDOW_SIZE,
    *,
    drop_repeats: bool = True,
) -> DataFrame:
    """One summary per full window of ``seq, ad_id, ts_ms, category, score`` rows.

    ``last_seq`` is the window's largest seq and ``category`` that event's category, even when
    another event is newer. ``max_ts_ms`` is floored at 0. ``score_sum`` is exact.
    """
    scored = scored.select("seq", "ad_id", "ts_ms", "category", "score")
    # Ads with fewer events than a window holds have no full one.
    numbered = number_within_key(scored, "ad_id", "seq", drop_repeats=drop_repeats, min_rows=size)
    # Rows after an ad's last full window need not be added up.
    closed_rows = F.floor(F.col(KEY_ROWS) / F.lit(size)) * F.lit(size)
    window_no = F.floor(F.col(POSITION) / F.lit(size)).cast("bigint")
    with_no = numbered.where(F.col(POSITION) < closed_rows).withColumn("window_no", window_no)
    full = add_up_windows(with_no, F.pmod(F.col(POSITION) + 1, F.lit(size)) == 0)
    return full.select(
        "ad_id",
        "window_no",
        "last_seq",
        _floored_ts(F.col("max_ts_ms")).alias("max_ts_ms"),
        "category",
        F.col("score_sum").cast(SCORE_SUM_TYPE).alias("score_sum"),
        F.col("n").cast("bigint").alias("n"),
        (F.col("score_sum").cast("double") / F.col("n")).alias("avg_score"),
    )


def with_live_score(events: DataFrame) -> DataFrame:
    return events.withColumn("score", live_score(F.col("watched_pct")))


def summarize_windows(
    events: DataFrame,
    size: int = DEFAULT_WINDOW_SIZE,
    *,
    drop_repeats: bool = True,
) -> DataFrame:
    """Full-window summaries of typed events ``seq, ts_ms, ad_id, category, watched_pct``."""
    return summarize_scored(
        with_live_score(events),
        size,
        drop_repeats=drop_repeats,
    )


def open_windows(
    events: DataFrame,
    size: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Per ad: distinct events, closed windows, and the count, score, newest time and first seq
    of the still-open window (its last ``events mod N`` events)."""
    scored = with_live_score(events).select("seq", "ad_id", "ts_ms", "score")
    numbered = number_within_key(scored, "ad_id", "seq", drop_repeats=True)
    closed_rows = F.floor(F.col(KEY_ROWS) / F.lit(size)) * F.lit(size)
    flagged = numbered.withColumn("_open", F.col(POSITION) >= closed_rows)
    totals = flagged.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("_open"), F.col("score"))).alias("open_score_sum"),
        F.max(F.when(F.col("_open"), F.col("ts_ms"))).alias("open_max_ts_ms"),
        F.min(F.when(F.col("_open"), F.col("seq"))).alias("open_first_seq"),
    )
    events_n = F.col("events").cast("bigint")
    return totals.select(
        "ad_id",
        events_n.alias("events"),
        F.floor(events_n / F.lit(size)).cast("bigint").alias("full_windows"),
        F.pmod(events_n, F.lit(size)).cast("bigint").alias("open_n"),
        F.coalesce(F.col("open_score_sum"), F.lit(0))
        .cast(SCORE_SUM_TYPE)
        .alias("open_score_sum"),
        _floored_ts(F.col("open_max_ts_ms")).alias("open_max_ts_ms"),
        F.col("open_first_seq"),
    )
