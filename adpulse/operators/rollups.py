"""Folds of window summaries: per key totals, and the running form of the same fold.

The fold keeps the newest ``max_ts_ms``, the first summary's (smallest ``last_seq``) ID or
category, and totals of ``score_sum`` and ``n``. Stored summaries may repeat (rows with the
same ``last_seq`` are copies), so they are de-duplicated first. Score sums are added as exact
decimals, so the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.ranges import RANGE, cut_into_ranges

# Exact type for adding stored double score sums: their shortest decimal form fits comfortably.
EXACT_SUM = "decimal(38,12)"


def _exact(col):
    return F.col(col).cast(EXACT_SUM)


def rollup_summaries(
    summaries: DataFrame,
    keys: list[str] | None = None,
    first: str = "ad_id",
    exact_sum: bool = False,
) -> DataFrame:
    """One row per key: newest time, ``first`` of the earliest summary, totals and count.

    ``score_sum`` comes back as a double, or as the exact ``decimal(38,9)``-compatible total when
    ``exact_sum`` is set (for inputs that are already exact decimals).
    """
    keys = keys or ["category"]
    s = summaries.select(*keys, "last_seq", "max_ts_ms", first, "score_sum", "n").distinct()
    total = F.sum("score_sum") if exact_sum else F.sum(_exact("score_sum")).cast("double")
    return s.groupBy(*keys).agg(
        F.max("max_ts_ms").alias("max_ts_ms"),
        F.min_by(first, "last_seq").alias(first),
        total.alias("score_sum"),
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("windows"),
    )


def running_rollup_summaries(
    summaries: DataFrame,
    key: str = "category",
    first: str = "ad_id",
) -> DataFrame:
    """Each distinct summary with its key's fold over summaries up to and including its own
    ``last_seq``.

    Summaries are cut into sorted ranges, which a large key may span. Each range is folded on its
    own, and the fold of the key's earlier ranges (a small table) is added to its rows.
    """
    s = summaries.select("last_seq", key, "max_ts_ms", first, "score_sum", "n").distinct()
    ranged = cut_into_ranges(s.withColumn("_score", _exact("score_sum")), [key], ["last_seq"])
    running = (
        Window.partitionBy(key, RANGE)
        .orderBy("last_seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select(
        "last_seq",
        key,
        RANGE,
        F.max("max_ts_ms").over(running).alias("_max_ts"),
        F.first(first).over(running).alias("_first"),
        F.sum("_score").over(running).alias("_score"),
        F.sum("n").over(running).alias("_n"),
        F.count(F.lit(1)).over(running).alias("_windows"),
    )
    per_range = ranged.groupBy(key, RANGE).agg(
        F.max("max_ts_ms").alias("_p_max"),
        F.min_by(first, "last_seq").alias("_p_first"),
        F.sum("_score").alias("_p_score"),
        F.sum("n").alias("_p_n"),
        F.count(F.lit(1)).alias("_p_windows"),
    )
    before = Window.partitionBy(key).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(
        F.col(key).alias("_carry_key"),
        F.col(RANGE).alias("_carry_range"),
        F.max("_p_max").over(before).alias("_c_max"),
        F.first("_p_first").over(before).alias("_c_first"),
        F.sum("_p_score").over(before).alias("_c_score"),
        F.sum("_p_n").over(before).alias("_c_n"),
        F.sum("_p_windows").over(before).alias("_c_windows"),
    ).where(F.col("_c_windows").isNotNull())
    same = local[key].eqNullSafe(carry["_carry_key"]) & (local[RANGE] == carry["_carry_range"])
    local = local.join(carry, same, "left").select(
        "last_seq",
        key,
        F.greatest("_max_ts", "_c_max").alias("_max_ts"),
        F.when(F.col("_c_windows").isNotNull(), F.col("_c_first")).otherwise(F.col("_first")).alias("_first"),
        (F.col("_score") + F.coalesce("_c_score", F.lit(0))).alias("_score"),
        (F.col("_n") + F.coalesce("_c_n", F.lit(0))).alias("_n"),
        (F.col("_windows") + F.coalesce("_c_windows", F.lit(0))).alias("_windows"),
    )
    return local.select(
        "last_seq",
        key,
        F.col("_max_ts").alias("max_ts_ms"),
        F.col("_first").alias(first),
        F.col("_score").cast("double").alias("score_sum"),
        F.col("_n").cast("bigint").alias("n"),
        F.col("_windows").cast("bigint").alias("windows"),
    )


def rollup_summaries_by_ad(summaries: DataFrame) -> DataFrame:
    """Per ad: newest time, category of its earliest summary, totals, count and mean score."""
    r = rollup_summaries(summaries, keys=["ad_id"], first="category")
    return r.withColumn("avg_score", F.col("score_sum") / F.col("n"))
