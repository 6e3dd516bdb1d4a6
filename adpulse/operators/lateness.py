"""How many events come too late for event-time windows, by how long the windows wait."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.scores import live_score
from adpulse.operators.ranges import cut_into_ranges, newest_before
from adpulse.settings import fresh_folder

# 10 s, 1 min, 10 min, 1 h, 6 h, 1 day, 3 days
DELAYS_MS = (10_000, 60_000, 600_000, 3_600_000, 21_600_000, 86_400_000, 259_200_000)


def late_events(events: DataFrame, delays_ms: Sequence[int] = DELAYS_MS) -> DataFrame:
    """Per delay: ``delay_ms, events, late_events, late_share, late_score``.

    ``events`` needs ``log_ts`` (when the record was appended), ``ts_ms`` and ``watched_pct``. An event is late if
    its ``ts_ms`` is more than the delay below the largest one of all records with an earlier ``log_ts``, as a
    stream's watermark would have it. ``late_score`` is the exact score total that those windows would miss.
    """
    spark = events.sparkSession
    path = fresh_folder(spark, "event_times")
    events.select("log_ts", "ts_ms", live_score(F.col("watched_pct")).alias("score")).write.parquet(path)
    timed = spark.read.parquet(path)
    # One row per append time is enough to know the newest event before it.
    times = cut_into_ranges(timed.groupBy("log_ts").agg(F.max("ts_ms").alias("ts_ms")), [], ["log_ts"])
    newest = newest_before(times, [], ["log_ts"], F.col("ts_ms"), "newest").drop("ts_ms", "_range")
    behind = timed.join(newest, "log_ts").select((F.col("newest") - F.col("ts_ms")).alias("behind"), "score")
    zero = F.lit(0).cast("decimal(38,9)")
    delays = F.array(
        *(
            F.struct(
                F.lit(d).cast("bigint").alias("delay_ms"),
                F.count(F.lit(1)).alias("events"),
                F.count_if(F.col("behind") > d).alias("late_events"),
                F.coalesce(F.sum(F.when(F.col("behind") > d, F.col("score"))).cast("decimal(38,9)"), zero).alias("late_score"),
            )
            for d in delays_ms
        )
    )
    share = F.when(F.col("events") > 0, F.col("late_events") / F.col("events"))
    counted = behind.agg(delays.alias("delays")).select(F.inline("delays"))
    return counted.select("delay_ms", "events", "late_events", share.alias("late_share"), "late_score")
