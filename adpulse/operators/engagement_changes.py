"""When ads start or stop being engaging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.ranges import count_before, cut_into_ranges, newest_before
from adpulse.settings import DEFAULT_THRESHOLD

_PASSED_ON = ["last_seq", "ad_id", "window_no", "category", "max_ts_ms"]


def engagement_changes(summaries: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each window summary whose engaged state differs from that of its ad's summary before it.

    A summary is engaged if its mean score is strictly above ``threshold``. Adds to the summary's own columns:
    ``engaged`` (the new state), ``avg_score``, ``previous_avg``, and ``lasted``: how many summaries in a row had the
    earlier state. An ad's first summary is no change. Summaries follow one another by ``last_seq``; rows that
    share it are copies and count once. Those without events (``n`` = 0) are left out.
    """
    keys, order = ["ad_id"], ["last_seq"]
    average = F.try_divide(F.col("score_sum").cast("double"), F.col("n"))
    rows = summaries.where("n <> 0").withColumn("avg_score", average).withColumn("engaged", F.col("avg_score") > threshold)
    ranged = cut_into_ranges(rows.select(*_PASSED_ON, "engaged", "avg_score").distinct(), keys, order)
    placed = count_before(ranged, keys, order, "place")
    state = newest_before(placed, keys, order, F.struct("last_seq", "engaged", "avg_score"), "previous")
    # Each run of equal states begins with a change, but for the first one.
    begins = state.where(F.col("previous").isNull() | (F.col("previous.engaged") != F.col("engaged")))
    runs = newest_before(begins, keys, order, F.col("place"), "run_place").where(F.col("previous").isNotNull())
    return runs.select(
        *_PASSED_ON,
        "engaged",
        "avg_score",
        F.col("previous.avg_score").alias("previous_avg"),
        (F.col("place") - F.col("run_place")).alias("lasted"),
    )
