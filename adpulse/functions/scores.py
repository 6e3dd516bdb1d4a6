"""Click detection and the two engagement scores.

* live score: a click is 10, a watch its watched fraction, as an exact ``decimal(18,9)`` so that
  sums do not depend on order or partitioning;
* bucketed score: a click is 10, a watch ``floor(5 * watched + 0.5)`` in double
  precision, so halves round up and nothing is clipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.settings import BUCKETS, CLICK_SCORE

SCORE_TYPE = "decimal(18,9)"
SCORE_SUM_TYPE = "decimal(28,9)"
# Scores in integer units of 1e-9, used where sums run outside the JVM.
SCORE_UNITS = 1_000_000_000


def is_click(watched: Column) -> Column:
    """A click has no watched value, or the sentinel -1."""
    return watched.isNull() | (watched == F.lit(-1.0))


def live_score(watched: Column) -> Column:
    """10 for a click, else the watched fraction rounded to 1e-9 (out of decimal range: NULL)."""
    return F.when(is_click(watched), F.lit(CLICK_SCORE).cast(SCORE_TYPE)).otherwise(
        watched.try_cast(SCORE_TYPE)
    )


def bucket_score(watched: Column) -> Column:
    """10 for a click, else ``floor(5 * watched + 0.5)``."""
    return F.when(is_click(watched), F.lit(CLICK_SCORE).cast("bigint")).otherwise(
        F.floor(watched * F.lit(float(BUCKETS)) + F.lit(0.5)).cast("bigint")
    )


def score_units(score: Column) -> Column:
    """An exact ``decimal(18,9)`` score as a whole number of 1e-9 units."""
    return (score * F.lit(SCORE_UNITS)).cast("bigint")


def units_to_score_sum(units: Column) -> Column:
    return (units.cast("decimal(38,0)") / F.lit(SCORE_UNITS)).cast(SCORE_SUM_TYPE)
