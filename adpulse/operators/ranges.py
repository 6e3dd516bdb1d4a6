"""What came before each row, for keys of any size: previous values, running totals, newest times.

A window over ``PARTITION BY key`` sends all rows of a key to one task, and one key may hold a third of a table.
Here rows are cut into sorted ranges of about equal size, and a large key spans several. Each range is worked
on by itself. What earlier ranges add is the same for all rows of a key in a range, and matters only for keys
that cross into one: at most two keys a range. That small table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.settings import fresh_folder

RANGE = "_range"


def cut_into_ranges(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` with ``_range``: the number of the range that holds the row, ascending by ``keys`` and ``order``.

    Written once, so that every later step sees the same ranges. Rows equal in all these columns share a range.
    """
    path = fresh_folder(df.sparkSession, "ranges")
    df.repartitionByRange(*keys, *order).withColumn(RANGE, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[f"_{c}"])
    return condition


def newest_before(ranged: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among the rows of the same ``keys`` that come earlier in ``order``.

    ``ranged`` comes from ``cut_into_ranges`` with the same keys and order. Nulls are passed over. If the value
    is a struct that begins with the order columns, the largest is the one of the latest row. ``order`` must
    tell rows of a key apart; of equal ones, any comes first.
    """
    return _fold_before(ranged, keys, order, value, name, F.max, F.greatest)


def count_before(ranged: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: how many rows of the same ``keys`` come earlier in ``order``."""
    zero = F.lit(0).cast("bigint")
    add = lambda a, b: F.coalesce(a, zero) + F.coalesce(b, zero)
    return _fold_before(ranged, keys, order, F.lit(1).cast("bigint"), name, F.sum, add)


def _fold_before(ranged, keys, order, value, name, fold, combine) -> DataFrame:
    valued = ranged.withColumn("_value", value)
    # Keys that a range begins with may have rows in earlier ones; no other key has.
    first = ranged.groupBy(RANGE).agg(F.min(F.struct(*keys)).alias("_first")) if keys else None
    here = valued.select(RANGE, *keys, "_value")
    if keys:
        crossing = first.select(*(F.col("_first")[c].alias(f"_{c}") for c in keys)).distinct()
        here = here.join(F.broadcast(crossing), _same(here, crossing, keys), "left_semi")
    by_range = here.groupBy(RANGE, *keys).agg(fold("_value").alias("_value"))
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = by_range.select(
        *(F.col(c).alias(f"_{c}") for c in [RANGE, *keys]), fold("_value").over(earlier).alias("_carried")
    ).where(F.col("_carried").isNotNull())
    own = Window.partitionBy(RANGE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = valued.withColumn("_own", fold("_value").over(own))
    joined = found.join(F.broadcast(carried), _same(found, carried, [RANGE, *keys]), "left")
    return joined.select(*ranged.columns, combine(F.col("_own"), F.col("_carried")).alias(name))
