"""Position of each row within its key, in a given order, for keys of any size.

Counting windows need each ad's events numbered in arrival order. A ``row_number`` over ``PARTITION BY ad_id``
sends every event of an ad to a single task, and one ad may hold a third of all rows. Here the rows are cut into
sorted ranges of about equal size, which a large key may span, and are written once with their place in that
order. What turns the place into a position within the key is the same for all rows of a key in a range: a table
of one row for each key and range. It is small next to the rows, so it is hashed and they need not be sorted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.settings import DEFAULT_SPLIT_ROWS, fresh_folder

POSITION = "_k"
KEY_ROWS = "_key_rows"
_PLACE = "_place"
# Rows in one range. Larger tables get more ranges, so that no task has to sort more.
RANGE_ROWS = 250_000
# Bytes of written rows that one task deals to the ranges: about as many as DEFAULT_SPLIT_ROWS events take.
SPLIT_BYTES = 16 << 20
# Spark's increasing ids hold the number of the range above this many bits.
_RANGE_BITS = 33


def written_in_small_splits(df: DataFrame) -> DataFrame:
    """``df``, written once and read back with few rows in a task, however large it is.

    A task that deals rows to hundreds of ranges holds all of its rows in memory, and Spark's usual 128 MB of
    Parquet are many millions of events.
    """
    path = fresh_folder(df.sparkSession, "to_number")
    df.write.option("maxRecordsPerFile", DEFAULT_SPLIT_ROWS).parquet(path)
    # The size of splits is a setting of the session. One of its own leaves the caller's as it is.
    session = df.sparkSession.newSession()
    for name, value in df.sparkSession.conf.getAll.items() - session.conf.getAll.items():
        # Names without "spark." are a file system's. Others may be fixed for the whole application.
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    return session.read.schema(df.schema).parquet(path)


def number_within_key(
    df: DataFrame,
    key: str,
    order: str,
    *,
    drop_repeats: bool = False,
    min_rows: int = 1,
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add ``_k``, the 0-based position of each row among its key's rows ordered by ``order``, and ``_key_rows``,
    the number of rows of its key.

    With ``drop_repeats`` one row is kept of those with the same key and order value. Keys with fewer than
    ``min_rows`` rows are left out. ``key`` may be NULL; NULL is a key of its own.

    ``per_key`` holds at most one row for each key. Its other columns are added to the rows of that key. They come
    with the table of keys and ranges, so the rows are neither sorted nor gathered by key for them.
    """
    # Spark reads the rows twice to cut them into ranges. Written first, they are worked out once, and counted.
    rows = written_in_small_splits(df)
    ranges = rows.count() // RANGE_ROWS + 1
    path = fresh_folder(df.sparkSession, "numbered")
    # Spark itself cuts a small table into enough ranges to keep every core busy.
    few = ranges <= df.sparkSession.sparkContext.defaultParallelism
    ranged = rows.repartitionByRange(key, order) if few else rows.repartitionByRange(ranges, key, order)
    if drop_repeats:
        ranged = ranged.dropDuplicates([key, order])
    placed = ranged.sortWithinPartitions(key, order).withColumn(_PLACE, F.monotonically_increasing_id())
    placed.write.parquet(path)

    rows = df.sparkSession.read.schema(placed.schema).parquet(path)
    in_range = F.shiftright(_PLACE, _RANGE_BITS)
    runs = rows.groupBy(F.col(key).alias("_run_key"), in_range.alias("_run_range")).agg(
        F.min(_PLACE).alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    of_key = Window.partitionBy("_run_key")
    before = F.sum("_rows").over(of_key.orderBy("_run_range")) - F.col("_rows")
    runs = runs.select(
        "_run_key",
        "_run_range",
        (before - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(of_key).alias(KEY_ROWS),
    ).where(F.col(KEY_ROWS) >= min_rows)
    added = [c for c in per_key.columns if c != key] if per_key is not None else []
    if per_key is not None:
        known = per_key.withColumnRenamed(key, "_known_key")
        runs = runs.join(known, F.col("_run_key").eqNullSafe(F.col("_known_key")), "left").drop("_known_key")
    same = rows[key].eqNullSafe(runs["_run_key"]) & (in_range == runs["_run_range"])
    position = (F.col(_PLACE) + F.col("_shift")).alias(POSITION)
    return rows.join(runs.hint("shuffle_hash"), same).select(*df.columns, position, KEY_ROWS, *added)
