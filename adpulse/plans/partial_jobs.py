"""Jobs over partial category accumulators (``profile_partials``): merge, flatten, render and
the durable per-ad profile store."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import profiles as pr
from adpulse.settings import fresh_folder
from adpulse.sources.tables import path_exists, read_table

PARTIAL_SCHEMA = f"partial_id bigint, ad_id string, max_ts_ms bigint, entries {pr.ENTRIES_TYPE}"


def _partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_partials")


def merge_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial category accumulators merged into one profile per ad."""
    return pr.merge_profiles(_partials(spark, tables_dir))


def merge_window_partials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial accumulators merged per ad and one-hour window."""
    return pr.merge_profiles(_partials(spark, tables_dir), ["ad_id", "window_start"])


def explode_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partial profile flattened to one row per category, carrying the profile's time."""
    return pr.explode_partials(_partials(spark, tables_dir))


def format_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partial profile rendered as text: counts, then categories."""
    return pr.format_partials(_partials(spark, tables_dir))


def merge_and_explode_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ad's partials merged, then one row per ad and category with the merged totals."""
    merged = pr.merge_profiles(_partials(spark, tables_dir))
    return pr.explode_profiles(merged, ["ad_id"], keep_first_seq=True).select(
        "ad_id", "category", "max_ts_ms", "first_seq", "score_sum", "n"
    )


def stream_partial_id(work: str, batch_id: int) -> int:
    """Id of a micro-batch's partials: its stream, told by the work folder, above its batch id."""
    return (zlib.crc32(work.encode()) & 0x7FFFFFFF) << 32 | batch_id


def stored_partials(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every partial in a profile store; some may be there twice."""
    if not path_exists(spark, store_dir):
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    return spark.read.schema(PARTIAL_SCHEMA).parquet(store_dir).select("partial_id", "ad_id", "max_ts_ms", "entries")


def add_to_profile_store(partials: DataFrame, store_dir: str, part: str | int) -> None:
    """Add partials to a store as its part ``part``; the same part written again replaces itself.

    A store only grows. Several jobs may add to one at a time, under names of their own.
    """
    rows = partials.select("partial_id", "ad_id", "max_ts_ms", "entries")
    rows.write.mode("overwrite").parquet(f"{store_dir}/part={part}")


def profiles_in_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The profile of each ad in a store: all its partials merged, each ``partial_id`` once."""
    return pr.merge_profiles(stored_partials(spark, store_dir))


def upsert_profile_store_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add every partial that a durable profile store lacks, and return the store's profiles; rerunnable."""
    store = store_dir or fresh_folder(spark, "profile_store")
    known = stored_partials(spark, store).select("partial_id")
    new = _partials(spark, tables_dir).join(known, "partial_id", "left_anti")
    add_to_profile_store(new, store, uuid.uuid4().hex)
    return profiles_in_store(spark, store)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_PARTIALS = "SELECT DISTINCT partial_id, ad_id, window_start, max_ts_ms, entries FROM profile_partials"


def _merge_sql(keys: list[str]) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"h.{c} IS NOT DISTINCT FROM c.{c}" for c in keys)
    return f"""
WITH p AS ({_PARTIALS}),
heads AS (SELECT {k}, max(max_ts_ms) AS max_ts_ms, count(*) AS partials FROM p GROUP BY {k}),
e AS (SELECT {k}, unnest(entries) AS x FROM p),
c AS (SELECT {k}, x.category AS category, min(x.first_seq) AS first_seq,
             sum(x.score_sum) AS score_sum, sum(x.n) AS n
      FROM e GROUP BY {k}, x.category)
SELECT {", ".join("h." + c for c in keys)}, any_value(h.max_ts_ms) AS max_ts_ms,
       coalesce(list(struct_pack(first_seq := c.first_seq, category := c.category,
                                 score_sum := CAST(c.score_sum AS BIGINT), n := CAST(c.n AS BIGINT))
                     ORDER BY c.first_seq, c.category) FILTER (WHERE c.n IS NOT NULL),
                []) AS entries,
       any_value(h.partials) AS partials
FROM heads h LEFT JOIN c ON {on}
GROUP BY {", ".join("h." + c for c in keys)}
"""


MERGE_PROFILES_SQL = _merge_sql(["ad_id"])
MERGE_WINDOW_PARTIALS_SQL = _merge_sql(["ad_id", "window_start"])

MERGE_AND_EXPLODE_PROFILES_SQL = f"""
SELECT ad_id, e.category AS category, max_ts_ms, e.first_seq AS first_seq,
       e.score_sum AS score_sum, e.n AS n
FROM (SELECT ad_id, max_ts_ms, unnest(entries) AS e FROM ({MERGE_PROFILES_SQL}))
"""

EXPLODE_PROFILES_SQL = f"""
SELECT DISTINCT partial_id, ad_id, max_ts_ms, e.category AS category, e.score_sum AS score_sum,
       e.n AS n
FROM (SELECT partial_id, ad_id, max_ts_ms, unnest(entries) AS e FROM ({_PARTIALS}))
"""

FORMAT_PROFILES_SQL = f"""
SELECT partial_id, ad_id,
       '[' || array_to_string(list_transform(list_sort(entries), lambda x: CAST(x.n AS VARCHAR)), ', ')
       || '] ['
       || array_to_string(list_transform(list_sort(entries), lambda x: coalesce(x.category, 'null')), ', ')
       || ']' AS text
FROM ({_PARTIALS})
"""
