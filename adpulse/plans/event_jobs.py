"""Jobs over typed events (``ad_events``): scores, count windows and category profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import count_windows as cw
from adpulse.operators import events as ev
from adpulse.operators import profiles as pr
from adpulse.operators import trends as tr
from adpulse.settings import DEFAULT_WINDOW_SIZE, fresh_folder
from adpulse.sinks.files import write_text_lines
from adpulse.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_events")


def classify_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event marked as a click (no watched value, or -1) or a watch."""
    return ev.classify_events(_events(spark, tables_dir))


def score_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event's live score: 10 for a click, the exact watched fraction for a watch."""
    return ev.score_events(_events(spark, tables_dir))


def bucket_score_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event's bucketed score: 10 for a click, else the watched fraction rounded
    to fifths."""
    return ev.bucket_score_events(_events(spark, tables_dir))


def count_windows_job(
    spark: SparkSession,
    tables_dir: str,
    size: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Each distinct event's tumbling count window of N within its ad, in seq order."""
    return cw.count_windows(_events(spark, tables_dir), size)


def summarize_windows_job(
    spark: SparkSession,
    tables_dir: str,
    size: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """One summary per full count window of each ad: exact score total, count, newest time,
    last category."""
    return cw.summarize_windows(
        _events(spark, tables_dir),
        size,
        drop_repeats=True,
    )


def open_windows_job(
    spark: SparkSession,
    tables_dir: str,
    size: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Per ad: closed windows and what the still-open window holds."""
    return cw.open_windows(_events(spark, tables_dir), size)


def category_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ad's category profile: bucketed score totals and counts per category in first-seen
    order."""
    return pr.category_profiles(_events(spark, tables_dir))


def category_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile over all events, flattened to a row per category."""
    whole = pr.category_profiles(_events(spark, tables_dir), keys=[])
    return pr.explode_profiles(whole, [], keep_first_seq=True).select(
        "category", "first_seq", "score_sum", "n", "max_ts_ms"
    )


def time_window_profiles_job(
    spark: SparkSession, tables_dir: str, length_ms: int = pr.DAY_MS
) -> DataFrame:
    """Category profiles per ad and tumbling window of ``length_ms`` (default a day) of event time."""
    return pr.time_window_profiles(_events(spark, tables_dir), length_ms)


def windowed_category_rows_job(
    spark: SparkSession, tables_dir: str, length_ms: int = pr.DAY_MS
) -> DataFrame:
    """Per-ad time-window profiles (default a day) flattened to one row per category."""
    profiles = pr.time_window_profiles(_events(spark, tables_dir), length_ms)
    return pr.explode_profiles(profiles, ["ad_id", "window_start"]).select(
        "ad_id", "window_start", "category", "max_ts_ms", "score_sum", "n"
    )


def export_ad_profiles_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Every ad's profile as a text line ``ad_id<TAB>[counts] [categories]``, in a text folder."""
    from adpulse.functions.text import profile_text

    out = out_dir or fresh_folder(spark, "export_ad_profiles")
    profiles = pr.category_profiles(_events(spark, tables_dir))
    rows = profiles.select("ad_id", profile_text(F.col("entries")).alias("text"))
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    lines = written.select(
        F.concat(F.coalesce("ad_id", F.lit("")), F.lit("\t"), F.col("text")).alias("line")
    )
    write_text_lines(lines, f"{out}/profiles")
    return written


def attr_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement per ``attr`` value (viewer-like ids in the tables) and category over all
    distinct events."""
    return tr.attr_engagement(_events(spark, tables_dir))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_CLICK = "(watched_pct IS NULL OR watched_pct = -1)"
_LIVE_SCORE = (
    f"CASE WHEN {_CLICK} THEN CAST(10 AS DECIMAL(18,9)) "
    "ELSE TRY_CAST(watched_pct AS DECIMAL(18,9)) END"
)
_BUCKET_SCORE = f"CASE WHEN {_CLICK} THEN 10 ELSE CAST(floor(5 * watched_pct + 0.5) AS BIGINT) END"
_DISTINCT_EVENTS = "SELECT DISTINCT seq, ts_ms, ad_id, category, watched_pct FROM ad_events"

CLASSIFY_EVENTS_SQL = (
    f"SELECT DISTINCT seq, ad_id, watched_pct, {_CLICK} AS is_click FROM ad_events"
)

SCORE_EVENTS_SQL = f"""
SELECT seq, ad_id, {_CLICK} AS is_click, {_LIVE_SCORE} AS score
FROM (SELECT DISTINCT seq, ad_id, watched_pct FROM ad_events)
"""

BUCKET_SCORE_EVENTS_SQL = f"""
SELECT seq, ad_id, category, {_CLICK} AS is_click, {_BUCKET_SCORE} AS bucket_score
FROM (SELECT DISTINCT seq, ad_id, category, watched_pct FROM ad_events)
"""


def count_windows_sql(size: int = DEFAULT_WINDOW_SIZE) -> str:
    return f"""
WITH r AS (
  SELECT seq, ad_id,
         row_number() OVER (PARTITION BY ad_id ORDER BY seq) - 1 AS k,
         count(*) OVER (PARTITION BY ad_id) AS total
  FROM (SELECT DISTINCT seq, ad_id FROM ad_events)
)
SELECT seq, ad_id, k // {size} AS window_no, k % {size} AS pos,
       (k // {size}) < (total // {size}) AS "full"
FROM r
"""


def summarize_windows_sql(size: int = DEFAULT_WINDOW_SIZE, events: str = _DISTINCT_EVENTS) -> str:
    return f"""
WITH r AS (
  SELECT *, (row_number() OVER (PARTITION BY ad_id ORDER BY seq) - 1) // {size} AS window_no,
         {_LIVE_SCORE} AS score
  FROM ({events})
), s AS (
  SELECT ad_id, window_no, max(seq) AS last_seq,
         greatest(coalesce(max(ts_ms), 0), 0) AS max_ts_ms,
         arg_max_null(category, seq) AS category,
         CAST(sum(score) AS DECIMAL(28,9)) AS score_sum, count(*) AS n
  FROM r GROUP BY ad_id, window_no
)
SELECT ad_id, window_no, last_seq, max_ts_ms, category, score_sum, n,
       CAST(score_sum AS DOUBLE) / n AS avg_score
FROM s WHERE n = {size}
"""


def open_windows_sql(size: int = DEFAULT_WINDOW_SIZE) -> str:
    return f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY seq) - 1 AS k,
         count(*) OVER (PARTITION BY ad_id) AS total, {_LIVE_SCORE} AS score
  FROM ({_DISTINCT_EVENTS})
)
SELECT ad_id, total AS events, total // {size} AS full_windows, total % {size} AS open_n,
       CAST(coalesce(sum(score) FILTER (WHERE k >= total // {size} * {size}), 0)
            AS DECIMAL(28,9)) AS open_score_sum,
       greatest(coalesce(max(ts_ms) FILTER (WHERE k >= total // {size} * {size}), 0), 0)
         AS open_max_ts_ms,
       min(seq) FILTER (WHERE k >= total // {size} * {size}) AS open_first_seq
FROM r GROUP BY ad_id, total
"""


def _profiles_sql(keys: list[str], events: str) -> str:
    k = ", ".join(keys)
    return f"""
WITH c AS (
  SELECT {k}, category, min(seq) AS first_seq, sum({_BUCKET_SCORE}) AS score_sum,
         count(*) AS n, max(ts_ms) AS mx
  FROM ({events}) GROUP BY {k}, category
)
SELECT {k}, greatest(coalesce(max(mx), 0), 0) AS max_ts_ms,
       list(struct_pack(first_seq := first_seq, category := category,
                        score_sum := CAST(score_sum AS BIGINT), n := n)
            ORDER BY first_seq, category) AS entries
FROM c GROUP BY {k}
"""


CATEGORY_PROFILES_SQL = _profiles_sql(["ad_id"], _DISTINCT_EVENTS)

CATEGORY_TOTALS_SQL = f"""
SELECT category, min(seq) AS first_seq, CAST(sum({_BUCKET_SCORE}) AS BIGINT) AS score_sum,
       count(*) AS n,
       (SELECT greatest(coalesce(max(ts_ms), 0), 0) FROM ad_events) AS max_ts_ms
FROM ({_DISTINCT_EVENTS}) GROUP BY category
"""


def _timed_events(length_ms: int) -> str:
    return f"""
SELECT *, make_timestamp((ts_ms - ((ts_ms % {length_ms}) + {length_ms}) % {length_ms}) * 1000)
          AS window_start
FROM ({_DISTINCT_EVENTS}) WHERE ts_ms IS NOT NULL
"""


TIME_WINDOW_PROFILES_SQL = _profiles_sql(["ad_id", "window_start"], _timed_events(pr.DAY_MS))

WINDOWED_CATEGORY_ROWS_SQL = f"""
WITH p AS ({TIME_WINDOW_PROFILES_SQL})
SELECT ad_id, window_start, e.category AS category, max_ts_ms, e.score_sum AS score_sum, e.n AS n
FROM (SELECT ad_id, window_start, max_ts_ms, unnest(entries) AS e FROM p)
"""

ATTR_ENGAGEMENT_SQL = f"""
SELECT attr, category, count(*) AS events,
       count(*) FILTER (WHERE {_CLICK}) AS clicks,
       count(*) FILTER (WHERE NOT {_CLICK}) AS watches,
       CAST(sum({_LIVE_SCORE}) AS DECIMAL(38,9)) AS score_sum,
       CAST(CAST(sum({_LIVE_SCORE}) AS DECIMAL(38,9)) AS DOUBLE) / count(*) AS avg_score
FROM (SELECT DISTINCT seq, attr, category, watched_pct FROM ad_events)
GROUP BY attr, category
"""
