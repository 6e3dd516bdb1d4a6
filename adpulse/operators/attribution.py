"""Which watch led to a click: the same viewer's last earlier watch of the same ad."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.scores import is_click
from adpulse.operators.ranges import cut_into_ranges, newest_before


def attribute_clicks(events: DataFrame) -> DataFrame:
    """Each click with the watch before it: ``seq, ad_id, attr, category, watch_seq, watched_pct, gap_ms``.

    A click's watch has the same ``ad_id`` and ``attr`` (the viewer) and the largest ``ts_ms`` that is not above
    the click's; of several, the largest ``seq``. ``gap_ms`` is the time between the two. Clicks without such a
    watch, and those of unknown viewers (empty or null ``attr``), have nulls there. ``seq`` is unique.
    """
    click, known = is_click(F.col("watched_pct")), F.coalesce("attr", F.lit("")) != ""
    rows = events.select("seq", "ts_ms", "ad_id", "attr", "category", "watched_pct", click.alias("click"))
    keys, order = ["ad_id", "attr"], ["ts_ms", "click", "seq"]
    # Unknown viewers' watches are left out, so their clicks find none.
    ranged = cut_into_ranges(rows.where(F.col("click") | known), keys, order)
    # The newest struct is the latest watch, since it begins with what the rows are ordered by.
    watch = F.when(~F.col("click"), F.struct("ts_ms", "seq", "watched_pct"))
    return newest_before(ranged, keys, order, watch, "watch").where("click").select(
        "seq",
        "ad_id",
        "attr",
        "category",
        F.col("watch.seq").alias("watch_seq"),
        F.col("watch.watched_pct").alias("watched_pct"),
        (F.col("ts_ms") - F.col("watch.ts_ms")).alias("gap_ms"),
    )
