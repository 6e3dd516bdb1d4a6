"""Engagement trend and hot-ad load report, against plain-Python counts."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from adpulse.plans import log_jobs as L
from adpulse.settings import PARTITION_SLOTS
from tests.test_wire import python_parse


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_engagement_trend_regroups_window_summaries(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    size, threshold = 4, 0.5
    summaries = L.log_window_summaries_job(spark, tables, size=size).collect()
    want = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for s in summaries:
        day = dt.datetime.fromtimestamp(s.max_ts_ms / 1000, dt.timezone.utc).date()
        acc = want[(s.category, day)]
        acc[0] += 1
        acc[1] += int(float(s.score_sum) / s.n > threshold)
        acc[2] += s.n
        acc[3] += s.score_sum
    got = L.engagement_trend_job(spark, tables, size=size, threshold=threshold).collect()
    assert len(got) == len(want) > 0
    for r in got:
        windows, engaged, events, total = want[(r.category, r.day)]
        assert (r.windows, r.engaged_windows, r.events, r.score_sum) == (windows, engaged, events, total)
        assert r.engaged_share == pytest.approx(engaged / windows)
        assert r.avg_score == pytest.approx(float(total) / events)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hot_ad_report_matches_python_counts(spark, data_root, scratch, scale):
    tables = f"{data_root}/{scale}"
    size, split_rows, min_share = 7, 40, 0.02
    per_ad = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/ad_log.parquet").select("partition", "offset", "value").collect():
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        reason, fields = python_parse(text)
        if reason is None:
            per_ad[fields[1]].append((r.offset * PARTITION_SLOTS + r.partition, fields[0]))
    total = sum(len(v) for v in per_ad.values())
    want = {}
    for ad, evs in per_ad.items():
        n = len(evs)
        if n / total >= min_share:
            parts = math.ceil(n / split_rows) if n > split_rows else 1
            seqs = [s for s, _ in evs]
            want[ad] = (n, n // size, n % size, parts, min(seqs), max(seqs), max(t for _, t in evs))
    got = L.hot_ad_report_job(
        spark, tables, min_share=min_share, size=size, split_rows=split_rows, out_dir=f"{scratch}/hot"
    ).collect()
    assert {r.ad_id for r in got} == set(want) and want
    for r in got:
        assert (r.events, r.full_windows, r.open_n, r.split_parts, r.first_seq, r.last_seq, r.max_ts_ms) == want[r.ad_id]
        assert r.share == pytest.approx(r.events / total)
