"""Float32 window arithmetic against numpy, and percentile rank bounds."""

import math

import numpy as np
from pyspark.sql import functions as F

from adpulse.operators import float_model as fm
from adpulse.plans import log_jobs as L
from adpulse.plans import summary_jobs as S


def test_float_sums_match_numpy_sequential_float32(spark, data_root):
    tables = f"{data_root}/sf0.01"
    size = 40
    events = L.decode_log_events_job(spark, tables)
    got = {(r.ad_id, r.window_no): r for r in fm.float_window_summaries(events, size).collect()}
    rows = events.select("seq", "ad_id", "watched_pct").orderBy("seq").collect()
    per_ad = {}
    for r in rows:
        per_ad.setdefault(r.ad_id, []).append(r)
    checked = 0
    for ad, evs in per_ad.items():
        for w in range(len(evs) // size):
            acc = np.float32(0)
            for e in evs[w * size:(w + 1) * size]:
                click = e.watched_pct is None or e.watched_pct == -1
                acc = np.float32(acc + (np.float32(10) if click else np.float32(e.watched_pct)))
            avg = np.float32(acc / np.float32(size))
            g = got[(ad, w)]
            assert g.score_sum == float(acc) and g.avg_score == float(avg)
            assert g.engaged == (float(avg) > 0.05)
            checked += 1
    assert checked == len(got) > 0


def test_latency_percentile_ranks(spark, data_root):
    tables = f"{data_root}/odd"
    s = spark.read.parquet(f"{tables}/window_summaries.parquet").distinct()
    delays = {}
    for r in s.select("category", (F.unix_millis("emitted_at") - F.col("max_ts_ms")).alias("d")).collect():
        delays.setdefault(r.category, []).append(r.d)
    everything = sorted(d for v in delays.values() for d in v)

    def rank_ok(values, got, q):
        values = sorted(values)
        target = math.ceil(q * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        return ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1e-9

    for r in S.latency_percentiles_job(spark, tables).collect():
        vals = delays[r.category]
        assert r.summaries == len(vals)
        assert rank_ok(vals, r.p50_ms, 0.5) and rank_ok(vals, r.p99_ms, 0.99)
        assert rank_ok(everything, r.overall_p99_ms, 0.99)
