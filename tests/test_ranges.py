"""Running values over sorted ranges, with keys that span many of them."""

import random

import pytest
from pyspark.sql import functions as F

from adpulse.operators.attribution import attribute_clicks
from adpulse.operators.engagement_changes import engagement_changes
from adpulse.operators.lateness import late_events
from adpulse.operators.ranges import RANGE, count_before, cut_into_ranges, newest_before
from adpulse.plans import summary_jobs as S
from tests.helpers import assert_same_rows, duck


@pytest.fixture(params=["one range", "many ranges"])
def spread(request, spark):
    """Small tables normally end up in a single range."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, str(request.param == "one range").lower())
    yield request.param
    spark.conf.unset(name)


def test_running_values_match_a_scan(spark, spread):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), k, rng.choice([None, rng.randrange(50)])) for k in range(600)]
    rng.shuffle(rows)
    ranged = cut_into_ranges(spark.createDataFrame(rows, "key string, seq int, v int"), ["key"], ["seq"])
    if spread == "many ranges":
        assert ranged.where("key = 'hot'").select(RANGE).distinct().count() > 4
    both = newest_before(count_before(ranged, ["key"], ["seq"], "n"), ["key"], ["seq"], F.col("v"), "newest")
    want = []
    for key, seq, v in rows:
        earlier = [w for k, s, w in rows if k == key and s < seq]
        want.append((key, seq, v, len(earlier), max((w for w in earlier if w is not None), default=None)))
    assert sorted(map(tuple, both.drop(RANGE).collect()), key=repr) == sorted(want, key=repr)


def test_engagement_changes_match_reference_sql(spark, spread, data_root):
    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        assert_same_rows(S.engagement_changes_job(spark, tables), duck(tables), S.ENGAGEMENT_CHANGES_SQL)


def test_states_that_last_over_many_ranges(spark, spread):
    """Made-up summaries of one ad, in runs of equal states, with copies and windows without events."""
    rng = random.Random(6)
    rows, want, seq = [], [], 0
    state, before, lasted = None, None, 0
    for _ in range(40):
        engaged = rng.random() < 0.5
        for _ in range(rng.randrange(1, 30)):
            seq += rng.randrange(1, 5)
            rows.append((seq, "A", seq, "c", 7, 1.0 if engaged else 0.5, 10))
            if state is not None and engaged != state:
                want.append((seq, engaged, lasted))
                lasted = 0
            state, lasted = engaged, lasted + 1
        seq += 1
        rows.append((seq, "A", seq, "c", 7, 1.0, 0))
    rows += rows[::7] + [(10**6, "B", 0, "c", 7, 9.0, 1)]
    schema = "last_seq bigint, ad_id string, window_no bigint, category string, max_ts_ms bigint, score_sum double, n int"
    found = engagement_changes(spark.createDataFrame(rows, schema))
    assert sorted((r.last_seq, r.engaged, r.lasted) for r in found.collect()) == want


def test_clicks_and_lateness_do_not_depend_on_ranges(spark, spread):
    """Made-up events: one viewer of one ad, at few distinct times."""
    schema = "seq bigint, ts_ms bigint, ad_id string, category string, attr string, watched_pct double"
    events = [(k, (k * 7919) % 40, "A", "x", "v", 0.5 if k % 50 == 0 else None) for k in range(2000)]
    found = {r.seq: r.watch_seq for r in attribute_clicks(spark.createDataFrame(events, schema)).collect()}
    watches = [(ts, seq) for seq, ts, *_, w in events if w is not None]
    assert found == {seq: max((w for w in watches if w[0] <= ts), default=(0, None))[1] for seq, ts, *_, w in events if w is None}

    timed = spark.createDataFrame(events, schema).select(
        F.timestamp_seconds(F.floor(F.col("seq") / 3)).alias("log_ts"), (F.col("seq") - F.col("ts_ms") * 10).alias("ts_ms"), "watched_pct"
    )
    (row,) = late_events(timed, [100]).collect()
    newest, late, group = None, 0, []
    for seq, ts, *_ in events:
        if seq % 3 == 0 and group:
            newest = max(group if newest is None else [newest, *group])
            group = []
        late += newest is not None and seq - ts * 10 < newest - 100
        group.append(seq - ts * 10)
    assert row.late_events == late > 0
