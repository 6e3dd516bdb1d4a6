"""The event table, click attribution and lateness against plain Python over every record."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adpulse.operators.attribution import attribute_clicks
from adpulse.operators.lateness import late_events
from adpulse.plans import log_jobs as L
from adpulse.settings import PARTITION_SLOTS
from adpulse.sinks.event_table import load_messages, stored_messages
from tests.test_wire import python_parse

LOG_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp"


def messages(records):
    """Messages of log records, as load_event_table returns them."""
    first = {}
    for r in records:
        identity = r.partition, r.key and bytes(r.key), r.value and bytes(r.value)
        if identity not in first or r.offset < first[identity].offset:
            first[identity] = r
    rows = set()
    for r in first.values():
        reason, fields = python_parse(None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
        if reason is None:
            rows.add((r.offset * PARTITION_SLOTS + r.partition, r.timestamp.date(), *fields))
    return rows


def matched_clicks(events):
    watches = defaultdict(list)
    for seq, _, ts, ad, _, attr, watched in events:
        if watched is not None and attr:
            watches[ad, attr].append((ts, seq, watched))
    rows = set()
    for seq, _, ts, ad, category, attr, watched in events:
        if watched is None:
            found = max((w for w in watches[ad, attr] if w[0] <= ts), default=None) if attr else None
            rows.add((seq, ad, attr, category, *((found[1], found[2], ts - found[0]) if found else (None,) * 3)))
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log_case(request, spark, data_root):
    log = spark.read.parquet(f"{data_root}/{request.param}/ad_log.parquet")
    return f"{data_root}/{request.param}", log, log.collect()


def test_event_table_holds_each_message_once(spark, log_case):
    tables, _, records = log_case
    rows = [tuple(r) for r in L.load_event_table_job(spark, tables).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == messages(records)


def test_instalments_and_reruns_leave_the_same_table(spark, log_case, scratch):
    _, log, records = log_case
    bounds = log.groupBy("partition").agg(F.percentile_approx("offset", [0.3, 0.7]).alias("b"))
    cut = log.join(bounds, "partition")
    for part in ("offset < b[0]", "offset >= b[0] AND offset < b[1]", "offset < b[1]", "offset >= b[1]", "true"):
        load_messages(cut.where(part), scratch)
    rows = [tuple(r) for r in stored_messages(spark, scratch).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == messages(records)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.count() == bad.select("partition", "offset").distinct().count() == L.log_quality_counts_job(
        spark, log_case[0]
    ).agg(F.sum("malformed")).first()[0]


def test_clicks_match_plain_search(spark, log_case):
    tables, _, records = log_case
    rows = [tuple(r) for r in L.attribute_clicks_job(spark, tables).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == matched_clicks(messages(records))


def test_one_viewer_over_many_ranges(spark):
    """Made-up events: one viewer of one ad holds nearly all rows, most of them at few distinct times."""
    day = dt.date(2026, 11, 2)
    events = [(k, day, (k * 7919) % 40, "A", "x", "v", None if k % 3 else k / 1000) for k in range(3000)]
    events += [(5000 + k, day, k, "B", "x", ("v", "w", "", None)[k % 4], None if k % 5 else 0.5) for k in range(60)]
    events += [(6000 + k, day, 50 + k, "C", "x", "v", None) for k in range(500)]
    schema = "seq bigint, log_day date, ts_ms bigint, ad_id string, category string, attr string, watched_pct double"
    found = attribute_clicks(spark.createDataFrame(events, schema))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(matched_clicks(events), key=repr)


def lateness(events, delays):
    """Events are (log time, event time, score); the newest time is taken over strictly earlier log times."""
    events = sorted(events, key=lambda e: e[0])
    late, newest, waiting, at = {d: [0, Decimal(0)] for d in delays}, None, None, None
    for log_ts, ts, score in events:
        if log_ts != at:
            newest = waiting if newest is None else max(newest, waiting)
            at = log_ts
        for d in delays:
            if newest is not None and ts < newest - d:
                late[d][0] += 1
                late[d][1] += score
        waiting = ts if waiting is None else max(waiting, ts)
    n = len(events)
    return [(d, n, *([c, c / n if n else None, s])) for d, (c, s) in late.items()]


def test_watermark_study_matches_a_plain_scan(spark, log_case):
    tables, _, records = log_case
    events = []
    for r in records:
        reason, fields = python_parse(None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
        if reason is None:
            score = Decimal(10) if fields[4] is None else Decimal(repr(fields[4])).quantize(Decimal("1e-9"), "ROUND_HALF_UP")
            events.append((r.timestamp, fields[0], score))
    delays = (10_000, 3_600_000, 259_200_000)
    assert [tuple(r) for r in L.watermark_study_job(spark, tables, delays).orderBy("delay_ms").collect()] == lateness(events, delays)


def test_equal_append_times_do_not_make_each_other_late(spark):
    at = [dt.datetime(2026, 11, 2, 0, 0, k // 400) for k in range(2000)]
    events = [(t, (k * 31) % 977, None) for k, t in enumerate(at)]
    found = late_events(spark.createDataFrame(events, "log_ts timestamp, ts_ms bigint, watched_pct double"), [0, 100])
    assert [tuple(r) for r in found.collect()] == lateness([(t, ts, Decimal(10)) for t, ts, _ in events], [0, 100])


def test_no_events(spark):
    none = spark.createDataFrame([], "log_ts timestamp, ts_ms bigint, watched_pct double")
    assert [tuple(r) for r in late_events(none, [5]).collect()] == [(5, 0, 0, None, Decimal(0))]
    empty = spark.createDataFrame([], LOG_SCHEMA)
    assert attribute_clicks(L.el.log_messages(empty)).count() == 0
