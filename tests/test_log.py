"""Event log decoding, quarantine and quality counts against a brute-force Python decode."""

from collections import Counter

import pytest

from adpulse.plans import log_jobs as L
from adpulse.settings import PARTITION_SLOTS
from tests.test_wire import python_parse


def _valid(raw: bytes) -> bool:
    try:
        raw.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log_case(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    raw = spark.read.parquet(f"{tables}/ad_log.parquet").select("partition", "offset", "value").collect()
    expected = {}
    for r in raw:
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        reason, fields = python_parse(text)
        valid = None if r.value is None else _valid(bytes(r.value))
        expected[(r.partition, r.offset)] = (text, reason, fields, valid)
    return tables, expected


def test_read_event_log_decodes_every_record(spark, log_case):
    tables, expected = log_case
    rows = L.read_event_log_job(spark, tables).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert r.seq == r.offset * PARTITION_SLOTS + r.partition
        assert r.value == expected[(r.partition, r.offset)][0]


def test_decode_and_quarantine_split_the_log(spark, log_case):
    tables, expected = log_case
    events = {(r.partition, r.offset): r for r in L.decode_log_events_job(spark, tables).collect()}
    bad = {(r.partition, r.offset): r for r in L.quarantine_bad_records_job(spark, tables).collect()}
    assert not set(events) & set(bad)
    assert set(events) | set(bad) == set(expected)
    for key, (text, reason, fields, valid) in expected.items():
        if reason is None:
            e = events[key]
            assert (e.ts_ms, e.ad_id, e.category, e.attr, e.watched_pct) == fields
        else:
            q = bad[key]
            assert (q.value, q.reason, q.valid_utf8) == (text, reason, valid)


def test_quality_counts(spark, log_case):
    tables, expected = log_case
    want = Counter()
    for (p, _), (text, reason, _, valid) in expected.items():
        want[(p, "records")] += 1
        want[(p, "parsed" if reason is None else "malformed")] += 1
        want[(p, "null")] += text is None
        want[(p, "bad")] += valid is False
    for r in L.log_quality_counts_job(spark, tables).collect():
        p = r.partition
        assert (r.records, r.parsed, r.malformed, r.null_values, r.invalid_utf8) == (
            want[(p, "records")],
            want[(p, "parsed")],
            want[(p, "malformed")],
            want[(p, "null")],
            want[(p, "bad")],
        )


def test_replay_ranges_are_exact_and_adjacent_ranges_union(spark, data_root):
    tables = f"{data_root}/sf0.01"
    full = {r.seq for r in L.decode_log_events_job(spark, tables).collect()}
    offsets = spark.read.parquet(f"{tables}/ad_log.parquet").groupBy("partition").agg(
        {"offset": "min"}
    ).collect()
    cut = {r["partition"]: r["min(offset)"] + 500 for r in offsets}
    first = {r.seq for r in L.replay_log_range_job(spark, tables, end=cut).collect()}
    second = {r.seq for r in L.replay_log_range_job(spark, tables, start=cut).collect()}
    assert not first & second
    assert first | second == full
    assert all(s // PARTITION_SLOTS < cut[s % PARTITION_SLOTS] for s in first)
