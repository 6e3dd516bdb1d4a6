"""Parsing of wire lines: golden cases, rejection reasons, and a brute-force cross-check."""

import math
import re

import pytest
from pyspark.sql import functions as F

from adpulse.functions.wire import with_parsed_line

GOLDEN = [
    ("1000,ad1,sports,u1,0.5", (1000, "ad1", "sports", "u1", 0.5)),
    ("1001,ad1,sports,u2", (1001, "ad1", "sports", "u2", None)),
    ("1.5821424E12,ad2,news,u3,1", (1582142400000, "ad2", "news", "u3", 1.0)),
    (" 1000.9 ,ad1,sports,u1, 0.25 ", (1000, "ad1", "sports", "u1", 0.25)),
    ("1002,ad1,sports,u1,", (1002, "ad1", "sports", "u1", None)),
    ("1003,ad1,sports,u1,-1", (1003, "ad1", "sports", "u1", None)),
    ("1004,ad1,sports,u1,0.5,x", (1004, "ad1", "sports", "u1", 0.5)),
    ("1005, ad1,sports,,0.5", (1005, " ad1", "sports", "", 0.5)),
    ("1006,ad1,sports,u1,-0.5", (1006, "ad1", "sports", "u1", -0.5)),
    ("1007,ad1,sports,", None),
    ("abc,ad1,sports,u1", None),
    ("1008,ad1,sports,u1,,x", None),
    ('1009,"ad,1",sports,u1', None),
    ("", None),
    ("1010,ad1,sports,u1,NaN", None),
    ("NaN,ad1,sports,u1", None),
    ("\ufeff1011,ad1,sports,u1", None),
    ("-999.99,ad1,sports,u1", (-999, "ad1", "sports", "u1", None)),
    ("1e30,ad1,sports,u1", None),
    ("1012,ad1,sports,u1,1e400", None),
    ("1013\t,ad1,sports,u1,.5", (1013, "ad1", "sports", "u1", 0.5)),
]

REASONS = [
    ("1007,ad1,sports,", "too_few_fields"),
    ("", "too_few_fields"),
    (",,,,", "too_few_fields"),
    ("abc,ad1,sports,u1", "bad_timestamp"),
    ("\ufeff1011,ad1,sports,u1", "bad_timestamp"),
    ("1008,ad1,sports,u1,,x", "bad_watched"),
    ("1010,ad1,sports,u1,Infinity", "bad_watched"),
    (None, "null_value"),
]


def _lines(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "seq bigint, line string")


def test_reasons(spark):
    df = with_parsed_line(_lines(spark, [l for l, _ in REASONS]), "line")
    got = {r.seq: r.parse_error for r in df.collect()}
    assert [got[i] for i in range(len(REASONS))] == [r for _, r in REASONS]


NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def python_parse(line):
    """Plain-Python statement of the wire rules, used as a brute-force check."""
    if line is None:
        return "null_value", None
    fields = re.sub(r",+\Z", "", line).split(",")
    if len(fields) < 4:
        return "too_few_fields", None

    def trim(s):
        return re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", s)

    ts_text = trim(fields[0])
    ts = None
    if NUMBER.fullmatch(ts_text):
        from decimal import Decimal, InvalidOperation

        try:
            d = int(Decimal(ts_text))
            ts = d if -(2**63) <= d < 2**63 else None
        except (InvalidOperation, OverflowError):
            ts = None
    if ts is None:
        return "bad_timestamp", None
    watched = None
    if len(fields) >= 5:
        w_text = trim(fields[4])
        w = float(w_text) if NUMBER.fullmatch(w_text) else None
        if w is None or not math.isfinite(w):
            return "bad_watched", None
        watched = None if w == -1.0 else w
    return None, (ts, fields[1], fields[2], fields[3], watched)


def test_archive_parse_matches_brute_force(spark, data_root):
    for sf in ["sf0.01", "odd"]:
        lines = spark.read.parquet(f"{data_root}/{sf}/archive_lines.parquet")
        got = {
            r.seq: (r.parse_error, (r.ts_ms, r.ad_id, r.category, r.attr, r.watched_pct))
            for r in with_parsed_line(lines, "line").collect()
        }
        for r in lines.collect():
            reason, fields = python_parse(r.line)
            g_reason, g_fields = got[r.seq]
            assert g_reason == reason, (r.line, g_reason, reason)
            if reason is None:
                assert g_fields == fields, (r.line, g_fields, fields)
