"""Count windows against a brute-force model on generated events (copies, NULL ads, splits)."""

from contextlib import nullcontext
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adpulse.operators import count_windows as cw
from tests.helpers import many_ranges

ADS = st.sampled_from(["a", "b", "B", " a", None])
EVENT = st.tuples(
    st.integers(0, 60),  # seq
    ADS,
    st.one_of(st.none(), st.integers(-5, 50)),  # ts_ms
    st.sampled_from(["x", "y", None]),
    st.one_of(st.none(), st.just(-1.0), st.sampled_from([0.0, 0.1, 0.25, 0.5, 1.0, 1.5, -0.2])),
)


def brute_force(rows, size):
    """Windows of N events per ad in ascending seq; rows sharing a seq are one event."""
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r[0], r)
    per_ad = {}
    for seq in sorted(by_seq):
        per_ad.setdefault(by_seq[seq][1], []).append(by_seq[seq])
    out = set()
    for ad, evs in per_ad.items():
        for w in range(len(evs) // size):
            chunk = evs[w * size:(w + 1) * size]
            total = sum(
                Decimal(10) if e[4] is None or e[4] == -1.0 else Decimal(repr(e[4])) for e in chunk
            )
            ts = [e[2] for e in chunk if e[2] is not None]
            out.add((ad, w, chunk[-1][0], max([0] + ts), chunk[-1][3], float(total), size))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(EVENT, min_size=0, max_size=40), size=st.integers(1, 5))
def test_summaries_match_brute_force(spark, rows, size):
    # Make copies consistent: a seq always carries the same event.
    first = {}
    rows = [first.setdefault(r[0], r) for r in rows]
    schema = "seq bigint, ad_id string, ts_ms bigint, category string, watched_pct double"
    df = spark.createDataFrame(rows, schema).repartition(3)
    want = brute_force(rows, size)
    for ranges in (nullcontext(), many_ranges(spark)):
        with ranges:
            got = {
                (r.ad_id, r.window_no, r.last_seq, r.max_ts_ms, r.category, float(r.score_sum), r.n)
                for r in cw.summarize_windows(df, size).collect()
            }
        assert got == want
