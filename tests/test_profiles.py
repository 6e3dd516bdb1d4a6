"""Category profiles, merges and rollups: golden values and algebraic laws."""

import os
import shutil

from pyspark.sql import functions as F
from adpulse.operators import rollups as ru
from adpulse.operators.count_windows import summarize_windows
from adpulse.plans import partial_jobs as P
from tests.helpers import many_ranges, rows_of_spark


def test_bucket_scores(spark):
    values = [0.0, 0.09, 0.1, 0.3, 0.5, 0.7, 0.9, 1.0, -0.1, None, -0.2, 1.3]
    want = [0, 0, 1, 2, 3, 4, 5, 5, 0, 10, -1, 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq bigint, w double")
    from adpulse.functions.scores import bucket_score

    got = [r.b for r in df.orderBy("seq").select(bucket_score(F.col("w")).alias("b")).collect()]
    assert got == want


def test_running_rollup_split_equals_whole(spark, data_root):
    s = spark.read.parquet(f"{data_root}/odd/window_summaries.parquet")
    whole = ru.running_rollup_summaries(s)
    with many_ranges(spark):
        split = rows_of_spark(ru.running_rollup_summaries(s))
    assert rows_of_spark(whole) == split
    last = {r.category: r for r in whole.collect()}
    folded = {r.category: r for r in ru.rollup_summaries(s).collect()}
    for cat, f in folded.items():
        tail = max((r for r in whole.collect() if r.category == cat), key=lambda r: r.last_seq)
        assert (tail.max_ts_ms, tail.ad_id, tail.n, tail.windows) == (f.max_ts_ms, f.ad_id, f.n, f.windows)
    assert last


def test_profile_store_is_rerunnable(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    store_dir = f"{scratch}/store"
    first = rows_of_spark(P.upsert_profile_store_job(spark, tables, store_dir=store_dir))
    again = rows_of_spark(P.upsert_profile_store_job(spark, tables, store_dir=store_dir))
    assert first == again
    assert first == rows_of_spark(P.merge_profiles_job(spark, tables))
