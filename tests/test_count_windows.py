"""Count windows: golden summaries, reports, and split-versus-whole equivalence."""

from pyspark.sql import functions as F

from adpulse.functions.text import _plain_shortest
from adpulse.operators import count_windows as cw
from tests.helpers import many_ranges, rows_of_spark


def _summary_set(df):
    return {
        (r.ad_id, r.window_no, r.last_seq, r.max_ts_ms, r.category, float(r.score_sum), r.n)
        for r in df.collect()
    }


def test_shortest_double_text():
    assert _plain_shortest(10.0) == "10.0"
    assert _plain_shortest(0.0625) == "0.0625"
    assert _plain_shortest(1e23) == "100000000000000000000000.0"
    assert _plain_shortest(1e-05) == "0.00001"
    assert _plain_shortest(0.1 + 0.2) == "0.30000000000000004"


def test_split_equals_whole_on_real_tables(spark, data_root):
    for sf in ["sf0.01", "odd"]:
        events = spark.read.parquet(f"{data_root}/{sf}/ad_events.parquet")
        for operator, size in ((cw.summarize_windows, 7), (cw.summarize_windows, 50), (cw.count_windows, 13), (cw.open_windows, 13)):
            whole = rows_of_spark(operator(events, size))
            with many_ranges(spark):
                assert rows_of_spark(operator(events, size)) == whole
            assert whole


def test_windows_per_ad_is_count_div_n(spark, data_root):
    events = spark.read.parquet(f"{data_root}/odd/ad_events.parquet")
    size = 9
    per_ad = {
        r.ad_id: r.c
        for r in events.select("seq", "ad_id").distinct().groupBy("ad_id").agg(F.count("*").alias("c")).collect()
    }
    windows = {}
    for r in cw.summarize_windows(events, size).collect():
        windows[r.ad_id] = windows.get(r.ad_id, 0) + 1
    for ad, c in per_ad.items():
        assert windows.get(ad, 0) == c // size


def test_events_are_numbered_without_a_window_over_them(spark, data_root):
    """Only the small table of keys and ranges is ordered by key; no task gets all events of an ad."""
    events = spark.read.parquet(f"{data_root}/sf0.01/ad_events.parquet")
    plan = cw.summarize_windows(events, 50)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Window ")]
    assert windows and all("[_run_key#" in line for line in windows)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hot_ads_of_the_log_are_numbered_in_many_tasks(spark, data_root):
    from pyspark.sql import Window

    from adpulse.operators.numbering import KEY_ROWS, POSITION, number_within_key
    from adpulse.sources import event_log as el

    log = spark.read.parquet(f"{data_root}/sf0.1/ad_log.parquet")
    events = el.decode_log_events(log).select("ad_id", "seq").cache()
    with many_ranges(spark):
        found = number_within_key(events, "ad_id", "seq")
    sizes = [spark.read.parquet(f).count() for f in found.inputFiles()]
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / len(sizes)
    of_ad = Window.partitionBy("ad_id")
    plain = events.select(
        "ad_id",
        "seq",
        (F.row_number().over(of_ad.orderBy("seq")) - 1).cast("bigint").alias(POSITION),
        F.count("*").over(of_ad).alias(KEY_ROWS),
    )
    assert found.exceptAll(plain).count() == 0 and found.count() == plain.count()


def test_ranges_do_not_grow_with_the_table(spark, monkeypatch):
    """Twice as many events are cut into twice as many ranges; small ads are left out if asked."""
    from adpulse.operators import numbering

    monkeypatch.setattr(numbering, "RANGE_ROWS", 500)
    for n in (2_000, 4_000):
        events = spark.range(n).select(
            F.when(F.col("id") % 4 > 0, "hot").when(F.col("id") % 100 > 0, "warm").alias("ad_id"), F.col("id").alias("seq")
        )
        found = numbering.number_within_key(events, "ad_id", "seq", min_rows=n // 50)
        assert len(found.inputFiles()) >= n // 500
        positions = {}
        for r in found.orderBy("seq").collect():
            positions.setdefault((r.ad_id, r[numbering.KEY_ROWS]), []).append(r[numbering.POSITION])
        sizes = {"hot": n * 3 // 4, "warm": n * 6 // 25}
        assert positions == {(ad, k): list(range(k)) for ad, k in sizes.items()}


def test_few_events_are_dealt_to_ranges_in_one_task(spark, monkeypatch):
    """However many events come in one task, each task that deals them holds few. The session keeps its settings."""
    from adpulse.operators import numbering

    monkeypatch.setattr(numbering, "DEFAULT_SPLIT_ROWS", 1_000)
    monkeypatch.setattr(numbering, "SPLIT_BYTES", 16_000)
    dealt = []
    write = numbering.written_in_small_splits
    monkeypatch.setattr(numbering, "written_in_small_splits", lambda df: dealt.append(write(df)) or dealt[-1])
    before = spark.conf.getAll
    events = spark.range(0, 20_000, 1, 1).select((F.col("id") % 3).cast("string").alias("ad_id"), F.col("id").alias("seq"))
    found = numbering.number_within_key(events, "ad_id", "seq")
    assert found.where(F.col(numbering.POSITION) == F.floor(F.col("seq") / 3)).count() == 20_000
    in_task = dealt[0].groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in in_task) == 20_000 and max(r["count"] for r in in_task) <= 1_000
    assert spark.conf.getAll == before
