"""Written outputs: text folders, the summary table backfill, and the log read as a stream."""

from pyspark.sql import functions as F

from adpulse.plans import event_jobs as E
from adpulse.plans import log_jobs as L
from adpulse.plans import summary_jobs as S
from adpulse.sources.event_log import event_log_lines
from adpulse.sources.tables import stream_table
from tests.helpers import rows_of_spark


def test_log_read_as_stream_equals_batch(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    lines = event_log_lines(stream_table(spark, tables, "ad_log"))
    q = (
        lines.writeStream.format("parquet")
        .option("path", f"{scratch}/lines")
        .option("checkpointLocation", f"{scratch}/ck")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    streamed = spark.read.schema(lines.schema).parquet(f"{scratch}/lines")
    assert rows_of_spark(streamed) == rows_of_spark(L.read_event_log_job(spark, tables))


def test_backfill_is_an_idempotent_upsert(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    target = f"{scratch}/summaries"
    first = rows_of_spark(L.backfill_summary_table_job(spark, tables, size=40, table_dir=target))
    again = rows_of_spark(L.backfill_summary_table_job(spark, tables, size=40, table_dir=target))
    assert first == again == rows_of_spark(L.log_window_summaries_job(spark, tables, size=40))
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))


def test_export_writes_one_line_per_ad(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    rows = E.export_ad_profiles_job(spark, tables, out_dir=scratch).collect()
    lines = [r.value for r in spark.read.text(f"{scratch}/profiles").collect()]
    assert len(lines) == len(rows) == E.category_profiles_job(spark, tables).count()
    want = {("" if r.ad_id is None else r.ad_id) + "\t" + r.text for r in rows}
    assert set(lines) == want
    # Rerunning replaces the folder instead of adding to it.
    E.export_ad_profiles_job(spark, tables, out_dir=scratch)
    assert spark.read.text(f"{scratch}/profiles").count() == len(lines)


def test_write_report_lines_read_back_exactly(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    lines = S.write_report_job(spark, tables, out_dir=scratch)
    engaged = S.filter_engaged_job(spark, tables)
    assert lines.count() == engaged.count()
    parsed = lines.select(F.regexp_extract("line", r",([^,]*),[^,]*\)$", 1).cast("double").alias("avg"))
    assert sorted(r.avg for r in parsed.collect()) == sorted(r.avg_score for r in engaged.collect())
