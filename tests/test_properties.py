"""Properties over the stored sf0.01 tables: split loads equal one load,
results do not depend on partitioning, the view and report run without
Python, parse outcomes reconcile, and a restarted dedup stream emits no id
twice."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mailsift import jobs
from mailsift.operators import extract, messages, report, view
from mailsift.plans import runs
from mailsift.sources.tables import LayerStore, read_envelopes, table_path
from mailsift.streaming import ingest as streaming

EVERYTHING = 365 * 200


@pytest.fixture(scope="module")
def folder(tables_root):
    return os.path.join(tables_root, "sf0.01")


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _snapshot(store, name, columns):
    return sorted(tuple(r) for r in store.read(name).select(*columns).collect())


def test_split_loads_equal_one_load(spark, folder):
    env = read_envelopes(spark, table_path(folder, "envelopes"))
    as_of = jobs.export_time(spark, folder)
    whole = LayerStore(spark, _scratch())
    runs.ingest(whole, env, as_of, days_back=EVERYTHING)

    scanned = messages.accepted(messages.message_scan(env))
    middle = scanned.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5).alias("m")).first()["m"]
    early_ids = scanned.filter(F.unix_micros("received_at") < middle).select("id")
    split = LayerStore(spark, _scratch())
    runs.ingest(split, env.join(early_ids, "id", "left_semi"), as_of, days_back=EVERYTHING)
    runs.ingest(split, env, as_of, days_back=EVERYTHING)

    raw_cols = ["message_id", "thread_id", "received_at", "subject", "html_body", "sender"]
    stg_cols = ["message_id", "sender_email", "sender_name", "recipients_to", "recipients_cc", "html_body"]
    assert _snapshot(split, "raw_emails", raw_cols) == _snapshot(whole, "raw_emails", raw_cols)
    assert _snapshot(split, "stg_emails", stg_cols) == _snapshot(whole, "stg_emails", stg_cols)
    assert whole.read("raw_emails").count() == scanned.select("id").distinct().count()


def _plain(rows):
    out = []
    for r in rows:
        out.append(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r))
    return sorted(out, key=repr)


def test_extraction_does_not_depend_on_partitioning(spark, folder):
    stg = spark.read.parquet(table_path(folder, "stg_emails")).select("message_id", "html_body")
    one = extract.package_extract(stg.repartition(1)).collect()
    many = extract.package_extract(stg.repartition(13)).collect()
    assert _plain(one) == _plain(many)


def test_counts_do_not_depend_on_shuffle_partitions(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = jobs.counts_by_type(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = jobs.counts_by_type(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def _executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_and_report_run_without_python(spark, folder):
    pkg, stg = jobs._pkg_stg(spark, folder)
    for df in (view.package_view(pkg, stg), report.report_widen(pkg, stg), report.report_fixed(pkg, stg)):
        plan = _executed_plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_view_rows_and_error_rows_make_up_the_parse_rows(spark, folder):
    pkg, stg = jobs._pkg_stg(spark, folder)
    staged = pkg.join(stg.select("message_id"), "message_id", "left_semi")
    view_rows = view.package_view(pkg, stg).count()
    error_rows = staged.filter(F.col("parse_error").isNotNull()).count()
    assert view_rows + error_rows == staged.count()


def test_restarted_dedup_stream_emits_no_id_twice(spark, folder):
    env = read_envelopes(spark, table_path(folder, "envelopes"))
    scratch = _scratch()
    landing, out, checkpoint = (os.path.join(scratch, p) for p in ("landing", "out", "checkpoint"))
    first_half = env.filter(F.xxhash64("id") % 2 == 0)
    first_half.write.parquet(landing, mode="append")
    streaming.start_dedup_stream(streaming.envelope_stream(spark, landing), out, checkpoint).awaitTermination()
    kept_first = {r.message_id for r in spark.read.parquet(out).collect()}

    env.write.parquet(landing, mode="append")  # every envelope again, redeliveries of the first half included
    streaming.start_dedup_stream(streaming.envelope_stream(spark, landing), out, checkpoint).awaitTermination()
    kept = [r.message_id for r in spark.read.parquet(out).collect()]

    accepted = {r.id for r in messages.accepted(messages.message_scan(env)).select("id").collect()}
    assert len(kept) == len(set(kept))
    assert kept_first <= set(kept) <= accepted
    assert kept_first == {r.id for r in messages.accepted(messages.message_scan(first_half)).select("id").collect()}


def test_stream_dedup_keeps_each_valid_id_in_one_batch(spark, folder):
    got = jobs.stream_dedup(spark, folder)
    env = read_envelopes(spark, table_path(folder, "envelopes"))
    expected = messages.accepted(messages.message_scan(env)).select("id").distinct().count()
    assert got.count() == got.select("message_id").distinct().count() == expected


def test_hot_thread_starts_match_a_plain_window(spark, folder):
    from pyspark.sql import Window

    pkg, stg = jobs._pkg_stg(spark, folder)
    # A third of the emails moved into one reply-all thread, some into no thread.
    bucket = F.pmod(F.xxhash64("message_id"), F.lit(6))
    skewed = stg.withColumn(
        "thread_id",
        F.when(bucket < 2, F.lit("hot-thread")).when(bucket == 2, F.lit(None).cast("string")).otherwise(F.col("thread_id")),
    )
    got = view.thread_start(pkg, skewed).select("message_id", F.col("thread_start").cast("string").alias("s"))
    rows = view.thread_start(pkg, skewed).select("message_id", "thread_id", "received_at_et")
    plain = rows.select(
        "message_id", F.min("received_at_et").over(Window.partitionBy("thread_id")).cast("string").alias("s")
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in plain.collect())
    assert rows.filter(F.col("thread_id") == "hot-thread").count() > rows.count() / 4
