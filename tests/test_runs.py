"""Load and parse runs over a layer store: bounds, idempotent reruns, repair
of interrupted loads, re-parsing, run summaries and streams. Messages here
are made up for the test."""

import base64
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from mailsift import schemas
from mailsift.operators import messages, metrics, view
from mailsift.plans import runs
from mailsift.sources.tables import LayerStore
from mailsift.streaming import ingest as streaming

UTC = dt.timezone.utc
PACKAGE = "<table><tr><th>CLOSE OUT PACKAGE REVIEW</th></tr><tr><td>Site ID:</td><td>{}</td></tr></table>"


def b64(text):
    return base64.urlsafe_b64encode(text.encode()).decode()


def envelope(mid, when, body=None, thread="t1"):
    ms = int(when.timestamp() * 1000)
    return {
        "id": mid,
        "threadId": thread,
        "labelIds": ["INBOX"],
        "internalDate": str(ms),
        "payload": {
            "mimeType": "text/html",
            "headers": [{"name": "From", "value": "Desk <desk@x.example>"}, {"name": "Subject", "value": f"Re: {mid}"}],
            "body": {"data": b64(body if body is not None else PACKAGE.format(mid))},
            "parts": None,
        },
    }


def new_store(spark):
    return LayerStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def ids(df):
    return sorted(r.message_id for r in df.select("message_id").collect())


def test_bounds(spark):
    empty = spark.createDataFrame([], schemas.RAW_EMAILS)
    as_of = dt.datetime(2026, 3, 31, 12, tzinfo=UTC)
    assert messages.load_bound(empty, as_of) == dt.datetime(2026, 3, 1, tzinfo=UTC)
    store = new_store(spark)
    env = spark.createDataFrame([envelope("a", dt.datetime(2026, 3, 10, 15, tzinfo=UTC))], schemas.ENVELOPE)
    runs.ingest(store, env, as_of)
    assert messages.load_bound(store.read("raw_emails"), as_of) == dt.datetime(2026, 3, 9, tzinfo=UTC)
    later = spark.createDataFrame(
        [envelope("b", dt.datetime(2026, 3, 9, 0, 0, 1, tzinfo=UTC)), envelope("c", dt.datetime(2026, 3, 8, 23, tzinfo=UTC))],
        schemas.ENVELOPE,
    )
    assert ids(runs.ingest(store, later, as_of).loaded) == ["b"]
    late = messages.late_arrivals(messages.message_scan(later), store.read("raw_emails"))
    assert ids(late) == ["c"]
    assert ids(runs.ingest(store, later, as_of, reprocess=True).loaded) == ["c"]


def test_rerun_changes_nothing_and_bodies_never_update(spark):
    store = new_store(spark)
    t = dt.datetime(2026, 3, 10, tzinfo=UTC)
    env = spark.createDataFrame([envelope("a", t), envelope("a", t), envelope("b", t)], schemas.ENVELOPE)
    first = runs.ingest(store, env, t)
    assert ids(first.loaded) == ["a", "b"]
    assert ids(runs.ingest(store, env, t).loaded) == []
    changed = spark.createDataFrame([envelope("a", t, body="<p>new</p>")], schemas.ENVELOPE)
    assert ids(runs.ingest(store, changed, t, reprocess=True).loaded) == []
    stored = store.read("raw_emails").filter("message_id = 'a'").first().html_body
    assert stored == PACKAGE.format("a")
    assert store.read("raw_emails").count() == 2 and store.read("stg_emails").count() == 2


def test_staging_gap_is_repaired(spark):
    store = new_store(spark)
    t = dt.datetime(2026, 3, 10, tzinfo=UTC)
    env = spark.createDataFrame([envelope("a", t), envelope("b", t)], schemas.ENVELOPE)
    scanned = messages.message_scan(env)
    raw_rows = messages.raw_flatten(scanned).withColumn("loaded_at", F.lit(t).cast("timestamp"))
    store.append("raw_emails", raw_rows)  # a load interrupted before staging
    assert ids(messages.staging_gaps(store.read("raw_emails"), store.read("stg_emails"))) == ["a", "b"]
    runs.ingest(store, env, t)
    assert ids(store.read("stg_emails")) == ["a", "b"]
    assert store.read("stg_emails").filter("sender_email = 'desk@x.example'").count() == 2


def test_parse_pending_and_reparse(spark):
    store = new_store(spark)
    t = dt.datetime(2026, 3, 10, tzinfo=UTC)
    env = spark.createDataFrame([envelope("a", t), envelope("b", t, body="<p>hello</p>")], schemas.ENVELOPE)
    runs.ingest(store, env, t)
    first = runs.parse_pending(store, parsed_at=t)
    assert {r.outcome: r.n for r in first.outcomes.collect()} == {"ok": 1, "no package header found": 1}
    again = runs.parse_pending(store, parsed_at=t)
    assert again.parsed.count() == 0
    assert ids(view.package_view(store.read("stg_package_emails"), store.read("stg_emails"))) == ["a"]

    # A rule change makes the former success fail: it leaves the view.
    later = t + dt.timedelta(days=1)
    stg = store.read("stg_emails").withColumn("html_body", F.lit("<p>gone</p>"))
    swapped = new_store(spark)
    swapped.append("stg_emails", stg)
    swapped.append("stg_package_emails", store.read("stg_package_emails"))
    runs.reparse_all(swapped, parsed_at=later)
    rows = {r.message_id: r for r in swapped.read("stg_package_emails").collect()}
    assert rows["a"].fields is None and rows["a"].parse_error == "no package header found"
    assert rows["a"].parsed_at.astimezone(UTC) == later
    assert view.package_view(swapped.read("stg_package_emails"), swapped.read("stg_emails")).count() == 0


def test_touched_and_summary(spark):
    raw = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 10, 1, tzinfo=UTC)), ("b", dt.datetime(2026, 3, 10, 2, tzinfo=UTC))],
        "message_id string, loaded_at timestamp",
    )
    pkg = spark.createDataFrame(
        [("b", dt.datetime(2026, 3, 10, 3, tzinfo=UTC)), ("c", dt.datetime(2026, 3, 10, 4, tzinfo=UTC))],
        "message_id string, parsed_at timestamp",
    )
    start, end = dt.datetime(2026, 3, 10, tzinfo=UTC), dt.datetime(2026, 3, 10, 0, 2, 5, tzinfo=UTC) + dt.timedelta(hours=5)
    touched = metrics.touched_ids(raw, pkg, start, end)
    assert touched.count() == 3
    assert metrics.duration_text(125) == "2m 5s" and metrics.duration_text(59) == "59s"


def test_nightly_run_and_stream_match_batch(spark, tmp_path):
    t = dt.datetime(2026, 3, 10, tzinfo=UTC)
    rows = [envelope(f"m{i}", t + dt.timedelta(hours=i)) for i in range(6)] + [envelope("m1", t + dt.timedelta(hours=1))]
    env = spark.createDataFrame(rows, schemas.ENVELOPE)

    batch_store = new_store(spark)
    run = runs.nightly_run(batch_store, env, as_of=t)
    summary = run.summary.first()
    assert (summary.loaded, summary.parsed, summary.touched, summary.view_rows) == (6, 6, 6, 6)

    landing = str(tmp_path / "landing")
    env.limit(3).write.parquet(landing, mode="append")
    stream_store = new_store(spark)
    checkpoint = str(tmp_path / "checkpoint")
    stream = streaming.envelope_stream(spark, landing, files_per_batch=1)
    streaming.seed_type_counts(stream_store)
    streaming.start_ingest_stream(stream_store, stream, checkpoint).awaitTermination()
    env.write.parquet(landing, mode="append")  # later arrivals, redeliveries included
    streaming.start_ingest_stream(stream_store, streaming.envelope_stream(spark, landing), checkpoint).awaitTermination()

    def snapshot(store, name):
        return sorted((r.message_id, r.html_body) for r in store.read(name).select("message_id", "html_body").collect())

    assert snapshot(stream_store, "raw_emails") == snapshot(batch_store, "raw_emails")
    assert snapshot(stream_store, "stg_emails") == snapshot(batch_store, "stg_emails")
    assert ids(stream_store.read("stg_package_emails")) == ids(batch_store.read("stg_package_emails"))
    counts = {r.package_type: r.cnt for r in streaming.current_type_counts(stream_store).collect()}
    assert counts == {"CLOSE OUT PACKAGE REVIEW": 6}


def test_replayed_batch_writes_nothing_twice(spark):
    t = dt.datetime(2026, 3, 10, tzinfo=UTC)
    env = spark.createDataFrame([envelope("a", t), envelope("b", t)], schemas.ENVELOPE)
    store = new_store(spark)
    streaming._process_batch(store, env, 0, "s")
    streaming._process_batch(store, env, 0, "s")
    assert store.read("raw_emails").count() == 2
    assert store.read("stg_package_emails").count() == 2


@pytest.mark.parametrize("layer", ["raw_emails", "stg_emails", "stg_package_emails", "type_counts"])
def test_a_batch_that_failed_before_a_write_is_completed(spark, monkeypatch, layer):
    env = spark.createDataFrame([envelope("a", dt.datetime(2026, 3, 10, tzinfo=UTC))], schemas.ENVELOPE)
    store = new_store(spark)
    append = store.append

    def failing(name, *args, **options):
        if name == layer:
            raise OSError("lost")
        return append(name, *args, **options)

    monkeypatch.setattr(store, "append", failing)
    with pytest.raises(OSError):
        streaming._process_batch(store, env, 0, "s")
    monkeypatch.setattr(store, "append", append)
    streaming._process_batch(store, env, 0, "s")
    assert [r.cnt for r in streaming.current_type_counts(store).collect()] == [1]


def test_batches_of_a_new_stream_are_not_taken_for_old_ones(spark):
    t, store = dt.datetime(2026, 3, 10, tzinfo=UTC), new_store(spark)
    for stream in ("first", "second"):
        streaming._process_batch(store, spark.createDataFrame([envelope(stream, t)], schemas.ENVELOPE), 0, stream)
    assert ids(store.read("raw_emails")) == ["first", "second"]


def test_upsert_rewrites_only_files_holding_fresh_ids(spark):
    store = new_store(spark)
    days = [dt.datetime(2026, 3, d, 9, tzinfo=UTC) for d in (10, 11, 12)]
    for i, day in enumerate(days):
        env = spark.createDataFrame([envelope(f"m{i}a", day), envelope(f"m{i}b", day, body="<p>x</p>")], schemas.ENVELOPE)
        runs.ingest(store, env, day)
        runs.parse_pending(store, parsed_at=day)
    before = {r.message_id: r for r in store.read("stg_package_emails").collect()}
    old_locations = store.locations("stg_package_emails")
    assert len(old_locations) == 3

    later = days[-1] + dt.timedelta(hours=5)
    merged = runs.upsert_since(store, dt.datetime(2026, 3, 12, tzinfo=UTC), later)
    got = {r.message_id: r for r in merged.collect()}
    assert sorted(got) == sorted(before)
    for mid, row in got.items():
        if mid.startswith("m2"):
            assert row.parsed_at.astimezone(UTC) == later
            assert (row.package_type, row.parse_error) == (before[mid].package_type, before[mid].parse_error)
        else:
            assert row == before[mid]
    locations = store.locations("stg_package_emails")
    assert locations[:2] == old_locations[:2] and old_locations[2] not in locations


def test_merge_keeps_untouched_files_of_a_touched_location(spark):
    store = new_store(spark)
    t = dt.datetime(2026, 3, 10, tzinfo=UTC)
    stored = spark.createDataFrame(
        [(f"id{i}", "CLOSE OUT", {"Site ID": str(i)}, None, None, None, t) for i in range(6)], schemas.STG_PACKAGE_EMAILS
    )
    store.append("stg_package_emails", stored.repartitionByRange(2, "message_id"))
    location = store.locations("stg_package_emails")[0]
    fresh = spark.createDataFrame(
        [("id1", None, None, None, None, "no package header found", t), ("new", "X", None, None, None, None, t)],
        schemas.STG_PACKAGE_EMAILS,
    )
    keys = spark.createDataFrame([("id1",), ("new",), ("id2",)], "message_id string")
    store.merge("stg_package_emails", fresh, keys)

    expected = {r.message_id: r for r in stored.collect() if r.message_id not in {"id1", "id2"}}
    expected.update({r.message_id: r for r in fresh.collect()})
    assert {r.message_id: r for r in store.read("stg_package_emails").collect()} == expected
    entries = store.locations("stg_package_emails")
    assert location not in entries and len(entries) == 2
    assert entries[0].startswith("file:") and "/part-" in entries[0]
