"""Mail at the edges: deep MIME trees, quoted addresses, far dates, long reply
chains, and reports whose text holds line breaks. All of it is made up."""

import base64
import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from mailsift import schemas
from mailsift.functions.envelope import address_list, split_sender
from mailsift.operators import messages, report
from mailsift.plans import runs
from mailsift.sources.tables import LayerStore

UTC = dt.timezone.utc


def envelope(mid, date="1767225600000", body="hello", depth=0, headers=()):
    data = base64.urlsafe_b64encode(body.encode()).decode()
    part = {"mimeType": "text/html", "body": {"data": data}}
    for _ in range(depth):
        part = {"mimeType": "multipart/mixed", "parts": [part]}
    payload = (part["mimeType"], list(headers), (part.get("body", {}).get("data"),), [json.dumps(p) for p in part.get("parts", [])])
    return (mid, mid, ["INBOX"], date, payload)


def envelopes(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.ENVELOPE)


def new_store(spark, folder="store"):
    return LayerStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), folder))


def test_bodies_at_any_depth_are_selected_decoded_and_stored(spark):
    mail = envelopes(spark, *[envelope(f"m{d}", body=f"body {d}", depth=d) for d in (0, 1, 13, 40, 200)])
    expected = {f"m{d}": f"body {d}" for d in (0, 1, 13, 40, 200)}
    assert {r.message_id: r.body for r in messages.body_select(mail).collect()} == expected
    assert {r.message_id: r.text for r in messages.body_decode(mail).collect()} == expected
    store = new_store(spark)
    runs.ingest(store, mail, dt.datetime(2026, 1, 2, tzinfo=UTC))
    assert {r.message_id: r.html_body for r in store.read("raw_emails").collect()} == expected


def test_addresses_in_quotes_and_folded_headers(spark):
    cases = {
        'x@e.com, "a > b" <c@d.com>': ["x@e.com", "c@d.com"],
        '"Tom <home>" <tom@x.com>': ["tom@x.com"],
        '"Last, First" <a@b.c>,,b@b.c ,\r\n <c@b.c>': ["a@b.c", "b@b.c", "c@b.c"],
        'open " quote, z@z.z': ['open " quote', "z@z.z"],
        "": [],
    }
    df = spark.createDataFrame([(k,) for k in cases], "h string").select("h", address_list(F.col("h")).alias("a"))
    assert {r.h: r.a for r in df.collect()} == cases
    many = ", ".join(f'"N, {i}" <n{i}@x.com>' for i in range(20_000))
    assert spark.createDataFrame([(many,)], "h string").select(F.size(address_list(F.col("h")))).first()[0] == 20_000
    folded = spark.createDataFrame([("A long\r\n name <a@b.c>",)], "h string").select(split_sender(F.col("h")).alias("s")).first().s
    assert (folded.sender_name, folded.sender_email) == ("A long name", "a@b.c")


def test_far_dates_are_read_and_impossible_ones_named(spark):
    mail = envelopes(spark, envelope("far", "253402300800000"), envelope("never", "9" * 18), envelope("text", "soon"))
    got = messages.message_scan(mail).select("id", "reject_reason", F.unix_millis("received_at").alias("ms")).collect()
    assert {r.id: (r.reject_reason, r.ms) for r in got} == {
        "far": (None, 253402300800000),
        "never": ("internalDate out of range", None),
        "text": ("bad internalDate", None),
    }


def test_a_rerun_changes_no_layer_and_keeps_rejects_whole(spark):
    mail = envelopes(spark, envelope("good"), envelope("bad", "soon", body="kept"))
    store = new_store(spark)
    for _ in range(2):
        runs.ingest(store, mail, dt.datetime(2026, 1, 2, tzinfo=UTC))
    assert {name: store.version(name) for name in ("raw_emails", "stg_emails", "quarantine")} == {"raw_emails": 0, "stg_emails": 0, "quarantine": 0}
    kept = store.read("quarantine").select(F.from_json("envelope", schemas.ENVELOPE).alias("e")).select("e.*")
    assert kept.collect() == mail.filter("id = 'bad'").collect()


def test_an_upsert_under_a_folder_with_a_space_keeps_ids_unique(spark):
    store, t = new_store(spark, "my store"), dt.datetime(2026, 1, 2, tzinfo=UTC)
    rows = lambda kind: spark.createDataFrame([("a", kind, None, None, None, None, t)], schemas.STG_PACKAGE_EMAILS)
    store.append("stg_package_emails", rows("OLD"))
    store.merge("stg_package_emails", rows("NEW"), rows("NEW"))
    assert [r.package_type for r in store.read("stg_package_emails").collect()] == ["NEW"]


def test_nightly_run_takes_search_conditions_and_keeps_its_summary(spark):
    mail = envelopes(spark, envelope("a", body="alpha"), envelope("b", body="beta"))
    store = new_store(spark)
    run = runs.nightly_run(store, mail, as_of=dt.datetime(2026, 1, 2, tzinfo=UTC), keyword="ALPHA")
    assert [r.message_id for r in store.read("raw_emails").collect()] == ["a"]
    assert (run.parse.succeeded, run.parse.failed) == (0, 1)
    assert store.read("run_summaries").select("loaded", "parsed").collect() == [(1, 1)]


def test_reports_survive_the_round_trip_with_many_extra_columns(spark, small_tables):
    subjects = ['two\nlines', ' "quoted" \\ text ', "plain"]
    t = dt.datetime(2026, 1, 2, tzinfo=UTC)
    stg = spark.createDataFrame([(str(i), "t", "a@b.c", None, [], [], s, t, "", t) for i, s in enumerate(subjects)], schemas.STG_EMAILS)
    fields = {f"Extra {k}": f" v\n{k} " for k in range(2100)} | {"Site ID": "7"}
    pkg = spark.createDataFrame([(str(i), "CLOSE OUT", fields, None, None, None, t) for i in range(3)], schemas.STG_PACKAGE_EMAILS)
    path = report.report_export(pkg, stg, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report"))
    written, wide = report.read_report(spark, path), report.report_widen(pkg, stg)
    assert len(wide.columns) > 2100 and written.columns == wide.columns
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, wide.collect()))
