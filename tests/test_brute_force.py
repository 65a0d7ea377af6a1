"""Jobs without reference SQL, checked against plain-Python computations on
the stored sf0.01 tables, against laws, or against held-out accuracy."""

import datetime as dt
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from mailsift import jobs, rules, schemas
from mailsift.functions.dates import clean_date
from mailsift.operators import classify


@pytest.fixture(scope="module")
def folder(tables_root):
    return os.path.join(tables_root, "sf0.01")


def _rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("envelopes", "raw_emails", "stg_emails", "stg_package_emails"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def _view_rows(folder):
    return _rows(
        folder,
        """SELECT p.message_id, e.thread_id, e.received_at, timezone('America/New_York', e.received_at) AS et, p.fields
           FROM stg_package_emails p JOIN stg_emails e USING (message_id) WHERE p.parse_error IS NULL""",
    )


def test_extra_keys_brute_force(spark, folder):
    rows = _view_rows(folder)
    start = {}
    for r in rows:
        start[r["thread_id"]] = min(start.get(r["thread_id"], r["et"]), r["et"])
    rows.sort(key=lambda r: (start[r["thread_id"]], r["thread_id"] is None, r["thread_id"] or "", r["et"], r["message_id"]))
    known = set(rules.known_report_keys())
    order, first, counts = [], {}, {}
    for r in rows:
        keys = sorted((r["fields"] or {}).keys(), key=lambda k: (len(k.encode()), k.encode()))
        for k in keys:
            if k in known:
                continue
            counts[k] = counts.get(k, 0) + 1
            if k not in first:
                first[k] = r["message_id"]
                order.append(k)
    got = sorted((r.key, r.first_message_id, r.messages, r.position) for r in jobs.extra_keys(spark, folder).collect())
    expected = sorted((k, first[k], counts[k], i + 1) for i, k in enumerate(order))
    assert got == expected


def test_report_values_keep_placeholders_in_extra_columns(spark, folder):
    values = {(r.message_id, r.column): r.display for r in jobs.report_values(spark, folder).collect()}
    fields = {r["message_id"]: r["fields"] or {} for r in _view_rows(folder)}
    known = set(rules.known_report_keys())
    checked = 0
    for (mid, column), shown in values.items():
        if column in rules.DATE_COLUMNS or column in known:
            continue
        raw = fields[mid][column]
        if raw in ("N/A", "TBD", "--"):
            assert shown == raw
            checked += 1
    for (mid, column), shown in values.items():
        if column == "cx_start" and shown == "":
            checked += 1
    assert checked > 0


def test_thread_reconstruct_brute_force(spark, folder):
    raw = _rows(folder, "SELECT message_id, headers FROM raw_emails")
    parent = {r["message_id"]: r["message_id"] for r in raw}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_id = {}
    for r in raw:
        mid_header = (r["headers"] or {}).get("Message-ID")
        if mid_header is not None:
            by_id.setdefault(mid_header, []).append(r["message_id"])
    for r in raw:
        h = r["headers"] or {}
        text = (h.get("In-Reply-To") or "") + "\n" + (h.get("References") or "")
        for token, targets in by_id.items():
            if token in text:
                for t in targets:
                    a, b = find(r["message_id"]), find(t)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    members = {}
    for m in parent:
        members.setdefault(find(m), []).append(m)
    expected = sorted((m, min(ms), len(ms)) for ms in members.values() for m in ms)
    got = sorted((r.message_id, r.conversation, r.size) for r in jobs.thread_reconstruct(spark, folder).collect())
    assert got == expected


def test_alias_conflicts_brute_force(spark, folder):
    expected = set()
    for r in _view_rows(folder):
        f = r["fields"] or {}
        for column, keys in rules.FIELD_ALIASES:
            present = [(k, f[k]) for k in keys if f.get(k) is not None]
            if len(present) < 2:
                continue
            wk, wv = present[0]
            for k, v in present[1:]:
                if v != wv:
                    expected.add((r["message_id"], column, wk, wv, k, v))
    got = {tuple(r) for r in jobs.alias_conflicts(spark, folder).collect()}
    assert got == expected


def test_kind_from_subject_holdout_accuracy(spark, folder):
    pkg, stg = jobs._pkg_stg(spark, folder)
    assert classify.holdout_accuracy(pkg, stg, seed=7) >= 0.85
    scored = jobs.kind_from_subject(spark, folder)
    assert scored.filter(~F.col("predicted_kind").isin(list(rules.PACKAGE_KINDS))).count() == 0
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_approx_distinct_sites_within_bound(spark, folder):
    view = jobs.package_view(spark, folder)
    exact = {r.package_kind: r.n for r in view.filter("site_id IS NOT NULL").groupBy("package_kind").agg(F.count_distinct("site_id").alias("n")).collect()}
    got = {r.package_kind: r.sites for r in jobs.approx_distinct_sites_by_kind(spark, folder).collect()}
    assert set(got) == set(exact)
    for kind, n in exact.items():
        assert abs(got[kind] - n) <= 0.05 * n


def test_json_columns_round_trip(spark, folder):
    out = jobs.json_columns(spark, folder).join(
        jobs._layer(spark, folder, "raw_emails").select("message_id", "recipients", "headers", "labels"), "message_id"
    )
    back = out.select(
        F.to_json(F.from_json("recipients_json", "struct<to:string,cc:string,bcc:string>")).eqNullSafe(
            F.to_json("recipients")
        ).alias("r"),
        F.to_json(F.array_sort(F.map_entries(F.from_json("headers_json", "map<string,string>")))).eqNullSafe(
            F.to_json(F.array_sort(F.map_entries("headers")))
        ).alias("h"),
        F.to_json(F.from_json("labels_json", "array<string>")).eqNullSafe(F.to_json("labels")).alias("l"),
    )
    assert back.filter(~(F.col("r") & F.col("h") & F.col("l"))).count() == 0


def test_text_normalize_is_idempotent(spark, folder):
    from mailsift.functions.text import normalize_ws

    df = jobs.text_normalize(spark, folder)
    assert df.filter(normalize_ws(F.col("normalized")) != F.col("normalized")).count() == 0


def test_stream_dedup_keeps_one_row_per_id(spark, folder):
    expected = _rows(
        folder,
        r"""SELECT count(DISTINCT id) AS n FROM envelopes
            WHERE (internalDate IS NULL OR regexp_full_match(internalDate, '\s*[+-]?[0-9]+\s*'))
              AND NOT COALESCE(list_bool_or([NOT json_valid(p) OR json_type(p::JSON) <> 'OBJECT' FOR p IN payload.parts]), false)""",
    )[0]["n"]
    got = jobs.stream_dedup(spark, folder)
    assert got.count() == got.select("message_id").distinct().count() == expected


def test_streams_read_an_export_of_several_part_files(spark, tmp_path):
    # Envelopes made up for the test.
    rows = [{"id": f"m{n % 7}", "internalDate": "1700000000000"} for n in range(10)]
    spark.createDataFrame(rows, schemas.ENVELOPE).repartition(3).write.parquet(f"{tmp_path}/envelopes.parquet")
    assert sorted(r.message_id for r in jobs.stream_dedup(spark, str(tmp_path)).collect()) == [f"m{n}" for n in range(7)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fixed_report_is_the_widened_report_without_extras(spark, tables_root, name):
    folder = os.path.join(tables_root, name)
    fixed = jobs.report_fixed(spark, folder)
    wide = jobs.report_widen(spark, folder)
    assert fixed.columns == wide.columns[: len(fixed.columns)]
    assert len(fixed.columns) == 44
    assert [tuple(r) for r in fixed.collect()] == [tuple(r) for r in wide.select(*fixed.columns).collect()]
    assert all(v is not None for r in fixed.collect() for v in r)


def _micros(df, *columns):
    return df.select(*[F.unix_micros(c).alias(c) if c in ("received_at", "loaded_at") else F.col(c) for c in columns])


def test_staging_insert_copies_raw_rows_staging_lacks(spark, folder):
    expected = _rows(
        folder,
        """SELECT message_id, thread_id, subject, epoch_us(received_at) AS received_at, html_body,
                  epoch_us(loaded_at) AS loaded_at
           FROM raw_emails WHERE message_id NOT IN (SELECT message_id FROM stg_emails)""",
    )
    columns = ["message_id", "thread_id", "subject", "received_at", "html_body", "loaded_at"]
    got = _micros(jobs.staging_insert_new(spark, folder), *columns).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r[c] for c in columns) for r in expected)
    senders = {r.message_id: (r.sender_email, r.sender_name) for r in jobs.sender_split(spark, folder).collect()}
    for r in jobs.staging_insert_new(spark, folder).collect():
        assert r.recipients_to is not None and r.recipients_cc is not None
        if r.message_id in senders:
            assert (r.sender_email, r.sender_name) == senders[r.message_id]


def test_raw_insert_adds_each_unstored_accepted_id_once(spark, folder):
    got = jobs.raw_insert_new(spark, folder)
    columns = ["message_id", "thread_id", "subject", "received_at", "html_body"]
    rows = _micros(got, *columns).collect()
    ids = [r.message_id for r in rows]
    load = {r.message_id for r in jobs.load_order(spark, folder).select("message_id").collect()}
    assert len(ids) == len(set(ids)) and set(ids) == load
    flat = {tuple(r) for r in _micros(jobs.raw_flatten(spark, folder), *columns).collect()}
    assert {tuple(r) for r in rows} <= flat
    assert got.filter(F.col("loaded_at").isNull()).count() == 0


def test_stored_body_drift_brute_force(spark, folder):
    stored = {r["message_id"]: r["html_body"] for r in _rows(folder, "SELECT message_id, html_body FROM raw_emails")}
    exported = {r.message_id: r.body for r in jobs.body_select(spark, folder).collect()}
    expected = sorted(
        (m, len(stored[m]) if stored[m] is not None else None, len(body) if body is not None else None)
        for m, body in exported.items()
        if m in stored and body != stored[m]
    )
    got = sorted(tuple(r) for r in jobs.stored_body_drift(spark, folder).collect())
    assert got == expected


def test_parse_stats_counts_the_pending_outcomes(spark, folder):
    pending = {r.message_id for r in jobs.pending_parse(spark, folder).select("message_id").collect()}
    outcomes = {}
    for r in jobs.package_extract(spark, folder).select("message_id", "parse_error").collect():
        if r.message_id in pending:
            key = r.parse_error or "ok"
            outcomes[key] = outcomes.get(key, 0) + 1
    got = {r.outcome: r.n for r in jobs.parse_stats(spark, folder).collect()}
    assert got == outcomes
    assert sum(got.values()) == len(pending)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_exported_report_reads_back_as_the_report(spark, tables_root, name):
    folder = os.path.join(tables_root, name)
    exported = jobs.report_export(spark, folder)
    wide = jobs.report_widen(spark, folder)
    assert exported.columns == wide.columns
    assert sorted(tuple(r) for r in exported.collect()) == sorted(tuple(r) for r in wide.collect())


def _written(t: dt.datetime) -> list[str]:
    """Accepted ways to write a date, and a date with a time."""
    year, hour, half = str(t.year), t.hour % 12 or 12, "PM" if t.hour >= 12 else "AM"
    days = [f"{t.month}/{t.day}/{year}", f"{t.month:02}-{t.day:02}-{year}", f" {t.month} / {t.day}/{year[:2]} {year[2:]}", f"{t.month}/{t.day:02}/{year[2:]}"]
    if (t.hour, t.minute) == (0, 0):
        return days
    return [f"{day}{gap}{hour}:{t.minute:02} {h}" for day in days for gap in (" ", "   ") for h in (half, half.lower())]


def test_known_dates_are_read_in_every_form(spark):
    known = [dt.datetime(2024, 2, 29), dt.datetime(2026, 12, 31, 23, 59), dt.datetime(2001, 1, 2, 0, 5), dt.datetime(2068, 10, 11, 12, 30), dt.datetime(1969, 7, 20)]
    rows = [(text, t) for t in known for text in _written(t)]
    got = spark.createDataFrame(rows, "v string, t timestamp_ntz").select("v", "t", clean_date(F.col("v")).alias("d")).collect()
    assert [(r.v, r.d.ts, r.d.text) for r in got] == [(r.v, r.t, None) for r in got]


def test_other_values_are_blanked_or_kept(spark):
    blank = ["N/A", " -- ", "", "3:05", "12:30:10 pm", "9:15AM"]
    kept = ["2/30/2024", "2024-01-02", "13/1/2024", "1-2-24", "1/2/2024 13:05 PM", "1/2/2024 3:05:07 PM", "next week", "1/2-2024", "1/2/202"]
    got = spark.createDataFrame([(v,) for v in blank + kept], "v string").select("v", clean_date(F.col("v")).alias("d")).collect()
    assert [(r.v, r.d.ts, r.d.text) for r in got] == [(v, None, "") for v in blank] + [(v, None, v) for v in kept]
