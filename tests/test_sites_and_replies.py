"""Jobs over sites, threads and whole layers, against plain-Python computations
on the stored tables, including those with NULLs and repeated keys."""

import datetime as dt
import math
import os
import statistics

import duckdb
import pytest
from pyspark.sql import functions as F

from mailsift import jobs, rules, schemas
from mailsift.functions.dates import clean_date
from mailsift.operators import extract, ordering, replies, sites
from mailsift.plans import runs

RECORD = [c for c, _ in rules.FIELD_ALIASES if c != "site_id"]


def query(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("raw_emails", "stg_emails", "stg_package_emails"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


@pytest.fixture(scope="module")
def view(spark, folder):
    """View rows, oldest first, with their canonical values and what each date text states."""
    rows = query(
        folder,
        """SELECT p.message_id, e.thread_id, e.received_at, timezone('America/New_York', e.received_at) AS et,
                  e.sender_email, p.fields, p.package_type
           FROM stg_package_emails p JOIN stg_emails e USING (message_id) WHERE p.parse_error IS NULL""",
    )
    dates = {(r.message_id, r.column_name): (r.ts, r.text) for r in jobs.date_clean(spark, folder).collect()}
    for r in rows:
        fields = r["fields"] or {}
        r["values"] = {c: next((fields[k] for k in keys if fields.get(k) is not None), None) for c, keys in rules.FIELD_ALIASES}
        r["dates"] = {c: dates.get((r["message_id"], c), (None, None)) for c in rules.DATE_COLUMNS}
    return sorted(rows, key=lambda r: (r["received_at"], r["message_id"]))


def known(row, column):
    value = row["values"][column]
    if value is None or not value.strip(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0   　"):
        return False
    return column not in rules.DATE_COLUMNS or row["dates"][column] != (None, "")


def of_sites(view):
    sites = {}
    for r in view:
        if r["values"]["site_id"] is not None:
            sites.setdefault(r["values"]["site_id"], []).append(r)
    return sites


def test_site_record_takes_each_newest_known_value(spark, folder, view):
    expected = {}
    for site, rows in of_sites(view).items():
        newest = [next((r["values"][c] for r in reversed(rows) if known(r, c)), None) for c in RECORD]
        expected[site] = (len(rows), rows[-1]["et"], *newest)
    got = {r.site_id: tuple(r)[1:] for r in jobs.site_record(spark, folder).collect()}
    assert got == expected


def test_stage_turnaround(spark, folder, view):
    cases = set()
    for site, rows in of_sites(view).items():
        for r in rows:
            for stage, start, end in rules.STAGES:
                a, b = r["dates"][start][0], r["dates"][end][0]
                if a and b:
                    cases.add((stage, site, a.date(), b.date()))
    groups = {}
    for stage, _, a, b in cases:
        groups.setdefault((stage, b.strftime("%Y-%m").rjust(7, "0")), []).append((b - a).days)
    expected = {}
    for key, days in groups.items():
        taken = sorted(d for d in days if d >= 0)
        middle = statistics.median(taken) if taken else None
        expected[key] = (len(taken), middle, taken[math.ceil(len(taken) * 9 / 10) - 1] if taken else None, len(days) - len(taken))
    got = {(r.stage, r.month): tuple(r)[2:] for r in jobs.stage_turnaround(spark, folder).collect()}
    assert got == expected


def test_open_stages(spark, folder, view):
    today = max(r["et"] for r in view).date()
    expected = set()
    for site, rows in of_sites(view).items():
        names = [next((r["values"][c] for r in reversed(rows) if known(r, c)), None) for c in ("site_name", "project_manager")]
        for stage, start, end in rules.STAGES:
            row = next((r for r in reversed(rows) if r["dates"][start][0]), None)
            if row is None or row["dates"][start][0].date() > today:
                continue
            started = row["dates"][start][0].date()
            if not any(r["dates"][end][0] and started <= r["dates"][end][0].date() <= today for r in rows):
                expected.add((site, stage, started, (today - started).days, row["message_id"], *names))
    assert {tuple(r) for r in jobs.open_stages(spark, folder).collect()} == expected


@pytest.mark.parametrize("block", [7, 100_000])
def test_field_history(spark, folder, view, block, monkeypatch):
    monkeypatch.setattr(ordering, "_BLOCK", block)
    expected = set()
    for site, rows in of_sites(view).items():
        for c in RECORD:
            periods = []
            for r in (r for r in rows if known(r, c)):
                ts = r["dates"][c][0] if c in rules.DATE_COLUMNS else None
                same = ts or r["values"][c]
                if not periods or periods[-1][0] != same:
                    periods.append((same, []))
                periods[-1][1].append(r)
            for k, (_, own) in enumerate(periods):
                until = periods[k + 1][1][0]["received_at"] if k + 1 < len(periods) else None
                expected.add((site, c, k + 1, own[-1]["values"][c], own[0]["message_id"], instant(own[0]["received_at"]), instant(until), len(own)))
    got = {(*r[:5], instant(r.valid_from), instant(r.valid_to), r.messages) for r in jobs.field_history(spark, folder).collect()}
    assert got == expected


def instant(value):
    return value and value.timestamp()


def test_date_check(spark, folder, view):
    start_of = {end: start for _, start, end in rules.STAGES}
    expected = set()
    for r in view:
        asset = r["values"]["project_id"] if r["values"]["project_id"] is not None else r["values"]["fa_code"]
        for c, (ts, text) in r["dates"].items():
            start = r["dates"][start_of[c]][0] if c in start_of else None
            problems = {
                "unreadable": ts is None and bool(text),
                "future": ts is not None and c != "cx_start" and ts.date() > r["et"].date(),
                "reversed": ts is not None and start is not None and ts.date() < start.date(),
            }
            expected |= {(r["message_id"], c, p, asset, r["values"][c]) for p, holds in problems.items() if holds}
    assert {tuple(r) for r in jobs.date_check(spark, folder).collect()} == expected


@pytest.mark.parametrize("block", [5, 100_000])
def test_first_reply(spark, folder, view, block, monkeypatch):
    monkeypatch.setattr(ordering, "_BLOCK", block)
    threads = {}
    for m in query(folder, "SELECT message_id, thread_id, received_at, sender_email FROM stg_emails ORDER BY received_at, message_id"):
        threads.setdefault(m["thread_id"], []).append(m)
    expected = set()
    for r in view:
        reply = None
        if r["thread_id"] is not None and r["sender_email"] is not None:
            later = (m for m in threads[r["thread_id"]] if m["received_at"] > r["received_at"] and m["sender_email"] is not None)
            reply = next((m for m in later if m["sender_email"].lower() != r["sender_email"].lower()), None)
        found = (reply["message_id"], reply["sender_email"], (reply["received_at"] - r["received_at"]) // dt.timedelta(seconds=1)) if reply else (None,) * 3
        expected.add((r["message_id"], r["thread_id"], r["et"], *found))
    assert {tuple(r) for r in jobs.first_reply(spark, folder).collect()} == expected


def test_quoted_packages(spark, folder, view):
    titles = {r.message_id: r.package_type_full for r in jobs.type_full(spark, folder).collect()}
    cleaned = {(r.message_id, r.key): r.normalized for r in jobs.text_normalize(spark, folder).collect()}
    first, expected = {}, set()
    for r in view:
        fields = frozenset((k, cleaned[r["message_id"], k]) for k, v in (r["fields"] or {}).items() if v is not None)
        key = (r["thread_id"], titles[r["message_id"]], fields) if r["thread_id"] is not None else r["message_id"]
        original = first.setdefault(key, r["message_id"])
        expected.add((r["message_id"], r["thread_id"], original, original != r["message_id"]))
    assert {tuple(r) for r in jobs.quoted_packages(spark, folder).collect()} == expected


def test_alias_candidates(spark, folder, view):
    clean = lambda text: " ".join(text.split())
    texts = {clean(v) for r in view for v in (r["fields"] or {}).values() if v is not None}
    read = spark.createDataFrame([(t,) for t in texts], "t string").select("t", clean_date(F.col("t")).alias("d"))
    says = {r.t: r.d.ts or r.t.lower() for r in read.collect() if r.d.ts or r.d.text}
    meaning = lambda v: None if v is None else says.get(clean(v))

    columns = [c for c in RECORD if c != "fa_code"]
    sites, matching = {}, {}
    for site, rows in of_sites(view).items():
        of_key, of_column = {}, {}
        for r in rows:
            for k, v in (r["fields"] or {}).items():
                if k not in rules.known_report_keys() and meaning(v) is not None:
                    of_key.setdefault(k, set()).add(meaning(v))
            for c in columns:
                if meaning(r["values"][c]) is not None:
                    of_column.setdefault(c, set()).add(meaning(r["values"][c]))
        for k, mine in of_key.items():
            for c, theirs in of_column.items():
                sites[k, c] = sites.get((k, c), 0) + 1
                matching[k, c] = matching.get((k, c), 0) + bool(mine & theirs)
    expected = set()
    for key in {k for k, _ in sites}:
        found = sorted((-matching[k, c] / n, -matching[k, c], c, n) for (k, c), n in sites.items() if k == key and matching[k, c])
        expected |= {(key, c, n, -m, -share, rank) for rank, (share, m, c, n) in enumerate(found, 1)}
    assert expected
    assert {tuple(r) for r in jobs.alias_candidates(spark, folder).collect()} == expected


def test_reparse_preview(spark, folder):
    items = ("package_type", "dropbox_url", "swift_url", "parse_error")

    def values(row):
        fields = {("field", k): v for k, v in (row["fields"] or {}).items() if v is not None}
        return fields | {(i, ""): row[i] for i in items if row[i] is not None}

    stored = {r["message_id"]: values(r) for r in query(folder, "SELECT * FROM stg_package_emails")}
    expected = set()
    for r in jobs.package_extract(spark, folder).collect():
        new, old = values(r.asDict()), stored.get(r.message_id)
        for item in set() if old is None else new.keys() | old.keys():
            a, b = old.get(item), new.get(item)
            if a != b:
                expected.add((r.message_id, *item, a, b, "added" if a is None else "removed" if b is None else "changed"))
    assert expected
    assert {tuple(r) for r in jobs.reparse_preview(spark, folder).collect()} == expected


def test_nothing_to_change_after_a_full_reparse(spark, folder):
    store = jobs._store(spark, folder, "reparse-preview")
    runs.reparse_all(store)
    assert extract.reparse_preview(store.read("stg_package_emails"), store.read("stg_emails")).isEmpty()


def test_staging_rebuild_settles(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    store = jobs._store(spark, folder, "rebuild-twice")
    before = {r.message_id for r in store.read("stg_emails").select("message_id").collect()}
    raw = {r.message_id for r in store.read("raw_emails").select("message_id").collect()}
    first = {r.message_id: r.change for r in runs.rebuild_staging(store).collect()}
    assert {i for i, change in first.items() if change == "added"} == raw - before
    assert set(first) == raw | before
    again = {r.change for r in runs.rebuild_staging(store).select("change").distinct().collect()}
    assert again <= {"same", "kept"}


def test_search_run_loads_only_what_matches(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    incremental = {r.message_id for r in jobs.incremental_ingest(spark, folder).collect()}
    bodies = {r.message_id: r for r in jobs.raw_flatten(spark, folder).select("message_id", "html_body", "sender").collect()}
    wanted = {i for i in incremental if rules.PROJECT_LINK_MARKER in bodies[i].html_body.lower() and "towerops.example" in bodies[i].sender.lower()}
    got = jobs.search_run(spark, folder).collect()
    assert wanted and {r.message_id for r in got} == wanted
    assert all(r.package_type is not None or r.parse_error is not None for r in got)


@pytest.mark.parametrize("job", [replies.first_reply, sites.field_history])
def test_no_window_is_read_anew_for_every_row(spark, monkeypatch, job):
    # Two mails made up for the test.
    at = dt.datetime(2024, 1, 1)
    mails = [{"message_id": m, "thread_id": "t", "sender_email": f"{m}@example.com", "received_at": at, "loaded_at": at} for m in "ab"]
    parses = [{"message_id": m, "fields": {rules.FIELD_ALIASES[0][1][0]: m}, "parsed_at": at} for m in "ab"]
    stg, pkg = (spark.createDataFrame(rows, schemas.LAYERS[n]) for n, rows in (("stg_emails", mails), ("stg_package_emails", parses)))
    plan = lambda df: df._jdf.queryExecution().toString().lower()
    plans, kind = [], type(spark.range(1))
    checkpoint = kind.checkpoint

    def recorded(df, *args, **kwargs):
        plans.append(plan(df))
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(kind, "checkpoint", recorded)
    plans.append(plan(job(pkg, stg)))
    assert any("window" in p for p in plans)
    assert not any("unboundedfollowing" in p for p in plans)
