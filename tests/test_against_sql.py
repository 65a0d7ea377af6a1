"""Jobs compared with their reference SQL (run by DuckDB) on the stored tables,
including the copy with NULLs, repeated rows and repeated keys."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift import jobs
from mailsift.operators import messages, metrics, report, view

TABLES = ("envelopes", "raw_emails", "stg_emails", "stg_package_emails")

CASES = {
    "counts_by_type": (jobs.counts_by_type, view.PACKAGES_PER_TYPE_SQL),
    "layer_counts": (jobs.layer_counts, view.LAYER_ROW_COUNTS_SQL),
    "parse_error_counts": (jobs.parse_error_counts, view.OUTCOMES_STORED_SQL),
    "parsed_ok": (jobs.parsed_ok, view.SUCCESSFUL_PARSES_SQL),
    "package_email_join": (jobs.package_email_join, view.PARSES_WITH_EMAIL_SQL),
    "field_aliases": (jobs.field_aliases, view.CANONICAL_FIELDS_SQL),
    "type_full": (jobs.type_full, view.TYPE_TITLES_SQL),
    "package_kind": (jobs.package_kind, view.TYPE_KINDS_SQL),
    "stale_legacy_types": (jobs.stale_legacy_types, view.LEGACY_CODED_PARSES_SQL),
    "eastern_time": (jobs.eastern_time, view.NEW_YORK_TIMES_SQL),
    "clean_subject": (jobs.clean_subject, view.DISPLAY_SUBJECTS_SQL),
    "package_view": (jobs.package_view, view.PACKAGE_VIEW_SQL),
    "view_with_fields": (jobs.view_with_fields, view.VIEW_FIELDS_SQL),
    "thread_start": (jobs.thread_start, view.THREAD_STARTS_SQL),
    "report_order": (jobs.report_order, view.REPORT_POSITIONS_SQL),
    "view_order": (jobs.view_order, view.VIEW_POSITIONS_SQL),
    "thread_first": (jobs.thread_first, view.THREAD_FIRSTS_SQL),
    "site_latest_package": (jobs.site_latest_package, view.SITE_LATEST_SQL),
    "fa_code_project_id_overlap": (jobs.fa_code_project_id_overlap, view.FA_CODE_WITH_PROJECT_ID_SQL),
    "layer_scan": (jobs.layer_scan, messages.RAW_IDS_SQL),
    "staging_gaps": (jobs.staging_gaps, messages.UNSTAGED_RAW_SQL),
    "new_messages": (jobs.new_messages, messages.UNSTORED_EXPORT_IDS_SQL),
    "pending_parse": (jobs.pending_parse, messages.UNPARSED_STAGED_SQL),
    "high_water_mark": (jobs.high_water_mark, messages.NEWEST_STORED_SQL),
    "received_time": (jobs.received_time, messages.RECEIVE_INSTANTS_SQL),
    "duplicate_deliveries": (jobs.duplicate_deliveries, messages.REDELIVERIES_SQL),
    "load_order": (jobs.load_order, messages.APPEND_POSITIONS_SQL),
    "late_arrivals": (jobs.late_arrivals, messages.BEFORE_BOUND_SQL),
    "incremental_window": (jobs.incremental_window, messages.WINDOW_ROWS_SQL),
    "ingest_stats": (jobs.ingest_stats, messages.LOAD_COUNTS_SQL),
    "result_cap": (jobs.result_cap, messages.NEWEST_INBOX_HITS_SQL),
    "message_scan": (jobs.message_scan, messages.SCAN_ROWS_SQL),
    "header_map": (jobs.header_map, messages.LAST_HEADER_VALUES_SQL),
    "extra_key_usage": (jobs.extra_key_usage, report.EXTRA_KEY_MONTHS_SQL),
    "alias_conflicts": (jobs.alias_conflicts, view.ALIAS_DISAGREEMENTS_SQL),
    "extra_keys": (jobs.extra_keys, report.EXTRA_KEY_FIRSTS_SQL),
    "touched_ids": (jobs.touched_ids, metrics.LAST_DAY_TOUCHED_SQL),
    "run_summary": (jobs.run_summary, metrics.LAST_DAY_SUMMARY_SQL),
}


def _plain(value):
    if isinstance(value, dict):
        return tuple(sorted((k, _plain(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df, columns):
    exprs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, T.TimestampNTZType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        exprs.append(c.alias(field.name))
    rows = df.select(*exprs).select(*columns).collect()
    return sorted((_plain(tuple(r)) for r in rows), key=repr)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    selects = []
    for name, kind in zip(rel.columns, rel.types):
        kind = str(kind)
        if kind == "TIMESTAMP WITH TIME ZONE":
            selects.append(f'epoch_us("{name}") AS "{name}"')
        elif kind == "TIMESTAMP":
            selects.append(f"strftime(\"{name}\", '%Y-%m-%d %H:%M:%S.%f') AS \"{name}\"")
        else:
            selects.append(f'"{name}"')
    out = con.sql(f"SELECT {', '.join(selects)} FROM ({sql})")
    return list(rel.columns), sorted((_plain(tuple(r)) for r in out.fetchall()), key=repr)


# Jobs free to use any one copy of a redelivered id; copies differ only in
# the odd-rows tables, so these are compared on the regular tables alone.
ANY_COPY = {"header_map"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    if name in ANY_COPY and os.path.basename(folder) == "odd":
        pytest.skip("copies of an id differ here and the job may use any one")
    job, sql = CASES[name]
    columns, expected = duckdb_rows(folder, sql)
    got = spark_rows(job(spark, folder), columns)
    assert len(got) == len(expected)
    assert got == expected


def test_timestamps_are_session_zone_independent(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    before = spark_rows(jobs.eastern_time(spark, folder), ["message_id", "received_at_et", "parsed_at_et"])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = spark_rows(jobs.eastern_time(spark, folder), ["message_id", "received_at_et", "parsed_at_et"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert before == after
