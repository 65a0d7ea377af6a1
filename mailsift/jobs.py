"""Runnable jobs over a folder of tables (one Parquet file per table:
``envelopes``, ``raw_emails``, ``stg_emails``, ``stg_package_emails``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Read-only
jobs compute from the tables directly. Jobs that load, parse or rebuild work
on a fresh layer store in the cluster's shared checkpoint folder, seeded with
the given tables (they are never modified), and return what they wrote.

Parameters that a scheduled run takes from the clock (``as_of``, run times)
default to values derived from the data: ``as_of`` is the newest receive time
in the export, and a run window is the last day of stored activity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift import rules
from mailsift.functions.envelope import received_at
from mailsift.operators import classify, extract, messages, metrics, replies, report, sites, threads, view
from mailsift.plans import runs
from mailsift.sources.files import is_folder, new_run_dir
from mailsift.sources.tables import LayerStore, read_envelopes, read_layer, spread_rows, table_path
from mailsift.streaming import ingest as streaming

LAYER_NAMES = ("raw_emails", "stg_emails", "stg_package_emails")


def _layer(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_layer(spark, table_path(tables_dir, name), name)


def _layers(spark: SparkSession, tables_dir: str):
    return tuple(_layer(spark, tables_dir, n) for n in LAYER_NAMES)


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelopes(spark, table_path(tables_dir, "envelopes"))


def _scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.message_scan(_envelopes(spark, tables_dir))


def _store(spark: SparkSession, tables_dir: str, label: str) -> LayerStore:
    seeds = {n: table_path(tables_dir, n) for n in LAYER_NAMES}
    return LayerStore.seeded(spark, new_run_dir(spark, label), seeds)


def export_time(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """Newest valid receive instant in the export: the default ``as_of``."""
    env = _envelopes(spark, tables_dir)
    micros = env.agg(F.unix_micros(F.max(received_at(F.col("internalDate")))).alias("m")).first()["m"]
    if micros is None:
        return dt.datetime.now(dt.timezone.utc)
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def last_activity_window(spark: SparkSession, tables_dir: str) -> tuple[dt.datetime, dt.datetime]:
    """The day of stored activity ending at the newest load or parse time."""
    raw, _, pkg = _layers(spark, tables_dir)
    a = raw.agg(F.unix_micros(F.max("loaded_at")).alias("m")).first()["m"]
    b = pkg.agg(F.unix_micros(F.max("parsed_at")).alias("m")).first()["m"]
    newest = max([m for m in (a, b) if m is not None], default=0)
    end = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=newest)
    return end - dt.timedelta(days=1), end


# ---------------------------------------------------------------- envelopes


def message_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the export with the declared schema; rejects go to quarantine."""
    scanned = _scanned(spark, tables_dir)
    store = LayerStore(spark, new_run_dir(spark, "scan"))
    runs.quarantine(store, scanned, runs.utc_now())
    return messages.scan_summary(scanned)


def received_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receive instant and validity of each exported id (earliest valid copy wins)."""
    return messages.received_time(_envelopes(spark, tables_dir))


def header_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level headers of each exported message as name/value rows, the last duplicate winning."""
    return messages.header_map(_envelopes(spark, tables_dir))


def body_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every MIME part with data, decoded from base64url to text."""
    return messages.body_decode(_envelopes(spark, tables_dir))


def body_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The body each message is stored with: first HTML part, else first plain part, else ''."""
    return messages.body_select(_envelopes(spark, tables_dir))


def sender_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name and address split out of each message's From header."""
    return messages.sender_split(_envelopes(spark, tables_dir))


def recipient_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """To and Cc headers of each message as address arrays."""
    return messages.recipient_lists(_envelopes(spark, tables_dir))


def raw_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported envelopes as raw-layer rows: headers map, verbatim recipients, selected body."""
    return messages.raw_flatten(_scanned(spark, tables_dir))


def staging_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported envelopes as staging rows: split sender, address arrays, no Bcc or headers."""
    return messages.staging_normalize(_scanned(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the export holds more than once, whether the copies are identical, and how many label sets they carry."""
    return messages.duplicate_deliveries(_envelopes(spark, tables_dir))


def message_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default mailbox search: every accepted message in the inbox."""
    return messages.message_search(_scanned(spark, tables_dir))


def result_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest hits of the default mailbox search, capped at the default result count, ranked newest first."""
    return messages.result_cap(messages.message_search(_scanned(spark, tables_dir)), None)


# ---------------------------------------------------------------- export vs stored layers


def layer_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids stored in the raw layer: the known set an incremental load skips."""
    return messages.layer_ids(_layer(spark, tables_dir, "raw_emails"))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored receive time and the lower bound the next incremental load uses."""
    return messages.high_water_mark(_layer(spark, tables_dir, "raw_emails"))


def incremental_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted envelope rows at or after the incremental load's lower bound."""
    raw = _layer(spark, tables_dir, "raw_emails")
    bound = messages.load_bound(raw, export_time(spark, tables_dir))
    rows = messages.incremental_window(_scanned(spark, tables_dir), bound)
    return rows.select(F.col("id").alias("message_id"), "received_at", "bound")


def ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of what an incremental load sees: known, matched, new and stored ids, rejects, new time range."""
    raw = _layer(spark, tables_dir, "raw_emails")
    bound = messages.load_bound(raw, export_time(spark, tables_dir))
    return metrics.ingest_stats(_scanned(spark, tables_dir), raw, bound)


def new_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported ids not stored in the raw layer yet, with their number of copies."""
    return messages.new_messages(_envelopes(spark, tables_dir), _layer(spark, tables_dir, "raw_emails"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unstored messages dated before the next load's bound, which only a reprocess run picks up."""
    return messages.late_arrivals(_scanned(spark, tables_dir), _layer(spark, tables_dir, "raw_emails"))


def load_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unstored messages numbered oldest first: the order they are appended in."""
    return messages.load_order(_scanned(spark, tables_dir), _layer(spark, tables_dir, "raw_emails"))


def stored_body_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages whose exported body now differs from the stored one (stored rows are never updated)."""
    return messages.stored_body_drift(_scanned(spark, tables_dir), _layer(spark, tables_dir, "raw_emails"))


def staging_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages that the staging layer lacks, left by an interrupted load."""
    raw, stg, _ = _layers(spark, tables_dir)
    return messages.staging_gaps(raw, stg)


def raw_insert_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every accepted, unstored export message to the raw layer."""
    store = _store(spark, tables_dir, "raw-insert")
    known = store.read("raw_emails").select(F.col("message_id").alias("id"))
    fresh = messages.accepted(_scanned(spark, tables_dir)).join(known, "id", "left_anti")
    rows = messages.raw_flatten(fresh).dropDuplicates(["message_id"])
    return store.append("raw_emails", rows.withColumn("loaded_at", F.lit(runs.utc_now()).cast("timestamp")))


def staging_insert_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append staging rows for every raw message staging lacks."""
    return runs.repair_staging(_store(spark, tables_dir, "stg-insert"))


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run an incremental load into a copy of the layers; the ids it added, with thread, time and subject."""
    store = _store(spark, tables_dir, "ingest")
    return runs.ingest(store, _envelopes(spark, tables_dir), export_time(spark, tables_dir)).loaded


def reprocess_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a backfill load over the whole look-back window, then re-parse everything; the ids it added."""
    store = _store(spark, tables_dir, "backfill")
    result = runs.ingest(store, _envelopes(spark, tables_dir), export_time(spark, tables_dir), reprocess=True)
    runs.reparse_all(store)
    return result.loaded.select("message_id", "received_at")


# ---------------------------------------------------------------- extraction


def _stg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _layer(spark, tables_dir, "stg_emails")


def _bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_rows(_stg(spark, tables_dir).select("message_id", "html_body"))


def package_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package type, fields map, links and error reason extracted from every staged body."""
    return extract.package_extract(_bodies(spark, tables_dir))


def visible_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table cell of each body as a reader sees it, hidden tiny-font spans removed."""
    return extract.visible_text(_bodies(spark, tables_dir))


def header_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The package header cell found in each body (NULL when there is none)."""
    return extract.header_detect(_bodies(spark, tables_dir))


def title_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package title derived from each body's header cell."""
    return extract.title_normalize(_bodies(spark, tables_dir))


def table_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and direct cells of the package table around each header cell."""
    return extract.table_cells(_bodies(spark, tables_dir))


def label_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label cells of each package table with their cleaned label and a section-heading flag."""
    return extract.label_clean(_bodies(spark, tables_dir))


def label_value_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label/value pairs of each package table, numbered in reading order."""
    return extract.label_value_pairs(_bodies(spark, tables_dir))


def field_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first pair of each distinct label per email: the entries of its fields map."""
    return extract.field_map(_bodies(spark, tables_dir))


def link_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first download link and first project link in each package table."""
    return extract.link_pick(_bodies(spark, tables_dir))


def parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why extraction failed for each staged body (NULL on success)."""
    return extract.parse_errors(_bodies(spark, tables_dir))


def reparse_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a full re-parse would change in the stored results; nothing is written."""
    return extract.reparse_preview(_layer(spark, tables_dir, "stg_package_emails"), _bodies(spark, tables_dir))


# ---------------------------------------------------------------- parse runs


def pending_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged emails without a parse row, which the next parse run extracts."""
    _, stg, pkg = _layers(spark, tables_dir)
    return messages.pending_parse(stg, pkg)


def parse_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of a parse run over the pending emails (nothing written)."""
    _, stg, pkg = _layers(spark, tables_dir)
    pending = stg.join(pkg.select("message_id"), "message_id", "left_anti")
    return metrics.outcome_counts(extract.package_extract(pending))


def incremental_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a parse of pending emails into a copy of the layers; the rows it stored."""
    result = runs.parse_pending(_store(spark, tables_dir, "parse"))
    return result.parsed.select("message_id", "received_at")


def full_reparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-extract every staged email and rebuild the parse table in a copy of the layers; the new rows."""
    store = _store(spark, tables_dir, "reparse")
    runs.reparse_all(store)
    return store.read("stg_package_emails")


def package_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-extract emails received since the day before the newest staged one."""
    store = _store(spark, tables_dir, "upsert")
    since = messages.load_bound(store.read("stg_emails"), export_time(spark, tables_dir))
    return runs.upsert_since(store, since, runs.utc_now())


def parse_only_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run only the parse stage (pending emails) in a copy of the layers; the rows it parsed."""
    store = _store(spark, tables_dir, "parse-only")
    run = runs.nightly_run(store, None, parse_only=True)
    return run.parse.parsed.select("message_id", "parse_error")


def nightly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scheduled load, parse and summary in a copy of the layers; the one-row run summary."""
    store = _store(spark, tables_dir, "nightly")
    run = runs.nightly_run(store, _envelopes(spark, tables_dir), as_of=export_time(spark, tables_dir))
    return run.summary.drop("duration_text", "touched_text")


def search_run(
    spark: SparkSession, tables_dir: str, keyword: str = rules.PROJECT_LINK_MARKER, from_addr: str = "towerops.example"
) -> DataFrame:
    """Run the scheduled job for one mailbox search in a copy of the layers; what each newly loaded message turned out to be."""
    store = _store(spark, tables_dir, "search")
    as_of = export_time(spark, tables_dir)
    run = runs.nightly_run(store, _envelopes(spark, tables_dir), as_of=as_of, keyword=keyword, from_addr=from_addr)
    parsed = run.parse.parsed.select("message_id", "package_type", "parse_error")
    return run.ingest.loaded.select("message_id", "received_at", "subject").join(parsed, "message_id", "left")


def staging_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the staging layer from the raw layer in a copy of the layers; the new rows and what changed."""
    return runs.rebuild_staging(_store(spark, tables_dir, "stg-rebuild"))


# ---------------------------------------------------------------- view and reports


def _pkg_stg(spark: SparkSession, tables_dir: str):
    return _layer(spark, tables_dir, "stg_package_emails"), _stg(spark, tables_dir)


def counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successfully parsed package emails per package type, largest first."""
    return view.counts_by_type(*_pkg_stg(spark, tables_dir))


def package_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 49-column package view: one row per successful parse with a staged email."""
    return view.publish_view(*_pkg_stg(spark, tables_dir))


def parsed_ok(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse rows without an error."""
    return view.parsed_ok(_layer(spark, tables_dir, "stg_package_emails"))


def package_email_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse rows joined to their staged email's thread, time, sender and subject."""
    return view.package_email_join(*_pkg_stg(spark, tables_dir))


def field_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical field columns of every parse row, each the first non-NULL of its label variants."""
    return view.field_aliases(_layer(spark, tables_dir, "stg_package_emails"))


def view_with_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View rows with the raw fields map put back on."""
    return view.view_with_fields(*_pkg_stg(spark, tables_dir))


def eastern_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receive and parse times of each parsed email as New York wall-clock time."""
    pkg, stg = _pkg_stg(spark, tables_dir)
    return view.eastern_time(stg, pkg)


def clean_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display subject of each staged email: tags and reply prefixes removed, spaces collapsed."""
    return view.clean_subjects(_stg(spark, tables_dir))


def type_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full package title of each parse row, legacy codes expanded."""
    return view.type_full_rows(_layer(spark, tables_dir, "stg_package_emails"))


def package_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package kind (one of ten) of each parse row."""
    return view.package_kind_rows(_layer(spark, tables_dir, "stg_package_emails"))


def stale_legacy_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse rows still stored with a legacy type code, which a re-parse would replace."""
    return view.stale_legacy_types(_layer(spark, tables_dir, "stg_package_emails"))


def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field value with Unicode whitespace collapsed and trimmed."""
    return view.text_normalize(_layer(spark, tables_dir, "stg_package_emails"))


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the view, the parse table and staging."""
    return view.layer_counts(*_pkg_stg(spark, tables_dir))


def parse_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored parse outcomes: rows per failure reason and when each was last seen."""
    return view.parse_error_counts(_layer(spark, tables_dir, "stg_package_emails"))


def approx_distinct_sites_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct sites per package kind (HyperLogLog++)."""
    return view.approx_distinct_sites_by_kind(*_pkg_stg(spark, tables_dir))


def fa_code_project_id_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View rows carrying both an FA code and a project id, which should not occur together."""
    return view.fa_code_project_id_overlap(*_pkg_stg(spark, tables_dir))


def alias_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label variants of one canonical field that disagree within an email, and which value won."""
    return view.alias_conflicts(*_pkg_stg(spark, tables_dir))


def thread_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every view row with the earliest New York receive time of its thread."""
    return view.thread_start(*_pkg_stg(spark, tables_dir))


def thread_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest view row of each thread, with the thread's row count."""
    return view.thread_first(*_pkg_stg(spark, tables_dir))


def view_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View rows numbered by thread, then receive instant."""
    return view.view_order(*_pkg_stg(spark, tables_dir))


def report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View rows numbered in report order: oldest thread first, threads kept together."""
    return view.report_order(*_pkg_stg(spark, tables_dir))


def site_latest_package(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest package of each site and how many packages it has."""
    return view.site_latest_package(*_pkg_stg(spark, tables_dir))


def date_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of the date columns parsed to a time, blanked or kept as text."""
    return report.date_clean(*_pkg_stg(spark, tables_dir))


def extra_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field labels outside the canonical set, ranked by the report row they first appear in."""
    return report.extra_keys(*_pkg_stg(spark, tables_dir))


def extra_key_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many view rows carry each extra label per New York receive month."""
    return report.extra_key_usage(*_pkg_stg(spark, tables_dir))


def report_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered text of every date cell and every extra-label cell of the report."""
    return report.report_values(*_pkg_stg(spark, tables_dir))


def report_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 44 fixed report columns in report order, '' for missing values."""
    return report.report_fixed(*_pkg_stg(spark, tables_dir))


def report_widen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full report: 44 fixed columns plus one column per extra label, in report order."""
    return report.report_widen(*_pkg_stg(spark, tables_dir))


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report as CSV under the shared folder and read it back."""
    path = new_run_dir(spark, "report")
    report.report_export(*_pkg_stg(spark, tables_dir), path=path)
    return report.read_report(spark, path)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the last day of stored activity: window, counts and layer totals."""
    raw, stg, pkg = _layers(spark, tables_dir)
    started, ended = last_activity_window(spark, tables_dir)
    return metrics.run_summary(raw, stg, pkg, started, ended)


def touched_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids loaded or parsed in the last day of stored activity, with which of the two happened."""
    raw, _, pkg = _layers(spark, tables_dir)
    started, ended = last_activity_window(spark, tables_dir)
    return metrics.touched_ids(raw, pkg, started, ended)


def thread_reconstruct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations rebuilt from reply headers: each stored message with its conversation and size."""
    return threads.thread_reconstruct(_layer(spark, tables_dir, "raw_emails"))


def kind_from_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted package kind of emails whose body had no package header, from their subject."""
    return classify.kind_from_subject(*_pkg_stg(spark, tables_dir))


# ---------------------------------------------------------------- sites and answers


def site_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per site: the newest known value of every canonical field."""
    return sites.site_record(*_pkg_stg(spark, tables_dir))


def field_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which value each field of a site had, from when until when."""
    pkg, stg = _pkg_stg(spark, tables_dir)
    return sites.field_history(spread_rows(pkg), stg)


def stage_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that each stage of the work takes, per month in which it ended."""
    return sites.stage_turnaround(*_pkg_stg(spark, tables_dir))


def open_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages that sites have started but not finished, and for how many days."""
    return sites.open_stages(*_pkg_stg(spark, tables_dir))


def date_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestone dates that are unreadable, in the future or before their stage began."""
    return sites.date_check(*_pkg_stg(spark, tables_dir))


def alias_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown field labels that carry the same values as a canonical column at the same sites."""
    pkg, stg = _pkg_stg(spark, tables_dir)
    return sites.alias_candidates(spread_rows(pkg), stg)


def first_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each package notification waited for its first answer from somebody else."""
    return replies.first_reply(*_pkg_stg(spark, tables_dir))


def quoted_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package notifications that only quote an earlier one of their thread."""
    return replies.quoted_packages(*_pkg_stg(spark, tables_dir))


# ---------------------------------------------------------------- streams


def _envelope_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export as a stream, whether it is one file or a folder of part files."""
    path = table_path(tables_dir, "envelopes")
    if is_folder(spark, path):
        return streaming.envelope_stream(spark, path)
    return streaming.envelope_stream(spark, tables_dir, file_glob="envelopes.parquet")


def _stream_store(spark: SparkSession, tables_dir: str, label: str):
    store = _store(spark, tables_dir, label)
    checkpoint = f"{store.root}/_stream_checkpoint"
    return store, checkpoint


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the loading stream over the export until caught up; the ids it added."""
    store, checkpoint = _stream_store(spark, tables_dir, "stream")
    stream = _envelope_stream(spark, tables_dir)
    streaming.start_ingest_stream(store, stream, checkpoint).awaitTermination()
    initial = _layer(spark, tables_dir, "raw_emails").select("message_id")
    return store.read("raw_emails").join(initial, "message_id", "left_anti").select("message_id", "received_at")


def stream_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per package type kept current by the loading stream."""
    store, checkpoint = _stream_store(spark, tables_dir, "stream-counts")
    streaming.seed_type_counts(store)
    stream = _envelope_stream(spark, tables_dir)
    streaming.start_ingest_stream(store, stream, checkpoint).awaitTermination()
    return streaming.current_type_counts(store)


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported ids once each, redeliveries dropped within a two-day event-time watermark, via a stream."""
    root = new_run_dir(spark, "dedup")
    stream = _envelope_stream(spark, tables_dir)
    streaming.start_dedup_stream(stream, f"{root}/out", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/out")


def json_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested raw-layer columns as JSON text, for export to other systems."""
    return messages.json_columns(_layer(spark, tables_dir, "raw_emails"))
