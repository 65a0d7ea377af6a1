"""Incremental load and parse runs over a layer store.

``ingest`` loads new messages from an export into the raw and staging
layers; ``parse_pending`` extracts packages for staged emails without a parse
row; ``reparse_all`` rebuilds the parse table; ``nightly_run`` chains them and
reports. Every stage writes its rows once, to new files, and publishes them
only after the write completed: a failed stage leaves its layer unchanged and
a rerun on unchanged input adds nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift import rules, schemas
from mailsift.operators.extract import with_package_parse
from mailsift.operators.messages import (
    accepted,
    load_bound,
    matching,
    message_scan,
    message_search,
    normalize_raw,
    raw_flatten,
    result_cap,
)
from mailsift.operators.metrics import outcome_counts, run_summary
from mailsift.sources.tables import LayerStore, spread_rows


log = logging.getLogger(__name__)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class IngestResult:
    loaded: DataFrame
    bound: dt.datetime
    loaded_at: dt.datetime


@dataclass
class ParseResult:
    """Rows that a parse run stored, with their receive time, and how many of them succeeded."""

    parsed: DataFrame
    outcomes: DataFrame
    parsed_at: dt.datetime
    succeeded: int
    failed: int


def _reported(stored: DataFrame, staged: DataFrame, parsed_at: dt.datetime) -> ParseResult:
    """Result of a parse run, with its counts logged."""
    counts = stored.agg(F.count_if(F.col("parse_error").isNull()).alias("ok"), F.count_if(F.col("parse_error").isNotNull()).alias("bad")).first()
    log.info("parsed %d messages, %d of them without a package", counts["ok"] + counts["bad"], counts["bad"])
    parsed = stored.join(staged.select("message_id", "received_at"), "message_id")
    return ParseResult(parsed, outcome_counts(stored), parsed_at, counts["ok"], counts["bad"])


def quarantine(store: LayerStore, scanned: DataFrame, when: dt.datetime, tag: str | None = None) -> None:
    """Keep rejected envelope rows whole, with their reason, apart from the layers.

    A reject that is in quarantine already is not stored again.
    """
    rejects = scanned.filter(F.col("reject_reason").isNotNull()).select(
        F.col("id").alias("message_id"),
        "reject_reason",
        "internalDate",
        F.to_json(F.struct(*schemas.ENVELOPE.fieldNames())).alias("envelope"),
        F.lit(when).cast("timestamp").alias("quarantined_at"),
    )
    key = ["message_id", "envelope"]
    new = rejects.dropDuplicates(key).join(store.read("quarantine").select(*key), key, "left_anti")
    store.append("quarantine", new, tag=tag)


def rows_for_keys(layer: DataFrame, keys: DataFrame) -> DataFrame:
    """Full rows of ``layer`` whose ``message_id`` is among ``keys``
    (``message_id``, ``received_at``).

    The keys are found on narrow id columns; the wide rows are then read only
    from the keys' earliest receive time on. Layers are appended in receive
    order, so that range predicate, pushed to the Parquet reader, skips the
    files and row groups of earlier runs instead of reading every stored body.
    The semi-join keeps the result exact whatever the bound skips.
    """
    micros = keys.agg(F.unix_micros(F.min("received_at")).alias("m"), F.count_if(F.col("received_at").isNull()).alias("n"))
    low = micros.first()
    since = F.col("received_at") >= F.timestamp_micros(F.lit(low["m"]))
    if low["n"]:
        since = since | F.col("received_at").isNull()
    elif low["m"] is None:
        return layer.limit(0)
    return layer.filter(since).join(keys.select("message_id"), "message_id", "left_semi")


def repair_staging(store: LayerStore, tag: str | None = None) -> DataFrame:
    """Append staging rows for every raw message staging lacks (new loads and
    gaps left by interrupted runs alike)."""
    raw = store.read("raw_emails")
    stg_ids = store.read("stg_emails").select("message_id")
    gap_keys = raw.select("message_id", "received_at").join(stg_ids, "message_id", "left_anti")
    gaps = rows_for_keys(raw, gap_keys)
    return store.append("stg_emails", normalize_raw(gaps), tag=tag)


def load_new(store: LayerStore, candidates: DataFrame, loaded_at: dt.datetime, tag: str | None = None) -> DataFrame:
    """Append accepted envelope rows whose id the raw layer lacks, the copy
    received first for each id. Returns the raw rows written."""
    known = store.read("raw_emails").select(F.col("message_id").alias("id"))
    fresh = raw_flatten(accepted(candidates).join(known, "id", "left_anti"))
    first = fresh.groupBy("message_id").agg(F.min_by(F.struct(*fresh.columns), "received_at").alias("row"))
    rows = first.select("row.*").withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
    return store.append("raw_emails", rows.sortWithinPartitions("received_at", "message_id"), tag=None if tag is None else f"{tag}-raw")


def rebuild_staging(store: LayerStore) -> DataFrame:
    """Normalise every raw message anew with the current rules and swap in the
    rebuilt staging layer. Staged rows without a raw message stay.

    Returns the new rows with ``change``: ``added``, ``kept``, ``same`` or
    ``changed``, from a comparison of all columns but ``loaded_at`` with the
    rows before. The comparison is written down first, so the layer is only
    replaced by rows that are complete, and is read from that one copy.
    """
    columns = schemas.STG_EMAILS.fieldNames()
    compared = F.struct(*[c for c in columns if c != "loaded_at"])
    raw = store.read("raw_emails")
    new = normalize_raw(raw).select("message_id", F.struct(*columns).alias("new"), compared.alias("now"))
    old = store.read("stg_emails").select("message_id", F.struct(*columns).alias("old"), compared.alias("before"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "kept")
        .when(F.col("now").eqNullSafe(F.col("before")), "same")
        .otherwise("changed")
    )
    rows = new.join(old, "message_id", "full").select(F.coalesce("new", "old").alias("row"), change.alias("change")).select("row.*", "change")
    rebuilt = store.keep("staging-rebuild", rows.sortWithinPartitions("received_at", "message_id"))
    store.replace("stg_emails", rebuilt)
    return rebuilt


def ingest(
    store: LayerStore,
    envelopes: DataFrame,
    as_of: dt.datetime,
    days_back: int = rules.DEFAULT_DAYS_BACK,
    reprocess: bool = False,
    loaded_at: dt.datetime | None = None,
    keyword: str | None = None,
    from_addr: str | None = None,
    label: str | None = None,
    max_results: int | None = None,
) -> IngestResult:
    """Load messages received since the high-water mark (or the last
    ``days_back`` days on a first run or a reprocess), skipping stored ids.

    Search conditions and a result cap are optional; without them every
    accepted message in the window is a candidate.
    """
    loaded_at = loaded_at or utc_now()
    scanned = message_scan(envelopes)
    quarantine(store, scanned, loaded_at)
    bound = load_bound(store.read("raw_emails"), as_of, days_back, reprocess)
    window = accepted(scanned).filter(F.col("received_at") >= F.lit(bound))
    window = matching(window, keyword, from_addr, label)
    if max_results:
        hits = result_cap(message_search(window, label=None), max_results)
        window = window.join(hits.select(F.col("message_id").alias("id")), "id", "left_semi")
    written = load_new(store, window, loaded_at)
    repair_staging(store)
    loaded = written.select("message_id", "thread_id", "received_at", "subject")
    return IngestResult(loaded=loaded, bound=bound, loaded_at=loaded_at)


def _extract(staged: DataFrame, parsed_at: dt.datetime) -> DataFrame:
    parsed = with_package_parse(staged)
    return parsed.select(
        "message_id",
        F.col("pkg.package_type").alias("package_type"),
        F.col("pkg.fields").alias("fields"),
        F.col("pkg.dropbox_url").alias("dropbox_url"),
        F.col("pkg.swift_url").alias("swift_url"),
        F.col("pkg.parse_error").alias("parse_error"),
        F.lit(parsed_at).cast("timestamp").alias("parsed_at"),
    )


def parse_pending(store: LayerStore, parsed_at: dt.datetime | None = None, tag: str | None = None) -> ParseResult:
    """Extract staged emails that have no parse row and append the results.

    A stored failure counts as parsed, so failures are not retried here.
    """
    parsed_at = parsed_at or utc_now()
    stg = store.read("stg_emails")
    parsed_ids = store.read("stg_package_emails").select("message_id")
    pending_keys = stg.select("message_id", "received_at").join(parsed_ids, "message_id", "left_anti")
    return parse_staged(store, rows_for_keys(stg, pending_keys), stg, parsed_at, tag)


def parse_staged(store: LayerStore, pending: DataFrame, staged: DataFrame, parsed_at: dt.datetime, tag: str | None = None) -> ParseResult:
    """Extract the ``pending`` rows, which are among the ``staged`` ones and have no parse row, and append the results."""
    parsed = _extract(pending.select("message_id", "html_body"), parsed_at)
    return _reported(store.append("stg_package_emails", parsed, tag=tag), staged, parsed_at)


def reparse_all(store: LayerStore, parsed_at: dt.datetime | None = None) -> ParseResult:
    """Re-extract every staged email and swap in the rebuilt parse table.

    Parse rows without a staged email are kept as they are. The new table is
    written to a new location and published only once complete.
    """
    parsed_at = parsed_at or utc_now()
    stg = store.read("stg_emails").select("message_id", "received_at", "html_body")
    orphans = store.read("stg_package_emails").join(stg.select("message_id"), "message_id", "left_anti")
    bodies = spread_rows(stg.select("message_id", "html_body"))
    location = store.replace("stg_package_emails", _extract(bodies, parsed_at).unionByName(orphans))
    stored = store.read_location("stg_package_emails", location).join(stg.select("message_id"), "message_id", "left_semi")
    return _reported(stored, stg, parsed_at)


def upsert_since(store: LayerStore, since: dt.datetime, parsed_at: dt.datetime) -> DataFrame:
    """Re-extract staged emails received since ``since`` and merge: their ids
    take all new payload columns, other ids keep their stored row. Only the
    parse files holding those ids are rewritten (see ``LayerStore.merge``);
    the whole merged table is returned."""
    stg = store.read("stg_emails").filter(F.col("received_at") >= F.lit(since))
    fresh = _extract(stg.select("message_id", "html_body"), parsed_at)
    store.merge("stg_package_emails", fresh, stg.select("message_id"))
    return store.read("stg_package_emails")


@dataclass
class RunResult:
    summary: DataFrame
    ingest: IngestResult | None
    parse: ParseResult


def nightly_run(
    store: LayerStore,
    envelopes: DataFrame | None,
    as_of: dt.datetime | None = None,
    reprocess: bool = False,
    reparse: bool = False,
    parse_only: bool = False,
    days_back: int = rules.DEFAULT_DAYS_BACK,
    **search,
) -> RunResult:
    """The scheduled job: ingest, parse, then a one-row run summary.

    ``search`` takes the conditions of :func:`ingest` (``keyword``,
    ``from_addr``, ``label``, ``max_results``) to load only matching messages.

    The summary is kept in the layer ``run_summaries``.

    Modes: ``reprocess`` loads the whole look-back window (stored ids still
    skipped) and re-parses everything; ``reparse`` re-parses everything;
    ``parse_only`` skips the ingest. Any error propagates, leaving each layer
    either unchanged or fully appended for every completed stage.
    """
    started = utc_now()
    ingested = None
    if not parse_only:
        ingested = ingest(store, envelopes, as_of or started, days_back=days_back, reprocess=reprocess, **search)
    if reparse or reprocess:
        parsed = reparse_all(store)
    else:
        parsed = parse_pending(store)
    ended = utc_now()
    summary = run_summary(
        store.read("raw_emails"), store.read("stg_emails"), store.read("stg_package_emails"), started, ended
    )
    result = RunResult(summary=store.append("run_summaries", summary), ingest=ingested, parse=parsed)
    store.merge_appends()
    return result
