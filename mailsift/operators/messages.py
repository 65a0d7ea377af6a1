"""Envelope-level jobs: scanning, flattening into the raw and staging shapes,
search, windowing and checks of the export against the stored raw layer.

Cheap envelope columns (id, time, labels, headers) are filtered and anti-joined
before any body is decoded, so bodies of messages that are not loaded are
never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift import rules
from mailsift.functions import envelope as E
from mailsift.functions.text import inline_items, utc_day_start, utc_midnight
from mailsift.operators.ordering import with_global_position

REJECT_BAD_DATE = "bad internalDate"
REJECT_DATE_RANGE = "internalDate out of range"
REJECT_BAD_PART = "unreadable part"


def message_scan(envelopes: DataFrame) -> DataFrame:
    """Every envelope row with its receive instant and a reject reason.

    A row is rejected when ``internalDate`` is text but not an integer, or one
    beyond what a timestamp can hold, or when a top-level child part is not a JSON object. Rejects keep their
    other columns so they can be quarantined as they are.
    """
    parts = F.coalesce(F.col("payload.parts"), F.array().cast("array<string>"))
    bad_part = F.exists(parts, lambda p: F.json_object_keys(p).isNull())
    date = F.col("internalDate")
    reason = (
        F.when(~E.received_integer(date), F.lit(REJECT_BAD_DATE))
        .when(~E.received_valid(date), F.lit(REJECT_DATE_RANGE))
        .when(bad_part, F.lit(REJECT_BAD_PART))
    )
    return envelopes.withColumn("reject_reason", reason).withColumn(
        "received_at", F.when(F.col("reject_reason").isNull(), E.received_at(F.col("internalDate")))
    )


def scan_summary(scanned: DataFrame) -> DataFrame:
    """The scan as one row per envelope row: id, thread, part count, reason, time."""
    return scanned.select(
        F.col("id").alias("message_id"),
        F.col("threadId").alias("thread_id"),
        F.coalesce(F.size("payload.parts"), F.lit(0)).cast("int").alias("n_parts"),
        "reject_reason",
        "received_at",
    )


def accepted(scanned: DataFrame) -> DataFrame:
    return scanned.filter(F.col("reject_reason").isNull())


def one_per_id(envelopes: DataFrame) -> DataFrame:
    """One envelope row per id (redelivered copies collapse to any one)."""
    return envelopes.dropDuplicates(["id"])


def received_time(envelopes: DataFrame) -> DataFrame:
    """Receive instant and validity of each distinct envelope id.

    Should redelivered copies disagree, the id takes the earliest valid
    instant among them and is valid when any copy is.
    """
    valid = E.received_valid(F.col("internalDate"))
    rows = envelopes.select("id", F.when(valid, E.received_at(F.col("internalDate"))).alias("t"), valid.alias("v"))
    return rows.groupBy(F.col("id").alias("message_id")).agg(
        F.min("t").alias("received_at"), F.bool_or("v").alias("valid")
    )


def header_map(envelopes: DataFrame) -> DataFrame:
    """Top-level headers of each distinct envelope, last duplicate winning."""
    once = one_per_id(envelopes.select("id", "payload.headers"))
    entries = inline_items(once.withColumnRenamed("id", "message_id"), ["message_id"], E.header_entries(F.col("headers")))
    return entries.select("message_id", "name", "value", F.col("occurrences").cast("int").alias("occurrences"))


def body_decode(envelopes: DataFrame) -> DataFrame:
    """Every MIME part with data, decoded to text (NULL when malformed)."""
    parts = envelopes.select(F.col("id").alias("message_id"), E.mime_nodes(F.col("payload")).alias("_nodes"))
    nodes = inline_items(parts, ["message_id"], F.col("_nodes")).filter(F.col("data").isNotNull())
    return nodes.dropDuplicates(["message_id", "path"]).select(
        "message_id",
        "path",
        "mime_type",
        E.decode_base64url(F.col("data")).alias("text"),
        E.base64url_valid(F.col("data")).alias("valid"),
    )


def body_select(envelopes: DataFrame) -> DataFrame:
    """Chosen body of each distinct envelope and which kind of part gave it."""
    chosen = envelopes.select(F.col("id").alias("message_id"), E.select_body(E.mime_nodes(F.col("payload"))).alias("b"))
    return chosen.select("message_id", "b.body", "b.source").dropDuplicates(["message_id"])


def sender_split(envelopes: DataFrame) -> DataFrame:
    """Display name and address from each distinct envelope's From header."""
    split = E.split_sender(E.last_header(F.col("payload.headers"), "From"))
    return envelopes.select(F.col("id").alias("message_id"), split.alias("s")).select("message_id", "s.*").dropDuplicates(["message_id"])


def recipient_lists(envelopes: DataFrame) -> DataFrame:
    """To and Cc address arrays of each distinct envelope."""
    return envelopes.select(
        F.col("id").alias("message_id"),
        E.address_list(E.last_header(F.col("payload.headers"), "To")).alias("recipients_to"),
        E.address_list(E.last_header(F.col("payload.headers"), "Cc")).alias("recipients_cc"),
    ).dropDuplicates(["message_id"])


def _header_or(headers: Column, name: str, default: str) -> Column:
    return F.coalesce(E.last_header(headers, name), F.lit(default))


def raw_flatten(scanned: DataFrame) -> DataFrame:
    """Raw-layer rows of accepted envelopes (``loaded_at`` still NULL)."""
    h = F.col("payload.headers")
    rows = accepted(scanned).withColumn("_nodes", E.mime_nodes(F.col("payload")))
    return rows.select(
        F.col("id").alias("message_id"),
        F.col("threadId").alias("thread_id"),
        _header_or(h, "From", "").alias("sender"),
        F.struct(
            _header_or(h, "To", "").alias("to"),
            _header_or(h, "Cc", "").alias("cc"),
            _header_or(h, "Bcc", "").alias("bcc"),
        ).alias("recipients"),
        _header_or(h, "Subject", rules.NO_SUBJECT).alias("subject"),
        "received_at",
        E.select_body(F.col("_nodes"))["body"].alias("html_body"),
        F.coalesce(E.header_map(h), F.create_map().cast("map<string,string>")).alias("headers"),
        F.coalesce(F.col("labelIds"), F.array().cast("array<string>")).alias("labels"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )


def normalize_raw(raw: DataFrame) -> DataFrame:
    """Staging rows from raw rows: sender split, address arrays; no Bcc,
    headers or labels."""
    sender = E.split_sender(F.col("sender"))
    return raw.select(
        "message_id",
        "thread_id",
        sender["sender_email"].alias("sender_email"),
        sender["sender_name"].alias("sender_name"),
        E.address_list(F.col("recipients.to")).alias("recipients_to"),
        E.address_list(F.col("recipients.cc")).alias("recipients_cc"),
        "subject",
        "received_at",
        "html_body",
        "loaded_at",
    )


def staging_normalize(scanned: DataFrame) -> DataFrame:
    """Staging rows of accepted envelopes (``loaded_at`` still NULL)."""
    return normalize_raw(raw_flatten(scanned))


# ---------------------------------------------------------------- windows


def high_water_mark(raw: DataFrame) -> DataFrame:
    """Newest stored receive time and the next load's lower bound."""
    last = F.max("received_at")
    return raw.agg(last.alias("last_received_at")).select(
        "last_received_at",
        (utc_midnight(F.col("last_received_at")) - F.expr("INTERVAL 1 DAY")).alias("next_bound"),
    )


def load_bound(raw: DataFrame, as_of, days_back: int = rules.DEFAULT_DAYS_BACK, reprocess: bool = False):
    """Lower bound (an instant) of an incremental load, computed on the cluster
    and brought back as one value: the day before the newest stored day, or
    ``days_back`` days before ``as_of`` on a first run or a reprocess."""
    import datetime as dt

    fallback = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc) - dt.timedelta(days=days_back)
    if reprocess:
        return fallback
    micros = raw.agg(F.unix_micros(F.max("received_at")).alias("m")).first()["m"]
    if micros is None:
        return fallback
    day = micros // 86_400_000_000
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day - 1)


def incremental_window(scanned: DataFrame, bound) -> DataFrame:
    """Accepted envelope rows received at or after ``bound`` (repeats kept)."""
    return accepted(scanned).filter(F.col("received_at") >= F.lit(bound)).withColumn(
        "bound", F.lit(bound).cast("timestamp")
    )


def matching(
    scanned: DataFrame, keyword: str | None = None, from_addr: str | None = None, label: str | None = None, after=None
) -> DataFrame:
    """Accepted envelope rows that meet every given condition.

    Cheap conditions (time, label, sender) run before any body is decoded.
    """
    rows = accepted(scanned)
    if after is not None:
        rows = rows.filter(F.col("received_at") >= utc_day_start(F.lit(after).cast("date")))
    if label is not None:
        rows = rows.filter(F.array_contains(F.col("labelIds"), label))
    if from_addr is not None:
        sender = F.lower(E.last_header(F.col("payload.headers"), "From"))
        rows = rows.filter(sender.contains(from_addr.lower()))
    if keyword is not None:
        body = E.select_body(E.mime_nodes(F.col("payload")))["body"]
        rows = rows.filter(F.lower(body).contains(keyword.lower()))
    return rows


def message_search(
    scanned: DataFrame,
    keyword: str | None = None,
    from_addr: str | None = None,
    label: str | None = rules.DEFAULT_LABEL,
    after=None,
) -> DataFrame:
    """Distinct ids of accepted envelopes matching every given condition;
    an id matches when any of its copies does."""
    rows = matching(scanned, keyword, from_addr, label, after)
    return rows.groupBy(F.col("id").alias("message_id")).agg(
        F.first("threadId", ignorenulls=True).alias("thread_id"), F.min("received_at").alias("received_at")
    )


def result_cap(hits: DataFrame, n: int | None = None) -> DataFrame:
    """The ``n`` newest hits (ties by smallest id); NULL or 0 means 2000."""
    n = n or rules.DEFAULT_MAX_RESULTS
    order = [F.col("received_at").desc(), F.col("message_id").asc()]
    top = hits.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "message_id", "received_at", "rank"
    )


# ---------------------------------------------------------------- export vs raw layer


def new_messages(envelopes: DataFrame, raw: DataFrame) -> DataFrame:
    """Exported ids not yet in the raw layer, with their number of copies."""
    counts = envelopes.groupBy(F.col("id").alias("message_id")).agg(F.count(F.lit(1)).alias("copies"))
    return counts.join(raw.select("message_id"), "message_id", "left_anti")


def duplicate_deliveries(envelopes: DataFrame) -> DataFrame:
    """Ids delivered more than once: copies, whether identical, label sets.

    Repeated ids are found on the id column alone; only their rows are then
    serialised and hashed, not every body of the export.
    """
    repeated = envelopes.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("id")
    copies = envelopes.join(repeated, "id", "left_semi")
    whole = F.to_json(F.struct(*[F.col(c) for c in envelopes.columns]))
    labels = F.to_json(F.struct(F.col("labelIds")))
    return (
        copies.groupBy(F.col("id").alias("message_id"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.sha2(whole, 256)).alias("_versions"),
            F.count_distinct(labels).alias("label_sets"),
        )
        .filter(F.col("copies") > 1)
        .select("message_id", "copies", (F.col("_versions") == 1).alias("identical"), "label_sets")
    )


def _unstored_ids(scanned: DataFrame, raw: DataFrame) -> DataFrame:
    """Accepted ids the raw layer lacks, each at its earliest receive instant
    (copies of one id may disagree)."""
    ids = accepted(scanned).groupBy(F.col("id").alias("message_id")).agg(F.min("received_at").alias("received_at"))
    return ids.join(raw.select("message_id"), "message_id", "left_anti")


def late_arrivals(scanned: DataFrame, raw: DataFrame) -> DataFrame:
    """Unstored accepted ids received before the next load's lower bound."""
    micros = raw.agg(F.unix_micros(F.max("received_at")).alias("m")).first()["m"]
    unstored = _unstored_ids(scanned, raw)
    if micros is None:
        return unstored.limit(0).withColumn("days_late", F.lit(None).cast("int"))
    bound_micros = (micros // 86_400_000_000 - 1) * 86_400_000_000
    late = unstored.filter(F.unix_micros("received_at") < F.lit(bound_micros))
    return late.select(
        "message_id",
        "received_at",
        F.floor((F.lit(bound_micros) - F.unix_micros("received_at")) / F.lit(86_400_000_000)).cast("int").alias("days_late"),
    )


def load_order(scanned: DataFrame, raw: DataFrame) -> DataFrame:
    """Unstored accepted ids ranked oldest first (ties by id): append order."""
    unstored = _unstored_ids(scanned, raw)
    return with_global_position(unstored, [F.col("received_at").asc(), F.col("message_id").asc()])


def stored_body_drift(scanned: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored messages whose exported body differs from the stored one."""
    stored = raw.select("message_id", F.col("html_body").alias("stored"))
    exported = accepted(scanned).select(F.col("id").alias("message_id"), "payload").join(
        stored.select("message_id"), "message_id", "left_semi"
    )
    bodies = exported.select("message_id", E.select_body(E.mime_nodes(F.col("payload")))["body"].alias("exported"))
    joined = bodies.join(stored, "message_id")
    differs = joined.filter(~F.col("exported").eqNullSafe(F.col("stored")))
    return differs.groupBy("message_id").agg(
        F.first(F.length("stored")).cast("int").alias("stored_chars"),
        F.first(F.length("exported")).cast("int").alias("exported_chars"),
    )


def staging_gaps(raw: DataFrame, stg: DataFrame) -> DataFrame:
    """Raw messages missing from staging."""
    return raw.select("message_id", "received_at", "loaded_at").join(stg.select("message_id"), "message_id", "left_anti")


def layer_ids(raw: DataFrame) -> DataFrame:
    """Distinct stored ids: the known set for skipping re-downloads."""
    return raw.select("message_id").distinct()


def pending_parse(stg: DataFrame, pkg: DataFrame) -> DataFrame:
    """Staged emails with no parse row (a stored failure counts as parsed)."""
    pending = stg.join(pkg.select("message_id"), "message_id", "left_anti")
    return pending.select("message_id", "received_at", F.length("html_body").cast("int").alias("body_chars"))


def json_columns(raw: DataFrame) -> DataFrame:
    """Nested raw-layer columns as JSON text for interchange; parsing the text
    back with the declared types returns the stored values."""
    return raw.select(
        "message_id",
        F.when(F.col("recipients").isNotNull(), F.to_json("recipients", {"ignoreNullFields": "false"})).alias(
            "recipients_json"
        ),
        F.when(F.col("headers").isNotNull(), F.to_json("headers")).alias("headers_json"),
        F.when(F.col("labels").isNotNull(), F.to_json("labels")).alias("labels_json"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the export and the stored tables (registered as views under
# their names), stating what the jobs above return. Tests compare with it.

RAW_IDS_SQL = "SELECT DISTINCT message_id FROM raw_emails"

UNSTAGED_RAW_SQL = """SELECT message_id, received_at, loaded_at FROM raw_emails
WHERE message_id NOT IN (SELECT message_id FROM stg_emails)"""

UNSTORED_EXPORT_IDS_SQL = """SELECT id AS message_id, count(*) AS copies FROM envelopes
WHERE id NOT IN (SELECT message_id FROM raw_emails) GROUP BY id"""

UNPARSED_STAGED_SQL = """SELECT message_id, received_at, CAST(length(html_body) AS INTEGER) AS body_chars FROM stg_emails
WHERE message_id NOT IN (SELECT message_id FROM stg_package_emails)"""

NEWEST_STORED_SQL = """SELECT max(received_at) AS last_received_at,
       CAST(date_trunc('day', max(received_at) AT TIME ZONE 'UTC') - INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS next_bound
FROM raw_emails"""

RECEIVE_INSTANTS_SQL = r"""WITH t AS (
  SELECT id,
         internalDate IS NULL OR regexp_full_match(internalDate, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') AS valid,
         internalDate
  FROM envelopes)
SELECT id AS message_id,
       min(CASE WHEN internalDate IS NULL THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
                WHEN valid THEN CAST(epoch_ms(TRY_CAST(trim(internalDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT)) AS TIMESTAMP) AT TIME ZONE 'UTC' END) AS received_at,
       bool_or(valid) AS valid
FROM t GROUP BY id"""

REDELIVERIES_SQL = """SELECT id AS message_id, count(*) AS copies,
       count(DISTINCT to_json(struct_pack(t := threadId, l := labelIds, d := internalDate, p := payload))) = 1 AS identical,
       count(DISTINCT COALESCE(to_json(labelIds), 'null')) AS label_sets
FROM envelopes GROUP BY id HAVING count(*) > 1"""

# Accepted envelope rows with their receive instant (the scan's reject rules).
ACCEPTED_ROWS_SQL = r"""WITH scan AS (
  SELECT id, threadId, labelIds, payload,
         internalDate IS NULL OR regexp_full_match(internalDate, '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*') AS date_ok,
         COALESCE(list_bool_or([COALESCE(json_type(TRY_CAST(p AS JSON)) <> 'OBJECT', true) FOR p IN payload.parts]), false) AS bad_part,
         CASE WHEN internalDate IS NULL THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
              ELSE CAST(epoch_ms(TRY_CAST(trim(internalDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT)) AS TIMESTAMP) AT TIME ZONE 'UTC' END AS t
  FROM envelopes),
accepted AS (SELECT id, threadId, labelIds, payload, t AS received_at FROM scan WHERE date_ok AND NOT bad_part),
unstored AS (SELECT id, min(received_at) AS received_at FROM accepted
             WHERE id NOT IN (SELECT message_id FROM raw_emails) GROUP BY id),
stored_bound AS (SELECT CAST(date_trunc('day', max(received_at) AT TIME ZONE 'UTC') - INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS b
                 FROM raw_emails),
load_bound AS (SELECT COALESCE(
                 (SELECT b FROM stored_bound),
                 (SELECT CAST(date_trunc('day', max(t) AT TIME ZONE 'UTC') - INTERVAL 30 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
                  FROM scan WHERE date_ok)) AS b)"""

APPEND_POSITIONS_SQL = ACCEPTED_ROWS_SQL + """
SELECT id AS message_id, received_at, row_number() OVER (ORDER BY received_at, id) AS position FROM unstored"""

BEFORE_BOUND_SQL = ACCEPTED_ROWS_SQL + """
SELECT u.id AS message_id, u.received_at,
       CAST(floor((epoch_us(s.b) - epoch_us(u.received_at)) / 86400000000) AS INTEGER) AS days_late
FROM unstored u, stored_bound s WHERE u.received_at < s.b"""

WINDOW_ROWS_SQL = ACCEPTED_ROWS_SQL + """
SELECT a.id AS message_id, a.received_at, l.b AS bound FROM accepted a, load_bound l WHERE a.received_at >= l.b"""

LOAD_COUNTS_SQL = ACCEPTED_ROWS_SQL + """,
matched AS (SELECT a.id, min(a.received_at) AS received_at FROM accepted a, load_bound l WHERE a.received_at >= l.b GROUP BY a.id),
fresh AS (SELECT * FROM matched WHERE id NOT IN (SELECT message_id FROM raw_emails))
SELECT (SELECT count(DISTINCT message_id) FROM raw_emails) AS existing,
       (SELECT count(*) FROM matched) AS matched,
       (SELECT count(*) FROM fresh) AS new,
       (SELECT count(*) FROM matched) - (SELECT count(*) FROM fresh) AS already_stored,
       (SELECT min(received_at) FROM fresh) AS first_new,
       (SELECT max(received_at) FROM fresh) AS last_new,
       (SELECT count(*) FROM scan WHERE NOT date_ok OR bad_part) AS rejected"""

NEWEST_INBOX_HITS_SQL = ACCEPTED_ROWS_SQL + """,
hits AS (SELECT id, min(received_at) AS received_at FROM accepted WHERE list_contains(labelIds, 'INBOX') GROUP BY id)
SELECT id AS message_id, received_at, CAST(row_number() OVER (ORDER BY received_at DESC, id) AS INTEGER) AS rank
FROM hits QUALIFY rank <= 2000"""

SCAN_ROWS_SQL = ACCEPTED_ROWS_SQL + """
SELECT id AS message_id, threadId AS thread_id, CAST(COALESCE(len(payload.parts), 0) AS INTEGER) AS n_parts,
       CASE WHEN NOT date_ok THEN 'bad internalDate' WHEN bad_part THEN 'unreadable part' END AS reject_reason,
       CASE WHEN date_ok AND NOT bad_part THEN t END AS received_at
FROM scan"""

LAST_HEADER_VALUES_SQL = """WITH one AS (SELECT id, any_value(payload.headers) AS headers FROM envelopes GROUP BY id),
entries AS (SELECT id, unnest(headers) AS e, generate_subscripts(headers, 1) AS i FROM one)
SELECT id AS message_id, e.name AS name, arg_max_null(e.value, i) AS value, CAST(count(*) AS INTEGER) AS occurrences
FROM entries WHERE e.name IS NOT NULL GROUP BY id, e.name"""
