"""The canonical package view and the jobs that read it.

The view joins successful parses to their staged email (one-to-one on
``message_id``), folds drifting labels into canonical columns and adds New
York times, a display subject, the full type title and the package kind. It
is a lazy DataFrame: each job prunes it to the columns it needs, and the
``parse_error IS NULL`` filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift import rules
from mailsift.functions.text import clean_subject, inline_items, local_wall_clock, normalize_ws
from mailsift.functions.types import package_kind, type_full
from mailsift.operators.ordering import with_global_position

CANONICAL_COLUMNS = [column for column, _ in rules.FIELD_ALIASES]
FIXED_FIELD_COLUMNS = [c for c in CANONICAL_COLUMNS if c != "fa_code"]

VIEW_COLUMNS = (
    ["message_id", "thread_id", "received_at_et", "sender_email", "subject", "clean_subject", "package_type"]
    + FIXED_FIELD_COLUMNS
    + ["dropbox_url", "swift_url", "parsed_at_et", "package_type_full", "fa_code", "package_kind"]
)


def alias_value(fields: Column, keys) -> Column:
    """First non-NULL value among ``keys`` of a fields map, in priority order."""
    return F.coalesce(*[F.try_element_at(fields, F.lit(k)) for k in keys])


def canonical_fields(fields: Column, aliases=rules.FIELD_ALIASES) -> list[Column]:
    return [alias_value(fields, keys).alias(column) for column, keys in aliases]


def parsed_ok(pkg: DataFrame) -> DataFrame:
    """Successful parses only; failures stay stored but leave the view."""
    return pkg.filter(F.col("parse_error").isNull())


def package_email_join(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Every parse row with thread, time, sender and subject of its email."""
    meta = stg.select("message_id", "thread_id", "received_at", "sender_email", "subject")
    return pkg.select("message_id", "package_type", "parse_error", "parsed_at").join(meta, "message_id", "inner").select(
        "message_id", "thread_id", "received_at", "sender_email", "subject", "package_type", "parse_error", "parsed_at"
    )


def field_aliases(pkg: DataFrame) -> DataFrame:
    """The canonical columns of every stored parse, failures included."""
    return pkg.select("message_id", *canonical_fields(F.col("fields")))


def view_base(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Successful parses joined to their staged email (all raw columns kept)."""
    ok = parsed_ok(pkg).select("message_id", "package_type", "fields", "dropbox_url", "swift_url", "parsed_at")
    meta = stg.select("message_id", "thread_id", "received_at", "sender_email", "subject")
    return ok.join(meta, "message_id", "inner")


def package_view(pkg: DataFrame, stg: DataFrame, with_fields: bool = False, with_received_at: bool = False) -> DataFrame:
    """The 49-column canonical view, in its published column order.

    ``with_fields`` keeps the stored fields map and ``with_received_at`` the
    UTC receive instant as extra trailing columns for jobs that need them.
    """
    base = view_base(pkg, stg)
    columns = {
        "message_id": F.col("message_id"),
        "thread_id": F.col("thread_id"),
        "received_at_et": local_wall_clock(F.col("received_at")),
        "sender_email": F.col("sender_email"),
        "subject": F.col("subject"),
        "clean_subject": clean_subject(F.col("subject")),
        "package_type": F.col("package_type"),
        "dropbox_url": F.col("dropbox_url"),
        "swift_url": F.col("swift_url"),
        "parsed_at_et": local_wall_clock(F.col("parsed_at")),
        "package_type_full": type_full(F.col("package_type")),
        "package_kind": package_kind(F.col("package_type")),
    }
    for column, keys in rules.FIELD_ALIASES:
        columns[column] = alias_value(F.col("fields"), keys)
    selected = [columns[c].alias(c) for c in VIEW_COLUMNS]
    if with_fields:
        selected.append(F.col("fields"))
    if with_received_at:
        selected.append(F.col("received_at"))
    return base.select(*selected)


def publish_view(pkg: DataFrame, stg: DataFrame, name: str = "v_package_emails") -> DataFrame:
    """Register the view under ``name`` for SQL users and return it."""
    view = package_view(pkg, stg)
    view.createOrReplaceTempView(name)
    return view


def view_ids(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Parses that belong to the view (semi-join: staging contributes ids only)."""
    return parsed_ok(pkg).join(stg.select("message_id"), "message_id", "left_semi")


# ---------------------------------------------------------------- per-row helpers


def eastern_time(stg: DataFrame, pkg: DataFrame) -> DataFrame:
    """New York wall-clock receive and parse times of every staged email."""
    parsed = pkg.select("message_id", "parsed_at")
    return stg.select("message_id", "received_at").join(parsed, "message_id", "left").select(
        "message_id",
        local_wall_clock(F.col("received_at")).alias("received_at_et"),
        local_wall_clock(F.col("parsed_at")).alias("parsed_at_et"),
    )


def clean_subjects(stg: DataFrame) -> DataFrame:
    return stg.select("message_id", "subject", clean_subject(F.col("subject")).alias("clean_subject"))


def type_full_rows(pkg: DataFrame) -> DataFrame:
    return pkg.select("message_id", "package_type", type_full(F.col("package_type")).alias("package_type_full"))


def package_kind_rows(pkg: DataFrame) -> DataFrame:
    return pkg.select("message_id", "package_type", package_kind(F.col("package_type")).alias("package_kind"))


def stale_legacy_types(pkg: DataFrame) -> DataFrame:
    """Stored parses still carrying a legacy type code."""
    codes = [code for code, _ in rules.LEGACY_TYPES]
    return pkg.filter(F.col("package_type").isin(codes)).select(
        "message_id", "package_type", type_full(F.col("package_type")).alias("package_type_full"), "parsed_at"
    )


def text_normalize(pkg: DataFrame) -> DataFrame:
    """Every stored field value with its whitespace-normalised form."""
    entries = pkg.filter(F.col("fields").isNotNull()).select("message_id", F.explode("fields").alias("key", "value"))
    return entries.select("message_id", "key", "value", normalize_ws(F.col("value")).alias("normalized"))


def view_with_fields(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """View identity columns with the stored fields map beside them."""
    base = view_base(pkg, stg)
    return base.select(
        "message_id",
        "thread_id",
        local_wall_clock(F.col("received_at")).alias("received_at_et"),
        "package_type",
        package_kind(F.col("package_type")).alias("package_kind"),
        "fields",
    )


# ---------------------------------------------------------------- aggregates


def counts_by_type(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """View rows per stored package type, largest first (ties by type)."""
    counted = view_ids(pkg, stg).groupBy("package_type").agg(F.count(F.lit(1)).alias("cnt"))
    return counted.orderBy(F.col("cnt").desc(), F.col("package_type").asc_nulls_first())


def layer_counts(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Row counts of the view, the parse table and staging."""
    view = view_ids(pkg, stg).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("view").alias("layer"), "rows")
    parse = pkg.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("parse").alias("layer"), "rows")
    staging = stg.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("staging").alias("layer"), "rows")
    return view.unionByName(parse).unionByName(staging)


def parse_error_counts(pkg: DataFrame) -> DataFrame:
    """Stored outcomes: rows, rows with a type and latest parse time each."""
    return pkg.groupBy(F.coalesce(F.col("parse_error"), F.lit("ok")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("package_type").alias("with_type"),
        F.max("parsed_at").alias("last_parsed_at"),
    )


def approx_distinct_sites_by_kind(pkg: DataFrame, stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sites per package kind (HyperLogLog++ sketches)."""
    base = view_base(pkg, stg).select(
        package_kind(F.col("package_type")).alias("package_kind"),
        alias_value(F.col("fields"), dict(rules.FIELD_ALIASES)["site_id"]).alias("site_id"),
    )
    return base.filter(F.col("site_id").isNotNull()).groupBy("package_kind").agg(
        F.approx_count_distinct("site_id", rsd).cast("double").alias("sites")
    )


def fa_code_project_id_overlap(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """View rows carrying both an FA code and a project id."""
    aliases = dict(rules.FIELD_ALIASES)
    base = view_base(pkg, stg).select(
        "message_id",
        alias_value(F.col("fields"), aliases["fa_code"]).alias("fa_code"),
        alias_value(F.col("fields"), aliases["project_id"]).alias("project_id"),
        package_kind(F.col("package_type")).alias("package_kind"),
    )
    return base.filter(F.col("fa_code").isNotNull() & F.col("project_id").isNotNull())


def _conflict_row(column: str, winner: Column):
    def build(e: Column) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            winner["k"].alias("winning_key"),
            winner["v"].alias("winning_value"),
            e["k"].alias("other_key"),
            e["v"].alias("other_value"),
        )

    return build


def alias_conflicts(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """View rows where a lower-priority alias disagrees with the winning one."""
    fields = F.col("fields")
    checks = []
    for column, keys in rules.FIELD_ALIASES:
        if len(keys) < 2:
            continue
        candidates = F.filter(
            F.array(*[F.struct(F.lit(k).alias("k"), F.try_element_at(fields, F.lit(k)).alias("v")) for k in keys]),
            lambda e: e["v"].isNotNull(),
        )
        winner = F.get(candidates, 0)
        losers = F.filter(F.slice(candidates, 2, len(keys)), lambda e: e["v"] != winner["v"])
        checks.append(F.transform(losers, _conflict_row(column, winner)))
    return inline_items(view_ids(pkg, stg), ["message_id"], F.flatten(F.array(*checks)))


# ---------------------------------------------------------------- threads and order


def with_thread_start(rows: DataFrame) -> DataFrame:
    """Add ``thread_start``: the earliest ``received_at_et`` of the row's thread.

    The per-thread minimum is aggregated before the shuffle and joined back; a
    thread that holds a large share of the rows is split by adaptive execution.
    """
    starts = rows.groupBy(F.col("thread_id").alias("_thread")).agg(F.min("received_at_et").alias("thread_start"))
    return rows.join(starts, F.col("thread_id").eqNullSafe(F.col("_thread"))).drop("_thread")


def thread_start(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Each view row with the earliest New York receive time of its thread."""
    rows = view_base(pkg, stg).select(
        "message_id", "thread_id", local_wall_clock(F.col("received_at")).alias("received_at_et")
    )
    return with_thread_start(rows)


def report_order(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Report position: oldest thread first, threads kept together,
    chronological (New York wall clock) inside a thread."""
    rows = thread_start(pkg, stg)
    order = [
        F.col("thread_start").asc(),
        F.col("thread_id").asc_nulls_last(),
        F.col("received_at_et").asc(),
        F.col("message_id").asc(),
    ]
    return with_global_position(rows, order).select(
        "message_id", "thread_id", "thread_start", "received_at_et", "position"
    )


def view_order(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """View position: by thread, then by UTC receive instant."""
    rows = view_base(pkg, stg).select("message_id", "thread_id", "received_at")
    order = [F.col("thread_id").asc_nulls_last(), F.col("received_at").asc(), F.col("message_id").asc()]
    return with_global_position(rows, order).select("message_id", "thread_id", "received_at", "position")


def thread_first(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Earliest view row of each thread and the thread's view row count."""
    rows = view_base(pkg, stg).select("message_id", "thread_id", "received_at", "package_type")
    first = F.min(F.struct("received_at", "message_id", "package_type"))
    agg = rows.groupBy("thread_id").agg(first.alias("f"), F.count(F.lit(1)).alias("thread_rows"))
    return agg.select(
        "thread_id",
        F.col("f.message_id").alias("message_id"),
        local_wall_clock(F.col("f.received_at")).alias("received_at_et"),
        F.col("f.package_type").alias("package_type"),
        "thread_rows",
    )


def site_latest_package(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Latest view row and package count of each site."""
    site_keys = dict(rules.FIELD_ALIASES)["site_id"]
    rows = view_base(pkg, stg).select(
        alias_value(F.col("fields"), site_keys).alias("site_id"), "received_at", "message_id", "package_type"
    )
    latest = F.max(F.struct("received_at", "message_id", "package_type"))
    agg = rows.filter(F.col("site_id").isNotNull()).groupBy("site_id").agg(latest.alias("l"), F.count(F.lit(1)).alias("packages"))
    return agg.select(
        "site_id",
        F.col("l.message_id").alias("message_id"),
        package_kind(F.col("l.package_type")).alias("package_kind"),
        local_wall_clock(F.col("l.received_at")).alias("received_at_et"),
        "packages",
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the stored tables (registered as views under their names),
# stating what the jobs above return. Tests compare the jobs with it.


def _coalesce_sql(keys) -> str:
    quoted = ", ".join("fields['" + k.replace("'", "''") + "']" for k in keys)
    return f"COALESCE({quoted})" if len(keys) > 1 else quoted


CANONICAL_COLUMNS_SQL = ",\n       ".join(f"{_coalesce_sql(keys)} AS {column}" for column, keys in rules.FIELD_ALIASES)

TYPE_FULL_SQL = (
    "CASE package_type "
    + " ".join(f"WHEN '{code}' THEN '{title}'" for code, title in rules.LEGACY_TYPES)
    + " ELSE COALESCE(package_type, 'UNKNOWN') END"
)

PACKAGE_KIND_SQL = """CASE
    WHEN package_type IN ('CLOSE OUT PACKAGE REVIEW', 'REVIEW') THEN 'cop_review'
    WHEN starts_with(package_type, 'CLOSE OUT PACKAGE REVISION') OR package_type = 'REVISION' THEN 'cop_revision'
    WHEN starts_with(package_type, 'LIVE REVIEW') THEN 'live_review'
    WHEN (regexp_matches(package_type, '^48[- ]?H(OU)?R PACKAGE') OR package_type IN ('48HR', '48HR REVIEW', '48HR REVISION'))
         AND contains(package_type, 'REVISION') THEN '48hr_revision'
    WHEN regexp_matches(package_type, '^48[- ]?H(OU)?R PACKAGE') OR package_type IN ('48HR', '48HR REVIEW', '48HR REVISION') THEN '48hr_review'
    WHEN regexp_matches(package_type, '^24[- ]?H(OU)?R PACKAGE') THEN '24hr_review'
    WHEN starts_with(package_type, 'DAY 1') THEN 'day1_review'
    WHEN starts_with(package_type, 'LANDLORD') OR package_type = 'LL COP' THEN 'll_cop'
    WHEN starts_with(package_type, 'POST MODIFICATION') OR package_type = 'PMI' THEN 'pmi'
    ELSE 'other' END"""

CLEAN_SUBJECT_SQL = (
    "trim(regexp_replace(regexp_replace(regexp_replace(subject, '(?i)\\[External\\][ \\t\\n\\x0B\\f\\r]*', '', 'g'), "
    "'\\b[Rr][Ee]:[ \\t\\n\\x0B\\f\\r]*', '', 'g'), '[ \\t\\n\\x0B\\f\\r]{2,}', ' ', 'g'), ' ')"
)

# The canonical view as a CTE body.
VIEW_SQL = f"""SELECT p.message_id, e.thread_id, timezone('America/New_York', e.received_at) AS received_at_et,
       e.received_at, e.sender_email, e.subject, {CLEAN_SUBJECT_SQL.replace('subject', 'e.subject')} AS clean_subject,
       p.package_type, p.fields, p.dropbox_url, p.swift_url,
       timezone('America/New_York', p.parsed_at) AS parsed_at_et,
       {TYPE_FULL_SQL.replace('package_type', 'p.package_type')} AS package_type_full,
       {PACKAGE_KIND_SQL.replace('package_type', 'p.package_type')} AS package_kind,
       {CANONICAL_COLUMNS_SQL}
FROM stg_package_emails p JOIN stg_emails e USING (message_id)
WHERE p.parse_error IS NULL"""

PACKAGES_PER_TYPE_SQL = """SELECT package_type, count(*) AS cnt
FROM stg_package_emails
WHERE parse_error IS NULL AND message_id IN (SELECT message_id FROM stg_emails)
GROUP BY package_type"""

LAYER_ROW_COUNTS_SQL = """SELECT 'view' AS layer, count(*) AS rows FROM stg_package_emails
WHERE parse_error IS NULL AND message_id IN (SELECT message_id FROM stg_emails)
UNION ALL SELECT 'parse', count(*) FROM stg_package_emails
UNION ALL SELECT 'staging', count(*) FROM stg_emails"""

OUTCOMES_STORED_SQL = """SELECT COALESCE(parse_error, 'ok') AS outcome, count(*) AS n, count(package_type) AS with_type,
       max(parsed_at) AS last_parsed_at
FROM stg_package_emails GROUP BY 1"""

SUCCESSFUL_PARSES_SQL = "SELECT * FROM stg_package_emails WHERE parse_error IS NULL"

PARSES_WITH_EMAIL_SQL = """SELECT e.message_id, e.thread_id, e.received_at, e.sender_email, e.subject,
       p.package_type, p.parse_error, p.parsed_at
FROM stg_package_emails p JOIN stg_emails e USING (message_id)"""

CANONICAL_FIELDS_SQL = f"SELECT message_id,\n       {CANONICAL_COLUMNS_SQL}\nFROM stg_package_emails"

TYPE_TITLES_SQL = f"SELECT message_id, package_type, {TYPE_FULL_SQL} AS package_type_full FROM stg_package_emails"

TYPE_KINDS_SQL = f"SELECT message_id, package_type, {PACKAGE_KIND_SQL} AS package_kind FROM stg_package_emails"

LEGACY_CODED_PARSES_SQL = f"""SELECT message_id, package_type, {TYPE_FULL_SQL} AS package_type_full, parsed_at
FROM stg_package_emails
WHERE package_type IN ({", ".join(f"'{code}'" for code, _ in rules.LEGACY_TYPES)})"""

NEW_YORK_TIMES_SQL = """SELECT e.message_id, timezone('America/New_York', e.received_at) AS received_at_et,
       timezone('America/New_York', p.parsed_at) AS parsed_at_et
FROM stg_emails e LEFT JOIN stg_package_emails p USING (message_id)"""

DISPLAY_SUBJECTS_SQL = f"SELECT message_id, subject, {CLEAN_SUBJECT_SQL} AS clean_subject FROM stg_emails"

PACKAGE_VIEW_SQL = f"WITH v AS ({VIEW_SQL})\nSELECT {', '.join(VIEW_COLUMNS)} FROM v"

VIEW_FIELDS_SQL = f"WITH v AS ({VIEW_SQL})\nSELECT message_id, thread_id, received_at_et, package_type, package_kind, fields FROM v"

THREAD_STARTS_SQL = f"""WITH v AS ({VIEW_SQL})
SELECT message_id, thread_id, received_at_et, min(received_at_et) OVER (PARTITION BY thread_id) AS thread_start FROM v"""

REPORT_POSITIONS_SQL = f"""WITH v AS ({VIEW_SQL}),
s AS (SELECT message_id, thread_id, received_at_et, min(received_at_et) OVER (PARTITION BY thread_id) AS thread_start FROM v)
SELECT message_id, thread_id, thread_start, received_at_et,
       row_number() OVER (ORDER BY thread_start, thread_id NULLS LAST, received_at_et, message_id) AS position
FROM s"""

VIEW_POSITIONS_SQL = f"""WITH v AS ({VIEW_SQL})
SELECT message_id, thread_id, received_at,
       row_number() OVER (ORDER BY thread_id NULLS LAST, received_at, message_id) AS position
FROM v"""

THREAD_FIRSTS_SQL = f"""WITH v AS ({VIEW_SQL})
SELECT thread_id, arg_min(message_id, (received_at, message_id)) AS message_id,
       arg_min(received_at_et, (received_at, message_id)) AS received_at_et,
       arg_min(package_type, (received_at, message_id)) AS package_type, count(*) AS thread_rows
FROM v GROUP BY thread_id"""

SITE_LATEST_SQL = f"""WITH v AS ({VIEW_SQL})
SELECT site_id, arg_max(message_id, (received_at, message_id)) AS message_id,
       arg_max(package_kind, (received_at, message_id)) AS package_kind,
       arg_max(received_at_et, (received_at, message_id)) AS received_at_et, count(*) AS packages
FROM v WHERE site_id IS NOT NULL GROUP BY site_id"""

FA_CODE_WITH_PROJECT_ID_SQL = f"""WITH v AS ({VIEW_SQL})
SELECT message_id, fa_code, project_id, package_kind FROM v WHERE fa_code IS NOT NULL AND project_id IS NOT NULL"""

# One row per alias key of a column with several label variants; priority 0
# is the key that wins when present.
ALIAS_PRIORITIES_SQL = ",\n       ".join(
    "('{}', {}, '{}')".format(column, priority, key.replace("'", "''"))
    for column, keys in rules.FIELD_ALIASES
    if len(keys) > 1
    for priority, key in enumerate(keys)
)

ALIAS_DISAGREEMENTS_SQL = f"""WITH v AS (SELECT row_number() OVER () AS rid, * FROM ({VIEW_SQL})),
a(column_name, priority, key) AS (VALUES {ALIAS_PRIORITIES_SQL}),
e AS (SELECT k.rid, k.message_id, a.column_name, a.priority, k.key, k.fields[k.key] AS value
      FROM (SELECT rid, message_id, fields, unnest(map_keys(fields)) AS key FROM v) k JOIN a USING (key)),
w AS (SELECT rid, column_name, arg_min(key, priority) AS winning_key, arg_min(value, priority) AS winning_value,
             min(priority) AS top
      FROM e WHERE value IS NOT NULL GROUP BY rid, column_name)
SELECT e.message_id, e.column_name, w.winning_key, w.winning_value, e.key AS other_key, e.value AS other_value
FROM e JOIN w USING (rid, column_name)
WHERE e.priority > w.top AND e.value IS NOT NULL AND e.value <> w.winning_value"""
