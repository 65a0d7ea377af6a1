"""The wide, thread-ordered report of all parsed packages.

The report has 44 fixed columns (six email columns, the 36 canonical field
columns, two links) plus one text column per extra field key, a label found
in the data that has no canonical column. Extra keys are discovered by one
aggregation; only their names (a few dozen) reach the driver, to build the
projection. Dates in the 12 date columns are parsed and shown in one format;
extra columns show parsed dates the same way but keep placeholders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift import rules
from mailsift.functions.dates import clean_date, display_date, display_received
from mailsift.functions.text import let
from mailsift.operators.ordering import with_global_position
from mailsift.operators.view import FIXED_FIELD_COLUMNS, VIEW_SQL, package_view, with_thread_start


EMAIL_HEADERS = [
    ("received_at_et", "Received (ET)"),
    ("thread_id", "Thread ID"),
    ("sender_email", "Sender"),
    ("clean_subject", "Subject"),
    ("subject", "Raw Subject"),
    ("package_type", "Package Type"),
]
LINK_HEADERS = [("dropbox_url", "Dropbox URL"), ("swift_url", "Swift URL")]
FIXED_HEADERS = EMAIL_HEADERS + [(c, rules.REPORT_HEADERS[c]) for c in FIXED_FIELD_COLUMNS] + LINK_HEADERS



def report_order_columns() -> list[Column]:
    """Sort key of the report: oldest thread first, threads together,
    chronological inside a thread, ties by id."""
    return [
        F.col("thread_start").asc(),
        F.col("thread_id").asc_nulls_last(),
        F.col("received_at_et").asc(),
        F.col("message_id").asc(),
    ]


def _is_extra(key: Column, known=None) -> Column:
    known = list(known if known is not None else rules.known_report_keys())
    return ~key.isin(known)


def report_rows(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """View rows with their fields map and thread start (unordered)."""
    return with_thread_start(package_view(pkg, stg, with_fields=True))


def date_clean(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Every non-NULL value of the 12 date columns, parsed or blanked."""
    view = package_view(pkg, stg)
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in rules.DATE_COLUMNS]
    )
    rows = view.select("message_id", F.inline(cells)).filter(F.col("value").isNotNull())
    parsed = rows.withColumn("d", clean_date(F.col("value")))
    return parsed.select("message_id", "column_name", "value", F.col("d.ts").alias("ts"), F.col("d.text").alias("text"))


def _extra_key_firsts(pkg: DataFrame, stg: DataFrame, known=None) -> DataFrame:
    """(key, first, messages) per extra key: ``first`` is the minimum of the
    report sort key among rows holding the key (a partial aggregation, no
    global sort)."""
    rows = report_rows(pkg, stg).select(
        "message_id", "thread_id", "thread_start", "received_at_et", F.explode(F.map_keys("fields")).alias("key")
    )
    extras = rows.filter(_is_extra(F.col("key"), known))
    sort_key = F.struct(
        F.col("thread_start"),
        F.col("thread_id").isNull().alias("no_thread"),
        F.col("thread_id"),
        F.col("received_at_et"),
        F.col("message_id"),
    )
    return extras.groupBy("key").agg(F.min(sort_key).alias("first"), F.count(F.lit(1)).alias("messages"))


def _extra_key_order() -> list[Column]:
    return [F.col("first").asc(), F.octet_length("key").asc(), F.col("key").asc()]


def extra_keys(pkg: DataFrame, stg: DataFrame, known=None) -> DataFrame:
    """Field keys outside the known aliases, ranked by first report row;
    keys first seen in the same row are ordered by byte length, then bytes."""
    ranked = with_global_position(_extra_key_firsts(pkg, stg, known), _extra_key_order())
    return ranked.select(
        "key",
        F.col("first.message_id").alias("first_message_id"),
        "messages",
        F.col("position").cast("int").alias("position"),
    )


def extra_key_names(pkg: DataFrame, stg: DataFrame, known=None) -> list[str]:
    """Extra keys in report order, brought to the driver (names only)."""
    firsts = _extra_key_firsts(pkg, stg, known)
    names = [r["key"] for r in firsts.orderBy(*_extra_key_order()).select("key").collect()]
    return names


def _display_date_cell(value: Column) -> Column:
    shown = let(clean_date(value), lambda d: F.when(d["ts"].isNotNull(), display_date(d["ts"])).otherwise(d["text"]))
    return F.when(value.isNull(), F.lit("")).otherwise(shown)


def _display_extra_cell(value: Column) -> Column:
    shown = let(clean_date(value), lambda d: F.when(d["ts"].isNotNull(), display_date(d["ts"])).otherwise(value))
    return F.when(value.isNull() | (value == ""), F.lit("")).otherwise(shown)


def report_values(pkg: DataFrame, stg: DataFrame, known=None) -> DataFrame:
    """Rendered text of every date cell and every present extra-key cell."""
    view = package_view(pkg, stg, with_fields=True)
    date_cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in rules.DATE_COLUMNS])
    dates = (
        view.select("message_id", F.inline(date_cells))
        .filter(F.col("value").isNotNull())
        .select("message_id", "column", _display_date_cell(F.col("value")).alias("display"))
    )
    entries = view.select("message_id", F.explode("fields").alias("column", "value")).filter(
        _is_extra(F.col("column"), known)
    )
    extras = entries.select("message_id", "column", _display_extra_cell(F.col("value")).alias("display"))
    return dates.unionByName(extras)


def _unique_headers(headers: list[str]) -> list[str]:
    """Suffix headers that would collide as (case-insensitive) column names."""
    seen, out = set(), []
    for h in headers:
        name, n = h, 1
        while name.lower() in seen:
            n += 1
            name = f"{h} ({n})"
        seen.add(name.lower())
        out.append(name)
    return out


def _fixed_cells() -> list[Column]:
    """The 44 fixed report cells of a row that has a ``_dates`` array of
    rendered date cells: display text, '' for NULL."""
    date_index = {c: i for i, c in enumerate(rules.DATE_COLUMNS)}
    fixed = []
    for column, _ in FIXED_HEADERS:
        if column == "received_at_et":
            cell = display_received(F.col(column))
        elif column in date_index:
            cell = F.get(F.col("_dates"), date_index[column])
        else:
            cell = F.coalesce(F.col(column), F.lit(""))
        fixed.append(cell)
    return fixed


def _with_rendered_dates(rows: DataFrame) -> DataFrame:
    # One display expression applied over an array of the cells keeps the
    # plan small.
    date_values = F.array(*[F.col(c) for c in rules.DATE_COLUMNS])
    return rows.withColumn("_dates", F.transform(date_values, _display_date_cell))


def report_fixed(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """The fixed part of the report, in report order: the six email columns,
    the 36 canonical field columns and the two links, with display headers.
    Needs no extra-key discovery, so it is one distributed sort of the view."""
    rows = _with_rendered_dates(report_rows(pkg, stg))
    cells = [c.alias(h) for c, (_, h) in zip(_fixed_cells(), FIXED_HEADERS)]
    return rows.orderBy(*report_order_columns()).select(*cells)


def report_widen(pkg: DataFrame, stg: DataFrame, known=None, typed_dates: bool = False) -> DataFrame:
    """The report as a DataFrame: fixed columns, then one column per extra key,
    in report order. Missing values are ''. With ``typed_dates``, the dates
    follow once more as timestamps."""
    names = extra_key_names(pkg, stg, known)
    extra_values = F.array(*[F.try_element_at(F.col("fields"), F.lit(k)) for k in names])
    rows = _with_rendered_dates(report_rows(pkg, stg)).withColumn(
        "_extras", F.transform(extra_values, _display_extra_cell)
    )
    extra = [F.get(F.col("_extras"), j) for j in range(len(names))]
    dates = rules.DATE_COLUMNS if typed_dates else ()
    headers = _unique_headers([h for _, h in FIXED_HEADERS] + names + [f"{c} (date)" for c in dates])
    extra += [clean_date(F.col(c))["ts"] for c in dates]
    cells = [c.alias(h) for c, h in zip(_fixed_cells() + extra, headers)]
    return rows.orderBy(*report_order_columns()).select(*cells)


#: How reports are written as text, so that line breaks, quotes and outer spaces survive.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def report_export(pkg: DataFrame, stg: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write the wide report to ``path`` in report order; returns ``path``.

    ``fmt`` is ``csv`` or ``parquet``, which has a further column of type
    timestamp for every date column, NULL where the cell is no date.
    """
    if fmt == "csv":
        report_widen(pkg, stg).write.mode("overwrite").options(**CSV_FORMAT, quoteAll=True).csv(path)
    else:
        report_widen(pkg, stg, typed_dates=True).write.mode("overwrite").parquet(path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A report written as CSV, with '' for its empty cells."""
    return spark.read.options(**CSV_FORMAT, multiLine=True).csv(path).fillna("")


def extra_key_usage(pkg: DataFrame, stg: DataFrame, known=None) -> DataFrame:
    """How many view rows hold each extra key per New York receive month."""
    view = package_view(pkg, stg, with_fields=True)
    keys = view.select(
        F.date_format("received_at_et", "yyyy-MM").alias("month"), F.explode(F.map_keys("fields")).alias("key")
    )
    return keys.filter(_is_extra(F.col("key"), known)).groupBy("key", "month").agg(F.count(F.lit(1)).alias("messages"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the stored tables (registered as views under their names),
# stating what the jobs above return. Tests compare with it.


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


KNOWN_KEYS_SQL = ", ".join(_sql_text(k) for k in rules.known_report_keys())

EXTRA_KEY_MONTHS_SQL = f"""WITH v AS ({VIEW_SQL}),
k AS (SELECT strftime(received_at_et, '%Y-%m') AS month, unnest(map_keys(fields)) AS key FROM v)
SELECT key, month, count(*) AS messages FROM k
WHERE key NOT IN ({KNOWN_KEYS_SQL})
GROUP BY key, month"""

EXTRA_KEY_FIRSTS_SQL = f"""WITH v AS ({VIEW_SQL}),
s AS (SELECT message_id, thread_id, received_at_et, fields, min(received_at_et) OVER (PARTITION BY thread_id) AS thread_start FROM v),
p AS (SELECT message_id, fields,
             row_number() OVER (ORDER BY thread_start, thread_id NULLS LAST, received_at_et, message_id) AS report_position FROM s),
k AS (SELECT message_id, report_position, unnest(map_keys(fields)) AS key FROM p),
f AS (SELECT key, arg_min(message_id, report_position) AS first_message_id, min(report_position) AS first_position,
             count(*) AS messages
      FROM k WHERE key NOT IN ({KNOWN_KEYS_SQL}) GROUP BY key)
SELECT key, first_message_id, messages,
       CAST(row_number() OVER (ORDER BY first_position, octet_length(encode(key)), key) AS INTEGER) AS position
FROM f"""
