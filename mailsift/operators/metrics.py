"""Run metrics: what a load or parse run saw, did and left behind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import local_wall_clock
from mailsift.operators.messages import accepted, incremental_window
from mailsift.operators.view import view_ids


def ingest_stats(scanned: DataFrame, raw: DataFrame, bound) -> DataFrame:
    """Known, matched, new and already stored ids, the new rows' time range,
    and how many envelope rows were rejected. One row."""
    known = raw.select("message_id").distinct()
    matched = (
        incremental_window(scanned, bound)
        .groupBy(F.col("id").alias("message_id"))
        .agg(F.min("received_at").alias("received_at"))
    )
    flagged = matched.join(known.withColumn("stored", F.lit(True)), "message_id", "left")
    is_new = F.col("stored").isNull()
    stats = flagged.agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(is_new).alias("new"),
        F.min(F.when(is_new, F.col("received_at"))).alias("first_new"),
        F.max(F.when(is_new, F.col("received_at"))).alias("last_new"),
    )
    existing = known.agg(F.count(F.lit(1)).alias("existing"))
    rejected = scanned.agg(F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    one = one_row(existing, stats, rejected)
    return one.select(
        "existing",
        "matched",
        "new",
        (F.col("matched") - F.col("new")).alias("already_stored"),
        "first_new",
        "last_new",
        "rejected",
    )


def one_row(*aggregates: DataFrame) -> DataFrame:
    """Put one-row aggregates side by side (a union and a max per column, so
    no join of unrelated relations is needed)."""
    merged = aggregates[0]
    for other in aggregates[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    columns = [c for df in aggregates for c in df.columns]
    return merged.agg(*[F.max(c).alias(c) for c in columns])


def outcome_counts(results: DataFrame) -> DataFrame:
    """Rows per extraction outcome ('ok' or the error reason)."""
    return results.groupBy(F.coalesce(F.col("parse_error"), F.lit("ok")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )


def touched_ids(raw: DataFrame, pkg: DataFrame, run_started, run_ended) -> DataFrame:
    """Ids loaded or parsed in [run_started, run_ended], with which happened."""
    start, end = F.lit(run_started).cast("timestamp"), F.lit(run_ended).cast("timestamp")
    loaded = raw.filter(F.col("loaded_at").between(start, end)).select("message_id").distinct().withColumn("loaded", F.lit(True))
    parsed = pkg.filter(F.col("parsed_at").between(start, end)).select("message_id").distinct().withColumn("parsed", F.lit(True))
    both = loaded.join(parsed, "message_id", "full_outer")
    return both.select("message_id", F.coalesce("loaded", F.lit(False)).alias("loaded"), F.coalesce("parsed", F.lit(False)).alias("parsed"))


def duration_text(seconds: int) -> str:
    return f"{seconds // 60}m {seconds % 60}s" if seconds >= 60 else f"{seconds}s"


def run_summary(raw: DataFrame, stg: DataFrame, pkg: DataFrame, run_started, run_ended) -> DataFrame:
    """One-row run report: times, loaded/parsed/touched counts, layer totals."""
    touched = touched_ids(raw, pkg, run_started, run_ended).agg(
        F.count_if("loaded").alias("loaded"),
        F.count_if("parsed").alias("parsed"),
        F.count(F.lit(1)).alias("touched"),
    )
    totals = one_row(
        touched,
        view_ids(pkg, stg).agg(F.count(F.lit(1)).alias("view_rows")),
        pkg.agg(F.count(F.lit(1)).alias("parse_rows")),
        stg.agg(F.count(F.lit(1)).alias("staging_rows")),
    )
    seconds = int((_as_utc(run_ended) - _as_utc(run_started)).total_seconds() // 1)
    start, end = F.lit(_as_utc(run_started)).cast("timestamp"), F.lit(_as_utc(run_ended)).cast("timestamp")
    return totals.select(
        local_wall_clock(start).alias("started_et"),
        local_wall_clock(end).alias("ended_et"),
        F.lit(seconds).cast("long").alias("duration_s"),
        F.lit(duration_text(seconds)).alias("duration_text"),
        "loaded",
        "parsed",
        "touched",
        F.when(F.col("touched") > 0, F.concat(F.lit("+"), F.col("touched").cast("string"))).otherwise(F.lit("0")).alias("touched_text"),
        "view_rows",
        "parse_rows",
        "staging_rows",
    )


def _as_utc(t: dt.datetime) -> dt.datetime:
    return t if t.tzinfo is not None else t.replace(tzinfo=dt.timezone.utc)


# Reference SQL (DuckDB) for the last day of stored activity, the window the
# run report uses by default: the ids touched in it and the one-row summary.
_LAST_DAY_SQL = """m AS (SELECT (SELECT max(loaded_at) FROM raw_emails) AS l, (SELECT max(parsed_at) FROM stg_package_emails) AS p),
b AS (SELECT greatest(coalesce(l, p), coalesce(p, l)) AS t_end FROM m),
w AS (SELECT t_end - INTERVAL 1 DAY AS t_start, t_end FROM b),
l AS (SELECT DISTINCT message_id, true AS loaded FROM raw_emails, w WHERE loaded_at BETWEEN t_start AND t_end),
q AS (SELECT DISTINCT message_id, true AS parsed FROM stg_package_emails, w WHERE parsed_at BETWEEN t_start AND t_end),
t AS (SELECT coalesce(l.message_id, q.message_id) AS message_id, coalesce(loaded, false) AS loaded,
             coalesce(parsed, false) AS parsed
      FROM l FULL JOIN q ON l.message_id = q.message_id)"""

LAST_DAY_TOUCHED_SQL = f"WITH {_LAST_DAY_SQL}\nSELECT message_id, loaded, parsed FROM t"

LAST_DAY_SUMMARY_SQL = f"""WITH {_LAST_DAY_SQL},
d AS (SELECT t_start, t_end, (epoch_us(t_end) - epoch_us(t_start)) // 1000000 AS duration_s FROM w),
c AS (SELECT count_if(loaded) AS loaded, count_if(parsed) AS parsed, count(*) AS touched FROM t)
SELECT timezone('America/New_York', t_start) AS started_et, timezone('America/New_York', t_end) AS ended_et,
       duration_s,
       CASE WHEN duration_s < 60 THEN duration_s || 's' ELSE (duration_s // 60) || 'm ' || (duration_s % 60) || 's' END
         AS duration_text,
       loaded, parsed, touched, CASE WHEN touched > 0 THEN '+' || touched ELSE '0' END AS touched_text,
       (SELECT count(*) FROM stg_package_emails
        WHERE parse_error IS NULL AND message_id IN (SELECT message_id FROM stg_emails)) AS view_rows,
       (SELECT count(*) FROM stg_package_emails) AS parse_rows,
       (SELECT count(*) FROM stg_emails) AS staging_rows
FROM d, c"""
