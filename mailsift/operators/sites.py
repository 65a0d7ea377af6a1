"""What all package notifications together say about a site.

Notifications repeat and update each other. These jobs fold them into one
current record per site, the history of each field, the time that stages of
the work take and the stages still open. Per-site results are aggregates of
minima, maxima and counts, so a site with many notifications is combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift import rules
from mailsift.functions.dates import clean_date
from mailsift.functions.text import inline_items, let, local_wall_clock, normalize_ws
from mailsift.operators.ordering import with_runs
from mailsift.operators.view import CANONICAL_COLUMNS, canonical_fields, view_base
from mailsift.sources.files import shared_work_dir

RECORD_COLUMNS = [c for c in CANONICAL_COLUMNS if c != "site_id"]


def site_rows(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """View rows that name a site: id, receive instant and canonical columns."""
    rows = view_base(pkg, stg).select("message_id", "received_at", *canonical_fields(F.col("fields")))
    return rows.filter(F.col("site_id").isNotNull())


def is_known(column: str) -> Column:
    """Whether a canonical column says something: text other than white space
    and, in a date column, no placeholder."""
    value = F.col(column)
    known = normalize_ws(value) != ""
    if column in rules.DATE_COLUMNS:
        known = known & let(clean_date(value), lambda d: d["ts"].isNotNull() | (d["text"] != ""))
    return F.coalesce(known, F.lit(False))


def _newest(value: Column, given: Column) -> Column:
    """``value`` of the group's newest row in which ``given`` holds, as an aggregate."""
    return F.max(F.when(given, F.struct("received_at", "message_id", value.alias("value"))))


def site_record(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """One row per site with the newest known value of every canonical column.

    All columns are found in one aggregation, each from its own newest row, so
    a record can combine several notifications.
    """
    newest = [_newest(F.col(c), is_known(c)).alias(c) for c in RECORD_COLUMNS]
    records = site_rows(pkg, stg).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("packages"), F.max("received_at").alias("last"), *newest
    )
    return records.select(
        "site_id",
        "packages",
        local_wall_clock(F.col("last")).alias("last_received_et"),
        *[F.col(c)["value"].alias(c) for c in RECORD_COLUMNS],
    )


def _date(column: str) -> Column:
    """Calendar date of a date column; NULL unless it holds one."""
    return clean_date(F.col(column))["ts"].cast("date")


def stage_turnaround(pkg: DataFrame, stg: DataFrame, stages=rules.STAGES) -> DataFrame:
    """Days from start to end of each stage, per month of the end date.

    Notifications repeat dates, so a site's stage with the same two dates
    counts once. The median and the 90th percentile are exact: Spark keeps how
    often each number of days occurs, never the rows of a group.
    """
    spans = F.array(*[F.struct(F.lit(s).alias("stage"), _date(a).alias("start"), _date(b).alias("end")) for s, a, b in stages])
    cases = inline_items(site_rows(pkg, stg), ["site_id"], spans).filter(F.col("start").isNotNull() & F.col("end").isNotNull())
    days = F.date_diff("end", "start")
    taken = F.when(days >= 0, days)
    return (
        cases.distinct()
        .groupBy("stage", F.date_format("end", "yyyy-MM").alias("month"))
        .agg(
            F.count(taken).alias("cases"),
            F.median(taken).alias("median_days"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY CASE WHEN end >= start THEN date_diff(end, start) END)").cast("int").alias("p90_days"),
            F.count_if(days < 0).alias("reversed"),
        )
    )


def open_stages(pkg: DataFrame, stg: DataFrame, today=None, stages=rules.STAGES) -> DataFrame:
    """Stages that a site has started but not finished, with the days since.

    A stage counts from the newest start date stated for it and is finished by
    any end date from then to ``today``, by default the New York date of the
    newest notification. Later files therefore open a finished stage again.
    """
    if today is None:
        newest = view_base(pkg, stg).agg(F.max(local_wall_clock(F.col("received_at"))).cast("date").alias("d"))
        today = newest.first()["d"]
    now = F.lit(today).cast("date")
    found = []
    for k, (_, start, end) in enumerate(stages):
        found.append(_newest(_date(start), _date(start).isNotNull()).alias(f"start_{k}"))
        found.append(F.max(F.when(_date(end) <= now, _date(end))).alias(f"end_{k}"))
    names = [_newest(F.col(c), is_known(c)).alias(c) for c in ("site_name", "project_manager")]
    sites = site_rows(pkg, stg).groupBy("site_id").agg(*found, *names)
    states = F.array(
        *[
            F.struct(
                F.lit(stage).alias("stage"),
                F.col(f"start_{k}")["value"].alias("started"),
                F.col(f"start_{k}")["message_id"].alias("message_id"),
                F.col(f"end_{k}").alias("finished"),
            )
            for k, (stage, _, _) in enumerate(stages)
        ]
    )
    listed = inline_items(
        sites.select("site_id", F.col("site_name.value").alias("site_name"), F.col("project_manager.value").alias("project_manager"), states.alias("states")),
        ["site_id", "site_name", "project_manager"],
        F.col("states"),
    )
    still_open = (F.col("started") <= now) & F.coalesce(F.col("finished") < F.col("started"), F.lit(True))
    return listed.filter(still_open).select(
        "site_id", "stage", "started", F.date_diff(now, "started").alias("days_open"), "message_id", "site_name", "project_manager"
    )


def field_history(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Periods in which a site's field kept its value, oldest first.

    Only rows in which the field is known count. Date texts are equal when
    they state the same time. A value that comes back opens a new period.
    """

    def read(entry: Column) -> Column:
        date = F.when(entry["column_name"].isin(list(rules.DATE_COLUMNS)), clean_date(entry["value"]))
        return F.struct(entry["column_name"].alias("column_name"), entry["value"].alias("value"), date.alias("date"))

    def known(entry: Column) -> Column:
        date = entry["date"]
        return (normalize_ws(entry["value"]) != "") & (date.isNull() | date["ts"].isNotNull() | (date["text"] != ""))

    stated = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RECORD_COLUMNS])
    # Each value is read once, inside the array, and stored before the rows are sorted.
    entries = F.filter(F.transform(F.filter(stated, lambda e: e["value"].isNotNull()), read), known)
    shared_work_dir(pkg.sparkSession)
    values = inline_items(site_rows(pkg, stg), ["site_id", "received_at", "message_id"], entries)
    values = values.withColumn("ts", F.col("date.ts")).drop("date").checkpoint(eager=True)
    same = F.struct("ts", F.when(F.col("ts").isNull(), F.col("value")))
    runs = with_runs(values, ["site_id", "column_name"], [F.col("received_at"), F.col("message_id")], same, first=("message_id", "received_at"))
    # The newest row of a period knows how it began and when the next one does.
    newest = F.col("position") == F.coalesce(F.col("next_run") - 1, F.lit(values.count()))
    return runs.filter(newest).select(
        "site_id",
        "column_name",
        F.col("run_no").cast("int").alias("period_no"),
        "value",
        F.col("run_message_id").alias("message_id"),
        F.col("run_received_at").alias("valid_from"),
        F.col("next_received_at").alias("valid_to"),
        (F.col("position") - F.col("run") + 1).alias("messages"),
    )


def date_check(pkg: DataFrame, stg: DataFrame, stages=rules.STAGES) -> DataFrame:
    """Milestone dates of view rows that need a look: unreadable, after the
    mail that states them, or an end before its start.

    Only calendar dates are compared. Start columns in ``rules.PLANNED_COLUMNS``
    may lie ahead.
    """
    base = view_base(pkg, stg).select("message_id", local_wall_clock(F.col("received_at")).cast("date").alias("received"), *canonical_fields(F.col("fields")))
    read = base.select("*", *[clean_date(F.col(c)).alias(f"{c}_read") for c in rules.DATE_COLUMNS])
    date = lambda c: F.col(f"{c}_read.ts").cast("date")
    start_of = {end: start for _, start, end in stages}
    found = []
    for c in rules.DATE_COLUMNS:
        problems = {"unreadable": date(c).isNull() & (F.col(f"{c}_read.text") != "")}
        if c not in rules.PLANNED_COLUMNS:
            problems["future"] = date(c) > F.col("received")
        if c in start_of:
            problems["reversed"] = date(c) < date(start_of[c])
        for problem, holds in problems.items():
            found.append(F.when(holds, F.struct(F.lit(c).alias("column_name"), F.lit(problem).alias("problem"), F.col(c).alias("value"))))
    listed = read.select("message_id", F.coalesce("project_id", "fa_code").alias("asset_id"), F.filter(F.array(*found), lambda p: p.isNotNull()).alias("problems"))
    return inline_items(listed, ["message_id", "asset_id"], F.col("problems")).select("message_id", "column_name", "problem", "asset_id", "value")


def _stated(value: Column) -> Column:
    """What a field value says, to compare values by: the time that it states,
    else its text without regard to case; NULL where it says nothing."""
    date = lambda text: let(
        clean_date(text),
        lambda d: F.when(
            d["ts"].isNotNull() | (d["text"] != ""),
            F.struct(d["ts"].alias("ts"), F.when(d["ts"].isNull(), F.lower(text)).alias("text")),
        ),
    )
    return let(normalize_ws(value), date)


def alias_candidates(pkg: DataFrame, stg: DataFrame, known=None) -> DataFrame:
    """Labels outside the canonical set that are probably new names of a column.

    For each unknown label and canonical column: at how many sites both have a
    value, and at how many of these some value is the same. The values may come
    from different notifications. A label's columns are ranked by that share.

    The columns that state a value are kept as bits of one number per site and
    value, so neither notifications nor labels and columns are ever paired.
    """
    known = list(known if known is not None else rules.known_report_keys())
    columns = [c for c in RECORD_COLUMNS if c != "fa_code"]
    base = view_base(pkg, stg).select("fields", *canonical_fields(F.col("fields"))).filter(F.col("site_id").isNotNull())

    def said(entries: Column) -> DataFrame:
        # Each value is read inside the array: as a column of its own, it would be read again by every filter and join.
        read = F.transform(F.filter(entries, lambda e: e["value"].isNotNull()), lambda e: F.struct(e["of"].alias("of"), _stated(e["value"]).alias("says")))
        return inline_items(base, ["site_id"], read).filter("says IS NOT NULL")

    in_columns = said(F.array(*[F.struct(F.lit(1 << n).cast("long").alias("of"), F.col(c).alias("value")) for n, c in enumerate(columns)]))
    stated = in_columns.groupBy("site_id", "says").agg(F.bit_or("of").alias("columns"))
    entries = F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("of"), e["value"].alias("value")))
    labels = said(F.filter(entries, lambda e: ~e["of"].isin(known))).distinct().withColumnRenamed("of", "key")
    same = labels.join(stated, ["site_id", "says"], "left").groupBy("site_id", "key").agg(F.bit_or("columns").alias("same"))
    filled = in_columns.groupBy("site_id").agg(F.bit_or("of").alias("filled"))

    counts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(F.getbit("filled", F.lit(n)) == 1).alias("sites"),
            F.count_if(F.getbit("same", F.lit(n)) == 1).alias("matching"),
        )
        for n, c in enumerate(columns)
    ]
    pairs = inline_items(same.join(filled, "site_id").groupBy("key").agg(F.array(*counts).alias("counts")), ["key"], F.col("counts"))
    found = pairs.filter("matching > 0").withColumn("share", F.col("matching") / F.col("sites"))
    best_first = Window.partitionBy("key").orderBy(F.desc("share"), F.desc("matching"), "column_name")
    return found.withColumn("rank", F.row_number().over(best_first))
