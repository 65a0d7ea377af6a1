"""Text and time cleaning expressions; all native Spark, no Python per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift import rules

# Unicode whitespace as a mail reader sees it, including the file/group/record
# separators U+001C..U+001F that Java's White_Space property leaves out.
UNICODE_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# ASCII whitespace, for rules that must not treat U+00A0 as a space.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"


def normalize_ws(c: Column) -> Column:
    """Collapse each run of Unicode whitespace to one space and trim."""
    return F.trim(F.regexp_replace(c, UNICODE_SPACE_RUN, " "))


def clean_subject(subject: Column) -> Column:
    """Subject for display: External tags and reply prefixes removed.

    ``[External]`` in any case goes with the whitespace after it; ``re:`` in
    any case goes with its whitespace when no letter, digit or underscore
    precedes it (``Fwd:`` stays); runs of two or more ASCII whitespace
    characters become one space; spaces are trimmed.
    """
    s = F.regexp_replace(subject, r"(?i)\[External\]" + ASCII_SPACE + "*", "")
    s = F.regexp_replace(s, r"(?<![\p{L}\p{Nd}_])[Rr][Ee]:" + ASCII_SPACE + "*", "")
    s = F.regexp_replace(s, ASCII_SPACE + "{2,}", " ")
    return F.trim(s)


def utc_wall_clock(instant: Column) -> Column:
    """UTC wall clock of an instant as TIMESTAMP_NTZ, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_wall_clock(instant: Column, zone: str = rules.REPORT_TIME_ZONE) -> Column:
    """Wall clock of an instant in ``zone`` (daylight saving applied), zone-less."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def utc_midnight(instant: Column) -> Column:
    """The instant of UTC midnight starting the UTC day of ``instant``."""
    return F.timestamp_micros(F.unix_micros(instant) - F.pmod(F.unix_micros(instant), F.lit(86_400_000_000)))


def utc_day_start(day_offset_col: Column) -> Column:
    """Instant of UTC midnight of a DATE column (session-zone independent)."""
    return F.timestamp_seconds(F.unix_date(day_offset_col).cast("long") * 86400)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Keeps expressions that use an intermediate result several times linear in
    size instead of repeating the intermediate's whole expression tree.
    """
    return F.get(F.transform(F.array(value), body), 0)


def inline_items(df: DataFrame, keep: list[str], items: Column) -> DataFrame:
    """One row per element of the struct array ``items``, with ``keep``
    columns and the element's fields (like ``inline``; empty or NULL arrays
    give no row).

    Written as an outer ``posexplode`` plus a filter on the position: a plain
    ``inline`` makes the optimiser infer ``size(items) > 0`` and push that
    filter below the projections that stage ``items``, copying their whole
    expression tree into the filter and computing it again.
    """
    exploded = df.select(*keep, F.posexplode_outer(items).alias("_pos", "_item"))
    return exploded.filter(F.col("_pos").isNotNull()).select(*keep, "_item.*")
