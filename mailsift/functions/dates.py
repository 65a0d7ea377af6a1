"""Free-text date values of package fields, parsed natively.

A value is blanked when it is a placeholder or a time of day alone. Otherwise
a time at its end (`` h:mm AM``) is taken off, spaces are dropped from the rest,
and that must be month, day and year with ``/`` between them, or with ``-`` and
a four-digit year. Two-digit years 00-68 are 20xx and 69-99 are 19xx. Anything
else keeps its original text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift import rules
from mailsift.functions.text import let

_TIME_ALONE = r"(?iU)^[0-9]{1,2}(:[0-9]{2}){1,2}(\s*[ap]m)?$"
_CLOCK = r"(?iU)\s+(0?[1-9]|1[0-2]):([0-5][0-9])\s+([ap])m$"
_DAY = r"^([0-9]{1,2})(?:/([0-9]{1,2})/([0-9]{2}|[0-9]{4})|-([0-9]{1,2})-([0-9]{4}))$"

DATE_VALUE = "struct<ts:timestamp_ntz,text:string>"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def _timestamp(s: Column) -> Column:
    """Timestamp that a stripped value states; NULL if it is no valid date."""
    day = F.replace(F.regexp_replace(s, _CLOCK, ""), F.lit(" "), F.lit(""))

    def number(text: Column, pattern: str, *groups: int) -> Column:
        return F.concat(*[F.regexp_extract(text, pattern, g) for g in groups]).try_cast("int")

    def with_year(year: Column) -> Column:
        century = F.when(F.length(year) == 4, 0).when(year.try_cast("int") <= 68, 2000).otherwise(1900)
        afternoon = F.when(F.lower(F.regexp_extract(s, _CLOCK, 3)) == "p", 12).otherwise(0)
        full = year.try_cast("int") + century
        return F.try_make_timestamp_ntz(
            F.when(full > 0, full),
            number(day, _DAY, 1),
            number(day, _DAY, 2, 4),
            F.coalesce(number(s, _CLOCK, 1) % 12, F.lit(0)) + afternoon,
            F.coalesce(number(s, _CLOCK, 2), F.lit(0)),
            F.lit(0),
        )

    return let(F.concat(F.regexp_extract(day, _DAY, 3), F.regexp_extract(day, _DAY, 5)), with_year)


def clean_date(value: Column, placeholders=rules.DATE_PLACEHOLDERS) -> Column:
    """struct<ts, text>: ``ts`` for a parsed date, ``text`` '' for a blank and
    the original value for anything unparseable. NULL stays NULL.

    Every intermediate (stripped text, timestamp) is bound
    once as a lambda variable, so the expression stays small per column.
    """
    blank_value = F.struct(F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit("").alias("text"))

    def from_value(v: Column) -> Column:
        def from_stripped(s: Column) -> Column:
            def from_ts(ts: Column) -> Column:
                return F.when(ts.isNotNull(), F.struct(ts.alias("ts"), F.lit(None).cast("string").alias("text"))).otherwise(
                    F.struct(F.lit(None).cast("timestamp_ntz").alias("ts"), v.alias("text"))
                )

            blank = s.isin(list(placeholders)) | s.rlike(_TIME_ALONE)
            parsed = let(_timestamp(s), from_ts)
            return F.when(blank, blank_value).otherwise(parsed)

        return let(_strip(v), from_stripped)

    return F.when(value.isNotNull(), let(value, from_value))


def display_date(ts: Column) -> Column:
    """Report text of a parsed date: ``MM/dd/yyyy``, plus `` hh:mm AM`` unless
    the time is midnight."""
    with_time = F.date_format(ts, "MM/dd/yyyy hh:mm a")
    return F.when((F.hour(ts) == 0) & (F.minute(ts) == 0), F.date_format(ts, "MM/dd/yyyy")).otherwise(with_time)


def display_received(ts_ntz: Column) -> Column:
    """Report text of a receive time: ``yyyy-MM-dd HH:mm``."""
    return F.date_format(ts_ntz, "yyyy-MM-dd HH:mm")
