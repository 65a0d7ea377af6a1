"""View rules (subjects, types, kinds, New York time) and date cleaning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailsift.functions.dates import clean_date, display_date
from mailsift.functions.text import clean_subject, local_wall_clock, normalize_ws
from mailsift.functions.types import package_kind, type_full


def values(spark, items, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], f"i int, v {kind}")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_clean_subject(spark):
    got = values(spark, ["[EXTERNAL] Re: RE:  Site 4", "Fwd: re: Site   4", "Structure: tower", "Pre: x", None, "a  b"], clean_subject)
    assert got == ["Site 4", "Fwd: Site 4", "Structure: tower", "Pre: x", None, "a  b"]


@pytest.mark.parametrize(
    "ptype, full, kind",
    [
        ("REVIEW", "CLOSE OUT PACKAGE REVIEW", "cop_review"),
        ("CLOSE OUT PACKAGE REVISION 3", "CLOSE OUT PACKAGE REVISION 3", "cop_revision"),
        ("LIVE REVIEW 2", "LIVE REVIEW 2", "live_review"),
        ("48HR", "48 HOUR PACKAGE", "48hr_review"),
        ("48-HOUR PACKAGE REVISION", "48-HOUR PACKAGE REVISION", "48hr_revision"),
        ("24HR PACKAGE REVISION", "24HR PACKAGE REVISION", "24hr_review"),
        ("DAY 10 PACKAGE REVIEW", "DAY 10 PACKAGE REVIEW", "day1_review"),
        ("LL COP", "LANDLORD CLOSE OUT PACKAGE", "ll_cop"),
        ("PMI", "POST MODIFICATION INSPECTION CLOSE OUT PACKAGE", "pmi"),
        ("CLOSE OUT PACKAGE REVIEW 2", "CLOSE OUT PACKAGE REVIEW 2", "other"),
        (None, "UNKNOWN", "other"),
    ],
)
def test_type_and_kind(spark, ptype, full, kind):
    assert values(spark, [ptype], type_full) == [full]
    assert values(spark, [ptype], package_kind) == [kind]


def test_new_york_time_follows_dst_and_ignores_session_zone(spark):
    t1 = dt.datetime(2026, 11, 1, 5, 45, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 11, 1, 6, 15, tzinfo=dt.timezone.utc)
    got = values(spark, [t1, t2], local_wall_clock, kind="timestamp")
    assert got == [dt.datetime(2026, 11, 1, 1, 45), dt.datetime(2026, 11, 1, 1, 15)]


def test_normalize_unicode_whitespace(spark):
    got = values(spark, ["  a  b　 c\x1fd\u0085e  ", "x"], normalize_ws)
    assert got == ["a b c d e", "x"]


PARSED = {
    "03-14-2026 01:40 PM": dt.datetime(2026, 3, 14, 13, 40),
    "3/14/2026 1:40 pm": dt.datetime(2026, 3, 14, 13, 40),
    "3/14/26 1:40 PM": dt.datetime(2026, 3, 14, 13, 40),
    "03-14-2026": dt.datetime(2026, 3, 14),
    "3/14/2026": dt.datetime(2026, 3, 14),
    "3/14/26": dt.datetime(2026, 3, 14),
    "03-1 4 -2026": dt.datetime(2026, 3, 14),
    "3/14/26 12:00 AM": dt.datetime(2026, 3, 14),
    "3/14/68": dt.datetime(2068, 3, 14),
    "3/14/69": dt.datetime(1969, 3, 14),
}
BLANK = ["N/A", "No", "PENDING ITEMS", "- -", "--/--/----", "--", "12:00:00 AM", "9:30", ""]
KEPT = [
    "n/a", "TBD", "2026-03-14", "03-14-26", "02-30-2026", "3/14/0000",
    "3/14/2026 13:40", "3/14/2026 1:40PM", "3/14/2026 1:40:05 PM", "3/14/2026 0:30 AM",
]


def test_date_clean(spark):
    items = list(PARSED) + BLANK + KEPT + [None]
    got = values(spark, items, clean_date)
    for value, out in zip(items, got):
        if value is None:
            assert out is None
        elif value in PARSED:
            assert (out.ts, out.text) == (PARSED[value], None), value
        elif value in BLANK:
            assert (out.ts, out.text) == (None, ""), value
        else:
            assert (out.ts, out.text) == (None, value), value


def test_date_display(spark):
    got = values(spark, [dt.datetime(2026, 3, 14, 13, 40), dt.datetime(2026, 3, 4)], display_date, kind="timestamp_ntz")
    assert got == ["03/14/2026 01:40 PM", "03/04/2026"]
