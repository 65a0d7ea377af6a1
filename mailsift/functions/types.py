"""Package-type expressions: legacy code expansion and kind classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift import rules


def type_full(package_type: Column, legacy=rules.LEGACY_TYPES) -> Column:
    """Full title of a stored type: legacy codes expanded, other values kept,
    NULL as 'UNKNOWN'."""
    expanded = F.create_map(*[F.lit(x) for pair in legacy for x in pair])
    return F.coalesce(F.try_element_at(expanded, package_type), package_type, F.lit("UNKNOWN"))


def package_kind(package_type: Column) -> Column:
    """One of the ten package kinds; titles and legacy codes alike, first
    matching rule wins, case-sensitive."""
    t = package_type
    hour48 = t.rlike("^48[- ]?H(OU)?R PACKAGE") | t.isin("48HR", "48HR REVIEW", "48HR REVISION")
    kind = (
        F.when(t.isin("CLOSE OUT PACKAGE REVIEW", "REVIEW"), "cop_review")
        .when(t.startswith("CLOSE OUT PACKAGE REVISION") | (t == "REVISION"), "cop_revision")
        .when(t.startswith("LIVE REVIEW"), "live_review")
        .when(hour48 & t.contains("REVISION"), "48hr_revision")
        .when(hour48, "48hr_review")
        .when(t.rlike("^24[- ]?H(OU)?R PACKAGE"), "24hr_review")
        .when(t.startswith("DAY 1"), "day1_review")
        .when(t.startswith("LANDLORD") | (t == "LL COP"), "ll_cop")
        .when(t.startswith("POST MODIFICATION") | (t == "PMI"), "pmi")
    )
    return F.coalesce(kind, F.lit("other"))
