"""Positions of rows in one order over all partitions, and runs of equal neighbours."""

import datetime as dt
from contextlib import contextmanager
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from mailsift import schemas
from mailsift.operators import ordering, sites
from mailsift.operators.ordering import with_global_position, with_runs


@contextmanager
def no_small_tables(spark):
    """Plans as for tables of which none is small enough to be sent whole."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.unset(name)


@pytest.mark.parametrize("values", [[], [3, None, 1, 2, None, 7]])
def test_positions_need_no_second_shuffle_of_the_rows(spark, values):
    rows = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    with no_small_tables(spark):
        numbered = with_global_position(rows, [F.col("v").asc(), F.col("id").asc()])
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        got = {(r.id, r.position) for r in numbered.collect()}
    ordered = sorted(enumerate(values), key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    assert got == {(i, n) for n, (i, _) in enumerate(ordered, 1)}
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("block", [1, 3, 100_000])
@pytest.mark.parametrize("texts", ["", "a", "aab-b--a|b|--|ccccccccca", "|".join("ababab")])
def test_runs_know_how_they_and_the_next_ones_begin(spark, monkeypatch, block, texts):
    # Groups are divided by "|"; the first one has no name, and "-" is no value.
    monkeypatch.setattr(ordering, "_BLOCK", block)
    rows = [(g or None, i, None if v == "-" else v) for g, text in enumerate(texts.split("|")) for i, v in enumerate(text)]
    expected, position = set(), 1
    for g, members in groupby(rows, lambda r: r[0]):
        runs = [list(run) for _, run in groupby(members, lambda r: r[2])]
        for n, run in enumerate(runs):
            end = position + len(run)
            after = end if end <= len(rows) else None
            following = runs[n + 1][0][1] if n + 1 < len(runs) else None
            ahead = [None] * (len(run) - 1) + [following]
            expected |= {(*r, position + k, position, after, n + 1, run[0][1], ahead[k]) for k, r in enumerate(run)}
            position = end
    found = with_runs(spark.createDataFrame(rows, "g int, i int, v string"), ["g"], [F.col("i")], F.col("v"), first=("i",))
    assert found.columns == ["g", "i", "v", "position", "run", "next_run", "run_no", "run_i", "next_i"]
    assert {tuple(r) for r in found.collect()} == expected


def test_field_history_joins_no_values_or_periods(spark, monkeypatch):
    # Two mails about one site, made up for the test.
    at = dt.datetime(2024, 1, 1)
    mails = [{"message_id": m, "received_at": at, "loaded_at": at} for m in "ab"]
    parses = [{"message_id": m, "fields": {"Site ID": "s", "GC Name": m}, "parsed_at": at} for m in "ab"]
    stg, pkg = (spark.createDataFrame(rows, schemas.LAYERS[n]) for n, rows in (("stg_emails", mails), ("stg_package_emails", parses)))
    plans, kind = [], type(stg)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    checkpoint = kind.checkpoint

    def recorded(df, *args, **kwargs):
        plans.append(plan(df))
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(kind, "checkpoint", recorded)
    with no_small_tables(spark):
        history = sites.field_history(pkg, stg)
        plans.append(plan(history))
        assert {(r.period_no, r.value, r.message_id, r.messages) for r in history.collect()} == {(1, "a", "a", 1), (2, "b", "b", 1)}
    # Only the parses are joined, to their mails.
    assert sum(p.count("SortMergeJoin") for p in plans) == 1
