"""Distributed ordering.

A global rank with ``Window.orderBy`` (no partition) funnels every row through
one task; this numbering keeps the rows spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.sources.files import shared_work_dir


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position by ``order`` (which must be a total order).

    Rows are range-partitioned and sorted, materialised once through a
    reliable checkpoint (so both passes see the same partitions), counted per
    partition, and numbered as the partition's offset plus the row's index in
    it. Partition sizes are added up in a table of one row per partition, which
    is sent to the rows: a join that shuffled them would move every row again.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_rows = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    shared_work_dir(spark)
    fixed = sorted_rows.checkpoint(eager=True)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        fixed.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("_first"))
        .select("_pid", "_first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    )
    position = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    numbered = fixed.join(F.broadcast(offsets), "_pid").withColumn(name, position.cast("long"))
    return numbered.select(*df.columns, name)


#: Rows that are put in order within one task when neighbours are compared.
_BLOCK = 100_000


def with_runs(df: DataFrame, group: list[str], order: list[Column], value: Column, first: tuple[str, ...] = ()) -> DataFrame:
    """Add ``position`` in the order of ``group`` and ``order`` (together a total
    order), ``run``, ``next_run`` and ``run_no``.

    A run is a row of neighbours in one group with equal ``value`` (NULLs are
    equal). ``run`` is the position of its first row, ``next_run`` that of the
    first row after it, in whichever group; NULL at the very end. ``run_no``
    counts the runs of a group from 1. For each column in ``first``, ``run_``
    and its name hold the value in the run's first row. In a run's last row,
    ``next_`` and its name hold that of the group's next run. So neither takes
    a join.

    Neighbours are compared in blocks of positions, not by group, so a group
    may hold any share of the rows. Blocks pass on what they end and begin with
    in a table of one row per block.
    """
    key = F.struct(F.struct(*group).alias("group"), value.alias("value"))
    placed = with_global_position(df, [F.col(c).asc() for c in group] + order).withColumn("_block", F.floor((F.col("position") - 1) / _BLOCK))
    ends = placed.filter(F.col("position") % _BLOCK == 0).select((F.col("position") + 1).alias("position"), key.alias("_before"))
    forward, backward = (Window.partitionBy("_block").orderBy(o) for o in (F.asc("position"), F.desc("position")))
    so_far, earlier = (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)
    # Keys and starts repeat other columns, so they are added after each sort.
    dealt = placed.repartition("_block").join(F.broadcast(ends), "position", "left")
    last_first = dealt.sortWithinPartitions("_block", F.desc("position")).withColumn("_key", key)
    compared = last_first.withColumn("_before", F.coalesce(F.lead("_key").over(backward), F.col("_before")))
    marked = compared.select(
        *placed.columns,
        (~F.col("_key").eqNullSafe(F.col("_before"))).alias("_starts"),
        (~F.col("_key.group").eqNullSafe(F.col("_before.group"))).alias("_opens_group"),
    )
    # The next start is a running minimum from the end: a frame that reaches to the end is read anew for every row.
    next_run = F.min(F.when(F.col("_starts"), F.col("position"))).over(backward.rowsBetween(*earlier))
    in_order = marked.withColumn("_next_run", next_run).sortWithinPartitions("_block", "position")
    start = F.when(F.col("_starts"), F.struct("position", "_opens_group", *first))
    found = in_order.select(
        "*",
        F.max(start).over(forward.rowsBetween(*so_far)).alias("_own"),
        F.lead(start).over(forward).alias("_after"),
        F.count_if("_starts").over(forward.rowsBetween(*so_far)).alias("_runs"),
    )
    runs_at_group = F.max(F.when(F.col("_opens_group"), F.col("_runs"))).over(forward.rowsBetween(*so_far))
    found = found.withColumn("_runs_at_group", runs_at_group).drop("_starts", "_opens_group").checkpoint(eager=True)

    blocks = found.groupBy("_block").agg(
        F.min("_own").alias("_first"), F.max("_own").alias("_last"), F.max("_runs").alias("_runs"), F.max("_runs_at_group").alias("_at_group")
    )
    above, below = (Window.orderBy(o).rowsBetween(*earlier) for o in (F.asc("_block"), F.desc("_block")))
    blocks = blocks.withColumn("_runs_before", F.coalesce(F.sum("_runs").over(above), F.lit(0))).select(
        "_block",
        "_runs_before",
        F.max("_last").over(above).alias("_earlier"),
        F.min("_first").over(below).alias("_later"),
        F.max(F.col("_runs_before") + F.col("_at_group")).over(above).alias("_group_before"),
    )
    own = F.coalesce("_own", "_earlier")
    after = F.coalesce("_after", F.when(F.col("_later.position") == F.col("position") + 1, F.col("_later")))
    at_group = F.coalesce(F.col("_runs_before") + F.col("_runs_at_group"), F.col("_group_before"))
    return found.join(F.broadcast(blocks), "_block").select(
        *df.columns,
        "position",
        own["position"].alias("run"),
        F.coalesce("_next_run", "_later.position").alias("next_run"),
        (F.col("_runs_before") + F.col("_runs") - at_group + 1).alias("run_no"),
        *[own[c].alias(f"run_{c}") for c in first],
        *[F.when(~after["_opens_group"], after[c]).alias(f"next_{c}") for c in first],
    )
