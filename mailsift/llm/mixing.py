"""Mixing of sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order. A document's virtual
finish time is the number of words its source has sent by then, divided by the
source's target, so at any moment all sources have sent about the same share
of their targets. Sources whose target exceeds their size send their documents
again. The mix is the globally sorted queue, cut where it reaches the budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.text import rows_with, stored, word_count

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target of every source: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the words of all sources. A target never exceeds ``max_copies`` times
    its source; the excess goes to the others by weight. That fixed point is
    ``least(cap, weight * level)`` with one level for all sources: the largest
    of the levels found when the sources are capped one after another, those
    that reach their cap first coming first.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("source", "source_size", share.alias("weight"), (F.col("source_size") * max_copies).alias("cap"))
        .withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target"),
        )
    )


def _slice(position: Column, slices: int) -> Column:
    """Number of the equal slice of [0, 1) that holds ``position``."""
    return F.least(F.floor(position * slices), F.lit(slices - 1)).cast("int")


def queue(documents: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Place of every document in its source's shuffled order.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``sent``, the words the source has sent once this document is out the first
    time. The running sum is taken within slices of the shuffled order and the
    slices' own running sum is added, so a source of any size is spread over
    many tasks; both levels grow with the square root of the input.
    """
    sizes = stored(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes"
    )
    targets = source_targets(sizes, weights, max_copies)
    slices = max(1, math.isqrt(sizes.count()))
    shuffled = sizes.withColumn("ticket", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "slice", _slice(F.col("ticket") / 2.0**64 + 0.5, slices)
    )
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        shuffled.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .select(
            F.col("source").alias("of"),
            F.col("slice").alias("at"),
            F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"),
        )
    )
    within = Window.partitionBy("source", "slice").orderBy("ticket", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        shuffled.withColumn("sent", F.sum("size").over(within))
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
        .withColumn("sent", F.col("sent") + F.col("offset"))
        .select("doc_id", "source", "size", "sent")
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", "sent")
    )


def _finish(copy: Column | int) -> Column:
    """Virtual finish time of a document's copy; 0 where nothing is to be sent."""
    sent = F.col("sent") + copy * F.col("source_size")
    return F.when(F.col("target") > 0, sent / F.col("target")).otherwise(F.lit(0.0))


def mix(documents: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Documents with the number of times the mix takes each.

    ``documents`` needs ``doc_id`` (unique), ``source`` and ``text``; other
    columns are ignored. Returns one row per document: ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target``, ``copies`` (0 where the mix leaves it
    out) and ``first_finish``, its place in the queue. The budget is the words
    of all documents. A null text has size 0, documents without words are taken
    once, a null source is a source of its own, and an empty table gives an
    empty result. The same documents and seed always give the same mix.
    """
    queued = stored(queue(documents, seed, weights, max_copies), "mix-queue")
    budget, rows = queued.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    slices = max(1, math.isqrt(rows))
    sent = queued.filter("size > 0").select(
        "doc_id", "size", F.explode(F.array(*[_finish(c) for c in range(max_copies)])).alias("finish")
    ).withColumn("slice", _slice(F.col("finish") / max_copies, slices * max_copies))
    # The queue is cut inside the first slice whose running total passes the budget.
    total = F.sum("words").over(Window.orderBy("slice"))
    cut = (
        sent.groupBy("slice")
        .agg(F.sum("size").alias("words"))
        .select("slice", "words", total.alias("total"))
        .filter(F.col("total") > budget)
        .orderBy("slice")
        .first()
    )
    taken = F.lit(True)
    if cut is not None:
        in_order = Window.orderBy("finish", "doc_id")
        last = (
            sent.filter(F.col("slice") == cut["slice"])
            .withColumn("total", F.sum("size").over(in_order) + (cut["total"] - cut["words"]))
            .filter(F.col("total") > budget)
            .orderBy("finish", "doc_id")
            .first()
        )
        end = F.struct(F.lit(last["finish"]).alias("finish"), F.lit(last["doc_id"]).alias("doc_id"))
        copies = [F.struct(_finish(c).alias("finish"), F.col("doc_id")) < end for c in range(max_copies)]
    else:
        copies = [taken] * max_copies
    n_copies = sum((c.cast("int") for c in copies[1:]), copies[0].cast("int"))
    return queued.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") == 0, F.lit(1)).otherwise(n_copies).alias("copies"),
        _finish(0).alias("first_finish"),
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that :func:`mix` takes, sorted as the queue sends them.

    ``copies`` says how often each is taken and ``first_finish`` when it is
    first out; columns of these names in ``documents`` are replaced. A row
    without ``doc_id`` can't be told from others and is left out.
    """
    taken = (
        mix(documents, **options)
        .filter(F.col("copies") > 0)
        .groupBy("doc_id")
        .agg(F.max("copies").alias("copies"), F.min("first_finish").alias("first_finish"))
    )
    rows = documents.drop("copies", "first_finish")
    return rows_with(rows, taken, "doc_id").orderBy("first_finish", "doc_id")
