"""Answers to package notifications, and notifications that only quote others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import local_wall_clock, normalize_ws
from mailsift.functions.types import type_full
from mailsift.operators.ordering import with_runs
from mailsift.operators.view import view_base, view_ids


def first_reply(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Each view row with the first later message of its thread from another sender.

    All mail is put in one order by thread and time, in which neighbours with
    the same sender form a run. The first later message is the answer, unless
    it is from the same sender; then the answer begins the next run. Both are
    looked up by position, so no two messages of a thread are paired for
    nothing, however long the thread.
    """
    mail = stg.filter(F.col("thread_id").isNotNull() & F.col("sender_email").isNotNull()).select(
        "message_id", "thread_id", "received_at", "sender_email", F.lower("sender_email").alias("who")
    )
    ordered = with_runs(mail, ["thread_id"], [F.col("received_at"), F.col("message_id")], F.col("who"))
    # Mail of the same instant is no answer, so the search begins after the last of it.
    instants = ordered.groupBy("thread_id", "received_at").agg((F.max("position") + 1).alias("later"))
    asked = mail.join(view_ids(pkg, stg).select("message_id"), "message_id", "left_semi").join(instants, ["thread_id", "received_at"])

    def at(name: str) -> DataFrame:
        message = F.struct("message_id", "sender_email", "received_at", "who", "next_run")
        return ordered.select("thread_id", F.col("position").alias(name), message.alias(f"at_{name}"))

    own = F.col("at_later.who") == F.col("who")
    next_ones = asked.join(at("later"), ["thread_id", "later"], "left").withColumn("other", F.when(own, F.col("at_later.next_run")))
    answered = next_ones.join(at("other"), ["thread_id", "other"], "left").select(
        "message_id", F.when(own, F.col("at_other")).otherwise(F.col("at_later")).alias("reply")
    )
    rows = view_base(pkg, stg).select("message_id", "thread_id", "received_at")
    waited = F.floor((F.unix_micros("reply.received_at") - F.unix_micros("received_at")) / 1_000_000)
    return rows.join(answered, "message_id", "left").select(
        "message_id",
        "thread_id",
        local_wall_clock(F.col("received_at")).alias("received_at_et"),
        F.col("reply.message_id").alias("reply_id"),
        F.col("reply.sender_email").alias("reply_sender"),
        waited.cast("long").alias("wait_s"),
    )


def quoted_packages(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Each view row with the earliest row of its thread that carries the same package.

    Packages are the same when the full type and all fields agree, white space
    aside. Rows without a thread are their own original. Originals are found by
    an aggregation that runs before the shuffle, then joined back.
    """
    entries = F.filter(F.map_entries("fields"), lambda e: e["value"].isNotNull())
    cleaned = F.array_sort(F.transform(entries, lambda e: F.struct(e["key"], normalize_ws(e["value"]).alias("value"))))
    content = F.sha2(F.to_json(F.struct(type_full(F.col("package_type")).alias("type"), cleaned.alias("fields"))), 256)
    rows = view_base(pkg, stg).select("message_id", "thread_id", "received_at", content.alias("content"))
    originals = rows.filter(F.col("thread_id").isNotNull()).groupBy("thread_id", "content").agg(
        F.min(F.struct("received_at", "message_id")).alias("original")
    )
    original_id = F.coalesce(F.col("original.message_id"), F.col("message_id"))
    return rows.join(originals, ["thread_id", "content"], "left").select(
        "message_id", "thread_id", original_id.alias("original_id"), (original_id != F.col("message_id")).alias("quoted")
    )
