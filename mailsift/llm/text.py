"""Words of a text, and tables kept between the steps of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mailsift.sources.files import new_run_dir

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Array of the runs of characters between ASCII white space; empty for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that every executor can read, also after
    an executor is lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Ids that every executor can be sent: 40 MB at most, as long as they are numbers.
SENDABLE_IDS = 2_000_000


def rows_with(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``keys`` on ``key``, without moving the rows where the keys are few."""
    keys = stored(keys, "keys")
    return rows.join(F.broadcast(keys) if keys.count() <= SENDABLE_IDS else keys, key)


def rows_without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not among ``keys``; a null key stays."""
    keys = stored(keys.select(key).distinct(), "keys")
    return rows.join(F.broadcast(keys) if keys.count() <= SENDABLE_IDS else keys, key, "left_anti")


def most_frequent(rows: DataFrame, n: str, limit: int) -> list[Row]:
    """Rows of the stored table ``rows`` with the highest counts ``n``, ``limit`` of them at most, highest first.

    Rows of about the same count are taken together or not at all. So the
    counts can be surveyed first, and only rows that are taken reach the driver,
    however many partitions there are.
    """
    step = F.floor(20 * F.log2(F.greatest(F.col(n), F.lit(1)).cast("double")))
    taken, least = 0, None
    for r in rows.groupBy(step.alias("step")).agg(F.count("*").alias("rows"), F.min(n).alias("least")).orderBy(F.desc("step")).collect():
        taken += r["rows"]
        if taken > limit:
            break
        least = r["least"]
    return [] if least is None else sorted(rows.filter(F.col(n) >= least).collect(), key=lambda r: -r[n])
