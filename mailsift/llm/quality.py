"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. Its outcome is one bit of
``failures`` and the figures behind it stay beside it, so a policy is only a
mask over the bits: changing policy, comparing two, or asking what one rule
costs never reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.text import SPACE, word_count, words

#: Rule names by bit, lowest first. A document with figures ``m`` fails where the condition holds.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: (m["n_dup_lines"] > 2) & (10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    "word_length": lambda m: ~m["word_chars"].between(3 * m["n_words"], 12 * m["n_words"]),
    "shouting": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "exclamation": lambda m: 5 * m["n_exclamations"] > m["n_words"],
}

#: Rules that each version of the policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def mask(policy: str) -> int:
    """Bits of the rules that ``policy`` applies."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that occur more than once in the array.

    Equal windows become neighbours when sorted by hash; the positions of those
    that have an equal neighbour are spread over their words and counted once.
    """

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - width)
        return F.transform(starts, lambda i: F.struct(F.xxhash64(*[w[i + k] for k in range(width)]).alias("h"), i.alias("i")))

    def covered(s: Column) -> Column:
        twin = lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])
        return _let(
            F.filter(s, lambda x, k: F.coalesce(twin(x, k), F.lit(False)))["i"],
            lambda starts: F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(*[i + k for k in range(width)]))))),
        )

    return _let(
        tokens, lambda w: F.when(F.size(w) > width, _let(F.sort_array(hashed(w)), covered)).otherwise(F.lit(0))
    ).cast("long")


def figures(text: Column) -> Column:
    """The figures that the rules need, all 0 for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    def with_lines(x: Column) -> Column:
        return F.struct(
            word_count(text).alias("n_words"),
            (F.length(text) - count(SPACE)).cast("long").alias("word_chars"),
            count("[#*$%&|<>]").alias("n_symbols"),
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words(text)).alias("n_repeat_words"),
            count(r"\p{Lu}").alias("n_capitals"),
            count("!").alias("n_exclamations"),
        )

    return _let(lines, with_lines)


def failures(m: Column) -> Column:
    """Bits of the rules that a document with figures ``m`` fails."""
    bits = [F.when(fails(m), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, fails in enumerate(RULES.values())]
    return reduce(Column.bitwiseOR, bits)


def ledger(documents: DataFrame) -> DataFrame:
    """``doc_id``, the :func:`figures` of ``text`` and ``failures``, one row per row of ``documents``."""
    entry = _let(figures(F.col("text")), lambda m: F.struct(m.alias("m"), failures(m).alias("failures")))
    return documents.select("doc_id", entry.alias("entry")).select("doc_id", "entry.m.*", "entry.failures")


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether failure bits, by default those of a row of the ledger, satisfy ``policy``."""
    return (F.col("failures") if failed is None else failed).bitwiseAND(F.lit(mask(policy))) == 0


def satisfactory(documents: DataFrame, policy: str) -> DataFrame:
    """The rows of ``documents`` whose ``text`` satisfies ``policy``, unchanged."""
    return documents.filter(passes(policy, _let(figures(F.col("text")), failures)))


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` costs: documents that fail it, and those that
    would be kept without it because no other rule of the policy rejects them."""
    applied = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    patterns = entries.groupBy(applied.alias("failed")).agg(F.count("*").alias("documents"))
    rules = [F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit")) for bit, rule in enumerate(RULES) if rule in POLICIES[policy]]
    return (
        patterns.select("failed", "documents", F.explode(F.array(*rules)).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("documents"))), F.lit(0)).alias("failing"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("documents"))), F.lit(0)).alias("only_this_rule"),
        )
    )
