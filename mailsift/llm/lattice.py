"""Log-probability of texts under a unigram model summed over all spellings.

A word's probability has two parts. Words seen in the training texts are
remembered with their discounted frequency. What the discount frees goes to
spellings: the word's lattice holds every way to cut it into pieces of an
existing subword vocabulary, and a forward recursion adds up the probabilities
of all of them. So no word has probability zero, and all words' probabilities
add up to one.

Texts of different kinds, such as languages, use different words. So each kind
has frequencies of its own, which fall back on those of all texts, and a text's
probability is the sum over the kinds it may be of.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.text import most_frequent, stored
from mailsift.llm.vocabulary import MARK, Vocabulary

KINDS = 8  # kinds of text with frequencies of their own; all others share one more
REMEMBERED_WORDS = 100_000
FLUSH_WORDS = 300_000
ROUNDS = 2
STOP = ""

_TINY, _SHIFT = 1e-100, 100


@dataclass(frozen=True)
class Spelling:
    """Probabilities of the pieces that a word begins with and of those that go on or stop it."""

    pieces: dict[str, float]  # also holds what pieces begin with, at 0, so a search knows when to end
    longest: int

    @classmethod
    def of(cls, weights: dict[str, float]) -> Spelling:
        """Model whose pieces have probabilities in proportion to ``weights``."""
        begins = sum(w for piece, w in weights.items() if piece.startswith(MARK))
        goes_on = sum(weights.values()) - begins
        scaled = {piece: w / (begins if piece.startswith(MARK) else goes_on) for piece, w in weights.items()}
        begun = {piece[:k]: 0.0 for piece in scaled if not piece.startswith("<0x") for k in range(1, len(piece))}
        return cls(begun | scaled, max(map(len, scaled)))

    @classmethod
    def from_vocabulary(cls, vocabulary: Vocabulary) -> Spelling:
        """Model that weights each piece by its place in the order of scores.

        Pieces of more than one word are left out, as are those with capitals.
        Bytes can spell any character.
        """
        order = sorted(vocabulary.scores.items(), key=lambda x: (-x[1], x[0]))
        plain = [p for p, _ in order if MARK not in p[1:] and not any("A" <= c <= "Z" for c in p)]
        weights = {piece: 1 / (place + 10) for place, piece in enumerate(plain)}
        weights |= {_byte(b): 1 / (len(plain) + 10) for b in range(256)}
        return cls.of(weights | {MARK: 0.01, STOP: sum(weights.values()) / 4})

    def unwritten(self, char: str) -> float:
        """Probability of a character written as its bytes."""
        return math.prod(self.pieces[_byte(b)] for b in char.encode("utf-8", "surrogatepass"))

    def forward(self, word: str) -> tuple[list[float], list[int]]:
        """Sums over all spellings up to each position, and the positions from which on they are moved up.

        Values are moved up by ``_SHIFT`` powers of ten whenever they get small,
        so words of any length keep their precision as in a sum of logarithms.
        """
        known, size, moved = self.pieces.get, len(word), []
        sums = [1.0] + [0.0] * size
        for start in range(size):
            here = sums[start]
            if here < _TINY:
                moved.append(start)
                for k in range(start, min(start + self.longest, size) + 1):
                    sums[k] *= 10.0**_SHIFT
                here = sums[start]
            for end in range(start + 1, size + 1):
                if (probability := known(word[start:end])) is None:
                    break
                sums[end] += here * probability
            if start and not known(word[start]):
                sums[start + 1] += here * self.unwritten(word[start])
        return sums, moved

    def log10(self, word: str) -> float:
        """Log-probability of ``word`` over all its spellings."""
        sums, moved = self.forward(MARK + word)
        return math.log10(sums[-1]) - _SHIFT * len(moved) + math.log10(self.pieces[STOP])

    def expected(self, word: str) -> Iterator[tuple[str, float]]:
        """Pieces of ``word`` with how often they are expected, given all its spellings."""
        word = MARK + word
        known, size = self.pieces.get, len(word)
        sums, moved = self.forward(word)
        rest = [0.0] * size + [1.0 / sums[-1]]
        for start in range(size - 1, -1, -1):
            if moved and moved[-1] > start:
                moved.pop()
                for k in range(start + 1, min(start + self.longest, size) + 1):
                    rest[k] *= 10.0**_SHIFT
            share = sums[start]
            for end in range(start + 1, size + 1):
                if (probability := known(word[start:end])) is None:
                    break
                if path := probability * rest[end]:
                    rest[start] += path
                    if share:
                        yield word[start:end], share * path
            if start and not known(word[start]):
                rest[start] += (path := self.unwritten(word[start]) * rest[start + 1])
                yield from ((_byte(b), share * path) for b in word[start].encode("utf-8", "surrogatepass"))
        yield STOP, 1.0


def _byte(b: int) -> str:
    return f"<0x{b:02X}>"


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z as a-z."""
    return (text or b"").lower().split()


def count_words(documents: DataFrame, training: Column, kind: Column) -> DataFrame:
    """Every ``word`` of ``documents`` and ``n``, how often it stands in the training texts of each kind.

    ``kind`` numbers the kinds from 0 to ``KINDS``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: list[Counter[bytes]] = [Counter() for _ in range(KINDS + 1)]

        def rows() -> Iterator[pa.RecordBatch]:
            for k, own in enumerate(counts):
                columns = [pa.array(list(own), pa.binary()), pa.array([k] * len(own), pa.int32()), pa.array(own.values(), pa.int64())]
                own.clear()
                yield pa.RecordBatch.from_arrays(columns, ["word", "kind", "n"])

        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for text, learn, k in zip(texts, batch.column("training").to_pylist(), batch.column("kind").to_pylist()):
                counts[k].update(words_of(text) if learn else dict.fromkeys(words_of(text), 0))
                if sum(map(len, counts)) > FLUSH_WORDS:
                    yield from rows()
        yield from rows()

    return (
        documents.select("text", F.coalesce(training, F.lit(False)).alias("training"), kind.cast("int").alias("kind"))
        .mapInArrow(count, "word binary, kind int, n long")
        .groupBy("word")
        .agg(F.array(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)) for k in range(KINDS + 1)]).alias("n"))
    )


def _sum(column: str) -> Column:
    return F.aggregate(column, F.lit(0).cast("long"), lambda a, b: a + b)


def learn_spelling(counts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Spelling:
    """Spelling model whose piece weights follow the words that occur once.

    These stand for the words still to come. The vocabulary's own order gives
    the first weights; each round replaces them by the expected use of each
    piece. Words of any length teach, as a whole clause is one word where a
    script has no spaces. What reaches the driver is one number per piece.
    """
    spark = counts.sparkSession
    first = Spelling.from_vocabulary(vocabulary)
    model = first
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total: Counter[str] = Counter()
            for batch in batches:
                for word in batch.column("word").to_pylist():
                    for piece, share in shared.value.expected(word.decode("utf-8", "replace")):
                        total[piece] += share
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(total.values(), pa.float64())], ["piece", "n"])

        once = counts.filter(_sum("n") == 1).select("word")
        used = once.mapInArrow(expect, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        if not used:
            break
        seen = {r["piece"]: r["n"] for r in used}
        model = Spelling.of({piece: seen.get(piece, 0.0) + 0.1 * weight for piece, weight in first.pieces.items() if weight})
    return model


@dataclass(frozen=True)
class Model:
    """Word probabilities of every kind of text."""

    spelling: Spelling
    texts: int
    words: list[int]  # words in the training texts of each kind
    distinct: list[int]  # different ones among them
    distinct_of_all: int
    discount: float

    @property
    def tokens(self) -> int:
        return sum(self.words) + self.texts

    @property
    def end(self) -> float:
        return (self.texts + 0.5) / (self.tokens + 1)

    def base(self, n):
        """Probability, before the logarithm, of a token seen ``n`` times when one half is added to every count."""
        return (n + 0.5) / (self.tokens + 0.5 * (self.distinct_of_all + (self.texts > 0) + 1))

    def log10(self, word: bytes, n: list[int]) -> list[float]:
        """Log-probability in each kind of text of a word seen ``n`` times in them."""
        log = self.spelling.log10(word.decode("utf-8", "replace"))
        log = self._with(log, sum(n), sum(self.words), self.distinct_of_all) + math.log10(1 - self.end)
        return [self._with(log, *own) for own in zip(n, self.words, self.distinct)]

    def _with(self, log: float, n: int, words: int, distinct: int) -> float:
        """Frequency ``n`` in ``words``, the discount being spread by the probabilities with logarithm ``log``."""
        if not words:
            return log
        log += math.log10(self.discount * distinct / words)
        return math.log10((n - self.discount) / words + 10.0**log) if n else log


def score_documents(documents: DataFrame, training: Column, vocabulary: Vocabulary, kind: str = "lang") -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``training`` holds.

    Returns one row per row of ``documents``: ``doc_id``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word frequencies with one half added) and ``score``. The
    column ``kind`` tells the kinds of the training texts apart; a text's own
    kind is never looked at when it is scored. Null and empty texts are an end
    alone. With nothing to learn from, the spelling model is as the vocabulary
    gives it. The most frequent words are sent to every task; the others are
    looked up with a join.
    """
    spark = documents.sparkSession
    kinds = documents.filter(training).groupBy(kind).agg(F.count("*").alias("n")).orderBy(F.desc("n"), kind)
    largest = [r[kind] for r in kinds.limit(KINDS).collect()]
    number = F.lit(KINDS)
    for k, name in enumerate(largest):
        number = F.when(F.col(kind).eqNullSafe(F.lit(name)), F.lit(k)).otherwise(number)
    of_kind = {r["k"]: r["n"] for r in documents.filter(training).groupBy(number.alias("k")).agg(F.count("*").alias("n")).collect()}
    counts = stored(count_words(documents, training, number), "word-counts")
    every, each = _sum("n"), range(KINDS + 1)
    once, twice, distinct, *rest = counts.agg(
        F.count_if(every == 1),
        F.count_if(every == 2),
        F.count_if(every > 0),
        *[F.coalesce(F.sum(F.col("n")[k]), F.lit(0)) for k in each],
        *[F.count_if(F.col("n")[k] > 0) for k in each],
    ).first()
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
    texts = sum(of_kind.values())
    model = Model(learn_spelling(counts, vocabulary), texts, rest[: KINDS + 1], rest[KINDS + 1 :], distinct, discount)
    shared = spark.sparkContext.broadcast(model)

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_pylist()
            logs = [shared.value.log10(word, own) for word, own in zip(batch.column("word").to_pylist(), n)]
            columns = [batch.column("word"), pa.array(map(sum, n), pa.int64()), pa.array(logs, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "logs"])

    valued = stored(counts.mapInArrow(value, "word binary, n long, logs array<double>"), "word-values")
    common = most_frequent(valued, "n", REMEMBERED_WORDS)
    table = np.zeros((len(common) + 1, KINDS + 3))  # the last row is for all other words
    for i, r in enumerate(common):
        table[i] = (r["n"] > 0, math.log10(model.base(r["n"])), *r["logs"])
    remembered = spark.sparkContext.broadcast(({bytes(r["word"]): i for i, r in enumerate(common)}, table))
    end = np.array([texts > 0, math.log10(model.base(texts)), *[math.log10(model.end)] * (KINDS + 1)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, figures = remembered.value
        for batch in batches:
            lengths, sums, others = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = words_of(text)
                at = np.array([known.get(word, -1) for word in words], np.int64)
                lengths.append(len(words) + 1)
                sums.append(figures[at].sum(axis=0) + end)
                others.append([words[k] for k in np.flatnonzero(at < 0)])
            columns = [pa.array(lengths, pa.int64()), pa.array(sums, pa.list_(pa.float64())), pa.array(others, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *columns], ["row", "doc_id", "n_tokens", "sums", "others"])

    schema = f"row long, doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, sums array<double>, others array<binary>"
    summed = stored(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(add_up, schema), "text-sums")
    figures = F.concat(F.array((F.col("n") > 0).cast("double"), F.log10(model.base(F.col("n")))), "logs")
    looked_up = (
        summed.select("row", F.explode("others").alias("word"))
        .groupBy("row", "word")
        .agg(F.count("*").alias("times"))
        .join(valued.select("word", figures.alias("figures")), "word")
        .groupBy("row")
        .agg(F.array(*[F.sum(F.col("times") * F.col("figures")[k]) for k in range(KINDS + 3)]).alias("more"))
    )
    total = F.when(F.col("more").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "more", lambda a, b: a + b))
    likely = [F.col("total")[k + 2] + math.log10(of_kind[k] / texts) for k in sorted(of_kind)] or [F.col("total")[2]]
    best = F.array_max(F.array(*likely))
    return (
        summed.join(looked_up, "row", "left")
        .select("doc_id", "n_tokens", total.alias("total"))
        .select(
            "doc_id",
            "n_tokens",
            F.round(F.col("total")[0]).cast("long").alias("n_known"),
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            F.col("total")[1].alias("base_score"),
            (best + F.log10(sum((F.pow(F.lit(10.0), x - best) for x in likely), F.lit(0.0)))).alias("score"),
        )
    )
