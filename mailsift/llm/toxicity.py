"""Toxic texts, found with a support vector machine over a string kernel.

Words are compared by the runs of letters they share, where a run may skip a
letter at half its weight, so an insult with a letter added, left out or
replaced is still close to the plain one. Labels mark whole texts, of which
a few words are to blame. So every text is represented by its strongest
words: first by how much oftener their letter runs occur in toxic texts, then
by the machine itself, which is trained anew on those words. The kernel is
approximated by a fixed number of landmark words (Nyström). The machine then
is one weight per letter run, and a word's margin a short sum.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.memo import Memo
from mailsift.llm.text import rows_with, stored

SAMPLE_DOCUMENTS = 20_000
LANDMARKS = 400
ROUNDS = 2
WITNESSES = 4
TOXIC_WEIGHT = 3.0
RUN = 4
SKIPPED = 0.5

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")


def _each_run(word: str) -> tuple[list[str], list[str]]:
    """Plain letter runs of a word, and those that skip a letter; its ends count as letters."""
    s = f"^{word}$"
    plain = [s[i : i + RUN] for i in range(len(s) - RUN + 1)]
    gapped = [s[i : i + k] + s[i + k + 1 : i + RUN + 1] for i in range(len(s) - RUN) for k in range(1, RUN)]
    return plain, gapped


def _length(plain: list[str], gapped: list[str]) -> float:
    return math.sqrt(len(plain) + SKIPPED * SKIPPED * len(gapped)) or 1.0


def runs(word: str) -> dict[str, float]:
    """Letter runs of a word with their weights, scaled so that words of any length compare."""
    plain, gapped = _each_run(word)
    found: dict[str, float] = {}
    for some, weight in ((plain, 1.0), (gapped, SKIPPED)):
        for run in some:
            found[run] = found.get(run, 0.0) + weight / _length(plain, gapped)
    return found


def letters(token: str) -> str:
    return _NOT_LETTERS.sub("", token)


def tokens(text: str) -> list[str]:
    """Lower-case words; letters set apart by single spaces are also read as one word."""
    text = text.lower()
    return text.split() + [m.replace(" ", "") for m in _SPACED.findall(text)]


@dataclass(frozen=True)
class Model:
    weights: dict[str, float]  # of letter runs
    bias: float
    slope: float = 4.0  # turn a margin into a probability
    shift: float = 0.0

    def margin(self, word: str) -> float:
        plain, gapped = _each_run(word)
        total = sum([self.weights.get(run, 0.0) for run in plain]) + SKIPPED * sum([self.weights.get(run, 0.0) for run in gapped])
        return total / _length(plain, gapped) + self.bias


def _strongest(score: Callable[[str], float], n: int = 1) -> Callable[[Column], Column]:
    """Function that gives a text column's ``n`` words with the highest ``scores``, best first."""

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = Memo(lambda token: score(letters(token)))
        for column in columns:
            words, scores = [], []
            for text in column.to_pylist():
                found = tokens(text or "") or [""]
                best = [max(found, key=memo.__getitem__)] if n == 1 else nlargest(n, dict.fromkeys(found), key=memo.__getitem__)
                words.append([letters(token) for token in best])
                scores.append([memo[token] for token in best])
            yield pa.StructArray.from_arrays([pa.array(words, pa.list_(pa.string())), pa.array(scores, pa.list_(pa.float64()))], ["words", "scores"])

    return F.arrow_udf(find, "words array<string>, scores array<double>")


def _run_odds(sample: DataFrame) -> dict[str, float]:
    """How much oftener each plain letter run occurs in toxic texts, as a cautious log ratio."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(lambda token: [f"^{letters(token)}$"[i : i + RUN] for i in range(len(letters(token)) + 3 - RUN)])
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update({run for token in set(tokens(text or "")) for run in memo[token]})
        every = list(counts[0] | counts[1])
        columns = [pa.array(every, pa.string()), *(pa.array([c[run] for run in every], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["run", "clean", "toxic"])

    clean, toxic = (sample.filter(F.col("toxic") == k).count() for k in (0, 1))
    rows = sample.select("text", "toxic").mapInArrow(count, "run string, clean long, toxic long").groupBy("run").agg(F.sum("clean").alias("b"), F.sum("toxic").alias("a"))
    odds = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (clean + 1))
    cautious = odds - 2 * F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    telling = rows.select("run", cautious.alias("odds")).filter("odds > 0")
    return {r["run"]: r["odds"] for r in telling.collect()}


def train(words: list[str], toxic: np.ndarray, landmarks: int = LANDMARKS) -> Model:
    """Machine that tells the toxic ``words`` from the others.

    The landmarks are the most frequent words of each label. Squared hinge loss
    is minimised by Newton steps, each a least-squares fit to the words that are
    inside the margin. Each different word counts once, a toxic one
    ``TOXIC_WEIGHT`` times.
    """
    counts = [Counter(w for w, t in zip(words, toxic) if t == label) for label in (0, 1)]
    chosen = sorted({w for c in counts for w, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[: landmarks // 2]})
    names = sorted({run for w in chosen for run in runs(w)})
    place = {run: k for k, run in enumerate(names)}

    def matrix(some: list[str]) -> np.ndarray:
        out = np.zeros((len(some), len(names)), np.float32)
        for i, word in enumerate(some):
            for run, w in runs(word).items():
                if run in place:
                    out[i, place[run]] = w
        return out

    marks = matrix(chosen)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    keep = values > 1e-6
    project = marks.T @ (vectors[:, keep] / np.sqrt(values[keep]))
    kinds = sorted(set(zip(words, toxic.tolist())))
    x = np.concatenate([matrix([w for w, _ in kinds[i : i + 500]]) @ project for i in range(0, len(kinds), 500)])
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.array([1.0 if t else -1.0 for _, t in kinds])
    weight = np.where(y > 0, TOXIC_WEIGHT, 1.0)
    w, ridge = np.zeros(x.shape[1]), 0.03 * np.eye(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a = x[inside] * weight[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge, a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return Model(dict(zip(names, (project @ w[:-1]).tolist())), float(w[-1]))


def _calibrated(model: Model, margins: np.ndarray, toxic: np.ndarray) -> Model:
    """``model`` with a logistic curve fitted to the texts' margins."""
    x, w = np.stack([margins, np.ones_like(margins)], axis=1), np.array([model.slope, model.shift])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (toxic - p) - 1e-3 * w)
        w = w + np.clip(step, -2, 2)
    return Model(model.weights, model.bias, float(w[0]), float(w[1]))


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model | None:
    """Model learned from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``documents``.

    At most ``sample`` labelled texts are used, picked by a hash of ``doc_id``.
    Labels that are null are ignored. None if either label is missing.
    """
    some = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked, known = F.xxhash64("doc_id"), some.count()
    if known > 2 * sample:  # hashes spread evenly, so these hold all that are picked, and few come from each task
        some = some.filter(picked < -(2**63) + 2**64 * 2 * sample // known)
    some = some.orderBy(picked, "doc_id").limit(sample)
    texts = stored(rows_with(documents.select("doc_id", "text"), some, "doc_id").select("text", "toxic"), "labelled")
    if texts.select("toxic").distinct().count() < 2:
        return None
    odds = _run_odds(texts)
    score = lambda word: max((odds.get(run, 0.0) for run in runs(word)), default=0.0)
    words: list[str] = []
    toxic = np.zeros(0)
    for _ in range(ROUNDS):
        found = texts.select("toxic", _strongest(score, WITNESSES)("text").alias("s")).select("toxic", "s.*").collect()
        # Words that passed for the strongest of a clean text stay as counterexamples.
        clean = [w for w, t in zip(words, toxic) if not t]
        new = [(w, r["toxic"]) for r in found for w, s in zip(r["words"], r["scores"]) if not r["toxic"] or s >= max(r["scores"][0] / 2, 0)]
        words = clean + [w for w, _ in new]
        toxic = np.array([0] * len(clean) + [t for _, t in new])
        model = train(words, toxic)
        score = model.margin
    rows = texts.select("toxic", _strongest(score)("text").alias("s")).select("toxic", F.col("s.scores")[0].alias("margin")).collect()
    return _calibrated(model, np.array([r["margin"] for r in rows]), np.array([r["toxic"] for r in rows], float))


def scorer(model: Model | None) -> Callable[[Column], Column]:
    """Function that gives a text column's probability of being toxic and the word to blame.

    Null and empty texts score as a text without any telling word does. Without
    a model every score is 0.
    """
    if model is None:
        return lambda text: F.struct(F.lit("").alias("word"), F.lit(0.0).alias("score"))
    strongest = _strongest(model.margin)

    def score(text: Column | str) -> Column:
        found, steep, shift = strongest(text), model.slope, model.shift
        return F.transform(
            F.array(found),
            lambda s: F.struct(s["words"][0].alias("word"), (1 / (1 + F.exp(-(s["scores"][0] * steep + shift)))).alias("score")),
        )[0]

    return score
