"""Language of a text by cross-parsing.

A suffix automaton per language holds all substrings of the words in labelled
text. A new word is cut greedily into the longest pieces that an automaton
knows; a language that fits needs few pieces. The language whose pieces cost
least over the whole text, in bits, is predicted. A text that takes far more
pieces for its letters than labelled texts of that language do is in none of
the languages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.hashing import chunks
from mailsift.llm.memo import Memo

SAMPLE_DOCUMENTS = 200
SAMPLE_WORDS = 4000
FAR_ABOVE = 2.0  # times the pieces per letter that are usual in a language
SPARE_PIECES = 10  # a text of a few letters proves little
ENOUGH_TEXTS = 20
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")
_FIELD = 40  # bits of a packed count


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the automaton that reads exactly the substrings of ``text`` from state 0."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for char in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and char not in moves[state]:
            moves[state][char] = new
            state = link[state]
        if state >= 0:
            target = moves[state][char]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(char) == target:
                    moves[state][char] = copy
                    state = link[state]
        last = new
    return moves


def phrases(word: str, moves: list[dict[str, int]]) -> int:
    """Pieces that the greedy longest-match parse cuts ``word`` into; an unknown character is a piece."""
    count, state = 0, 0
    for char in word:
        following = moves[state].get(char)
        if following is None:
            count += state != 0
            following = moves[0].get(char)
            if following is None:
                count, following = count + 1, 0
        state = following
    return count + (state != 0)


def sample(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``text`` and ``lang`` of at most ``documents`` texts per language, picked by a hash of ``doc_id``.

    Rows without ``lang`` or without a letter are left out.
    """
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = rows.select("doc_id", "lang").withColumn("n", F.row_number().over(pick)).filter(F.col("n") <= documents)
    return rows.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")


def learn(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, words: int = SAMPLE_WORDS) -> dict[str, str]:
    """Text of each language: its most frequent words in a sample of ``labelled``.

    At most ``documents`` texts per language are read, picked by a hash of
    ``doc_id``, and at most ``words`` different words kept, so what is learned
    has a fixed size however large the table is. Rows without ``lang`` or
    without a letter teach nothing.
    """
    counts = (
        sample(labelled, documents)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    most = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = counts.withColumn("n", F.row_number().over(most)).filter(F.col("n") <= words)
    return {r["lang"]: f" {' '.join(sorted(r['words']))} " for r in top.groupBy("lang").agg(F.collect_list("word").alias("words")).collect()}


def limits(labelled: DataFrame) -> dict[str, float]:
    """Most pieces per letter that a text of each language may take.

    Half of ``labelled`` teaches, and the usual number is the median of the
    other half, so a few wrong labels don't matter. A language with few texts
    takes the highest number of those with enough, where there are any.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    detect = detector(learn(labelled.filter(half == 0)))
    found = labelled.filter(half == 1).select("lang", detect("text").alias("found")).filter(F.col("found.lang_pred") == F.col("lang"))
    usual = found.groupBy("lang").agg(F.count("*").alias("n"), F.median("found.pieces_per_letter").alias("pieces")).collect()
    sure = {r["lang"]: r["pieces"] for r in usual if r["n"] >= ENOUGH_TEXTS} or {r["lang"]: r["pieces"] for r in usual}
    names = [r["lang"] for r in labelled.select("lang").distinct().collect()]
    return {name: FAR_ABOVE * sure.get(name, max(sure.values(), default=math.inf)) for name in names}


def detector(texts: dict[str, str], most: dict[str, float] | None = None) -> Callable[[Column], Column]:
    """Function that gives a text column's language as ``lang_pred``, ``score`` and ``pieces_per_letter``.

    ``texts`` comes from :func:`learn`. The score is the probability of the
    prediction when each language's bits are taken as its code length. A text
    that is null or has no letter is ``und`` with score 0, and so is every text
    when nothing was learned. So is a text that takes more pieces per letter
    than ``most``, from :func:`limits`, has for its language. Equal costs go to
    the first language by name.
    """
    names = sorted(texts)

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = [suffix_automaton(texts[name]) for name in names]
        bits = [math.log2(len(texts[name])) for name in names]

        def packed(token: str) -> int:
            found = [f" {w} " for w in _WORD.findall(token)]
            letters = sum(map(len, found)) - 2 * len(found)
            return sum((sum(phrases(w, moves) for w in found) << (_FIELD * k) for k, moves in enumerate(automata)), letters << (_FIELD * len(names)))

        memo = Memo(packed)
        low = (1 << _FIELD) - 1
        for column in columns:
            languages, scores, rates = [], [], []
            for text in (text for a, b in chunks(column) for text in column[a:b].to_pylist()):
                if not names or text is None or not any(map(str.isalpha, text)):
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
                    rates.append(None)
                    continue
                total = sum(map(memo.__getitem__, text.lower().split()))
                costs = [(total >> (_FIELD * k) & low) * bits[k] for k in range(len(names))]
                best = min(costs)
                k = costs.index(best)
                pieces, letters = total >> (_FIELD * k) & low, total >> (_FIELD * len(names))
                fits = most is None or pieces <= most.get(names[k], math.inf) * letters + SPARE_PIECES
                languages.append(names[k] if fits else UNDETERMINED)
                scores.append(1 / sum(2.0 ** max(best - cost, -1000) for cost in costs) if fits else 0.0)
                rates.append(pieces / letters)
            columns = [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score", "pieces_per_letter"])

    return F.arrow_udf(predict, "lang_pred string, score double, pieces_per_letter double")
