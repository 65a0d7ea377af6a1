"""Number of tokens of a text under a unigram vocabulary, without the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a word by where they
end. Going from left to right, each position keeps only the best score up to
it and the number of pieces that gave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.memo import Memo
from mailsift.llm.vocabulary import MARK, Vocabulary


def piece_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    """Function that gives the number of pieces on a word's best path.

    Of paths with equal scores the one wins whose last piece begins first, as
    in the tokenizers of this kind. A character without a piece counts as one
    token per UTF-8 byte, or as one with its unknown neighbours where the
    vocabulary has no bytes.
    """
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    scores, unknown = vocabulary.scores, vocabulary.unknown

    def count(word: str) -> int:
        best: list[float | None] = [0.0] + [None] * len(word)
        pieces = [0] * (len(word) + 1)
        strange = [k for k, char in enumerate(word) if char not in scores]
        after_unknown = [False] * (len(word) + 1)
        done = 0

        def pass_strange(before: int) -> None:
            """Takes characters without a piece as such, once all pieces that end there are known."""
            nonlocal done
            while done < len(strange) and strange[done] < before:
                k, done = strange[done], done + 1
                if best[k + 1] is None or best[k] + unknown > best[k + 1]:
                    width = len(word[k].encode("utf-8", "surrogatepass")) if vocabulary.bytes else not after_unknown[k]
                    best[k + 1], pieces[k + 1], after_unknown[k + 1] = best[k] + unknown, pieces[k] + width, True

        # The automaton lists the pieces that end at one place from the longest to the shortest.
        for last, (length, score) in automaton.iter(word):
            if strange:
                pass_strange(last)
            total = best[last + 1 - length] + score
            if best[last + 1] is None or total > best[last + 1]:
                best[last + 1], pieces[last + 1] = total, pieces[last + 1 - length] + 1
        pass_strange(len(word))
        return pieces[-1]

    return count


def token_counter(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """Function that gives a text column's number of tokens; 0 for a null or empty text.

    Words begin at spaces; a space belongs to the word after it, and a text
    that begins without one is given one.
    """

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_word = piece_counter(vocabulary)
        memo = Memo(lambda word: of_word(MARK + word))
        for column in columns:
            totals = []
            for text in column.to_pylist():
                words = (text or "").replace(" ", MARK).removeprefix(MARK).split(MARK)
                totals.append(sum(map(memo.__getitem__, words)) if text else 0)
            yield pa.array(totals, pa.int64())

    return F.arrow_udf(count, "long")


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for every row of ``documents``."""
    return documents.select("doc_id", token_counter(vocabulary)("text").alias("n_tokens"))
